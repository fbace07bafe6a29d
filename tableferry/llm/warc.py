"""Web archives (WARC 1.1): write pages as records, read records as a table of chunks.

Payloads pass through in chunks in both directions: a record of any size is written, digested and
read back piece by piece.  The table read from archives has a row per chunk, identified by record
and chunk number, with the size and the digest of the payload so far; a record's last row has
those of the whole.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.storage import stored
from tableferry.session import work_dir

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_DATE = "1970-01-01T00:00:00Z"
_PAGE = "urn:page:"
CHUNKS_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, chunk_no long, data binary, "
                 "payload_bytes long, payload_digest string, last boolean, intact boolean")


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


class _Archive:
    """One compressed archive file; every record is a gzip member of its own."""

    def __init__(self, folder: str) -> None:
        system, path = _filesystem(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        system.create_dir(path, recursive=True)
        self.path, self.out = f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)

    def write(self, fields: list[tuple[str, str | None]], parts: Iterator[memoryview | bytes]) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
        self.out.write(packer.compress(head.encode("utf-8", "surrogatepass")))
        for part in parts:
            self.out.write(packer.compress(part))
        self.out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def _records(folder: str, chunk: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, written = None, []
        for batch in batches:
            payloads = batch.column(2).cast(pa.binary())
            for k, (page, url, first) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 3)))):
                payload = memoryview(payloads[k].as_buffer())
                sha1 = hashlib.sha1()
                parts = [payload[at:at + chunk] for at in range(0, len(payload), chunk)]
                for part in parts:
                    sha1.update(part)
                if archive is None or archive.out.tell() > ARCHIVE_BYTES:
                    if archive:
                        archive.out.close()
                    archive = _Archive(folder)
                    written.append(archive.path)
                revisit = first is not None
                size = len(_HTTP) + (0 if revisit else len(payload))
                archive.write([
                    ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{_PAGE}{'' if page is None else page}>"),
                    ("WARC-Date", _DATE), ("WARC-Target-URI", None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~")),
                    ("WARC-Payload-Digest", f"sha1:{_digest(sha1)}"), ("WARC-Refers-To", f"<{_PAGE}{first}>" if revisit else None),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
                    ("Payload-Length", str(len(payload))), ("Content-Type", "application/http; msgtype=response"),
                    ("Content-Length", str(size))], iter([_HTTP, *([] if revisit else parts)]))
        if archive:
            archive.out.close()
        yield pa.RecordBatch.from_arrays([pa.array(written, pa.string())], ["path"])
    return run


def write_archives(pages: DataFrame, folder: str, least: int = 0, chunk: int = CHUNK) -> DataFrame:
    """Write a record per row of ``pages`` (page_id long, url, html) and return the ``path`` of every archive.

    The payload is ``html`` in UTF-8, empty if null.  Of records with equal payloads of at least
    ``least`` bytes, the one with the smallest page_id is a response and the others revisit it.
    Rows that repeat that page_id are responses too.  A null url is left out; a null page_id gets a
    record without a number, which no other record refers to.  Other columns are ignored.  A task
    that is run again writes new files, and only those of its successful run are returned.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body.alias("html"), F.sha1(body.cast("binary")).alias("key"),
                        (F.octet_length(body) >= least).alias("large"))
    repeated = (rows.where("large").groupBy("key").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1 and first is not null").select(F.col("key").alias("_key"), "first"))
    refers = F.when(F.col("large") & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    told = rows.join(repeated, F.col("key") == F.col("_key"), "left").select("page_id", "url", "html", refers.alias("first"))
    return stored(told.mapInArrow(_records(folder, chunk), "path string"), "archives")


class _Stream:
    """Reads an archive's records from a stream of bytes, never more than a chunk at once."""

    def __init__(self, source, chunk: int) -> None:
        self.source, self.chunk, self.held, self.packed = source, chunk, b"", b""
        self.unpacker = zlib.decompressobj(31)

    def _more(self) -> bool:
        while True:
            if not self.packed:
                self.packed = self.source.read(self.chunk)
                if not self.packed:
                    return False
            if self.unpacker.eof:
                self.unpacker = zlib.decompressobj(31)
            found = self.unpacker.decompress(self.packed, self.chunk)
            self.packed = self.unpacker.unconsumed_tail or self.unpacker.unused_data
            if found:
                self.held += found
                return True

    def head(self) -> dict[str, str] | None:
        """The fields up to the next empty line, by lower-case name; None at the end."""
        while b"\r\n\r\n" not in self.held:
            if not self._more():
                return None
        raw, self.held = self.held.split(b"\r\n\r\n", 1)
        lines = raw.decode("utf-8", "surrogatepass").split("\r\n")[1:]
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    def body(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.held and not self._more():
                raise ValueError("the archive ends inside a record")
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            yield part


def _chunks_of(path: str, chunk: int, with_data: bool) -> Iterator[tuple]:
    system, name = _filesystem(path)
    with system.open_input_stream(name, compression=None) as source:
        stream = _Stream(source, chunk)
        while (fields := stream.head()) is not None:
            size = int(fields["content-length"])
            kind = fields["warc-type"]
            told = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            base = (fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), (fields.get("warc-refers-to") or "").strip("<>") or None)
            if "application/http" in fields.get("content-type", ""):
                held, parts = b"", stream.body(size)
                while b"\r\n\r\n" not in held:
                    held += next(parts)
                first = held.split(b"\r\n\r\n", 1)[1]
            else:
                first, parts = b"", stream.body(size)
            if kind == "revisit":
                for _ in parts:
                    pass
                yield (*base, 0, None, int(fields.get("payload-length", 0)), told, True, True)
            else:
                sha1, read, number, held = hashlib.sha1(), 0, 0, first
                for part in parts:
                    if held:
                        sha1.update(held)
                        read += len(held)
                        yield (*base, number, held if with_data else None, read, _digest(sha1), False, None)
                        number += 1
                    held = part
                sha1.update(held)
                digest = _digest(sha1)
                yield (*base, number, held if with_data else None, read + len(held), digest, True, not told or digest == told)
            for _ in stream.body(4):
                pass


def read_archives(paths: DataFrame, chunk: int = CHUNK, with_data: bool = True) -> DataFrame:
    """Rows of chunks of the archives listed in ``paths`` (path): see CHUNKS_SCHEMA.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32) cover the payload up to and including
    the row's chunk; ``last`` marks a record's last row, where ``intact`` tells whether the digest is the
    recorded one.  A revisit has one row without data and with the recorded size and digest.  Without
    ``with_data`` the payloads are read and digested but not returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in CHUNKS_SCHEMA.split(", ")]
        kinds = [pa.string()] * 4 + [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
        rows: list[tuple] = []
        held = 0

        def pack(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                for row in _chunks_of(path, chunk, with_data):
                    rows.append(row)
                    held += len(row[5] or b"")
                    if held >= 4 * chunk or len(rows) >= 5000:
                        yield pack(rows)
                        rows, held = [], 0
        yield pack(rows)

    files = max(1, paths.count())
    return paths.select("path").repartition(files).mapInArrow(run, CHUNKS_SCHEMA)


def archive_round_trip(pages: DataFrame, least: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, read them back, and return a row per record.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to (page_id), intact.
    """
    folder = work_dir(pages.sparkSession, "warc")
    read = read_archives(write_archives(pages, folder, least), with_data=False).where("last")
    page, refers = (F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long").alias(name)
                    for c, name in (("record_id", "page_id"), ("refers_to", "refers_to")))
    return read.select(page, "payload_bytes", "payload_digest", "record_type", refers, "intact")
