"""Removal of passages that a document with a smaller id already holds, found with full-text indexes.

A passage counts from ``width`` words on.  Every run of ``width`` words is named by the least hash among the short
runs in it, so equal ones get equal names wherever they stand; neighbours with one name travel together, as a
segment, to the shard of that name.  There the segments that share their name with others are indexed, and each is
searched in the index.  Frequent short runs (a bounded list) rank last, so a common phrase does not fill a shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.fm_index import FMIndex
from tableferry.llm.spans import Reading, Words, among, changes, frequent_runs, powers, rounds, runs, words
from tableferry.llm.storage import stored
from tableferry.llm.words import mix

WIDTH = 13
NAME_WORDS = 3
MOST_RUNS = 32
SHARD_WORDS = 3_000_000
NO_ID = (1 << 63) - 1
READING = Reading()
ALL_KEPT = np.uint32(0xFFFFFFFF)


def _codec() -> pa.Codec:
    return pa.Codec("zstd", compression_level=3)


class Segments(NamedTuple):
    """Neighbouring runs of one name: their text, first word and number, and how a segment is told from others."""

    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    name: np.ndarray
    hash: np.ndarray
    number: np.ndarray


def segments(w: Words, width: int, frequent: np.ndarray) -> Segments:
    """The segments of all texts; equal ones of a text share the number of the first."""
    short = runs(w, NAME_WORDS)
    least = (short >> np.uint64(1)) | among(short, frequent).astype(np.uint64) << np.uint64(63)
    reach, target = 1, width - NAME_WORDS + 1
    while reach < target:
        step = min(reach, target - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    inside = np.flatnonzero(w.text[:len(least)] == w.text[width - 1:])
    name = least[inside]
    at = np.flatnonzero(changes(inside - np.arange(len(inside)), name))
    within = np.arange(len(inside)) - np.repeat(at, np.diff(np.append(at, len(inside))))
    at = np.flatnonzero(within % MOST_RUNS == 0)
    first, count = inside[at], np.diff(np.append(at, len(inside)))
    up, down = powers(len(w.hash))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hash * up)])
    size = count + width - 1
    hash_ = mix((sums[first + size] - sums[first]) * down[first] + size.astype(np.uint64))
    text = w.text[first]
    number = np.arange(len(at)) - np.searchsorted(text, text)
    order = np.lexsort((hash_, text))
    leader = np.maximum.accumulate(np.where(changes(text[order], hash_[order]), np.arange(len(order)), 0))
    number[order] = number[order][leader]
    return Segments(text, first, count, name[at], hash_, number)


def _slices(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of many slices, one after the other."""
    ends = np.cumsum(size)
    return data[np.repeat(start - ends + size, size) + np.arange(ends[-1])]


def _pack(columns: list[np.ndarray]) -> bytes:
    """Columns of numbers, byte by byte of equal weight, since the upper ones hardly vary."""
    return b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)


def _unpack(body: np.ndarray, rows: int, types: tuple[type, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns that ``_pack`` joined, and what follows them."""
    columns = []
    for type_ in types:
        size = np.dtype(type_).itemsize
        columns.append(np.ascontiguousarray(body[:rows * size].reshape(size, rows).T).view(type_)[:, 0])
        body = body[rows * size:]
    return columns, body


CELLS = (np.int64, np.uint32, np.uint32, np.int32, np.int32)  # id, mark of the text, name, number, bytes


def _ship(width: int, frequent: np.ndarray, shards: int):
    """Send each segment to the shard of its name: once for every round of texts, from the least id that holds it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for rows, texts in rounds(batch, "text"):
                w = words(texts, READING)
                if len(w.hash) < width:
                    continue
                s = segments(w, width, frequent)
                doc = ids[rows][s.text]
                mark = np.array([zlib.crc32(t or b"") for t in texts], np.uint32)[s.text]
                order = np.lexsort((s.number, mark, doc, s.hash))
                leader = np.maximum.accumulate(np.where(changes(s.hash[order]), np.arange(len(order)), 0))
                sent = order[(doc[order] == doc[order][leader]) & changes(s.hash[order], doc[order], mark[order], s.number[order])]
                if not len(sent):
                    continue
                shard = (mix(s.name) % np.uint64(shards)).astype(np.int32)
                sent = sent[np.lexsort((s.first[sent], shard[sent]))]
                start = w.start[s.first[sent]]
                size = w.end[s.first[sent] + s.count[sent] + width - 2] - start + 1
                cuts = np.append(np.flatnonzero(changes(shard[sent])), len(sent))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    some = sent[a:b]
                    body = _pack([doc[some], mark[some], s.name[some].astype(np.uint32), s.number[some].astype(np.int32),
                                  size[a:b].astype(np.int32)]) + _slices(w.data, start[a:b], size[a:b]).tobytes()
                    yield pa.record_batch([pa.array(shard[some[:1]]), pa.array([b - a], pa.int32()), pa.array([len(body)], pa.int64()),
                                           pa.array([_codec().compress(body, asbytes=True)], pa.binary())], names=["shard", "n", "size", "body"])
    return run


def _first_runs(width: int):
    """For the segments of a shard, which of their runs no smaller id holds; segments without any are left out."""
    def run(shard: pa.Table) -> pa.Table:
        columns, texts = [], []
        for row in shard.to_pylist():
            body = np.frombuffer(_codec().decompress(row["body"], row["size"]), np.uint8)
            cells, text = _unpack(body, row["n"], CELLS)
            columns.append(cells)
            texts.append(text)
        doc, mark, name, number, size = (np.concatenate(c) for c in zip(*columns))
        _, group, members = np.unique(name, return_inverse=True, return_counts=True)
        some = np.flatnonzero(members[group] > 1)
        kept = np.full(len(doc), ALL_KEPT)
        if len(some):
            text = np.concatenate(texts)
            start = (np.cumsum(size) - size)[some]
            w = words([_slices(text, start, size[some]).tobytes()], READING)
            # Which segment a word comes from; a separator before each segment keeps patterns inside it.
            owner = np.searchsorted(np.cumsum(size[some]), w.start, "right")
            token = np.unique(w.hash, return_inverse=True)[1] + 1
            place = np.arange(len(token)) + owner + 1
            tokens, segment = np.zeros(len(token) + len(some), np.int64), np.zeros(len(token) + len(some), np.int64)
            tokens[place], segment[place] = token, owner
            index = FMIndex(tokens, width)
            starts = place[:len(place) - width + 1][owner[:len(owner) - width + 1] == owner[width - 1:]]
            found, low, high = index.repeats(tokens, starts, width)
            holders = np.append(doc[some][segment[index.order]], NO_ID)
            rows, which = np.unique(low, return_inverse=True)
            tops = np.zeros(len(rows), np.int64)
            tops[which] = high
            least = np.minimum.reduceat(holders, np.stack([rows, tops], 1).ravel())[::2] if len(rows) else rows
            held = least[which] < doc[some][segment[starts[found]]]
            begin = np.searchsorted(segment[starts], np.arange(len(some)))
            bit = np.uint32(1) << (np.arange(len(starts)) - begin[segment[starts]]).astype(np.uint32)
            np.bitwise_and.at(kept, some[segment[starts[found[held]]]], ~bit[found[held]])
            # Bits beyond a segment's last run say nothing.
            runs_ = np.bincount(segment[starts], minlength=len(some))
            mask = ((np.uint64(1) << runs_.astype(np.uint64)) - np.uint64(1)).astype(np.uint32)
            kept[some[(kept[some] & mask) == 0]] = 0
        left = np.flatnonzero(kept)
        left = left[np.lexsort((number[left], mark[left], doc[left]))]
        at = np.flatnonzero(changes(doc[left], mark[left]))
        pairs = np.stack([number[left].astype(np.uint32), kept[left]], 1)
        offsets = (np.append(at, len(left)) * 8).astype(np.int32)
        return pa.table([pa.array(doc[left][at]), pa.array(mark[left][at].astype(np.int64)),
                         pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(pairs.tobytes())])],
                        names=["_doc", "_mark", "kept"])
    return run


def _cut(width: int, frequent: np.ndarray):
    """Take the words of all runs that are not listed as kept out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            for rows, texts in rounds(batch, "text"):
                w = words(texts, READING)
                gone = np.zeros(len(w.hash) + 1, np.int64)
                if len(w.hash) >= width:
                    s = segments(w, width, frequent)
                    known = [b"".join(x or ()) for x in lists[rows].to_pylist()]
                    pairs = np.frombuffer(b"".join(known), np.uint32).reshape(-1, 2)
                    owner = np.repeat(np.arange(len(texts)), [len(k) // 8 for k in known])
                    keys = owner << 32 | pairs[:, 0].astype(np.int64)
                    order = np.argsort(keys)
                    wanted = s.text << 32 | s.number
                    at = np.minimum(np.searchsorted(keys[order], wanted), len(keys) - 1)
                    kept = np.where(keys[order][at] == wanted, pairs[:, 1][order][at], 0) if len(keys) else np.zeros(len(wanted), np.uint32)
                    start = np.repeat(s.first - np.cumsum(s.count) + s.count, s.count) + np.arange(s.count.sum())
                    bit = start - np.repeat(s.first, s.count)
                    start = start[np.repeat(kept, s.count) >> bit.astype(np.uint32) & np.uint32(1) == 0]
                    np.add.at(gone, start, 1)
                    np.add.at(gone, start + width, -1)
                gone = np.cumsum(gone)[:-1] > 0
                n = np.bincount(w.text, minlength=len(texts))
                removed = np.bincount(w.text[gone], minlength=len(texts))
                begins = np.cumsum(n) - n
                out = [b" ".join(np.array((t or b"").split(), object)[~gone[a:a + k]] if r else (t or b"").split())
                       for t, a, k, r in zip(texts, begins, n, removed)]
                yield pa.record_batch([batch.column(0)[rows], pa.array(out, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()),
                                       pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])
    return run


def without_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` of every row of ``docs``; other columns are not carried.

    A word goes if a run of ``width`` words around it also stands in a document with a smaller id; runs are judged
    on the input, not on what is left.  The words that stay are joined by single spaces.  A null text has no words
    and becomes empty.  A null id counts as larger than all others.  Rows that share an id do not hold each other's
    words, so repeated rows are cut alike.  ``width`` goes up to 4,000 words; a text must fit into a task.
    """
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent, total = frequent_runs(given, "text", READING, NAME_WORDS)
    shards = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 3 * total // SHARD_WORDS)
    keyed = given.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_doc"), "text")
    sent = keyed.mapInArrow(_ship(width, frequent, shards), "shard int, n int, size long, body binary")
    kept = stored(sent.groupBy("shard").applyInArrow(_first_runs(width), "_doc long, _mark long, kept binary"), "passages")
    lists = kept.groupBy("_doc", "_mark").agg(F.collect_list("kept").alias("kept"))
    marked = given.withColumn("_doc", F.coalesce("doc_id", F.lit(NO_ID))).withColumn("_mark", F.crc32(F.coalesce("text", F.lit(""))))
    return (marked.join(lists, ["_doc", "_mark"], "left").select("doc_id", "text", "kept")
            .mapInArrow(_cut(width, frequent), "doc_id long, text string, n_words long, n_removed long"))
