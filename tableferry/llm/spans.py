"""Words of many texts at once: their hashes and places, found with NumPy inside tasks.

Separators are ASCII characters, so UTF-8 bytes can be cut without decoding.  Equal words get
equal 64-bit hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.storage import stored
from tableferry.llm.words import _BASE, _DOWN, _INVERSE, _UP, BLOCK_BYTES, _powers, mix, text_bytes

WHITE_SPACE = b"\x20\x09\x0A\x0B\x0C\x0D"
ROUND_BYTES = 4 << 20


class Reading(NamedTuple):
    """How texts fall into words: which bytes part words, which of them also end a piece, and whether A-Z count as a-z."""

    blanks: bytes = WHITE_SPACE
    ends: bytes = b""
    fold: bool = False


class Words(NamedTuple):
    """Every word of some texts, in order; ``piece`` grows with every text and every piece end."""

    data: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    piece: np.ndarray


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base to the powers 0 to ``n`` - 1, and their inverses."""
    return (_UP[:n], _DOWN[:n]) if n <= BLOCK_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))


def _flags(chars: bytes) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(chars)] = True
    return flags


def words(texts: list[bytes | None], reading: Reading) -> Words:
    """All words of ``texts``; they are hashed about a megabyte at a time, a longer text at once."""
    value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if reading.fold:
        value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    blank, ending = _flags(reading.blanks + reading.ends), _flags(reading.ends)
    value[blank] = 0
    data = np.frombuffer(reading.blanks[:1].join(t or b"" for t in texts) + reading.blanks[:1], np.uint8)
    begins = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
    parts, at = [], 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(begins, begins[at] + BLOCK_BYTES, "right")) - 1)
        block = data[begins[at]:begins[upto]]
        edges = np.flatnonzero(np.diff(~blank[block], prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        if len(start):
            up, down = powers(len(block))
            sums = np.add.reduceat(value[block] * up, start) * down[start]
            piece = np.cumsum(ending[block])[start] if reading.ends else np.zeros(len(start), np.int64)
            parts.append((mix(sums + (end - start).astype(np.uint64)), start + begins[at], end + begins[at], piece))
        at = upto
    if not parts:
        none = np.empty(0, np.int64)
        return Words(data, none.astype(np.uint64), none, none, none, none)
    hash_, start, end, _ = (np.concatenate(x) for x in zip(*parts))
    text = np.searchsorted(begins, start, "right") - 1
    return Words(data, hash_, start, end, text, np.cumsum(changes(text, np.concatenate([p[3] for p in parts]))))


def rounds(batch: pa.RecordBatch, column: str) -> Iterator[tuple[slice, list[bytes | None]]]:
    """The texts of a batch, some megabytes at a time, and the rows they come from."""
    texts, at = text_bytes(batch, column), 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (upto == at or size + len(texts[upto] or b"") < ROUND_BYTES):
            size += len(texts[upto] or b"")
            upto += 1
        yield slice(at, upto), texts[at:upto]
        at = upto


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before in any column; the first one always does."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for c in columns:
        out[1:] |= c[1:] != c[:-1]
    return out


def runs(w: Words, width: int) -> np.ndarray:
    """Hash of the run of ``width`` words from each word on, whether or not it stays in one piece."""
    n = len(w.hash) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = w.hash[:n].copy()
    for k in range(1, width):
        out = out * _BASE + w.hash[k:n + k]
    return mix(out)


def whole(w: Words, width: int) -> np.ndarray:
    """Whether the ``width`` words from each word on stay in one piece."""
    return w.piece[:max(0, len(w.hash) - width + 1)] == w.piece[width - 1:]


def frequent_runs(docs: DataFrame, column: str, reading: Reading, width: int, share: int = 500_000,
                  least: int = 1000) -> tuple[np.ndarray, int]:
    """Hashes of runs that make up more than one of ``share`` words (and ``least`` places), sorted, and the number of words.

    Every text is counted.  A task leaves out runs that are rare among the words it has just read, at most half of
    the share, so half of the share is asked for in the end; at most 2 * ``share`` hashes (8 MB) come back.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in rounds(batch, column):
                w = words(texts, reading)
                found, times = np.unique(runs(w, width)[whole(w, width)], return_counts=True)
                often = times >= max(2, len(w.hash) // (2 * share))
                # A run of 0 holds the number of words.
                yield pa.record_batch([pa.array(np.append(found[often], 0).astype(np.uint64).view(np.int64)),
                                       pa.array(np.append(times[often], len(w.hash)).astype(np.int64))], names=["run", "n"])

    counts = stored(docs.select(column).mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")), "frequent-runs")
    total = (counts.where("run = 0").first() or (0, 0))[1]
    found = counts.where((F.col("run") != 0) & (F.col("n") >= max(least, total // (2 * share)))).select("run").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64)), total


def among(values: np.ndarray, sorted_: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` is in ``sorted_``."""
    if not len(sorted_):
        return np.zeros(len(values), bool)
    return sorted_[np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)] == values
