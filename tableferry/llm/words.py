"""Words and word shingles as 64-bit hashes, computed with NumPy inside tasks.

A word is a maximal run of bytes other than the space and the five ASCII control
characters from tab to carriage return; A-Z count as a-z.  Equal words always get equal
hashes, on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 - 2)  # 3 modulo 8, so that powers differ in their low bits too


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_VALUE[_SPACE] = 0
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def _block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of ``data``."""
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    n = len(data)
    up, down = (_UP, _DOWN) if n <= BLOCK_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))
    # Spaces count as zero, so a sum may run up to the next word; dividing by the power of the start makes places not matter.
    sums = np.add.reduceat(_VALUE[data] * up[:n], starts) * down[starts]
    return mix(sums + lengths.astype(np.uint64)), starts


def hashed_words(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn; texts are hashed about a megabyte at a time."""
    at = 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (upto == at or size + len(texts[upto] or b"") < BLOCK_BYTES):
            size += len(texts[upto] or b"")
            upto += 1
        group = [t or b"" for t in texts[at:upto]]
        hashes, starts = _block(np.frombuffer(b" ".join(group) or b" ", np.uint8))
        begins = np.cumsum([0, *(len(t) + 1 for t in group)])
        cuts = np.searchsorted(starts, begins)
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield hashes[a:b]
        at = upto


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words, in order; a shorter text is one run, an empty one none."""
    n = len(words)
    if not n:
        return words
    size = min(n, width)
    out = words[:n - size + 1].copy()
    for k in range(1, size):
        out = out * _BASE + words[k:n - size + 1 + k]
    return mix(out + np.uint64(size))


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A text column as UTF-8 bytes, without decoding."""
    values = batch.column(batch.schema.get_field_index(column))
    return values.cast(pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()).to_pylist()
