"""A full-text index of word sequences: the Burrows-Wheeler transform kept as a wavelet matrix.

Searches run backwards, word by word, for many patterns at once.  The index takes about one and
a half bits per word and bit of the vocabulary, besides the order of the suffixes.
"""

from __future__ import annotations

import numpy as np

from tableferry.llm.words import shingles

_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def suffix_order(tokens: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``tokens``, sorted by the ``depth`` tokens (at least) that start there."""
    n = len(tokens)
    bits = max(1, int(tokens.max()).bit_length())
    reach = min(depth, 62 // bits)
    padded = np.concatenate([tokens, np.zeros(reach, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(reach):
        key = key << bits | padded[k:n + k]
    while True:
        order = np.argsort(key)
        if reach >= depth:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        later = np.zeros(n, np.int64)
        later[:n - reach] = rank[reach:]
        key = rank * (n + 1) + later
        reach *= 2


class FMIndex:
    """Finds every place of patterns of up to ``depth`` tokens.

    Tokens count from 1; a 0 stands before every text, is also taken to follow the last one, and is in no pattern.
    """

    def __init__(self, tokens: np.ndarray, depth: int) -> None:
        self.order = suffix_order(tokens, depth)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(tokens))])
        column, self.levels = tokens[self.order - 1], []
        for bit in reversed(range(max(1, int(tokens.max()).bit_length()))):
            ones = (column >> bit & 1).astype(bool)
            blocks = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed = np.packbits(ones, bitorder="little")
            blocks.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(blocks))[:-1]]).astype(np.int64)
            self.levels.append((bit, blocks, before, len(ones) - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        every = np.arange(len(self.first) - 1)
        self.shift = self.first[:-1] - self._down(every, np.zeros_like(every))

    def _down(self, token: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Follow each place through all levels; the distance from where 0 leads counts the token before the place."""
        for bit, blocks, before, zeros in self.levels:
            block = place >> 6
            ones = np.bitwise_count(blocks[block] & _BELOW[place & 63]) + before[block]
            place = np.where(token & (1 << bit), ones + zeros, place - ones)
        return place

    def extend(self, token: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of patterns in ``low`` to ``high``, once ``token`` is put before each."""
        return self.shift[token] + self._down(token, low), self.shift[token] + self._down(token, high)

    def repeats(self, tokens: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the patterns ``tokens[start:start + length]`` stand in two places or more, and their rows.

        A pattern's matching statistic is how far it can be followed back with two places left; those that
        fall short of ``length`` are given up at once, first of all those with a token that stands nowhere else.
        Equal patterns, told by their hashes, are followed once.
        """
        lone = np.concatenate([[0], np.cumsum((np.diff(self.first) == 1)[tokens])])
        asked = np.flatnonzero(lone[starts + length] == lone[starts])
        _, one, same = np.unique(shingles(tokens.astype(np.uint64), length)[starts[asked]], return_index=True, return_inverse=True)
        left, begin = np.arange(len(one)), starts[asked[one]]
        last = tokens[begin + length - 1]
        low, high = self.first[last], self.first[last + 1]
        for k in range(length - 2, -1, -1):
            often = high - low > 1
            left, low, high = left[often], low[often], high[often]
            low, high = self.extend(tokens[begin[left] + k], low, high)
        rows = np.zeros((2, len(one)), np.int64)
        rows[:, left] = low, high
        low, high = rows[:, same]
        often = high - low > 1
        return asked[often], low[often], high[often]
