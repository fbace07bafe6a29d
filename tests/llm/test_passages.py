"""Passages that documents share, against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tableferry.llm.fm_index import FMIndex
from tableferry.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string, kept string, n_words int, _doc int"
LAST = (1 << 63) - 1


def frame(spark, rows):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "k", 1, 2) for i, t in rows], SCHEMA)


def brute_force(rows, width):
    least = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - width + 1):
            run = tuple(words[k:k + width])
            least[run] = min(least.get(run, LAST), LAST if doc is None else doc)
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - width + 1):
            if least[tuple(words[k:k + width])] < (LAST if doc is None else doc):
                gone.update(range(k, k + width))
        out.append((doc, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone)))
    return out


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = [f"w{k}" for k in range(60)] + ["Ünder", "naïve", "漢字", "The", "the"]
    passages = [[rng.choice(words) for _ in range(rng.randint(10, 60))] for _ in range(12)]
    rows = []
    for doc in range(150):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += rng.choice(passages)[rng.randint(0, 5):] if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randint(1, 40))]
        rows.append((doc * 3, rng.choice([" ", "\n", " \t "]).join(text)))
    long = [rng.choice(words) for _ in range(60_000)]
    return rows + [(1, None), (2, ""), (4, " \n"), (5, " ".join(long)), (500, " ".join(long[30_000:])), (7, "la " * 5_000), (600, "la " * 40),
                   (None, rows[10][1]), (None, "only here " * 20), (None, "only here " * 20), rows[20], (rows[20][0], rows[21][1] + " more"),
                   (-3, " ".join(passages[0]))]


@pytest.mark.parametrize("width", [13, 5, 3])
def test_passages_equal_brute_force(spark, corpus, width):
    got = without_repeated_passages(frame(spark, corpus), width)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert in_order(got.collect()) == in_order(brute_force(corpus, width))


def test_many_copies_of_one_text(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(k, f"{text} {k} own words") for k in range(3000)]
    got = {r.doc_id: r.text for r in without_repeated_passages(frame(spark, rows)).collect()}
    assert got == {k: rows[0][1] if k == 0 else f"{k} own words" for k in range(3000)}


def test_no_documents(spark):
    assert without_repeated_passages(frame(spark, [])).collect() == []


def test_index_finds_every_repeated_pattern():
    rng = np.random.default_rng(3)
    for vocabulary, length in ((2, 6), (9, 4), (300, 2)):
        tokens = rng.integers(1, vocabulary + 1, 700)
        tokens[[0, 200, 201, 450]] = 0
        starts = np.array([s for s in range(len(tokens) - length + 1) if tokens[s:s + length].all()])
        index = FMIndex(tokens, length)
        found, low, high = index.repeats(tokens, starts, length)
        patterns = [tuple(tokens[s:s + length]) for s in starts]
        places = {p: {s for s, q in zip(starts, patterns) if q == p} for p in set(patterns)}
        assert set(found) == {k for k, p in enumerate(patterns) if len(places[p]) > 1}
        for k, a, b in zip(found, low, high):
            assert set(index.order[a:b]) == places[patterns[k]]


def test_equal_patterns_are_followed_once(monkeypatch):
    tokens = np.array([0] + [1, 2, 3, 4, 5, 0] * 200)
    index, followed = FMIndex(tokens, 4), []
    extend = FMIndex.extend
    monkeypatch.setattr(FMIndex, "extend", lambda self, token, low, high: followed.append(len(token)) or extend(self, token, low, high))
    starts = np.flatnonzero((tokens == 1) | (tokens == 2))
    found, low, high = index.repeats(tokens, starts, 4)
    assert len(found) == 400 and set(high - low) == {200}
    assert max(followed) == 2
