"""Phrases that belong together, against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from tableferry.llm import phrases, spans


def brute_force(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        n[lang] += 0
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    longer[p[k:k + size]] = max(longer[p[k:k + size]], a)
        ranked = []
        for p, a in found.items():
            if p in longer and 100 * longer[p] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, n[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def frame(spark, rows):
    """Documents with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(t, x, 1, "w") for t, x in rows], "text string, lang string, n int, word string")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(13)
    rows = []
    for k in range(400):
        words = [rng.choice(["New York City", "new york", "of the", "Über uns", "ÜBER", "a", "b", "c", "d", f"rare{rng.randint(0, 900)}", "漢 字"]) for _ in range(40)]
        rows.append((rng.choice([" ", "  ", "\t"]).join(w + rng.choice(["", "", "", ",", ". ", "\n"]) for w in words), rng.choice(["en", "en", "de", None, ""])))
    return rows + [(None, "en"), ("", "xx"), (" . ", "en"), ("ha " * 50_000, "de"), rows[0], rows[0]]


@pytest.mark.parametrize("listed, often", [(1_000_000, 1000), (7, 20)])
def test_phrases_equal_brute_force(spark, monkeypatch, corpus, listed, often):
    monkeypatch.setattr(phrases, "LISTED_WORDS", listed)
    monkeypatch.setattr(phrases, "frequent_runs", lambda *a: spans.frequent_runs(*a, least=often))
    got = phrases.collocations(frame(spark, corpus), least=5, top=60)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(corpus, 5, 60)


def test_phrases_of_given_documents(spark, sf):
    docs = spark.read.parquet(os.path.join(sf, "documents.parquet"))
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    assert sorted(tuple(r) for r in phrases.collocations(docs).collect()) == brute_force(rows, 30, 2000)


def test_no_documents(spark):
    assert phrases.collocations(frame(spark, [])).collect() == []
