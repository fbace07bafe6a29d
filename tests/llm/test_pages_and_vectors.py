"""Web archives and near-duplicate vectors against plain Python, and the pipeline as a whole."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

import corpus_pipeline
from tableferry.llm import vectors
from tableferry.llm.warc import archive_round_trip, read_archives, write_archives


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archives(spark, scratch):
    html = ["<p>é</p>", None, "", "x" * 100_000, "x" * 100_000, "WARC/1.1\r\n\r\nno record\r\n\r\n", "<p>é</p>"]
    urls = ["http://a/é b", None, "", "http://a/\r\nX: y", "u", "u", "u"]
    pages = spark.createDataFrame([(i + 1, u, h, 0) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string, first int")
    got = {r.page_id: r for r in archive_round_trip(pages).collect()}
    first = {digest(h): i + 1 for i, h in reversed(list(enumerate(html)))}
    for i, h in enumerate(html):
        row, original = got[i + 1], first[digest(h)]
        assert (row.payload_bytes, row.payload_digest, row.intact) == (len((h or "").encode()), digest(h), True)
        assert (row.record_type, row.refers_to) == (("response", None) if original == i + 1 else ("revisit", original))
    chunks = read_archives(write_archives(pages, scratch, chunk=1000), chunk=1000).where("record_id = 'urn:page:4'").orderBy("chunk_no").collect()
    assert len(chunks) > 50 and b"".join(c.data for c in chunks).decode() == html[3]
    assert [c.chunk_no for c in chunks] == list(range(len(chunks))) and chunks[-1].last
    assert archive_round_trip(pages.limit(0)).count() == 0


@pytest.mark.parametrize("width", [2, 16])
def test_vectors_equal_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(vectors, "CELL", 40)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(width)
    base = rng.normal(size=(60, width))
    rows = [*(base[rng.integers(60, size=260)] + rng.normal(size=(260, width)) * 0.15), *base[:20], *base[:20]]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * width), (1003, [float("nan")] * width), (1004, [None] * width), (1005, [1e200] * width), (1006, [2e-200] * width)]
    unit = np.array([v for _, v in table] + [[1.0] * width] * 2)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids = np.array([i for i, _ in table] + [1005, 1006])
    near = unit @ unit.T >= 0.9
    low = ids.copy()
    for _ in ids:
        low = np.where(near, low[None], 10_000).min(1)
    expected = {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(1), low)} | {i: (0, i) for i in range(1000, 1005)}
    got = vectors.near_duplicate_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_likely_search_finds_nearly_all_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 60)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(400, 64))
    # Second vectors at a cosine of about 0.92, close to the threshold; some base vectors come three times.
    rows = np.concatenate([base, base + rng.normal(size=base.shape) * 0.42, base[:30], base[:30]])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(table, certain=False).collect()}
    assert len(got) == len(rows) and all(got[i] <= n for i, n in enumerate(links))
    assert sum(got.values()) >= 0.95 * links.sum() > 500


def test_no_vectors(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_pipeline(spark, sf):
    got = corpus_pipeline.run(spark, sf)
    assert got.count() > 0 and got.where("not restored").count() == 0
