"""The tree of shared beginnings against brute force.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tableferry.llm import prefix_tree as tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, node string"


def frame(spark, rows):
    """Conversations with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)


def brute_force(rows):
    paths = [(i, tuple((r or "", t or "") for r, t in turns or ())) for i, turns in rows]
    members, ends = {}, {}
    for i, path in paths:
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(i)
        ends.setdefault(path, []).append(i)
    children = {p: 0 for p in members}
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves = {p: int(not children[p]) for p in members}
    saved = {p: (len(m) - 1) * len(p[-1][1].encode()) if p else 0 for p, m in members.items()}
    for p in sorted(members, key=len, reverse=True):
        if p:
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
    return sorted(((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                    hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()) for p, m in members.items()), key=repr)


def conversations(n, seed, longest=20, texts=("hi", "ho", "é", "", None)):
    rng = random.Random(seed)
    rows = []
    for i in rng.sample(range(-5, 20 * n), n):
        start = list(rng.choice(rows)[1] or ()) if rows and rng.random() < 0.7 else []
        turns = start[:rng.randint(0, len(start))] + [(rng.choice(["user", "assistant", None]), rng.choice(texts)) for _ in range(rng.randint(0, 3))]
        rows.append((i, turns[:longest]))
    return rows


@pytest.mark.parametrize("shard_turns", [1_000_000, 40])
def test_tree_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(tree, "SHARD_TURNS", shard_turns)
    rows = conversations(700, 4) + [(90_000, None), (90_001, []), (90_001, []), (90_002, [("user", "hi")] * 1500), (90_003, [("user", "hi")] * 1400)]
    got = tree.prefix_tree(frame(spark, rows))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(rows)


def test_one_conversation_copied_often(spark, monkeypatch):
    monkeypatch.setattr(tree, "SHARD_TURNS", 2000)
    turns = [("user", "the same question"), ("assistant", "the same answer"), ("user", "x" * 100_000)]
    rows = [(i, turns) for i in range(9000)] + [(9000 + i, turns[:1]) for i in range(3000)]
    got = tree.prefix_tree(frame(spark, rows))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(rows)


def test_no_conversations(spark):
    assert tree.prefix_tree(frame(spark, [])).collect() == []
