"""How many postings two similar sets must share, and how often they are moved and compared."""

import contextlib
import io
import random
from itertools import combinations

import numpy as np

from tableferry.llm import near_duplicates as module
from tableferry.llm.near_duplicates import _least_shared
from tableferry.llm.words import hashed_words


def test_fewest_shared_postings_of_small_sets_match_all_draws():
    for total in range(1, 9):
        for common in range(total + 1):
            for posted in range(1, total + 1):
                fewest = min(sum(i < common for i in draw) for draw in combinations(range(total), posted))
                assert _least_shared(total, common, posted) == fewest


def test_equal_words_get_equal_hashes_wherever_they_stand():
    first, second, empty, missing = hashed_words([b"Red fox\tred", b"  a longer start, then RED", b"", None])
    assert first[0] == first[2] == second[-1] != first[1]
    assert len(empty) == len(missing) == 0
    long = next(hashed_words([b"red fox " * 200_000]))
    assert len(long) == 400_000 and len(np.unique(long)) == 2 and long[0] == first[0]


def test_postings_are_shuffled_once_and_no_pair_is_compared_twice(spark, monkeypatch):
    rng = random.Random(3)
    rows = []
    for k in range(60):  # made-up texts; the two of a pair have about 70 % of their shingles in common
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:165] + [f"x{rng.randrange(10 ** 6)}" for _ in range(35)]))]
    plans, compared = [], []

    def stored(df, name, *more, write=module.stored):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        plans.append((name, plan.getvalue().count("Exchange hashpartitioning(gram")))
        return write(df, name, *more)

    def linked(pairs, *more, judge=module._linked):
        compared.extend(tuple(row) for row in pairs.collect())
        return judge(pairs, *more)

    monkeypatch.setattr(module, "stored", stored)
    monkeypatch.setattr(module, "_linked", linked)
    found = module.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id and r.n_links == 0 for r in found)
    assert len(compared) == len(set(compared)) > 0
    assert [n for name, n in plans if name == "postings"] == [1]
    assert next(n for name, n in plans if name == "pairs") == 0


def test_every_meeting_with_a_leader_is_listed_once(spark):
    sets = {7: [1], 8: [1, 2], 9: [1, 2], 5: [1, 2, 3, 4], 6: [1, 3, 4], 4: [1]}
    posted = spark.createDataFrame([(gram, s, 100, 100 - s, False) for s, grams in sets.items() for gram in [*grams, 10 + s]],
                                   "gram long, set_id long, n long, rare long, frequent boolean")
    rows = module._meetings(posted.unionByName(posted), 75).collect()
    assert sorted((r.gram, r.set_id) for r in rows) == sorted((gram, s) for s, grams in sets.items() for gram in grams)
    pairs = [(r.gram, *sorted((r.set_id, lead.set_id))) for r in rows for lead in r.leads]
    assert len(pairs) == len(set(pairs))
    for gram in (2, 3, 4):
        members = sorted(s for s, grams in sets.items() if gram in grams)
        assert {p[1:] for p in pairs if p[0] == gram} == set(combinations(members, 2))
    assert {p[1:] for p in pairs if p[0] == 1} == {p for p in combinations(sorted(sets), 2) if 4 in p or 9 in p}
    assert {r.gram for r in rows if r.open} == {1}
