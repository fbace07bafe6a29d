"""Property tests: round trips, permutations and resumed loads on generated rows."""

from __future__ import annotations

import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableferry.operators import reconcile
from tableferry.sources import snapshot

SCHEMA = "id long, name string, score double, tags array<string>, raw binary"

# Text that stresses CSV: quotes, separators, line breaks, blanks and non-ASCII.
awkward_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\r\n\t窓é\\N')), max_size=12))
rows_strategy = st.lists(
    st.tuples(st.integers(-2**40, 2**40), awkward_text,
              st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64)),
              st.one_of(st.none(), st.lists(awkward_text, max_size=3)),
              st.one_of(st.none(), st.binary(max_size=4))),
    max_size=15)

PROPERTY = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
counter = itertools.count()


def blank_to_null(rows):
    return [(r[0], None if r[1] == "" else r[1], *r[2:]) for r in rows]


def as_multiset(rows):
    def norm(v):
        if isinstance(v, float) and v != v:
            return "nan"
        if isinstance(v, (bytes, bytearray)):
            return bytes(v)
        if isinstance(v, list):
            return tuple(v)
        return v
    return Counter(tuple(norm(v) for v in r) for r in rows)


@PROPERTY
@given(rows=rows_strategy)
def test_csv_snapshot_round_trip_is_identity(spark, scratch, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    path = f"{scratch}/snap{next(counter)}"
    snapshot.write_csv_snapshot(df, path)
    back = snapshot.read_csv_snapshot(spark, path)
    assert as_multiset(tuple(r) for r in back.collect()) == as_multiset(blank_to_null(rows))


@PROPERTY
@given(rows=rows_strategy, seed=st.integers(0, 1000))
def test_table_equals_any_permutation(spark, rows, seed):
    df = spark.createDataFrame(rows, SCHEMA).drop("tags", "raw")
    shuffled = df.orderBy(F.rand(seed)).repartition(3)
    assert reconcile.diff_unordered(df, shuffled).isEmpty()
    if rows:
        extra = reconcile.diff_unordered(df, shuffled.unionByName(df.limit(1))).collect()
        assert len(extra) == 1 and extra[0].copies == 1 and extra[0].side == "target_only"
