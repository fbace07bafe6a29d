"""Subsets keep every reference; references are found from rows alone; changes end the same in any order."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableferry.jobs import profiling
from tableferry.jobs.common import sources
from tableferry.operators.references import infer_foreign_keys
from tableferry.operators.subset import Reference, subset_database
from tableferry.sources import target as tgt
from tableferry.streaming import changes


def test_subset_follows_tables_that_refer_to_themselves_and_each_other(spark, scratch):
    # Staff 5 answers to 4, 4 to 3, 3 to 5; the team of 5 is led by 7, whose team has no row.
    staff = spark.createDataFrame([(1, None, None), (2, 1, None), (3, 5, None), (4, 3, 10), (5, 4, 20), (7, None, 99), (7, None, 99)],
                                  "id long, boss long, team int")
    team = spark.createDataFrame([(10, None), (20, 7), (30, 1)], "id int, lead long")
    badge = spark.createDataFrame([(5, "a.b"), (5, "a.b"), (1, "c"), (None, "d")], "staff long, `no.` string")
    links = [Reference("staff", "boss", "staff", "id"), Reference("staff", "team", "team", "id"),
             Reference("team", "lead", "staff", "id"), Reference("badge", "staff", "staff", "id")]
    report = subset_database(spark, {"staff": staff, "team": team, "badge": badge}, links, "staff", F.col("id") == 5,
                             scratch, along=(links[3],))
    assert {r.table_name: tuple(r)[1:] for r in report.collect()} == {"staff": (7, 5, 2), "team": (3, 2, 0), "badge": (4, 2, 0)}
    assert sorted(r.id for r in tgt.read_table(spark, scratch, "staff").collect()) == [3, 4, 5, 7, 7]
    assert [r["no."] for r in tgt.read_table(spark, scratch, "badge").collect()] == ["a.b", "a.b"]


def test_subset_without_first_rows_is_empty(spark, scratch):
    df = spark.createDataFrame([(1, None)], "id long, other long")
    report = subset_database(spark, {"t": df}, [Reference("t", "other", "t", "id")], "t", F.col("other") > 0, scratch)
    assert [tuple(r) for r in report.collect()] == [("t", 1, 0, 0)]


def expected_references(tables):
    """The rule stated over Python lists."""
    kinds = {"string": str, "tinyint": int, "smallint": int, "int": int, "bigint": int}
    cells = {(t, c): (kinds[k], [r[0] for r in df.select(f"`{c}`").collect()])
             for t, df in tables.items() for c, k in df.dtypes if k in kinds}
    keys = {k: (kind, set(v)) for k, (kind, v) in cells.items() if v and None not in v and len(set(v)) == len(v)}
    found = set()
    for (t, c), (kind, values) in cells.items():
        held = [v for v in values if v is not None]
        for (kt, kc), (key_kind, key) in keys.items():
            matched = sum(v in key for v in held)
            if kt != t and kind is key_kind and held and 100 * matched >= 95 * len(held):
                found.add((t, c, kt, kc, len(held), matched))
    return found


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_references_of_the_school_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = {tuple(r) for r in profiling.infer_foreign_keys(spark, path).collect()}
    assert found and found == expected_references(sources(spark, path))


def test_references_by_share_type_and_exact_text(spark):
    key = spark.createDataFrame([(i, f"0{i}") for i in range(1, 21)], "id long, code string")
    rows = [(i if i < 20 else 99, f"0{i}" if i < 19 else f"{i}", str(i), None, float(i)) for i in range(1, 21)]
    child = spark.createDataFrame(rows, "near smallint, far string, text string, none int, real double")
    tables = {"key": key, "child": child, "empty": spark.createDataFrame([], "id long")}
    found = {tuple(r) for r in infer_foreign_keys(tables).collect()}
    assert found == expected_references(tables)
    assert ("child", "near", "key", "id", 20, 19) in found and not {r[1] for r in found} & {"far", "text", "none", "real"}
    assert infer_foreign_keys({"empty": tables["empty"]}).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_changes_end_the_same_in_any_order_and_after_a_stop(spark, scratch, seed):
    copy = [(k, f"copied {k}") for k in range(12)] + [(None, "no key")]
    log = [(k, f"{v}", v, (k + v) % 3 == 0) for k in range(4, 16) for v in range(1, 5)] + [(None, None, 1, False)]
    expected = {k: text for k, text in copy}
    for k, text, _, deleted in sorted(log, key=lambda c: c[2]):
        expected.pop(k, None)
        if not deleted:
            expected[k] = text
    tgt.write_table(spark.createDataFrame(copy, "k long, text string"), f"{scratch}/target", "t")
    schema = f"k long, text string, {changes.VERSION} int, {changes.DELETED} boolean"
    shuffled = random.Random(seed).sample(log * 2, 2 * len(log))
    for i in range(4):
        spark.createDataFrame(shuffled[i::4], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/log")

    def stop(batch_id):
        if batch_id == 2:
            raise RuntimeError("stopped after writing batch 2, before its commit")

    def catch_up(on_batch=None):
        changes.apply_changes(spark, f"{scratch}/log", f"{scratch}/target", "t", ["k"], f"{scratch}/checkpoint", 1, on_batch)

    with pytest.raises(Exception, match="stopped after writing"):
        catch_up(stop)
    for again in range(2):
        catch_up()
        rows = changes.write_current(spark, f"{scratch}/target", "t", ["k"], f"{scratch}/current{again}")
        assert rows.columns == ["k", "text"]
        assert Counter(map(tuple, rows.collect())) == Counter(expected.items())
