"""Loads and snapshots keep every row and value; value rules accept only the listed forms."""

from __future__ import annotations

import datetime as dt
import os
import sqlite3
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableferry.functions import values
from tableferry.operators.checks import refusal_reasons, split_refused
from tableferry.operators.profile import infer_primary_keys, profile_distinct_estimate
from tableferry.plans.catalog import Catalog, ColumnSpec
from tableferry.sources import snapshot, target
from tableferry.sources.sqlite import read_sqlite_table
from tableferry.sources.tables import read_optional


def test_source_column_named_load_id_survives(spark, scratch):
    target.write_table(spark.createDataFrame([(1, "a")], "id int, load_id string"), scratch, "t")
    assert [tuple(r) for r in target.read_table(spark, scratch, "t").collect()] == [(1, "a")]


def test_rows_sharing_a_key_keep_their_content(spark):
    spec = ("table_name string, column_name string, ordinal_position int, data_type string, udt_name string, char_max_len int, "
            "numeric_precision int, numeric_scale int, nullable boolean, pk_position int, fk_table string, fk_column string")
    catalog = Catalog.from_frame(spark.createDataFrame([
        ("t", "id", 1, "integer", "int4", None, None, None, False, 1, None, None),
        ("t", "v", 2, "text", "text", None, None, None, True, None, None, None)], spec))
    rows = [(1, "first"), (1, "second"), (2, "x"), (2, "x"), (3, "y")]
    accepted, refused = split_refused(refusal_reasons(spark.createDataFrame(rows, "id int, v string"), "t", catalog, {}))
    kept, out = [tuple(r) for r in accepted.collect()], [tuple(r) for r in refused.collect()]
    assert sorted(kept + [r[:2] for r in out]) == sorted(rows)
    assert sorted(r[0] for r in kept) == [1, 2, 3] and all(r[2] == ["duplicate_key"] for r in out)


def test_csv_snapshot_keeps_null_rows_and_microseconds(spark, scratch):
    one = spark.createDataFrame([("a",), (None,), ("b",), (None,)], "v string")
    snapshot.write_csv_snapshot(one, f"{scratch}/one")
    assert sorted(str(r.v) for r in snapshot.read_csv_snapshot(spark, f"{scratch}/one").collect()) == ["None", "None", "a", "b"]
    assert snapshot.read_csv_as_text(spark, f"{scratch}/one").count() == 4
    at = dt.datetime(2020, 5, 6, 7, 8, 9, 123456)
    times = spark.createDataFrame([(at, (at,))], "t timestamp, s struct<t: timestamp>")
    snapshot.write_csv_snapshot(times, f"{scratch}/times")
    row = snapshot.read_csv_snapshot(spark, f"{scratch}/times").first()
    assert row.t == at and row.s.t == at


def test_sqlite_refuses_mistyped_values(spark, scratch):
    path = os.path.join(scratch, "s.db")
    with sqlite3.connect(path) as con:
        con.execute("CREATE TABLE t (n INTEGER)")
        con.executemany("INSERT INTO t VALUES (?)", [(1,), ("abc",)])
    with pytest.raises(Exception, match="abc"):
        read_sqlite_table(spark, path, "t").collect()


def test_unreadable_table_is_none(spark, scratch):
    with open(os.path.join(scratch, "t.parquet"), "wb") as out:
        out.write(b"not a table, made up for the test")
    assert read_optional(spark, scratch, "t") is None


def test_key_with_an_empty_value_is_found(spark):
    tables = {"t": spark.createDataFrame([(c, 1) for c in ("", "a", "b", "c", "d")], "code string, n int")}
    assert [(r.column_name, r.preferred) for r in infer_primary_keys(tables).collect()] == [("code", 1)]
    assert {r.column_name: r.is_candidate for r in profile_distinct_estimate(tables).collect()} == {"code": True, "n": False}


@pytest.mark.parametrize("rule, text, expected", [
    (values.is_valid_json, "{'a': 1}", False), (values.is_valid_json, "'x'", False), (values.is_valid_json, '{"a": 1}', True),
    (values.parse_wall_clock, "2020-01-02 10:00:00\n", None), (values.parse_wall_clock, "2020-01-02 10:00:60", None),
    (values.parse_wall_clock, "2020-01-02 10:00:59", dt.datetime(2020, 1, 2, 10, 0, 59)),
    (values.decimal_digits, "12\n", None), (values.decimal_digits, "12.5", 3),
    (values.lenient_double, "+Infinity", None), (values.lenient_double, "Infinity", float("inf")),
    (lambda c: values.json_scalar(c, "$.a"), '{"a":1,"a":2}', "1"), (lambda c: values.json_scalar(c, "$.a"), '{"a":"x"}', "x"),
])
def test_value_rules(spark, rule, text, expected):
    assert spark.createDataFrame([(text,)], "v string").select(rule(F.col("v"))).first()[0] == expected


def test_a_row_repeated_very_often(spark):
    known = Catalog([ColumnSpec("t", "id", 1, "int8", "int8", pk_position=1), ColumnSpec("t", "v", 2, "text", "text")])
    often = spark.range(45_000).select(F.lit(7).cast("long").alias("id"), F.lit("same").alias("v"))
    df = often.unionByName(spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d")], "id long, v string"))
    staged = refusal_reasons(df, "t", known, {}).withColumn("task", F.spark_partition_id())
    rows = Counter((r.id, r.v if r.id != 2 else "", tuple(r._reasons)) for r in staged.collect())
    assert rows == {(7, "same", ()): 1, (7, "same", ("duplicate_key",)): 44_999, (1, "a", ()): 1, (2, "", ()): 1,
                    (2, "", ("duplicate_key",)): 1, (None, "d", ("null_key",)): 2}
    assert staged.where("id = 7").groupBy("task").count().agg(F.max("count")).first()[0] < 45_000
