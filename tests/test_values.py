"""Value rules on small hand-made rows, including the odd cases each rule exists for."""

from __future__ import annotations

import json
import math
import sqlite3

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions import dialect as D
from tableferry.functions import values as V
from tableferry.functions.equality import values_equal


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


TOKENS = ["", "NULL", "null", "\\N", "NA", "N/A", " NA ", None, "x"]


@pytest.mark.parametrize("policy,expected", [
    ("mysql_loader", [None, "NULL", "null", "\\N", "NA", "N/A", " NA ", None, "x"]),
    ("spanner_loader", [None, None, "null", "\\N", "NA", "N/A", " NA ", None, "x"]),
    ("postgresql_source", [None, "NULL", "null", None, "NA", "N/A", "NA", None, "x"]),
    ("sqlite_mysql", [None, None, None, None, None, None, None, None, "x"]),
])
def test_null_tokens(spark, policy, expected):
    assert column(one_col(spark, TOKENS), V.normalize_nulls(F.col("v"), policy)) == expected


def test_booleans(spark):
    vals = ["t", "TRUE", "y", "yes", "0", "no", "maybe", "", None, " F "]
    df = one_col(spark, vals)
    assert column(df, V.spanner_boolean(F.col("v"))) == [True, True, True, True, False, False, False, None, None, False]
    assert column(df, V.mysql_boolean_text(F.col("v"))) == ["1", "1", "y", "1", "0", "0", "maybe", "0", None, "0"]


def test_non_finite(spark):
    text = one_col(spark, ["NaN", "Infinity", "-Infinity", "Nan", "1.5", None, ""])
    assert column(text, V.null_non_finite(F.col("v"), T.StringType())) == [None, None, None, "Nan", "1.5", None, ""]
    nums = one_col(spark, [float("nan"), float("inf"), float("-inf"), 2.0, None], "double")
    assert column(nums, V.null_non_finite(F.col("v"), T.DoubleType())) == [None, None, None, 2.0, None]


def test_clean_text_is_idempotent(spark):
    vals = ["  a\r\nb\t ", "\r", "", None, "x "]
    df = one_col(spark, vals)
    once = column(df, V.mysql_clean_text(F.col("v")))
    assert once == ["a\nb", "", "", None, "x"]
    twice = column(one_col(spark, once), V.mysql_clean_text(F.col("v")))
    assert twice == once
    assert column(df, V.remove_carriage_returns(F.col("v")))[0] == "  a\nb\t "


def test_lenient_casts(spark):
    vals = ["1.10", "8" * 80, " 42 ", "NaN", "-infinity", "abc", "", "NULL", None, "1e5", "+7"]
    df = one_col(spark, vals)
    dbl = column(df, V.lenient_double(F.col("v")))
    assert dbl[0] == 1.1 and math.isnan(dbl[3]) and dbl[4] == float("-inf")
    assert dbl[5] is None and dbl[6] is None and dbl[7] is None and dbl[8] is None and dbl[9] == 1e5
    lng = column(df, V.lenient_long(F.col("v")))
    assert lng == [None, None, 42, None, None, None, None, None, None, None, 7]
    rej = column(df, V.reject_of(F.col("v"), V.lenient_long(F.col("v"))))
    assert rej == ["1.10", "8" * 80, None, "NaN", "-infinity", "abc", None, None, None, "1e5", None]


def test_temporal_forms(spark):
    vals = ["2024-01-01 10:00:00+02:00", "2024-01-01T10:00:00Z", "2024-01-01 10:00:00",
            "2024-01-01", "01/02/2024", "", None, "2019-02-30 00:00:00", "2024-03-01 00:30:00-07:00"]
    df = one_col(spark, vals)
    assert column(df, V.mysql_datetime_text(F.col("v"))) == [
        "2024-01-01 10:00:00", "2024-01-01 10:00:00", "2024-01-01 10:00:00", "2024-01-01 00:00:00",
        None, None, None, None, "2024-03-01 00:30:00"]
    assert column(df, V.utc_iso_text(F.col("v"))) == [
        "2024-01-01T08:00:00Z", "2024-01-01T10:00:00Z", "2024-01-01T10:00:00Z", "2024-01-01T00:00:00Z",
        None, None, None, None, "2024-03-01T07:30:00Z"]
    assert column(df, V.bad_temporal_text(F.col("v"))) == [False, False, False, False, True, False, False, True, False]


def test_decimal_digits(spark):
    df = one_col(spark, ["1.10", "9" * 78, "-12.5", "1e5", None, "0" * 38 + "1"])
    assert column(df, V.decimal_digits(F.col("v"))) == [3, 78, 3, None, None, 39]
    assert column(df, V.fits_decimal38(F.col("v"))) == [True, False, True, None, None, False]


JSON_CASES = [('{}', True), ('', False), ('null', True), ('{"a":1} x', False), ('{"a": 1', False),
              ('"s"', True), ('123', True), (' [1,2] ', True), ('{"a":1,"a":2}', True), (None, None),
              ('1}, "w": {2', False), ('1, 2', False), ('{"é":"窓"}', True), ('tru', False), ('[1,]', False)]


def test_json_validity(spark):
    df = one_col(spark, [v for v, _ in JSON_CASES])
    assert column(df, V.is_valid_json(F.col("v"))) == [ok for _, ok in JSON_CASES]


def test_json_scalars(spark):
    df = one_col(spark, ['{"k": 3, "items": ["窓", "b"], "severity": null}', '{"k": 3, "sev', None,
                         '{"severity": "low"}'])
    assert column(df, V.json_scalar(F.col("v"), "$.k")) == ["3", None, None, None]
    assert column(df, V.json_scalar(F.col("v"), "$.items[0]")) == ["窓", None, None, None]
    assert column(df, V.json_scalar(F.col("v"), "$.severity")) == [None, None, None, "low"]


def test_nested_json_round_trip(spark):
    schema = "tags array<string>, contact struct<name:string, phone:string, ext:int>"
    rows = [(["a", "窓", 'q"uote'], ("Søren", None, 7)), ([], None), (None, (None, None, None))]
    df = spark.createDataFrame(rows, schema)
    out = df.select(V.to_json_text(F.col("tags")).alias("t"), V.to_json_text(F.col("contact")).alias("c")).collect()
    assert json.loads(out[0]["t"]) == ["a", "窓", 'q"uote'] and "窓" in out[0]["t"]
    assert json.loads(out[0]["c"]) == {"name": "Søren", "phone": None, "ext": 7}
    assert out[1]["t"] == "[]" and out[1]["c"] is None
    assert out[2]["t"] is None and json.loads(out[2]["c"]) == {"name": None, "phone": None, "ext": None}


# Edge-case vectors for the equality profiles: (a, a_type, b, b_type, abs9, abs9_bool, abs6, rel4, typed6).
VECTORS = [
    (None, "string", None, "string", True, True, True, True, True),
    (None, "string", "", "string", False, False, False, False, False),
    (" a ", "string", "a", "string", True, True, True, True, True),
    ("Abc", "string", "abc", "string", True, True, False, True, False),
    (1.0, "double", 1.0000001, "double", False, False, True, True, True),
    (1000.0, "double", 1000.05, "double", False, False, False, True, False),
    ("0040", "string", "40", "string", True, True, True, True, False),
    (1, "int", True, "boolean", False, True, True, False, True),
    (float("nan"), "double", 1.0, "double", False, False, False, False, False),
]


@pytest.mark.parametrize("vec", VECTORS, ids=[str(v[:3]) for v in VECTORS])
def test_equality_profiles(spark, vec):
    a, at, b, bt, *expected = vec
    df = spark.createDataFrame([(a, b)], f"a {at}, b {bt}")
    types = {f.name: f.dataType for f in df.schema.fields}
    got = [df.select(values_equal(F.col("a"), F.col("b"), p, types["a"], types["b"])).first()[0]
           for p in ("abs9", "abs9_bool", "abs6", "rel4", "typed6")]
    assert got == expected


def test_decimal_against_text_typed6(spark):
    df = spark.createDataFrame([(0.5,)], "a double").select("a", F.lit("0.50").cast("decimal(3,2)").alias("b"))
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.select(*[values_equal(F.col("a"), F.col("b"), p, types["a"], types["b"]).alias(p)
                      for p in ("abs9", "abs6", "typed6")]).first()
    assert (row["abs9"], row["abs6"], row["typed6"]) == (True, True, False)


@pytest.fixture(scope="module")
def sqlite():
    con = sqlite3.connect(":memory:")
    yield con
    con.close()


def test_integer_division_matches_sqlite(spark, sqlite):
    pairs = [(7, 2), (-7, 2), (7, -2), (0, 5), (5, 0), (None, 3), (3, None)]
    df = spark.createDataFrame(pairs, "a int, b int")
    got = column(df, D.sqlite_int_divide(F.col("a"), F.col("b")))
    want = [sqlite.execute("SELECT ? / ?", p).fetchone()[0] for p in pairs]
    assert got == want


def test_integer_cast_matches_sqlite(spark, sqlite):
    vals = ["95123-4567", "(555) 123-4567", "  42abc", "+7", "-0012", "abc", "", None]
    got = column(one_col(spark, vals), D.sqlite_cast_integer(F.col("v")))
    want = [sqlite.execute("SELECT CAST(? AS INTEGER)", (v,)).fetchone()[0] for v in vals]
    assert got == want


def test_substr_like_and_null_order_match_sqlite(spark, sqlite):
    vals = ["Academy of St. Luke", "ACADEMY", "Ñacademy", "Äcademy", "short", None]
    df = one_col(spark, vals)
    assert column(df, D.sqlite_substr(F.col("v"), 0, 4)) == \
        [sqlite.execute("SELECT substr(?, 0, 4)", (v,)).fetchone()[0] for v in vals]
    assert column(df, D.sqlite_like_contains(F.col("v"), "academy")) == \
        [None if v is None else bool(sqlite.execute("SELECT ? LIKE '%academy%'", (v,)).fetchone()[0]) for v in vals]
    sqlite.execute("CREATE TABLE t (v INTEGER)")
    sqlite.executemany("INSERT INTO t VALUES (?)", [(3,), (None,), (1,)])
    want = [r[0] for r in sqlite.execute("SELECT v FROM t ORDER BY v")]
    nums = spark.createDataFrame([(3,), (None,), (1,)], "v int")
    assert [r[0] for r in nums.orderBy(D.sort_key(F.col("v"), "sqlite")).collect()] == want


def test_dialect_dispatch(spark, sqlite):
    df = spark.createDataFrame([(7, 2, "00", "Academy"), (7, 0, "52", None)], "a int, b int, t string, s string")
    rows = df.select(
        D.divide(F.col("a"), F.col("b"), "sqlite", integral=True).alias("sq"),
        D.divide(F.col("a"), F.col("b"), "mysql").alias("my"),
        D.text_equals_number(F.col("t"), 0, "sqlite").alias("sq_eq"),
        D.text_equals_number(F.col("t"), 0, "mysql").alias("my_eq"),
        D.substr(F.col("s"), 0, 4, "postgresql").alias("pg_sub"),
        D.substr(F.col("s"), 0, 4, "mysql").alias("my_sub"),
        D.like_contains(F.col("s"), "academy", "postgresql").alias("pg_like"),
        D.like_contains(F.col("s"), "academy", "mysql").alias("my_like")).collect()
    assert tuple(rows[0]) == (3, 3.5, False, True, "Aca", "", False, True)
    assert tuple(rows[1]) == (None, None, False, False, None, None, None, None)
    with pytest.raises(ValueError):
        D.divide(F.col("a"), F.col("b"), "oracle")
