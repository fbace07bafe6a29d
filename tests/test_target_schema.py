"""The schema planned for a target, and text cast to its declared types."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import functions as F

from tableferry.jobs import profiling
from tableferry.jobs.common import catalog, sources
from tableferry.operators.profile import infer_column_types
from tableferry.plans.catalog import Catalog, ColumnSpec


@pytest.fixture(scope="module")
def schema(spark, odd):
    return {(r.table_name, r.column_name): r for r in profiling.plan_target_schema(spark, odd).collect()}


def test_every_stored_column_is_planned(spark, odd, schema):
    assert set(schema) == {(name, c) for name, df in sources(spark, odd).items() for c in df.columns}
    assert {k for k, r in schema.items() if not r.nullable} == {("schools", "CDSCode"), ("satscores", "cds"), ("inspections", "inspection_id")}
    assert {schema[k].target_type for k in (("schools", "CDSCode"), ("frpm", "CDSCode"), ("satscores", "cds"), ("inspections", "cds_code"))} == {
        schema["schools", "CDSCode"].target_type}
    assert schema["schools", "CDSCode"].target_type.startswith("VARCHAR(")
    assert schema["frpm", "CDSCode"].fk_table == "schools" and schema["inspections", "tags"].target_type == "LONGTEXT"
    assert schema["inspections", "received_at"].target_type == "DATETIME" and schema["schools", "Latitude"].target_type == "DOUBLE"


def test_no_text_is_longer_than_its_column(spark, odd, schema):
    for name, df in sources(spark, odd).items():
        texts = [c for c, t in df.dtypes if t == "string"]
        longest = df.agg(*[F.struct(F.max(F.length(c)), F.max(F.octet_length(c))).alias(c) for c in texts]).first()
        for c in texts:
            kind, (chars, size) = schema[name, c].target_type, longest[c]
            if sized := re.fullmatch(r"VARCHAR\((\d+)\)", kind):
                assert (chars or 0) <= int(sized[1]), (name, c)
            elif kind == "TEXT":
                assert size <= 65_535, (name, c)


# Made-up source without types: an orders table that refers to customers by a code with leading zeros.
KEYS = Catalog([ColumnSpec("customers", "code", 1, "text", "text", pk_position=1), ColumnSpec("customers", "since", 2, "text", "text"),
                ColumnSpec("customers", "active", 3, "text", "text"), ColumnSpec("orders", "number", 1, "text", "text"),
                ColumnSpec("orders", "customer", 2, "text", "text", fk_table="customers", fk_column="code"),
                ColumnSpec("orders", "huge", 3, "text", "text"), ColumnSpec("orders", "2nd note", 4, "text", "text"),
                ColumnSpec("orders", "file", 5, "bytea", "bytea")])


def untyped(spark):
    return {"customers": spark.createDataFrame([("7", "2020-02-29", "1"), ("8", " ", "0"), ("9", None, None)], "code string, since string, active string"),
            "orders": spark.createDataFrame([("5", "7", "99999999999999999999", "x" * 300, b"a" * 70_000), (" 3000000000 ", "7", "1", None, None), ("-1", None, "2", "", b"")],
                                            "number string, customer string, huge string, `2nd note` string, file binary")}


def test_numbers_beyond_64_bits_stay_text(spark):
    df = spark.createDataFrame([("9223372036854775807", "9223372036854775808"), ("1", "-5")], "fits string, does_not string")
    assert {r.column_name: r.inferred_type for r in infer_column_types({"t": df}).collect()} == {"fits": "bigint", "does_not": "text"}
