"""Migrations that stop and go on, and user code in saved plans."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.jobs import conforming
from tableferry.jobs.common import  table

TABLES = ["frpm", "inspections", "satscores", "schools"]


def upper_names(df: DataFrame) -> DataFrame:
    return df.withColumn("School", F.upper("School"))


def test_what_user_code_changes(spark, odd):
    rows = {r.table_name: r for r in conforming.custom_transform(spark, odd, {"schools": upper_names}).collect()}
    schools = table(spark, odd, "schools")
    assert rows["schools"].changed_rows == schools.where(F.upper("School") != F.col("School")).count() > 0
    assert {rows[n].changed_rows for n in TABLES if n != "schools"} == {0} and {r.status for r in rows.values()} == {"loaded"}
