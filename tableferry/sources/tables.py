"""Reading the source tables of a migration from a folder of Parquet files."""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

# The four tables of the school-directory source database, in catalog order.
SOURCE_TABLES = ("schools", "frpm", "satscores", "inspections")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_optional(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The table, or None when it is missing or unreadable."""
    path = table_path(base_dir, name)
    if "://" not in path and not os.path.exists(path.removeprefix("file:")):
        return None
    try:
        df = spark.read.parquet(path)
        _ = df.schema  # reading the footer now makes a broken file fail here
        return df
    except (PySparkException, Py4JJavaError):
        return None


def read_tables(spark: SparkSession, base_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Present tables by name; missing ones are left out."""
    found = {}
    for name in names:
        df = read_optional(spark, base_dir, name)
        if df is not None:
            found[name] = df
    return found
