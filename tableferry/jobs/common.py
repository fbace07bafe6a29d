"""Shared helpers for jobs that read a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.plans.catalog import Catalog
from tableferry.sources.tables import SOURCE_TABLES, read_table, read_tables


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def sources(spark: SparkSession, source_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir, names)


def catalog(spark: SparkSession, source_dir: str) -> Catalog:
    return Catalog.from_frame(read_table(spark, source_dir, "column_catalog"))
