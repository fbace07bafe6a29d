"""Profiling and checking jobs over the source database folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.jobs.common import catalog, sources, table
from tableferry.operators import checks, profile, references
from tableferry.plans.catalog import Catalog
from tableferry.plans.plan import save_plan
from tableferry.plans.schema import plan_for_schema, table_definitions, target_schema
from tableferry.plans.sizing import size_string_columns as size_columns
from tableferry.session import work_dir
from tableferry.sources import target as tgt


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and exact row count of every source table."""
    return profile.profile_tables(sources(spark, source_dir))


def profile_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest value (code points and bytes) and NULL count of every string column."""
    return profile.profile_lengths(sources(spark, source_dir))


def widest_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table the twenty string columns with the longest values."""
    return profile.widest_columns(profile.profile_lengths(sources(spark, source_dir)))


def sample_head_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last five inspections by id, cells cut to 200 characters."""
    df = table(spark, source_dir, "inspections")
    return profile.sample_head_tail(df, [("inspection_id", False), ("received_at", False), ("note", True)],
                                    ["inspection_id", "cds_code", "inspected_at", "note"])


def size_string_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """VARCHAR(n), TEXT or LONGTEXT per string column and route, equal across foreign keys."""
    lengths = profile.profile_lengths(sources(spark, source_dir))
    return size_columns(spark, lengths, catalog(spark, source_dir))


def infer_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text columns that are really booleans, integers or dates, decided from all rows."""
    return profile.infer_column_types(sources(spark, source_dir, ("schools", "frpm", "satscores")))


def infer_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unique, never-NULL single columns per table, and the preferred key."""
    return profile.infer_primary_keys(sources(spark, source_dir))


def infer_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns that refer to a key of another source table, judged by their rows alone."""
    return references.infer_foreign_keys(sources(spark, source_dir))


def profile_distinct_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values per column and a key-candidate shortlist."""
    est = profile.profile_distinct_estimate(sources(spark, source_dir))
    return est.select("table_name", "column_name", "rows", "est_distinct", "is_candidate")


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and duplicate values of each declared primary key."""
    return checks.check_primary_keys(sources(spark, source_dir), catalog(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan foreign-key values with their row counts."""
    return checks.check_foreign_keys(sources(spark, source_dir), catalog(spark, source_dir))


def check_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values longer than their declared VARCHAR size."""
    return checks.check_lengths(sources(spark, source_dir), catalog(spark, source_dir))


def migration_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """One readiness line per source table before any load."""
    return checks.migration_readiness(sources(spark, source_dir), catalog(spark, source_dir))


def quarantine_split(spark: SparkSession, inspections: DataFrame, schools: DataFrame, cat: Catalog,
                     target_dir: str) -> DataFrame:
    """Write accepted inspections to the target and refused ones whole with reasons to the quarantine.

    Returns the counts written: one row with accepted and refused.
    """
    staged = checks.refusal_reasons(inspections, "inspections", cat, {"schools": schools})
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, refused = checks.split_refused(staged)
        tgt.write_table(accepted, target_dir, "inspections", mode="overwrite")
        tgt.write_table(refused, f"{target_dir.rstrip('/')}/_quarantine", "inspections", mode="overwrite")
    finally:
        staged.unpersist()
    acc = tgt.read_table(spark, target_dir, "inspections")
    ref = tgt.read_table(spark, f"{target_dir.rstrip('/')}/_quarantine", "inspections")
    return spark.range(1).select(acc.select(F.count(F.lit(1))).scalar().alias("accepted"),
                                 ref.select(F.count(F.lit(1))).scalar().alias("refused"))


def quarantine_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inspections a MySQL target would refuse, each with all its reasons.

    Accepted rows are written to a target table and refused rows to a
    quarantine table in a fresh folder below the shared folder; the refused
    rows are read back from there.
    """
    out = work_dir(spark, "quarantine_rows")
    quarantine_split(spark, table(spark, source_dir, "inspections"), table(spark, source_dir, "schools"),
                     catalog(spark, source_dir), out).collect()
    refused = tgt.read_table(spark, f"{out}/_quarantine", "inspections")
    return refused.select("inspection_id", "reasons")


def plan_target_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, key and reference of every column of a MySQL target, with its table definitions and load plan saved."""
    out = work_dir(spark, "plan_target_schema")
    tables, known = sources(spark, source_dir), catalog(spark, source_dir)
    target_schema(tables, known).coalesce(1).write.parquet(f"{out}/columns")
    columns = spark.read.parquet(f"{out}/columns")
    rows = columns.collect()  # one row per column
    definitions = spark.createDataFrame([(text + ";",) for _, text in table_definitions(rows)], "value string")
    definitions.coalesce(1).write.text(f"{out}/definitions")
    save_plan(spark, plan_for_schema(tables, known, rows), f"{out}/plan")
    return columns
