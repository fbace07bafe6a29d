"""Reconciling the meal-program table with its copy after an interrupted load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.jobs.common import sources, table
from tableferry.functions.equality import PROFILES, values_equal as equal_cells
from tableferry.operators import reconcile
from tableferry.operators.ordering import stored_positions
from tableferry.plans.conform import conform_to_target
from tableferry.session import work_dir
from tableferry.sources import target as tgt
from tableferry.sources.tables import read_optional

KEY = ["CDSCode", "academic_year"]


def verify_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected rows per source table against the target, which holds only the loaded frpm."""
    expected = sources(spark, source_dir)
    actual = {"frpm": read_optional(spark, source_dir, "frpm_loaded")}
    return reconcile.verify_row_counts(spark, expected, actual)


COMPARE_SHAPE_SQL = """
SELECT s.n AS source_rows, t.n AS target_rows, 25 AS source_columns, 25 AS target_columns,
       s.n = t.n AS matched, CASE WHEN s.n <> t.n THEN 'row count differs' END AS reason
FROM (SELECT count(*) AS n FROM frpm) s, (SELECT count(*) AS n FROM frpm_loaded) t
"""


def compare_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, then column count, of frpm against its loaded copy."""
    return reconcile.compare_shape(table(spark, source_dir, "frpm"), table(spark, source_dir, "frpm_loaded"))


def diff_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unequal cell between frpm and its loaded copy, rows paired by stored position."""
    out = reconcile.diff_ordered(table(spark, source_dir, "frpm"), table(spark, source_dir, "frpm_loaded"), "abs6")
    return out.select("position", "column_name", "source_value", "target_value")


DIFF_UNORDERED_SQL = """
SELECT 'source_only' AS side, count(*) AS copies, *
FROM (SELECT * FROM frpm EXCEPT ALL SELECT * FROM frpm_loaded) GROUP BY ALL
UNION ALL
SELECT 'target_only' AS side, count(*) AS copies, *
FROM (SELECT * FROM frpm_loaded EXCEPT ALL SELECT * FROM frpm) GROUP BY ALL
"""


def diff_unordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of frpm and its loaded copy whose multiplicities differ."""
    return reconcile.diff_unordered(table(spark, source_dir, "frpm"), table(spark, source_dir, "frpm_loaded"))


RECONCILE_FRPM_LOAD_SQL = """
SELECT (SELECT count(*) FROM frpm) AS source_rows,
       (SELECT count(*) FROM frpm_loaded) AS target_rows,
       (SELECT count(*) FROM (SELECT * FROM frpm EXCEPT ALL SELECT * FROM frpm_loaded)) AS missing_rows,
       (SELECT count(*) FROM (SELECT * FROM frpm_loaded EXCEPT ALL SELECT * FROM frpm)) AS extra_rows,
       (SELECT count(*) FROM (SELECT DISTINCT CDSCode, academic_year FROM frpm f
                              WHERE NOT EXISTS (SELECT 1 FROM frpm_loaded l
                                                WHERE l.CDSCode = f.CDSCode
                                                  AND l.academic_year = f.academic_year))) AS missing_school_years,
       CASE WHEN (SELECT count(*) FROM (SELECT * FROM frpm EXCEPT ALL SELECT * FROM frpm_loaded)) = 0
             AND (SELECT count(*) FROM (SELECT * FROM frpm_loaded EXCEPT ALL SELECT * FROM frpm)) = 0
            THEN 'match' ELSE 'mismatch' END AS verdict
"""


def reconcile_frpm_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One verdict for frpm after its load: counts, rows missing and extra, school-years missing."""
    return reconcile.reconcile_load(table(spark, source_dir, "frpm"), table(spark, source_dir, "frpm_loaded"), KEY)


RESUME_ROWS_SQL = """
SELECT f.* FROM frpm f
WHERE NOT EXISTS (SELECT 1 FROM frpm_loaded l WHERE l.CDSCode = f.CDSCode AND l.academic_year = f.academic_year)
"""


STAR_TABLES = ("customer", "orders", "lineitem")


def reconcile_star_copy(spark: SparkSession, source_dir: str, target: str = "mysql") -> DataFrame:
    """Copy the order tables to ``target`` types, read the copies back and reconcile each as a multiset.

    One verdict row per table: rows on both sides, rows missing and extra,
    and 'match' when the copy holds exactly the source's rows.  Conforming to
    MySQL keeps these tables' values (no booleans, decimals or nested types),
    so any difference is a loss in the copy.
    """
    out = work_dir(spark, "reconcile_star_copy")
    frames = []
    for name in STAR_TABLES:
        src = table(spark, source_dir, name)
        tgt.write_table(conform_to_target(src, target), out, name, mode="overwrite")
        copy = tgt.read_table(spark, out, name)
        verdict = reconcile.reconcile_load(src, copy, [src.columns[0]])
        frames.append(verdict.select(F.lit(name).alias("table_name"), "source_rows", "target_rows",
                                     "missing_rows", "extra_rows", "verdict"))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def values_equal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unequal cells of frpm against its loaded copy, per column, under each equality profile.

    Rows are paired by stored position (rows held by one side only are not
    compared), showing how tolerant each route's comparison is of the copy's
    drift.  Cells that differ at all become rows of their own, by type, so that
    one short comparison judges them however many columns there are.
    """
    source, target = table(spark, source_dir, "frpm"), table(spark, source_dir, "frpm_loaded")
    s, t = stored_positions(source), stored_positions(target)
    by_type: dict = {}
    for i, c in enumerate(source.columns):
        by_type.setdefault((source.schema[c].dataType, target.schema[c].dataType), []).append((i + 1, c))
    counts = []
    for (s_type, t_type), cols in by_type.items():
        paired = s.select("position", *[F.col(f"`{c}`").alias(f"s{i}") for i, c in cols]).join(
            t.select("position", *[F.col(f"`{c}`").alias(f"t{i}") for i, c in cols]), "position")
        cells = []
        for i, _ in cols:
            a, b = F.col(f"s{i}"), F.col(f"t{i}")
            differ = ~a.eqNullSafe(b) if s_type == t_type else F.lit(True)
            cells.append(F.when(differ, F.struct(F.lit(i).alias("ordinal"), a.alias("a"), b.alias("b"))))
        unequal = paired.select(F.inline(F.array_compact(F.array(*cells)))).groupBy("ordinal").agg(
            *[F.count_if(~equal_cells(F.col("a"), F.col("b"), p, s_type, t_type)).alias(p) for p in PROFILES])
        counts.append(unequal.select("ordinal", F.inline(F.array(*[F.struct(F.lit(p).alias("profile"), F.col(p).alias("unequal_cells")) for p in PROFILES]))))
    listed = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"), F.lit(p).alias("profile"))
        for i, c in enumerate(source.columns) for p in PROFILES])))
    # Positions run from 1 without gaps on both sides, so the shorter table says how many rows have a partner.
    rows = F.least(*[df.select(F.count(F.lit(1))).scalar() for df in (source, target)])
    return listed.join(reduce(DataFrame.unionByName, counts), ["ordinal", "profile"], "left").select(
        "ordinal", "column_name", "profile", F.coalesce("unequal_cells", F.lit(0)).cast("long").alias("unequal_cells"), rows.alias("paired_rows"))
