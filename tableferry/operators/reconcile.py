"""Reconciling a source with its target: counts, shape, cells and multisets.

Only one-row summaries leave the executors.  Multiset comparison counts
row fingerprints with a map-side combined aggregation, so a row repeated a
billion times is one small row per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.equality import values_equal
from tableferry.operators.keys import row_fingerprint
from tableferry.operators.ordering import stored_positions


def verify_row_counts(spark: SparkSession, expected: dict[str, DataFrame],
                      actual: dict[str, DataFrame | None]) -> DataFrame:
    """Expected rows per source table against the rows its target table holds.

    ``actual`` maps a table to its target DataFrame, or None when the target
    table is missing or unreadable; such a table never matches.
    """
    frames = []
    for name, src in expected.items():
        exp = src.agg(F.count(F.lit(1)).alias("expected")).select(F.lit(name).alias("table_name"), "expected")
        tgt = actual.get(name)
        if tgt is None:
            act = spark.createDataFrame([(name, None)], "table_name string, actual bigint")
        else:
            act = tgt.agg(F.count(F.lit(1)).alias("actual")).select(F.lit(name).alias("table_name"), "actual")
        frames.append(exp.join(act, "table_name"))
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.withColumn("matches", F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)))


def _rows(df: DataFrame):
    """Row count as a scalar subquery, usable inside another select."""
    return df.select(F.count(F.lit(1))).scalar()


def compare_shape(source: DataFrame, target: DataFrame) -> DataFrame:
    """Row counts first, then column counts; names and types are not compared."""
    spark = source.sparkSession
    reason = (F.when(F.col("source_rows") != F.col("target_rows"), F.lit("row count differs"))
              .when(F.col("source_columns") != F.col("target_columns"), F.lit("column count differs")))
    return (spark.range(1).select(_rows(source).alias("source_rows"), _rows(target).alias("target_rows"),
                                  F.lit(len(source.columns)).alias("source_columns"),
                                  F.lit(len(target.columns)).alias("target_columns"))
            .withColumn("reason", reason)
            .select("source_rows", "target_rows", "source_columns", "target_columns",
                    F.col("reason").isNull().alias("matched"), "reason"))


def diff_cells(source: DataFrame, target: DataFrame, key: list[str], profile: str = "abs6") -> DataFrame:
    """Every unequal cell of rows paired by ``key`` (present on both sides), under ``profile``.

    Columns are paired by position; the source's name is reported.  Values are
    given as text, NULL when NULL.
    """
    s_cols = [c for c in source.columns if c not in key]
    t_cols = [c for c in target.columns if c not in key]
    s = source.select(*key, *[F.col(f"`{c}`").alias(f"s{i}") for i, c in enumerate(s_cols)])
    t = target.select(*key, *[F.col(f"`{c}`").alias(f"t{i}") for i, c in enumerate(t_cols)])
    paired = s.join(t, key)
    cells = []
    for i, (sc, tc) in enumerate(zip(s_cols, t_cols)):
        a, b = F.col(f"s{i}"), F.col(f"t{i}")
        eq = values_equal(a, b, profile, source.schema[sc].dataType, target.schema[tc].dataType)
        cells.append(F.when(~eq, F.struct(F.lit(i + 1).alias("ordinal"), F.lit(sc).alias("column_name"),
                                          a.cast("string").alias("source_value"),
                                          b.cast("string").alias("target_value"))))
    return paired.select(*key, F.inline(F.array_compact(F.array(*cells))))


def diff_ordered(source: DataFrame, target: DataFrame, profile: str = "abs6") -> DataFrame:
    """Unequal cells of two stored Parquet tables paired by row position and column ordinal."""
    s = stored_positions(source)
    t = stored_positions(target)
    cells = diff_cells(s, t, ["position"], profile)
    return cells.select("position", "column_name", "source_value", "target_value", "ordinal")


def _fingerprinted(source: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables in the wider of their column types, with each row's fingerprint as ``_fp``."""
    names = [F.col(f"`{c}`") for c in source.columns]
    wider = source.select(*names).union(target.select(*names)).schema
    cols = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in wider]
    s, t = source.select(*cols), target.select(*cols)
    return s.withColumn("_fp", row_fingerprint(s)), t.withColumn("_fp", row_fingerprint(t))


def _differing_copies(s: DataFrame, t: DataFrame) -> DataFrame:
    """Fingerprints with unequal numbers of copies: ``_fp``, ``_sc`` in the source and ``_tc`` in the target."""
    both = s.select("_fp", F.lit(True).alias("_source")).unionByName(t.select("_fp", F.lit(False).alias("_source")))
    return (both.groupBy("_fp").agg(F.count_if("_source").alias("_sc"), F.count_if(~F.col("_source")).alias("_tc"))
            .where(F.col("_sc") != F.col("_tc")))


def count_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: copies that only the source holds (``missing``) and only the target holds (``extra``).

    The sums of ``diff_unordered``'s copies by side, from the rows' fingerprints alone.
    """
    surplus = F.col("_sc") - F.col("_tc")
    return _differing_copies(*_fingerprinted(source, target)).agg(
        F.coalesce(F.sum(F.greatest(surplus, F.lit(0))), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.sum(F.greatest(-surplus, F.lit(0))), F.lit(0)).cast("long").alias("extra"))


def same_rows(source: DataFrame, target: DataFrame) -> bool:
    """Whether two tables with the same columns are the same multiset of rows."""
    return _differing_copies(*_fingerprinted(source, target)).isEmpty()


def diff_unordered(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between two tables with the same columns.

    ``side`` is 'source_only' with ``copies`` = s - t when the source holds
    more copies, else 'target_only' with t - s.  NULL equals NULL and NaN
    equals NaN.  Columns whose types differ, such as int and bigint, are
    compared in the wider type.

    Copies are counted per 128-bit fingerprint of each row (see
    ``row_fingerprint``) with map-side combining, and row contents are
    fetched only for the fingerprints that differ.
    """
    s, t = _fingerprinted(source, target)
    diff = _differing_copies(s, t)
    rows = (s.unionByName(t).join(diff.select("_fp"), "_fp", "left_semi")
            .groupBy("_fp").agg(F.any_value(F.struct(*[F.col(f"`{c}`") for c in source.columns])).alias("_row")))
    joined = diff.join(rows, "_fp")
    return joined.select(
        F.when(F.col("_sc") > F.col("_tc"), F.lit("source_only")).otherwise(F.lit("target_only")).alias("side"),
        F.abs(F.col("_sc") - F.col("_tc")).cast("long").alias("copies"),
        *[F.col("_row")[c].alias(c) for c in source.columns])


def reconcile_load(source: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """One verdict row: counts, rows missing and extra as multisets, and keys missing from the target."""
    spark = source.sparkSession
    differences = count_differences(source, target)
    s_keys = source.select(*key).distinct()
    t_keys = target.select(*key).distinct()
    missing_keys = s_keys.join(t_keys, [s_keys[k].eqNullSafe(t_keys[k]) for k in key], "left_anti")
    out = spark.range(1).select(_rows(source).alias("source_rows"), _rows(target).alias("target_rows"),
                                *(differences.select(c).scalar().alias(f"{c}_rows") for c in ("missing", "extra")),
                                _rows(missing_keys).alias("missing_school_years"))
    verdict = F.when((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0), "match").otherwise("mismatch")
    return out.withColumn("verdict", verdict)
