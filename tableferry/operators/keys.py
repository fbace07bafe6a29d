"""Generated keys for tables that have none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hashable(c, dt: T.DataType):
    """Values as hashed: -0.0 and NaN normalised, nested values as JSON (NULL elements kept)."""
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(float("nan")).cast(dt)).when(c == 0, F.lit(0.0).cast(dt)).otherwise(c)
    if isinstance(dt, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c, {"ignoreNullFields": "false"})
    return c


def row_fingerprint(df: DataFrame):
    """128-bit hex fingerprint of a row's content: equal rows share it, different rows almost never do.

    Two differently seeded 64-bit xxHash chains over the column values and a
    mask of which columns are NULL (the hash alone skips NULLs, so the mask
    tells ('a', NULL) from (NULL, 'a')).  Collisions are negligible at any
    table size this library handles (about 10^-14 for 10^12 distinct rows).
    """
    vals = [_hashable(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    mask = F.concat_ws("", *[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in df.columns])
    first = F.xxhash64(mask, *vals)
    second = F.xxhash64(F.lit("second chain"), *reversed(vals), mask)
    return F.concat(F.lpad(F.hex(first), 16, "0"), F.lpad(F.hex(second), 16, "0"))


COPIES_AT_ONCE = 10_000


def each_copy(counted: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row for every number from ``first`` to ``last``, named ``_copy``.

    Numbers are cut into ranges of ``COPIES_AT_ONCE`` that are dealt out before they are written out, so that no task
    emits all copies of a row that makes up much of a table.
    """
    steps = F.sequence(first.cast("long"), last.cast("long"), F.lit(COPIES_AT_ONCE).cast("long"))
    ranges = counted.select("*", F.explode(steps).alias("_from"), last.cast("long").alias("_last"))
    width = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (ranges.repartition(width).select("*", F.explode(F.sequence(F.col("_from"), F.least(F.col("_from") + COPIES_AT_ONCE - 1, F.col("_last")))).alias("_copy"))
            .drop("_from", "_last"))


def add_surrogate_key(df: DataFrame, name: str = "row_key", salt_buckets: int = 64) -> DataFrame:
    """Add a key that is unique per row, non-NULL, and depends only on row content.

    The key is the row's fingerprint and its copy number among identical rows
    (1..n).  Identical rows are counted, not gathered: each input partition
    counts its copies (salted by partition, so a row repeated by a third of
    the table is spread over many tasks), the per-salt counts of one
    fingerprint are numbered with a running total, and ``explode`` rebuilds
    the copies.  Any run, on the rows in any order, yields the same set of
    keys for each group of identical rows.
    """
    fp = row_fingerprint(df)
    salted = df.select(*[F.col(f"`{c}`") for c in df.columns], fp.alias("_fp"),
                       F.pmod(F.spark_partition_id(), F.lit(salt_buckets)).alias("_salt"))
    counted = salted.groupBy("_fp", "_salt").agg(
        F.count(F.lit(1)).alias("_n"),
        F.any_value(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("_row"))
    w = Window.partitionBy("_fp").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    copies = numbered.select("_fp", "_row", F.explode(
        F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_n"))).alias("_copy"))
    return copies.select(F.concat_ws("-", F.col("_fp"), F.col("_copy").cast("string")).alias(name),
                         *[F.col("_row")[c].alias(c) for c in df.columns])
