"""Positions, ranks and top-k without funnelling a table through one task.

A window with ``orderBy`` and no ``partitionBy`` sorts the whole table in a
single task.  These helpers range-partition instead, number rows inside each
partition and add the row counts of the partitions before it.  The only
single-task step works on one row per partition (or per file), whose size is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.session import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _partition_offsets(counted: DataFrame, part: str, weight: str) -> DataFrame:
    """Exclusive running total of ``weight`` over partitions in id order (one row per partition)."""
    w = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("_offset", F.coalesce(F.sum(weight).over(w), F.lit(0)).cast("long"))


def range_partitions(df: DataFrame, partitions: int | None = None) -> int:
    """Range partitions for ``df``: the session's shuffle width, but never more than its input splits.

    Input splits follow the data size, so a small table is not spread over
    hundreds of near-empty partitions while a large one still uses the full width.
    """
    if partitions:
        return partitions
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(width, df.rdd.getNumPartitions()))


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique tie-breaker) for the
    positions to be reproducible.  The sorted data is checkpointed in the
    shared folder so that range boundaries and row numbers cannot change if a
    task is recomputed after an executor is lost.
    """
    n = range_partitions(df, partitions)
    return current_positions(df.repartitionByRange(n, *order).sortWithinPartitions(*order), name)


def current_positions(df: DataFrame, name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the order that ``df`` has now, such as that of a sort."""
    ranged = checkpointed(df.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _partition_offsets(counts, "_part", "_n")
    # One row per partition: its size is bounded by the partition count.
    joined = ranged.join(F.broadcast(offsets.select("_part", "_offset")),
                         part == F.col("_part"))
    return (joined.withColumn(name, F.col("_offset") + (F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))) + 1)
            .drop("_mid", "_part", "_offset"))


def stored_positions(df: DataFrame, name: str = "position") -> DataFrame:
    """Add ``name``: a row's 1-based place in the stored Parquet table (file name, then row in file).

    ``df`` must come straight from a Parquet scan.  Only the per-file counts
    (one row per file) are combined in one task.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_row"))
    counts = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _partition_offsets(counts, "_file", "_n")
    joined = located.join(F.broadcast(offsets.select("_file", "_offset")), "_file")
    return joined.withColumn(name, F.col("_offset") + F.col("_row") + 1).drop("_file", "_row", "_offset")


def global_ranks(df: DataFrame, value: str, descending: bool = True,
                 rank: str = "rnk", dense: str | None = "drnk") -> DataFrame:
    """Add SQL RANK (and DENSE_RANK) over one column for the whole table.

    Rows are first reduced to one row per distinct value with its count (a
    map-side combined aggregation, so a value held by many rows costs one row
    per task).  The distinct values are positioned globally; a value's rank is
    one plus the rows of all values before it.  NULL values get no rank and are
    dropped.
    """
    n = range_partitions(df)  # an aggregate always reports the full shuffle width, so size from the input
    vals = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    key = F.col(value).desc() if descending else F.col(value).asc()
    pos = global_positions(vals, [key], name="_dense", partitions=n)
    # Rows before a value = running total of counts; per-partition totals come from the positioned table.
    ranged = checkpointed(pos.repartitionByRange(n, "_dense").sortWithinPartitions("_dense")
                          .withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    totals = ranged.groupBy(part.alias("_part")).agg(F.sum("_cnt").alias("_n"))
    offsets = _partition_offsets(totals, "_part", "_n")
    local = Window.partitionBy("_part").orderBy("_dense").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (ranged.withColumn("_part", part)
              .withColumn("_before", F.coalesce(F.sum("_cnt").over(local), F.lit(0)))
              .join(F.broadcast(offsets.select("_part", "_offset")), "_part")
              .withColumn(rank, (F.col("_offset") + F.col("_before") + 1).cast("int")))
    cols = [value, rank] + ([F.col("_dense").cast("int").alias(dense)] if dense else [])
    table = ranked.select(*cols)
    return df.join(table, value)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rnk", salt_buckets: int = 64,
                    salt: Column | None = None) -> DataFrame:
    """Rows whose RANK within their group is at most ``k``, ties kept, with the rank.

    A window over a hot group would sort that whole group in one task.
    Instead each group is first split into ``salt_buckets`` buckets and the
    top ``k`` (with ties) are kept per bucket; a row ranked at most ``k`` in
    its group is also ranked at most ``k`` in its bucket, so nothing is lost.
    The final rank runs over the survivors only.
    """
    bucket = salt if salt is not None else F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = salted.withColumn("_local", F.rank().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_name, F.rank().over(final)).where(F.col(rank_name) <= k)
            .drop("_bucket", "_local"))
