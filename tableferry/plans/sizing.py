"""Sizing string columns for a MySQL target from their longest values.

Rules by source route, from the longest value m (code points) and its size
b (UTF-8 bytes):

- 'sqlite': m = 0 gives VARCHAR(255); m < 100 VARCHAR(max(50, 2m));
  m < 255 VARCHAR(ceil(1.5m)); else TEXT.
- 'postgresql': 0 < m < 100 gives VARCHAR(m + 50); else TEXT.
- Both: TEXT becomes LONGTEXT when b > 65,535; a key column that would be
  TEXT or LONGTEXT gets VARCHAR(m), since MySQL cannot index unsized text.

Both ends of a foreign key get the same size: m and b are the maxima over
the columns the keys link together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.plans.catalog import Catalog

ROUTES = ("sqlite", "postgresql")
TEXT_BYTES = 65_535


def _route_type(m: Column, route: str) -> Column:
    if route == "sqlite":
        return (F.when(m == 0, F.lit("VARCHAR(255)"))
                .when(m < 100, F.concat(F.lit("VARCHAR("), F.greatest(F.lit(50), m * 2).cast("string"), F.lit(")")))
                .when(m < 255, F.concat(F.lit("VARCHAR("), F.ceil(m * F.lit(1.5)).cast("string"), F.lit(")")))
                .otherwise(F.lit("TEXT")))
    return (F.when((m > 0) & (m < 100), F.concat(F.lit("VARCHAR("), (m + 50).cast("string"), F.lit(")")))
            .otherwise(F.lit("TEXT")))


def key_groups(catalog: Catalog) -> dict[tuple[str, str], int]:
    """Union-find over columns linked by foreign keys: column -> group id."""
    parent: dict[tuple[str, str], tuple[str, str]] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for fk in catalog.foreign_keys():
        a, b = find((fk.table_name, fk.column_name)), find((fk.fk_table, fk.fk_column))
        if a != b:
            parent[a] = b
    roots = sorted({find(x) for x in list(parent)})
    ids = {r: i for i, r in enumerate(roots)}
    return {x: ids[find(x)] for x in list(parent)}


def size_string_columns(spark: SparkSession, lengths: DataFrame, catalog: Catalog) -> DataFrame:
    """Target type per (table, string column, route) from ``profile_lengths`` output."""
    groups = key_groups(catalog)
    keyed = {(c.table_name, c.column_name) for c in catalog.columns if c.pk_position is not None}
    keyed |= set(groups)
    meta = spark.createDataFrame(
        [(t, c, groups.get((t, c)), (t, c) in keyed) for t, c in
         {(r.table_name, r.column_name) for r in catalog.columns} | set(groups)],
        "table_name string, column_name string, key_group int, is_key boolean")
    joined = lengths.join(meta, ["table_name", "column_name"], "left")
    group_max = joined.where(F.col("key_group").isNotNull()).groupBy("key_group").agg(
        F.max("max_length").alias("g_len"), F.max("max_bytes").alias("g_bytes"))
    sized = joined.join(group_max, "key_group", "left").select(
        "table_name", "column_name",
        F.coalesce("g_len", "max_length").alias("m"), F.coalesce("g_bytes", "max_bytes").alias("b"),
        F.coalesce("is_key", F.lit(False)).alias("is_key"))
    frames = []
    for route in ROUTES:
        base = _route_type(F.col("m"), route)
        wide = F.when((base == "TEXT") & (F.col("b") > TEXT_BYTES), F.lit("LONGTEXT")).otherwise(base)
        final = F.when(F.col("is_key") & wide.isin("TEXT", "LONGTEXT"),
                       F.concat(F.lit("VARCHAR("), F.col("m").cast("string"), F.lit(")"))).otherwise(wide)
        frames.append(sized.select("table_name", "column_name", F.lit(route).alias("route"),
                                   F.col("m").cast("int").alias("max_length"), final.alias("target_type")))
    return frames[0].unionByName(frames[1])
