"""Profiling source tables from all their rows.

Each profile is one aggregation pass per table that computes every column's
figures at once, then turns the single wide row into one row per column.
The partial aggregates are combined map-side, so a hot value or a large
table costs a small shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions.values import trim_space

_NESTED = (T.BinaryType, T.ArrayType, T.StructType, T.MapType)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _long_form(wide: DataFrame, table: str, items: list[tuple[str, int, list[Column]]],
               fields: list[tuple[str, str]]) -> DataFrame:
    """Turn one wide row into one row per column with ``fields`` (name, type)."""
    structs = [F.struct(F.lit(name).alias("column_name"), F.lit(ordinal).alias("ordinal"),
                        *[c.cast(t).alias(f) for c, (f, t) in zip(cols, fields)])
               for name, ordinal, cols in items]
    return wide.select(F.lit(table).alias("table_name"), F.inline(F.array(*structs)))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns in table order, column count and exact row count of every table."""
    frames = []
    for name, df in tables.items():
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("columns"),
            F.lit(len(df.columns)).alias("column_count"),
            F.col("row_count")))
    return _union(frames)


def string_columns(df: DataFrame) -> list[tuple[int, str]]:
    return [(i + 1, f.name) for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.StringType)]


def profile_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Per string column: longest value in code points and UTF-8 bytes, and the NULL count."""
    frames = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        aggs, items = [], []
        for i, (ordinal, col) in enumerate(cols):
            c = F.col(f"`{col}`")
            aggs += [F.max(F.length(c)).alias(f"l{i}"), F.max(F.octet_length(c)).alias(f"b{i}"),
                     F.count_if(c.isNull()).alias(f"n{i}")]
            items.append((col, ordinal, [F.coalesce(F.col(f"l{i}"), F.lit(0)),
                                         F.coalesce(F.col(f"b{i}"), F.lit(0)), F.col(f"n{i}")]))
        wide = df.agg(*aggs)
        frames.append(_long_form(wide, name, items, [("max_length", "int"), ("max_bytes", "int"),
                                                     ("null_count", "long")]))
    return _union(frames)


def widest_columns(lengths: DataFrame, top: int = 20) -> DataFrame:
    """Per table, the ``top`` string columns with the longest values (ties by column position)."""
    w = Window.partitionBy("table_name").orderBy(F.col("max_length").desc(), F.col("ordinal").asc())
    return (lengths.where(F.col("max_length") > 0)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("table_name", F.col("rank").cast("int"), "column_name", "max_length"))


def _cut(c: Column, limit: int) -> Column:
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit("..."))).otherwise(c)


def sample_head_tail(df: DataFrame, order: list[tuple[str, bool]], show: list[str],
                     n: int = 5, cell_limit: int = 200) -> DataFrame:
    """First and last ``n`` rows by ``order`` ((column, nulls_first) ascending), cells cut to ``cell_limit``.

    Both ends are distributed top-k selections; the tail is present only when
    the table has more than ``n`` rows.
    """
    asc = [F.col(c).asc_nulls_first() if nf else F.col(c).asc_nulls_last() for c, nf in order]
    desc = [F.col(c).desc_nulls_last() if nf else F.col(c).desc_nulls_first() for c, nf in order]
    shown = [(_cut(F.col(c), cell_limit) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)).alias(c)
             for c in show]
    total = df.select(F.count(F.lit(1))).scalar()
    head = df.orderBy(*asc).limit(n).withColumn("which", F.lit("head"))
    tail = df.orderBy(*desc).limit(n).where(total > n).withColumn("which", F.lit("tail"))
    both = head.unionByName(tail)
    w = Window.partitionBy("which").orderBy(*asc)  # at most 2n rows
    return both.select(F.col("which"), F.row_number().over(w).cast("int").alias("pos"), *shown)


_INT_TEXT = r"^-?(0|[1-9]\d*)$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def infer_column_types(tables: dict[str, DataFrame]) -> DataFrame:
    """For each string column decide from all rows whether it is really boolean, int, bigint or date.

    Values are trimmed and empty ones ignored.  Leading-zero codes keep a
    column as text, and so do numbers that no 64-bit column can hold.
    """
    frames = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        aggs, items = [], []
        for i, (ordinal, col) in enumerate(cols):
            v = trim_space(F.col(f"`{col}`"))
            present = v.isNotNull() & (v != "")
            is_int = v.rlike(_INT_TEXT)
            is_date = v.rlike(_DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
            aggs += [F.count_if(present).alias(f"p{i}"),
                     F.count_if(present & ~v.isin("0", "1")).alias(f"nb{i}"),
                     F.count_if(present & ~is_int).alias(f"ni{i}"),
                     F.count_if(present & is_int & v.try_cast("int").isNull()).alias(f"big{i}"),
                     F.count_if(present & is_int & v.try_cast("bigint").isNull()).alias(f"huge{i}"),
                     F.count_if(present & ~is_date).alias(f"nd{i}")]
            kind = (F.when(F.col(f"p{i}") == 0, F.lit("text"))
                    .when(F.col(f"nb{i}") == 0, F.lit("boolean"))
                    .when((F.col(f"ni{i}") == 0) & (F.col(f"big{i}") == 0), F.lit("int"))
                    .when((F.col(f"ni{i}") == 0) & (F.col(f"huge{i}") == 0), F.lit("bigint"))
                    .when(F.col(f"nd{i}") == 0, F.lit("date"))
                    .otherwise(F.lit("text")))
            items.append((col, ordinal, [kind]))
        wide = df.agg(*aggs)
        frames.append(_long_form(wide, name, items, [("inferred_type", "string")]))
    return _union(frames).select("table_name", "column_name", "inferred_type")


def keyable_columns(df: DataFrame) -> list[tuple[int, str]]:
    return [(i + 1, f.name) for i, f in enumerate(df.schema.fields) if not isinstance(f.dataType, _NESTED)]


def _sketchable(c: Column, dt: T.DataType) -> Column:
    """HLL sketches take integers, strings and bytes; other types are counted by their text."""
    if isinstance(dt, (T.IntegerType, T.LongType)):
        return c
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return F.concat(c.cast("string"), F.lit("."))  # a sketch skips empty values, which are values too
    if isinstance(dt, (T.ByteType, T.ShortType)):
        return c.cast("int")
    return c.cast("string")


def profile_distinct_estimate(tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column, exact rows and NULL counts.

    Each column gets a DataSketches HLL sketch (``2**lg_k`` buckets, about
    0.8% relative error at 14) merged across tasks, so one pass over the
    table estimates every column.  ``is_candidate`` marks columns with no
    NULL whose estimate reaches 95% of the rows: a shortlist for an exact
    key check.
    """
    frames = []
    for name, df in tables.items():
        cols = keyable_columns(df)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        items = []
        for i, (ordinal, col) in enumerate(cols):
            c = F.col(f"`{col}`")
            sk = _sketchable(c, df.schema[col].dataType)
            aggs += [F.hll_sketch_agg(sk, lg_k).alias(f"d{i}"), F.count_if(c.isNull()).alias(f"n{i}")]
            est = F.least(F.hll_sketch_estimate(F.col(f"d{i}")), F.col("_rows"))
            cand = (est >= F.col("_rows") * F.lit(0.95)) & (F.col(f"n{i}") == 0)
            items.append((col, ordinal, [F.col("_rows"), est, F.col(f"n{i}"), cand]))
        wide = df.agg(*aggs)
        frames.append(_long_form(wide, name, items, [("rows", "long"), ("est_distinct", "long"),
                                                     ("null_count", "long"), ("is_candidate", "boolean")]))
    return _union(frames)


def infer_primary_keys(tables: dict[str, DataFrame], shortlist_ratio: float = 0.9) -> DataFrame:
    """Columns that are non-NULL and unique over all rows, with the preferred key per table.

    One sketch pass discards columns that are clearly not unique: a unique
    column's estimate lies within a few percent of the row count, far above
    ``shortlist_ratio``.  The shortlisted columns of a table are then checked
    exactly in one aggregation (distinct count equal to the row count).  The
    preferred key is the first qualifying column whose name ends in 'id' or
    'code', else the first qualifying column.
    """
    est = profile_distinct_estimate(tables).where(
        (F.col("null_count") == 0) & (F.col("est_distinct") >= F.col("rows") * F.lit(shortlist_ratio))
        & (F.col("rows") > 0))
    shortlist = {}
    for r in est.select("table_name", "column_name").collect():  # one row per column: schema-sized
        shortlist.setdefault(r["table_name"], []).append(r["column_name"])
    frames = []
    for name, cols in shortlist.items():
        df = tables[name]
        order = {c: i + 1 for i, c in enumerate(df.columns)}
        exact = df.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_distinct(F.col(f"`{c}`")).alias(f"u{i}") for i, c in enumerate(cols)])
        items = [F.struct(F.lit(c).alias("column_name"), F.lit(order[c]).alias("ordinal"),
                          (F.col(f"u{i}") == F.col("_rows")).alias("unique")) for i, c in enumerate(cols)]
        frames.append(exact.select(F.lit(name).alias("table_name"), F.inline(F.array(*items)))
                      .where("unique").drop("unique"))
    if not frames:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, preferred int")
    ok = _union(frames)
    named = F.lower(F.col("column_name")).endswith("id") | F.lower(F.col("column_name")).endswith("code")
    w = Window.partitionBy("table_name").orderBy(F.when(named, 0).otherwise(1), F.col("ordinal"))
    return ok.select("table_name", "column_name",
                     F.when(F.row_number().over(w) == 1, 1).otherwise(0).alias("preferred"))
