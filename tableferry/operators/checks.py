"""Checks a target would otherwise make by refusing rows during the load.

All checks work on pre-aggregated keys: a table is first reduced to one row
per key value with its count (combined map-side), so a key held by a third
of the rows costs one row per task before any shuffle or join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions.values import bad_temporal_text, is_valid_json
from tableferry.operators.keys import each_copy, row_fingerprint
from tableferry.plans.catalog import Catalog


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _union(frames, spark, schema):
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else _empty(spark, schema)


def key_text(df: DataFrame, cols: list[str]) -> Column:
    """A key's text form: the column as text, or JSON of the parts for composite keys."""
    if len(cols) == 1:
        return F.col(f"`{cols[0]}`").cast("string")
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]))


_PK_SCHEMA = "table_name string, key_value string, problem string, rows bigint"


def check_primary_keys(tables: dict[str, DataFrame], catalog: Catalog) -> DataFrame:
    """NULL and duplicate values of every declared primary key, with their row counts."""
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for name, df in tables.items():
        key = catalog.primary_key(name)
        if not key:
            continue
        any_null = reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in key])
        counted = df.groupBy(F.when(any_null, None).otherwise(key_text(df, key)).alias("key_value"),
                             any_null.alias("_null")).agg(F.count(F.lit(1)).alias("rows"))
        frames.append(counted.where(F.col("_null") | (F.col("rows") > 1)).select(
            F.lit(name).alias("table_name"), "key_value",
            F.when(F.col("_null"), "null").otherwise("duplicate").alias("problem"), "rows"))
    return _union(frames, spark, _PK_SCHEMA)


_FK_SCHEMA = "child_table string, child_column string, value string, rows bigint"


def orphan_values(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values with no exactly equal parent value, with their row counts."""
    values = (child.where(F.col(f"`{child_col}`").isNotNull())
              .groupBy(F.col(f"`{child_col}`").alias("_v")).agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(f"`{parent_col}`").alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return values.join(keys, "_v", "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame], catalog: Catalog) -> DataFrame:
    """Child rows whose foreign key matches no parent row; NULL keys are exempt."""
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for fk in catalog.foreign_keys():
        child = tables.get(fk.table_name)
        parent = tables.get(fk.fk_table)
        if child is None:
            continue
        if parent is None:
            parent = _empty(spark, f"`{fk.fk_column}` {child.schema[fk.column_name].dataType.simpleString()}")
        orphans = orphan_values(child, fk.column_name, parent, fk.fk_column)
        frames.append(orphans.select(F.lit(fk.table_name).alias("child_table"),
                                     F.lit(fk.column_name).alias("child_column"),
                                     F.col("_v").cast("string").alias("value"), "rows"))
    return _union(frames, spark, _FK_SCHEMA)


_LEN_SCHEMA = "table_name string, column_name string, char_max_len int, over_rows bigint, max_length int"


def check_lengths(tables: dict[str, DataFrame], catalog: Catalog) -> DataFrame:
    """Per catalog column with a VARCHAR size: values longer than the size, and the longest value."""
    spark = next(iter(tables.values())).sparkSession
    frames = []
    for name, df in tables.items():
        sized = [c for c in catalog.table(name) if c.char_max_len is not None and c.column_name in df.columns]
        if not sized:
            continue
        aggs, structs = [], []
        for i, spec in enumerate(sized):
            length = F.length(F.col(f"`{spec.column_name}`").cast("string"))
            aggs += [F.count_if(length > spec.char_max_len).alias(f"o{i}"), F.max(length).alias(f"m{i}")]
            structs.append(F.struct(F.lit(spec.column_name).alias("column_name"),
                                    F.lit(spec.char_max_len).cast("int").alias("char_max_len"),
                                    F.col(f"o{i}").cast("long").alias("over_rows"),
                                    F.coalesce(F.col(f"m{i}"), F.lit(0)).cast("int").alias("max_length")))
        frames.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), F.inline(F.array(*structs))))
    return _union(frames, spark, _LEN_SCHEMA)


# Reasons a target refuses a row, in the order they are listed on a refused row.
REASONS = ("orphan_key", "bad_timestamp", "bad_json", "null_key", "duplicate_key")

_TEMPORAL_UDTS = ("timestamptz", "timestamp")
_JSON_UDTS = ("json", "jsonb")


def _with_reasons(df: DataFrame, table: str, catalog: Catalog, orphans: dict[str, tuple[Column, DataFrame]]) -> DataFrame:
    """``df`` with ``_reasons``, repeated keys aside; ``orphans`` has each foreign key's value and its values without a parent."""
    flags, work = [], df
    for spec in catalog.table(table):
        if spec.column_name not in df.columns:
            continue
        c = F.col(f"`{spec.column_name}`")
        dt = df.schema[spec.column_name].dataType
        if spec.column_name in orphans:
            key, values = orphans[spec.column_name]
            orphan = f"_orphan_{spec.column_name}"
            work = work.join(values.select(F.col("_v").alias(orphan)), key == F.col(orphan), "left")
            flags.append(("orphan_key", F.col(orphan).isNotNull()))
        if spec.udt_name in _TEMPORAL_UDTS and isinstance(dt, T.StringType):
            flags.append(("bad_timestamp", bad_temporal_text(c)))
        if spec.udt_name in _JSON_UDTS and isinstance(dt, T.StringType):
            flags.append(("bad_json", c.isNotNull() & ~is_valid_json(c)))
    pk = catalog.primary_key(table)
    if pk:
        flags.append(("null_key", reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in pk])))
    ordered = []
    for reason in REASONS:
        same = [f for r, f in flags if r == reason]
        if same:
            ordered.append(F.when(reduce(lambda a, b: a | b, same), F.lit(reason)))
    base = F.array_compact(F.array(*ordered)) if ordered else F.array().cast("array<string>")
    return work.select(*[F.col(f"`{c}`") for c in df.columns], base.alias("_reasons"))


def refusal_reasons(df: DataFrame, table: str, catalog: Catalog, parents: dict[str, DataFrame],
                    loaded: dict[str, Column] | None = None) -> DataFrame:
    """Every row with ``_reasons``: the reasons the target would refuse it, in ``REASONS`` order.

    ``loaded`` gives, for columns that a load converts, the value that will be loaded; parents are searched for it.
    Orphans are found on distinct key values first (map-side combined); the row-level join that follows has a parent
    side with one row per key, and adaptive execution splits a hot child key across tasks.

    Of the rows that share a primary key one is kept and the others are refused as ``duplicate_key``.  Keys are counted
    first, so that only rows with a repeated key are grouped.  Their identical copies are counted, not gathered, and
    written out again by many tasks, a bounded number at a time.
    """
    orphans = {}
    for spec in catalog.table(table):
        if spec.column_name in df.columns and spec.fk_table is not None and spec.fk_table in parents and spec.fk_table != table:
            key = (loaded or {}).get(spec.column_name, F.col(f"`{spec.column_name}`"))
            orphans[spec.column_name] = key, orphan_values(df.select(key.alias("_key")), "_key", parents[spec.fk_table], spec.fk_column)
    pk = catalog.primary_key(table)
    if not pk:
        return _with_reasons(df, table, catalog, orphans)
    names, keys = [F.col(f"`{c}`") for c in df.columns], [F.col(f"`{c}`") for c in pk]
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(*keys)
    # Keys with a NULL match nothing here, so their rows stay single.
    single = _with_reasons(df.join(repeated, pk, "left_anti").select(*names), table, catalog, orphans)
    several = _with_reasons(df.join(repeated, pk, "left_semi").select(*names), table, catalog, orphans)
    grouped = several.withColumn("_print", row_fingerprint(df)).groupBy(*keys, "_print").agg(
        F.count(F.lit(1)).alias("_copies"), F.any_value(F.struct(*[c for c, n in zip(names, df.columns) if n not in pk], F.col("_reasons"))).alias("_row"))
    # Keys with several contents keep the one with the smallest fingerprint.
    kept = grouped.groupBy(*keys).agg(F.min("_print").alias("_kept"))
    copies = each_copy(grouped.join(kept, pk), F.lit(1), F.col("_copies"))
    dup = F.when((F.col("_copy") > 1) | (F.col("_print") != F.col("_kept")), F.array(F.lit("duplicate_key"))).otherwise(F.array().cast("array<string>"))
    return single.unionByName(copies.select(*[F.col(f"`{c}`") if c in pk else F.col("_row")[c].alias(c) for c in df.columns],
                                            F.concat(F.col("_row._reasons"), dup).alias("_reasons")))


def split_refused(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without reasons, refused rows with ``reasons``)."""
    accepted = staged.where(F.size("_reasons") == 0).drop("_reasons")
    refused = staged.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    return accepted, refused


def migration_readiness(tables: dict[str, DataFrame], catalog: Catalog) -> DataFrame:
    """One line per table with data: rows, key problems, orphans, over-long values, readiness."""
    spark = next(iter(tables.values())).sparkSession
    counts = reduce(lambda a, b: a.unionByName(b), [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()])
    pk = check_primary_keys(tables, catalog).groupBy("table_name").agg(F.sum("rows").alias("key_problem_rows"))
    fk = check_foreign_keys(tables, catalog).groupBy(F.col("child_table").alias("table_name")).agg(
        F.sum("rows").alias("orphan_rows"))
    ln = check_lengths(tables, catalog).groupBy("table_name").agg(F.sum("over_rows").alias("over_length_rows"))
    keyed = spark.createDataFrame([(n, bool(catalog.primary_key(n))) for n in tables],
                                  "table_name string, has_key boolean")
    out = counts.join(pk, "table_name", "left").join(fk, "table_name", "left") \
        .join(ln, "table_name", "left").join(keyed, "table_name", "left")
    zero = F.lit(0).cast("long")
    out = out.select("table_name", "row_count",
                     F.coalesce("key_problem_rows", zero).cast("long").alias("key_problem_rows"),
                     F.coalesce("orphan_rows", zero).cast("long").alias("orphan_rows"),
                     F.coalesce("over_length_rows", zero).cast("long").alias("over_length_rows"),
                     "has_key")
    ready = (F.col("key_problem_rows") == 0) & (F.col("orphan_rows") == 0) & (F.col("over_length_rows") == 0)
    return out.withColumn("ready", ready)
