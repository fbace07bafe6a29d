"""Which columns refer to which keys, found from the rows of a source that declares no foreign keys.

Three passes, each smaller than the one before: unique columns are found first; then one
aggregation per table counts, for every column and key, the values within the key's range, which
rules out nearly all pairs; only the remaining columns are compared with the key, value by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.operators.profile import infer_primary_keys

_SCHEMA = ("table_name string, column_name string, ref_table string, ref_column string, "
           "value_rows bigint, matched_rows bigint")


def _comparable(df: DataFrame) -> DataFrame:
    """The text and whole-number columns, whole numbers as 64 bits."""
    return df.select(*[F.col(f"`{f.name}`").cast("string" if isinstance(f.dataType, T.StringType) else "bigint").alias(f.name)
                       for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.IntegralType))])


def infer_foreign_keys(tables: dict[str, DataFrame], least_percent: int = 95) -> DataFrame:
    """Columns of which at least ``least_percent`` of the non-NULL values are values of another table's key.

    A key is a column with rows, no NULL and no value twice.  Text is compared with text exactly,
    whole numbers with whole numbers of any width; other types take no part.  One row per column
    and key: a column may refer to several keys, and a key may itself refer.
    """
    spark = next(iter(tables.values())).sparkSession
    frames = {name: _comparable(df) for name, df in tables.items()}
    frames = {name: df for name, df in frames.items() if df.columns}
    keys = [(r.table_name, r.column_name) for r in infer_primary_keys(frames).collect()] if frames else []
    ends = {}
    for name in {t for t, _ in keys}:
        columns = [c for t, c in keys if t == name]
        row = frames[name].agg(*[f(F.col(f"`{c}`")) for c in columns for f in (F.min, F.max)]).first()
        ends |= {(name, c): (row[2 * i], row[2 * i + 1]) for i, c in enumerate(columns)}

    found = []
    for name, df in frames.items():
        types = dict(df.dtypes)
        pairs = [(c, key) for key in keys if key[0] != name for c in df.columns if types[c] == dict(frames[key[0]].dtypes)[key[1]]]
        if not pairs:
            continue
        counts = df.agg(*[F.count(F.col(f"`{c}`")) for c in df.columns],
                        *[F.count_if(F.col(f"`{c}`").between(*map(F.lit, ends[key]))) for c, key in pairs]).first()
        rows = dict(zip(df.columns, counts))
        within = counts[len(df.columns):]
        for key in keys:
            columns = [c for (c, k), n in zip(pairs, within) if k == key and rows[c] and 100 * n >= least_percent * rows[c]]
            if columns:
                found.append(_matches(df, name, columns, rows, frames[key[0]], key, least_percent))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], _SCHEMA)


def _matches(df: DataFrame, name: str, columns: list[str], rows: dict[str, int], parent: DataFrame,
             key: tuple[str, str], least_percent: int) -> DataFrame:
    """Those of ``columns`` that refer to the key; equal values are counted before they meet it."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(rows[c]).cast("long").alias("value_rows"),
                               F.col(f"`{c}`").alias("value")) for c in columns])
    values = df.select(F.inline(cells)).where(F.col("value").isNotNull()) \
        .groupBy("column_name", "value_rows", "value").agg(F.count(F.lit(1)).alias("copies"))
    matched = values.join(parent.select(F.col(f"`{key[1]}`").alias("value")), "value") \
        .groupBy("column_name", "value_rows").agg(F.sum("copies").alias("matched_rows"))
    return matched.where(F.col("matched_rows") * 100 >= F.col("value_rows") * least_percent).select(
        F.lit(name).alias("table_name"), "column_name", F.lit(key[0]).alias("ref_table"),
        F.lit(key[1]).alias("ref_column"), "value_rows", "matched_rows")
