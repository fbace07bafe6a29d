"""The schema of a MySQL target, derived from all rows of an untyped source.

Text columns that only hold whole numbers, 0 and 1, or dates get that type; other text is sized by its longest value.
Columns in keys always stay text, with one size along every chain of foreign keys, so joins keep working and codes
keep their zeros.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions.names import sanitize_names
from tableferry.operators.profile import infer_column_types, profile_lengths
from tableferry.plans.catalog import Catalog
from tableferry.plans.graph import load_order
from tableferry.plans.plan import build_plan
from tableferry.plans.sizing import TEXT_BYTES, key_groups, size_string_columns
from tableferry.plans.targets import target_type_for

# Inferred type -> MySQL type, and the catalog's name for it, by which loads cast the text.
MYSQL_OF_INFERRED = {"int": "INT", "bigint": "BIGINT", "boolean": "TINYINT(1)", "date": "DATE"}
CATALOG_OF_MYSQL = {"INT": "int4", "BIGINT": "int8", "TINYINT(1)": "bool", "DATE": "date"}


def _binary_types(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """BLOB or LONGBLOB for each binary column, one pass over the tables that have any."""
    frames = []
    for name, df in tables.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.BinaryType)]
        if columns:
            longest = df.agg(*[F.max(F.octet_length(F.col(f"`{c}`"))).alias(f"b{i}") for i, c in enumerate(columns)])
            frames.append(longest.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.when(F.col(f"b{i}") > TEXT_BYTES, "LONGBLOB").otherwise("BLOB").alias("data_type"))
                for i, c in enumerate(columns)]))))
    return frames


def target_schema(tables: dict[str, DataFrame], catalog: Catalog) -> DataFrame:
    """One row per stored column: names, MySQL type, nullability and keys.

    Only primary key columns are NOT NULL.  No stored text is longer than its column allows.
    """
    spark = next(iter(tables.values())).sparkSession
    keyed = set(key_groups(catalog)) | {(c.table_name, c.column_name) for c in catalog.columns if c.pk_position is not None}
    rows = []
    for name, df in tables.items():
        for field, target_name in zip(df.schema.fields, sanitize_names(df.columns)):
            spec = catalog.column(name, field.name)
            text = isinstance(field.dataType, T.StringType)
            rows.append((name, field.name, target_name, None if text else target_type_for("mysql", field.dataType), (name, field.name) in keyed,
                         spec is None or spec.pk_position is None, *((spec.pk_position, spec.fk_table, spec.fk_column) if spec else (None,) * 3)))
    columns = spark.createDataFrame(rows, "table_name string, column_name string, target_name string, fixed_type string, is_key boolean, "
                                          "nullable boolean, pk_position int, fk_table string, fk_column string")
    inferred = infer_column_types(tables)
    sized = size_string_columns(spark, profile_lengths(tables), catalog).where("route = 'sqlite'").select("table_name", "column_name", "target_type")
    names = ["table_name", "column_name"]
    typed = columns.join(inferred, names, "left").join(sized, names, "left")
    binary = _binary_types(tables)
    typed = typed.join(reduce(DataFrame.unionByName, binary), names, "left") if binary else typed.withColumn("data_type", F.lit(None).cast("string"))
    by_content = reduce(lambda c, kind: c.when(~F.col("is_key") & (F.col("inferred_type") == kind), MYSQL_OF_INFERRED[kind]),
                        MYSQL_OF_INFERRED, F.when(F.lit(False), F.lit(None).cast("string")))
    return typed.select(*names, "target_name", F.coalesce("data_type", "fixed_type", by_content, "target_type").alias("target_type"),
                        "nullable", "pk_position", "fk_table", "fk_column")


def table_definitions(columns: Iterable[Row]) -> list[tuple[str, str]]:
    """(table, CREATE TABLE statement) from the rows of ``target_schema``, parents first.

    A foreign key is left out where its parent comes later (in a cycle) or is not in the schema.
    """
    columns = list(columns)
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    renamed = {(c.table_name, c.column_name): quoted(c.target_name) for c in columns}
    tables = sorted({c.table_name for c in columns})
    references = [(c.table_name, c.fk_table) for c in columns if c.fk_table in tables]
    made, out = set(), []
    for table, _, _ in load_order(tables, references):
        made.add(table)
        own = [c for c in columns if c.table_name == table]
        lines = [f"{quoted(c.target_name)} {c.target_type}{'' if c.nullable else ' NOT NULL'}" for c in own]
        key = [quoted(c.target_name) for c in sorted((c for c in own if c.pk_position is not None), key=lambda c: c.pk_position)]
        if key:
            lines.append(f"PRIMARY KEY ({', '.join(key)})")
        lines += [f"FOREIGN KEY ({quoted(c.target_name)}) REFERENCES {quoted(c.fk_table)} ({renamed[c.fk_table, c.fk_column]})"
                  for c in own if c.fk_table in made and (c.fk_table, c.fk_column) in renamed]
        out.append((table, f"CREATE TABLE {quoted(table)} (\n  " + ",\n  ".join(lines) + "\n)"))
    return out


def plan_for_schema(tables: dict[str, DataFrame], catalog: Catalog, columns: Iterable[Row], **plan_options) -> dict:
    """A migration plan that loads ``tables`` with the names and types of ``target_schema``'s rows."""
    types = {(c.table_name, c.column_name): c.target_type for c in columns}
    text = {(n, f.name) for n, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    typed = Catalog([replace(c, udt_name=CATALOG_OF_MYSQL[types[at]]) if (at := (c.table_name, c.column_name)) in text and types[at] in CATALOG_OF_MYSQL
                     else c for c in catalog.columns])
    plan = build_plan(tables, typed, "mysql", rename=True, **plan_options)
    for name, table in plan["tables"].items():
        for step in table["columns"]:
            step["type"] = types[name, step["source"]]
    plan["catalog"] = [c for c in typed.to_rows() if c["table_name"] in tables]
    return plan
