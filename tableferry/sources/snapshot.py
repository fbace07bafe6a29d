"""Table snapshots: headed CSV or Parquet folders with their saved schema.

CSV holds only text, so values without a text form are encoded: binary as
'\\x' followed by hex digits, lists, structs and maps as JSON.  The schema
saved beside the data turns them back.  CSV merges NULL with the empty string; Parquet snapshots
keep every value.  Each task writes its own file, so a snapshot of any size
is written and read in parallel, even with ``multiLine`` records.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of a snapshot: RFC 4180 quoting with doubled quotes, NULL as an
# empty field, blanks kept, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}

SCHEMA_FILE = "_schema.json"
BYTES_PREFIX = "\\x"
# A file with one column writes NULL as an empty line, which readers skip: a second column keeps the row.
FILLER = "_row"
_JSON_TIMES = {k: CSV_OPTIONS[k] for k in ("timestampFormat", "timestampNTZFormat")}


def _encoded(dt: T.DataType) -> bool:
    return isinstance(dt, (T.BinaryType, T.ArrayType, T.StructType, T.MapType))


def encode_for_text(df: DataFrame) -> DataFrame:
    """Binary as '\\x' and hex digits, nested values as JSON text; everything else as is."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BinaryType):
            # Hex with a '\\x' prefix, as PostgreSQL prints bytea: empty bytes stay distinct from NULL.
            c = F.concat(F.lit(BYTES_PREFIX), F.hex(c))
        elif _encoded(f.dataType):
            c = F.to_json(c, {"ignoreNullFields": "false", **_JSON_TIMES})
        cols.append(c.alias(f.name))
    return df.select(*cols, *([F.lit(1).alias(FILLER)] if len(cols) == 1 else []))


def text_schema(schema: T.StructType) -> T.StructType:
    """The schema the CSV file holds: encoded columns as string."""
    return _filled([T.StructField(f.name, T.StringType() if _encoded(f.dataType) else f.dataType, True)
                    for f in schema.fields])


def _filled(fields: list[T.StructField]) -> T.StructType:
    return T.StructType(fields + ([T.StructField(FILLER, T.IntegerType(), True)] if len(fields) == 1 else []))


def decode_from_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BinaryType):
            c = F.unhex(F.substring(c, F.lit(len(BYTES_PREFIX) + 1), F.length(c)))
        elif _encoded(f.dataType):
            c = F.from_json(c, f.dataType, _JSON_TIMES)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def save_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Write the schema JSON as a one-line text file beside the data."""
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/{SCHEMA_FILE}")


def load_schema(spark: SparkSession, path: str) -> T.StructType:
    text = spark.read.text(f"{path}/{SCHEMA_FILE}").first()["value"]
    return T.StructType.fromJson(json.loads(text))


def write_csv_snapshot(df: DataFrame, path: str, observe_rows: bool = True) -> int | None:
    """Write ``df`` as headed CSV below ``path`` (``path/data``) with its schema; return rows written."""
    spark = df.sparkSession
    save_schema(spark, df.schema, path)
    out = encode_for_text(df)
    obs = Observation("snapshot")
    if observe_rows:
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path}/data")
    return obs.get["rows"] if observe_rows else None


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV snapshot back with its saved schema (or ``schema``)."""
    schema = schema or load_schema(spark, path)
    raw = spark.read.schema(text_schema(schema)).options(**CSV_READ_OPTIONS).csv(f"{path}/data")
    return decode_from_text(raw, schema)


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a CSV snapshot as string, names from the saved schema."""
    schema = load_schema(spark, path)
    as_text = _filled([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    return spark.read.schema(as_text).options(**CSV_READ_OPTIONS).csv(f"{path}/data").select(*[f"`{c}`" for c in schema.names])


def write_parquet_snapshot(df: DataFrame, path: str) -> int:
    """Lossless snapshot: Parquet data plus the schema; returns rows written."""
    save_schema(df.sparkSession, df.schema, path)
    obs = Observation("snapshot")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{path}/data")
    return obs.get["rows"]


def read_parquet_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(load_schema(spark, path)).parquet(f"{path}/data")


def export_database(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Snapshot every table (Parquet and schema) and write a manifest of rows per table.

    Row counts are observed while writing, so each table is read once.
    Returns the manifest read back: table_name, row_count, total_rows, table_count.
    """
    rows = []
    for name, df in tables.items():
        rows.append((name, f"{out_dir}/{name}", int(write_parquet_snapshot(df, f"{out_dir}/{name}"))))
    manifest = spark.createDataFrame(rows, "table_name string, snapshot_path string, row_count bigint")
    manifest.coalesce(1).write.mode("overwrite").json(f"{out_dir}/_manifest")
    back = spark.read.schema("table_name string, snapshot_path string, row_count bigint").json(f"{out_dir}/_manifest")
    total = back.select(F.sum("row_count").cast("long")).scalar()
    count = back.select(F.count(F.lit(1)).cast("int")).scalar()
    return back.select("table_name", "row_count", total.alias("total_rows"), count.alias("table_count"))
