"""Target tables: a folder per table, written in idempotent, committed loads.

A target table is a folder of Parquet files partitioned by ``tableferry_load_id``.
Replacing the table overwrites the whole folder; appending writes one
``load_id`` partition with dynamic partition overwrite, so a retried append
with the same id replaces its own earlier attempt instead of doubling rows.
Each write is one Spark job whose output is committed atomically; files hold
at most ``batch_rows`` rows.

For a JDBC target the same calls go through Spark's JDBC writer with
``batchsize`` and ``truncate``; those connections are not exercised here.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableferry.sources.snapshot import load_schema, save_schema

LOAD_ID = "tableferry_load_id"


def table_dir(target_dir: str, table: str) -> str:
    return f"{target_dir.rstrip('/')}/{table}"


def write_table(df: DataFrame, target_dir: str, table: str, mode: str = "overwrite",
                load_id: str | None = None, batch_rows: int = 1_000_000,
                jdbc: dict | None = None) -> str:
    """Load ``df`` into the target table; ``mode`` is 'overwrite' or 'append'. Returns the load id."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    if LOAD_ID in df.columns:
        raise ValueError(f"the column name {LOAD_ID} is reserved")
    load_id = load_id or uuid.uuid4().hex
    if jdbc is not None:
        writer = df.write.format("jdbc").options(**jdbc).option("dbtable", table) \
            .option("batchsize", str(min(batch_rows, 10_000)))
        if mode == "overwrite":
            writer = writer.option("truncate", "true")
        writer.mode(mode).save()
        return load_id
    out = df.withColumn(LOAD_ID, F.lit(load_id))
    written = Observation(f"load_{load_id}")
    writer = (out.observe(written, F.count(F.lit(1)).alias("rows")).write.partitionBy(LOAD_ID)
              .option("maxRecordsPerFile", str(batch_rows)))
    overwrite = "static" if mode == "overwrite" else "dynamic"
    path = table_dir(target_dir, table)
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite).parquet(path)
    if written.get["rows"] == 0:
        # An empty load leaves no data file to read the schema from: keep it beside the table.
        save_schema(df.sparkSession, out.schema, path)
    return load_id


def read_table(spark: SparkSession, target_dir: str, table: str, with_load_id: bool = False) -> DataFrame | None:
    """The target table, or None when it is missing or unreadable."""
    path = table_dir(target_dir, table)
    reader = spark.read.option("basePath", path)
    try:
        df = reader.parquet(path)
        _ = df.schema
    except AnalysisException:
        # No data files (an empty load): fall back to the schema saved beside the data.
        try:
            df = reader.schema(load_schema(spark, path)).parquet(path)
            _ = df.schema
        except AnalysisException:
            return None
    return df if with_load_id or LOAD_ID not in df.columns else df.drop(LOAD_ID)


def write_marker(spark: SparkSession, target_dir: str, table: str, info: dict) -> None:
    """Completion marker of a table load (a one-row JSON file)."""
    row = spark.createDataFrame([tuple(str(v) for v in info.values())],
                                ", ".join(f"`{k}` string" for k in info))
    row.coalesce(1).write.mode("overwrite").json(f"{target_dir.rstrip('/')}/_markers/{table}")
