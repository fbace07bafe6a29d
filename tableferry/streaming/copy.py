"""Restartable copies as Structured Streaming queries.

The source folder is read as a stream (``trigger(availableNow=True)``
takes everything present and stops).  Each micro-batch is written by
``foreachBatch`` into the target partition named after its batch id with
dynamic partition overwrite: if the job stops after writing a batch but
before committing it to the checkpoint, the restarted query replays the
same batch id and replaces that partition instead of adding its rows twice.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.sources import target as tgt


def stream_source(path: str) -> tuple[str, str]:
    """(folder, file-name pattern) to stream: a folder streams all its Parquet files, a file itself."""
    import os

    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return folder, name
    return path, "*.parquet"


def batch_load_id(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def stream_copy(spark: SparkSession, source_dir: str, target_dir: str, table: str, checkpoint: str,
                files_per_batch: int = 1, transform: Callable[[DataFrame], DataFrame] | None = None,
                on_batch: Callable[[int], None] | None = None) -> None:
    """Copy every Parquet file below ``source_dir`` into the target table, batch by batch.

    ``transform`` runs on each batch (e.g. conforming); ``on_batch`` is called
    after a batch is written, before it is committed.
    """
    folder, pattern = stream_source(source_dir)
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch))
              .option("pathGlobFilter", pattern).parquet(folder))

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        tgt.write_table(out, target_dir, table, mode="append", load_id=batch_load_id(batch_id))
        if on_batch:
            on_batch(batch_id)

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_copied(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    """The target table's rows, without the batch partition column."""
    df = tgt.read_table(spark, target_dir, table)
    if df is None:
        raise FileNotFoundError(f"target table {table} has not been written")
    return df


def committed_batches(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    """Rows per written batch."""
    df = tgt.read_table(spark, target_dir, table, with_load_id=True)
    return df.groupBy(tgt.LOAD_ID).agg(F.count(F.lit(1)).alias("rows"))
