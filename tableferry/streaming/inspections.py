"""Loading inspection reports as they arrive, refusing what a MySQL target would refuse.

Each micro-batch is checked like a batch load (unknown school, unreadable
time, invalid JSON, repeated id) and split: accepted rows go to the target
table under the batch's id, refused rows whole with their reasons to the
quarantine.  An id that an earlier batch held, loaded or refused, is refused
as ``duplicate_key``.  Ids are kept in an index beside the target,
partitioned by id block and batch: a batch reads only the index partitions
of the blocks its ids fall in, so a lookup costs what the batch touches, not
the whole table.  Entries of the batch itself are excluded, so a batch
replayed after a restart does not see its own first attempt.  Late rows
(arriving long after the inspection) are loaded like any other.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.values import drop_timezone
from tableferry.operators.checks import refusal_reasons, split_refused
from tableferry.plans.catalog import Catalog
from tableferry.sources import target as tgt
from tableferry.streaming.copy import batch_load_id, stream_source

ACCEPTED_COLUMNS = ["inspection_id", "cds_code", "received_at", "inspected_local"]


ID_BLOCK = "id_block"


def id_block(key: str, block_size: int) -> Column:
    """Block of ids a key falls in; the id index is partitioned by it."""
    return F.floor(F.col(key) / F.lit(block_size)).cast("long")


def _index_dir(target_dir: str, table: str) -> str:
    return f"{target_dir.rstrip('/')}/_seen_ids/{table}"


def _seen_before(spark: SparkSession, target_dir: str, table: str, key: str, load_id: str,
                   blocks: list[int] | None = None) -> DataFrame | None:
    """Ids seen by earlier batches, read only from the index partitions of ``blocks``."""
    try:
        index = spark.read.parquet(_index_dir(target_dir, table))
        _ = index.schema
    except AnalysisException:
        return None
    index = index.where(F.col(tgt.LOAD_ID) < load_id)
    if blocks is not None:
        index = index.where(F.col(ID_BLOCK).isin(blocks))
    return index.select(key, ID_BLOCK)


def _record_seen(batch: DataFrame, target_dir: str, table: str, key: str, load_id: str) -> None:
    """Add a batch's ids to the index, one file per id block; rewriting the same batch replaces its own entries."""
    (batch.where(F.col(key).isNotNull()).select(key, ID_BLOCK).distinct().repartition(ID_BLOCK).withColumn(tgt.LOAD_ID, F.lit(load_id))
     .write.partitionBy(ID_BLOCK, tgt.LOAD_ID).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(_index_dir(target_dir, table)))


def check_batch(batch: DataFrame, table: str, catalog: Catalog, parents: dict[str, DataFrame],
                earlier_ids: DataFrame | None, key: str, block_size: int = 1_000_000) -> DataFrame:
    """Rows of one batch with ``_reasons``, ids seen by earlier batches refused as duplicates."""
    staged = refusal_reasons(batch, table, catalog, parents).withColumn(ID_BLOCK, id_block(key, block_size))
    if earlier_ids is None:
        return staged
    seen = earlier_ids.select(F.col(key).alias("_seen"), F.col(ID_BLOCK).alias("_seen_block"),
                              F.lit(True).alias("_was_seen"))
    marked = staged.join(seen, (staged[ID_BLOCK] == F.col("_seen_block")) & (staged[key] == F.col("_seen")), "left")
    again = F.coalesce(F.col("_was_seen"), F.lit(False))
    reasons = F.when(again & ~F.array_contains("_reasons", "duplicate_key"),
                     F.array_append("_reasons", F.lit("duplicate_key"))).otherwise(F.col("_reasons"))
    return marked.withColumn("_reasons", reasons).drop("_seen", "_seen_block", "_was_seen")


def stream_load_inspections(spark: SparkSession, source_dir: str, schools: DataFrame, catalog: Catalog,
                            target_dir: str, checkpoint: str, table: str = "inspections",
                            files_per_batch: int = 1, block_size: int = 1_000_000, batch_bytes: int | None = None,
                            on_batch: Callable[[int], None] | None = None) -> None:
    """Run the load to the end of the available input (restartable from ``checkpoint``).

    A batch holds ``files_per_batch`` files or, when given, as many as fit into ``batch_bytes``: every batch has fixed
    costs and lists the index of those before it, so many small files should not each be one.
    """
    folder, pattern = stream_source(source_dir)
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    size = ("maxBytesPerTrigger", str(batch_bytes)) if batch_bytes else ("maxFilesPerTrigger", str(files_per_batch))
    stream = (spark.readStream.schema(schema).option(*size)
              .option("pathGlobFilter", pattern).parquet(folder))
    parents = {"schools": schools}

    def write(batch: DataFrame, batch_id: int) -> None:
        load_id = batch_load_id(batch_id)
        # The batch's id blocks: a short list (id range over block size), read to prune the index.
        blocks = [r[0] for r in batch.select(id_block("inspection_id", block_size)).distinct().collect()]
        earlier = _seen_before(spark, target_dir, table, "inspection_id", load_id, blocks)
        staged = check_batch(batch, table, catalog, parents, earlier, "inspection_id", block_size)
        staged = staged.withColumn("inspected_local", drop_timezone(F.col("inspected_at"), schema["inspected_at"].dataType))
        staged = staged.persist()
        try:
            accepted, refused = split_refused(staged)
            tgt.write_table(accepted.select(*ACCEPTED_COLUMNS), target_dir, table, mode="append", load_id=load_id)
            tgt.write_table(refused.drop(ID_BLOCK, "inspected_local"), f"{target_dir.rstrip('/')}/_quarantine", table, mode="append",
                            load_id=load_id)
            _record_seen(staged, target_dir, table, "inspection_id", load_id)
        finally:
            staged.unpersist()
        if on_batch:
            on_batch(batch_id)

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    finally:
        query.stop()
