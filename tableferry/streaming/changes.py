"""Catching a migrated table up with the changes made at its source since the copy.

The change log is read as a stream.  Each micro-batch keeps the latest change of every key it holds
and is committed beside the target table under its batch id, so a batch that is replayed after a
stop replaces its own first attempt.  Deletions are stored like other changes: an older change that
arrives later finds them and brings nothing back.  A batch costs what it holds, however large the
table is; the table itself is joined with the changes once, when its current rows are written.

Log rows hold all columns of the table, a version and a deletion mark.  For each key the highest
version decides, whenever it arrives; at equal versions a deletion does.  Any change is newer than
the copy.  NULL is a key value like others.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.sources import target as tgt
from tableferry.streaming.copy import stream_copy

VERSION, DELETED = "change_version", "change_deleted"


def changes_dir(target_dir: str) -> str:
    return f"{target_dir.rstrip('/')}/_changes"


def latest_changes(changes: DataFrame, key: list[str]) -> DataFrame:
    """The deciding change of every key, combined before the shuffle."""
    row = F.struct(*[F.col(f"`{c}`") for c in changes.columns])
    return changes.groupBy(*[F.col(f"`{c}`").alias(f"_key{i}") for i, c in enumerate(key)]) \
        .agg(F.max_by(row, F.struct(VERSION, DELETED)).alias("_row")).select("_row.*")


def apply_changes(spark: SparkSession, log_dir: str, target_dir: str, table: str, key: list[str], checkpoint: str,
                  files_per_batch: int = 1_000, on_batch: Callable[[int], None] | None = None) -> None:
    """Commit every change below ``log_dir`` that the checkpoint does not know yet to the target table.

    ``on_batch`` is called after a batch is written, before it is committed.
    """
    stream_copy(spark, log_dir, changes_dir(target_dir), table, checkpoint, files_per_batch,
                transform=lambda batch: latest_changes(batch, key), on_batch=on_batch)


def current_rows(spark: SparkSession, target_dir: str, table: str, key: list[str]) -> DataFrame:
    """The table with all committed changes: rows without a change, and the latest ones that are not deletions."""
    rows = tgt.read_table(spark, target_dir, table)
    if rows is None:
        raise FileNotFoundError(f"target table {table} has not been written")
    changes = tgt.read_table(spark, changes_dir(target_dir), table)
    if changes is None:
        return rows
    changed = changes.select(*[F.col(f"`{c}`").alias(f"_key{i}") for i, c in enumerate(key)]).distinct()
    same = [F.col(f"`{c}`").eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(key)]
    latest = latest_changes(changes, key).where(~F.coalesce(F.col(DELETED), F.lit(False)))
    return rows.join(changed, same, "left_anti").unionByName(latest.drop(VERSION, DELETED))


def write_current(spark: SparkSession, target_dir: str, table: str, key: list[str], new_target_dir: str) -> DataFrame:
    """Write the current rows as a plain table of another target, ready to switch to, and read them back.

    The first target keeps its copy and its changes, so later changes can still be applied to it.
    """
    if new_target_dir.rstrip("/") == target_dir.rstrip("/"):
        raise ValueError("the current rows need a target folder of their own")
    tgt.write_table(current_rows(spark, target_dir, table, key), new_target_dir, table)
    return tgt.read_table(spark, new_target_dir, table)
