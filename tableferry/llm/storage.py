"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.session import work_dir


ROWS_PER_FILE = 20_000


def stored(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Later steps then read files that every executor can reach, so a lost executor costs a
    task and not the steps before it.  With ``rows``, about the number of rows, small tables are
    gathered into few files first: each new file can cost the executor a process of its own to set permissions.
    """
    path = work_dir(df.sparkSession, name)
    if rows is not None:
        df = df.repartition(1 + rows // ROWS_PER_FILE)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
