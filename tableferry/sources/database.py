"""Reading whole tables of a source database.

A JDBC source is read in parallel splits on a numeric column between its
minimum and maximum; Spark adds the rows whose split value is NULL to the
first split, so no row is dropped or doubled.  A table of the session
catalog (for example one saved with ``saveAsTable``) is read as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_db_table(spark: SparkSession, connection: dict, name: str, split_column: str | None = None,
                  partitions: int = 8) -> DataFrame:
    """Read a whole source database table in parallel, every row and column.

    ``connection['format']`` is 'jdbc' (with url, user, password, driver) or
    'catalog' (a table in the session catalog, optionally in ``database``).
    For JDBC the read is split on ``split_column`` between its minimum and
    maximum; Spark puts rows whose split value is NULL in the first split, so
    no row is dropped or doubled.
    """
    fmt = connection.get("format", "jdbc")
    if fmt == "catalog":
        db = connection.get("database")
        return spark.read.table(f"`{db}`.`{name}`" if db else f"`{name}`")
    opts = {k: v for k, v in connection.items() if k != "format"}
    if not split_column:
        return spark.read.format("jdbc").options(**opts).option("dbtable", name).load()
    bounds = (spark.read.format("jdbc").options(**opts)
              .option("query", f"SELECT min({split_column}) AS lo, max({split_column}) AS hi FROM {name}")
              .load().first())
    if bounds["lo"] is None:
        return spark.read.format("jdbc").options(**opts).option("dbtable", name).load()
    return (spark.read.format("jdbc").options(**opts).option("dbtable", name)
            .option("partitionColumn", split_column).option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(bounds["hi"])).option("numPartitions", str(partitions))
            .option("fetchsize", "10000").load())
