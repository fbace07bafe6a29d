"""Reading SQLite database files as Spark tables.

A Python data source (``spark.read.format("sqlite")``) splits each table
into rowid ranges; every range is read by its own task with the standard
``sqlite3`` module, so a large file is scanned in parallel.  The file must be
on a path every executor can read.

Options: ``path`` (the database file), ``table``, ``numPartitions``.
"""

from __future__ import annotations

import sqlite3
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

INTERNAL_PREFIX = "sqlite_"


def _spark_type(declared: str) -> T.DataType:
    """SQLite type affinity rules mapped to Spark types."""
    d = (declared or "").upper()
    if "INT" in d:
        return T.LongType()
    if any(k in d for k in ("CHAR", "CLOB", "TEXT")):
        return T.StringType()
    if d == "" or "BLOB" in d:
        return T.BinaryType() if "BLOB" in d else T.StringType()
    if any(k in d for k in ("REAL", "FLOA", "DOUB")):
        return T.DoubleType()
    return T.StringType()


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def list_tables(path: str) -> list[str]:
    """User tables of the file (names starting with 'sqlite_' are SQLite's own)."""
    with sqlite3.connect(f"file:{path}?mode=ro", uri=True) as con:
        rows = con.execute("SELECT name FROM sqlite_master WHERE type = 'table' ORDER BY name").fetchall()
    return [r[0] for r in rows if not r[0].startswith(INTERNAL_PREFIX)]


def table_schema(path: str, table: str) -> T.StructType:
    with sqlite3.connect(f"file:{path}?mode=ro", uri=True) as con:
        cols = con.execute(f"PRAGMA table_info({_quote(table)})").fetchall()
    return T.StructType([T.StructField(c[1], _spark_type(c[2]), True) for c in cols])


class RowidRange(InputPartition):
    def __init__(self, low: int, high: int, first: bool):
        super().__init__((low, high, first))
        self.low, self.high, self.first = low, high, first


class SqliteReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.parts = int(options.get("numPartitions", "8"))
        self.schema = schema

    def partitions(self):
        with sqlite3.connect(f"file:{self.path}?mode=ro", uri=True) as con:
            lo, hi = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        if lo is None:
            return [RowidRange(0, -1, True)]
        step = max(1, (hi - lo + self.parts) // self.parts)
        return [RowidRange(s, min(s + step - 1, hi), s == lo) for s in range(lo, hi + 1, step)]

    def read(self, partition: RowidRange):
        names = ", ".join(_quote(f.name) for f in self.schema.fields)
        sql = f"SELECT {names} FROM {_quote(self.table)} WHERE rowid BETWEEN ? AND ?"
        with sqlite3.connect(f"file:{self.path}?mode=ro", uri=True) as con:
            con.text_factory = str
            for row in con.execute(sql, (partition.low, partition.high)):
                yield tuple(_coerce(v, f.dataType) for v, f in zip(row, self.schema.fields))


def _coerce(v, dt):
    if v is None:
        return None
    if isinstance(dt, T.StringType) and not isinstance(v, str):
        return v.decode("utf-8", "replace") if isinstance(v, bytes) else str(v)
    if isinstance(dt, T.LongType) and not isinstance(v, int):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        raise ValueError(f"a whole-number column holds {v!r}; read the column as string or double to keep it")
    if isinstance(dt, T.DoubleType) and not isinstance(v, float):
        if isinstance(v, int):
            return float(v)
        raise ValueError(f"a number column holds {v!r}; read the column as string to keep it")
    if isinstance(dt, T.BinaryType) and isinstance(v, str):
        return v.encode("utf-8")
    return v


class SqliteDataSource(DataSource):
    @classmethod
    def name(cls):
        return "sqlite"

    def schema(self):
        return table_schema(self.options["path"], self.options["table"])

    def reader(self, schema: T.StructType):
        return SqliteReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Register the source; its code travels with the plan, so executors need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(SqliteDataSource)


def read_sqlite_table(spark: SparkSession, path: str, table: str, partitions: int = 8) -> DataFrame:
    register(spark)
    return (spark.read.format("sqlite").option("path", path).option("table", table)
            .option("numPartitions", str(partitions)).load())


def scan_sqlite(spark: SparkSession, path: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every user table of the file as a DataFrame, and a table of their row counts."""
    tables = {t: read_sqlite_table(spark, path, t) for t in list_tables(path)}
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
              for t, df in tables.items()]
    if not counts:
        return tables, spark.createDataFrame([], "table_name string, row_count bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return tables, out
