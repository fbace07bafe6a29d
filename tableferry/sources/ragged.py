"""Delimited records whose field count differs from the header.

Records are read with an all-text schema in Spark's permissive CSV mode:
a short record gets NULL for its missing trailing fields and a long one
loses its extra fields.  No record is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableferry.sources.snapshot import CSV_OPTIONS


def read_ragged_csv(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """Read headed CSV records into ``columns`` (all string), padding or cutting each record."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
            .option("enforceSchema", "true").option("multiLine", str(multiline).lower()).csv(path))


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a CSV file set (read as one short line)."""
    first = spark.read.option("header", "false").options(**CSV_OPTIONS).option("header", "false").csv(path).first()
    return [str(v) for v in first]
