"""Are two query results equal under a route's cell equality?

Results of a query that orders its rows are compared row by row in that order, others as multisets.  Cells follow
``functions.equality``.  Most equal results are equal to the last digit, so each result is first reduced to a count and
a digest; only when digests differ are rows paired, and of unordered results only those that the other side lacks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableferry.functions.equality import _text, values_equal
from tableferry.operators.ordering import current_positions, global_positions

# Route of a query from SQLite -> how its cells are compared.
PROFILE_OF_TARGET = {"postgresql": "abs9", "mysql": "abs6", "spanner": "abs9_bool", "bigquery": "typed6"}

_NULL = "\0NULL"


@dataclass(frozen=True)
class Result:
    """A query's rows with unique column names, whether their order counts, how many there are, and their digest."""

    frame: DataFrame
    ordered: bool
    rows: int
    digest: int

    @property
    def columns(self) -> int:
        return len(self.frame.columns)


def orders_rows(sql: str) -> bool:
    """Whether ORDER BY stands outside quotes, comments and parentheses, where it decides the order of the result."""
    text = re.sub(r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/""", " x ", sql, flags=re.S)
    while text != (inner := re.sub(r"\([^()]*\)", " ", text)):
        text = inner
    return re.search(r"\border\s+by\b", text, re.I) is not None


def _cells(df: DataFrame, booleans_as_numbers: bool = False) -> list:
    """Each cell as text, without white space around it; NULL as a text that no cell holds."""
    cells = []
    for f in df.schema.fields:
        c, dt = F.col(f.name), f.dataType
        if isinstance(dt, T.BooleanType) and booleans_as_numbers:
            c, dt = c.cast("int"), T.IntegerType()
        cells.append(F.coalesce(_text(c, dt), F.lit(_NULL)))
    return cells


def run_query(spark: SparkSession, sql: str | None) -> tuple[Result | None, str | None]:
    """Run a query; a failure gives (None, error text) instead of raising.

    The text is run as a subquery, so statements that change data or definitions fail to parse and are never carried
    out.  A subquery keeps the order of its rows.
    """
    if sql is None or not sql.strip():
        return None, "no query"
    try:
        query = re.sub(r"""(;|--[^\n'"`]*$|\s)+\Z""", "", sql)
        df = spark.sql(f"SELECT * FROM (\n{query}\n)")
        df = df.toDF(*[f"c{i}" for i in range(len(df.columns))])  # results may repeat a column name
        r = df.select(F.xxhash64(*_cells(df)).alias("_h")).agg(
            F.count(F.lit(1)), F.coalesce(F.sum(F.col("_h").cast("decimal(38,0)")), F.lit(0))).first()
        return Result(df, orders_rows(query), int(r[0]), int(r[1])), None
    except Exception as exc:  # any analysis or run-time failure is a verdict, not a crash
        first = next((line.strip() for line in str(exc).splitlines() if line.strip()), "")
        return None, f"{type(exc).__name__}: {first[:300]}"


def difference(source: Result, target: Result, profile: str) -> str | None:
    """What first tells the results apart, or None when they are equal: row count, column count, then cells.

    Rows of unordered results are paired by their texts, then by their numbers; numbers within the tolerance of
    several rows at once may be paired the wrong way round.
    """
    a, b = source.frame, target.frame
    if source.rows != target.rows:
        return f"row count differs: {source.rows} vs {target.rows}"
    if source.columns != target.columns:
        return f"column count differs: {source.columns} vs {target.columns}"
    ordered = source.ordered and source.rows > 1
    if source.digest == target.digest and not ordered:
        return None
    as_numbers = profile in ("abs6", "typed6")
    types = list(zip((f.dataType for f in a.schema), (f.dataType for f in b.schema)))
    rows_a, rows_b = (df.select(F.array(*_cells(df, as_numbers)).alias("cells")) for df in (a, b))
    if ordered:
        left, right = current_positions(rows_a, "place"), current_positions(rows_b, "place")
    else:
        number = [any(isinstance(t, T.NumericType) for t in pair) for pair in types]

        def numbered(rows: DataFrame) -> DataFrame:
            names = [F.lower(F.col("cells")[i]) for i, n in enumerate(number) if not n]
            numbers = [F.col("cells")[i].try_cast("double") for i, n in enumerate(number) if n]
            return global_positions(rows, [*names, *numbers, F.col("cells")], "place")

        left, right = numbered(rows_a.exceptAll(rows_b)), numbered(rows_b.exceptAll(rows_a))
    pairs = left.select("place", F.col("cells").alias("s")).join(right.select("place", F.col("cells").alias("t")), "place", "full_outer")
    equal = F.lit(True)
    for i, (x, y) in enumerate(types):
        # Only typed numbers are close under typed6, which their text no longer tells.
        typed = profile == "typed6" and all(isinstance(t, (T.NumericType, T.BooleanType)) and not isinstance(t, T.DecimalType) for t in (x, y))
        cell = "abs6" if typed else profile
        equal = equal & values_equal(F.nullif(F.get("s", F.lit(i)), F.lit(_NULL)), F.nullif(F.get("t", F.lit(i)), F.lit(_NULL)), cell)
    apart = pairs.where(~equal).agg(F.min("place")).first()[0]
    return None if apart is None else f"values differ, first in row {apart}"
