"""A small database cut out of a large one, in which every reference still finds its row.

The cut starts from chosen rows of one table and may take along the rows that refer to them (the
lines of an order).  Then it adds every row that a chosen row refers to, and the rows those refer
to, and nothing else.  Tables are selected children first, so each is read once for its references;
only distinct key values travel to the parent table.  The subset is written parents first.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.checks import orphan_values
from tableferry.plans.graph import load_depths, load_order
from tableferry.session import checkpointed
from tableferry.sources import target as tgt


@dataclass(frozen=True)
class Reference:
    """``table.column`` holds values of ``parent.parent_column``; NULL refers to nothing."""

    table: str
    column: str
    parent: str
    parent_column: str


@dataclass
class _Wanted:
    """What is chosen of a table: rows that meet a condition, or whose value of a column is among the given ones."""

    condition: Column | None
    values: list[tuple[str, DataFrame]]


def _values(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.col(f"`{column}`").alias("_value")).where(F.col("_value").isNotNull())


def _chosen(df: DataFrame, wanted: _Wanted) -> DataFrame:
    """Whole rows of ``df``, each as often as it is stored."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    found = [] if wanted.condition is None else [F.coalesce(wanted.condition, F.lit(False))]
    marked = df.select("*", *[c.alias(f"_chosen{i}") for i, c in enumerate(found)])
    hits = [F.col(f"_chosen{i}") for i in range(len(found))]
    by_column: dict[str, list[DataFrame]] = {}
    for column, values in wanted.values:
        by_column.setdefault(column, []).append(values)
    for i, (column, frames) in enumerate(by_column.items()):
        keys = reduce(DataFrame.unionAll, frames).distinct().withColumnRenamed("_value", f"_key{i}")
        marked = marked.join(keys, F.col(f"`{column}`") == F.col(f"_key{i}"), "left")
        hits.append(F.col(f"_key{i}").isNotNull())
    return marked.where(reduce(Column.__or__, hits, F.lit(False))).select(*columns)


def _select(tables: dict[str, DataFrame], references: list[Reference], wanted: dict[str, _Wanted]) -> None:
    """Complete ``wanted`` with the values that chosen rows refer to, from the deepest tables up."""
    depths = load_depths(list(tables), [(r.table, r.parent) for r in references])
    for depth in sorted(set(depths.values()), reverse=True):
        level = [t for t in tables if depths[t] == depth]
        fresh = {t: wanted[t] for t in level}
        while fresh:
            added: dict[str, _Wanted] = {}
            for name, choice in fresh.items():
                links = [r for r in references if r.table == name]
                if not links or (choice.condition is None and not choice.values):
                    continue
                held = checkpointed(_chosen(tables[name], choice).select(*{f"`{r.column}`" for r in links}).distinct())
                for r in links:
                    values = _values(held, r.column)
                    if depths[r.parent] < depth:
                        wanted[r.parent].values.append((r.parent_column, values))
                        continue
                    # Tables that refer to themselves or to each other: go on with values not met before.
                    known = [v for c, v in wanted[r.parent].values if c == r.parent_column]
                    values = reduce(lambda new, old: new.join(old, "_value", "left_anti"), known, values.distinct())
                    values = checkpointed(values)
                    if not values.isEmpty():
                        wanted[r.parent].values.append((r.parent_column, values))
                        added.setdefault(r.parent, _Wanted(None, [])).values.append((r.parent_column, values))
            fresh = added


def _dangling(spark: SparkSession, target_dir: str, name: str, references: list[Reference]) -> Column:
    """Number of written rows with a reference that finds no written row."""
    rows = tgt.read_table(spark, target_dir, name)
    links = [r for r in references if r.table == name]
    rows = rows.select(*[F.col(f"`{r.column}`").alias(f"_ref{i}") for i, r in enumerate(links)])
    for i, r in enumerate(links):
        lost = orphan_values(rows, f"_ref{i}", tgt.read_table(spark, target_dir, r.parent), r.parent_column)
        rows = rows.join(lost.select(F.col("_v").alias(f"_lost{i}")), F.col(f"_ref{i}") == F.col(f"_lost{i}"), "left")
    lost = [F.col(f"_lost{i}").isNotNull() for i in range(len(links))]
    return rows.select(F.count_if(reduce(Column.__or__, lost, F.lit(False)))).scalar()


def subset_database(spark: SparkSession, tables: dict[str, DataFrame], references: list[Reference], start: str,
                    condition: Column, target_dir: str, along: tuple[Reference, ...] = ()) -> DataFrame:
    """Write the subset of every table below ``target_dir`` and report on it.

    ``start`` and ``condition`` name the first rows; rows for which the condition is NULL are not
    chosen.  Each reference of ``along`` also takes the rows that refer to these first rows.  Rows
    are taken whole, repeated rows as often as stored, and a row that many refer to comes once.  A
    reference that finds no row in the source adds nothing and is counted as dangling.  One row per
    table, empty ones included: table_name, source_rows, subset_rows, dangling_rows.
    """
    wanted = {name: _Wanted(None, []) for name in tables}
    wanted[start].condition = condition
    for r in along:
        if r.parent != start:
            raise ValueError(f"{r.table}.{r.column} does not refer to {start}")
        wanted[r.table].values.append((r.column, _values(tables[start].where(condition), r.parent_column)))
    _select(tables, references, wanted)
    for name, _, _ in load_order(list(tables), [(r.table, r.parent) for r in references]):
        tgt.write_table(_chosen(tables[name], wanted[name]), target_dir, name)
    report = [spark.range(1).select(
        F.lit(name).alias("table_name"),
        df.select(F.count(F.lit(1))).scalar().alias("source_rows"),
        tgt.read_table(spark, target_dir, name).select(F.count(F.lit(1))).scalar().alias("subset_rows"),
        _dangling(spark, target_dir, name, references).alias("dangling_rows")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, report)
