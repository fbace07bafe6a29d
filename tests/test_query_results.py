"""When two query results count as equal, and which answers survive a migration."""

from __future__ import annotations

import os

import pytest

from tableferry.jobs import workloads
from tableferry.operators.results import difference, orders_rows, run_query


def values(rows: str) -> str:
    return f"SELECT * FROM (VALUES {rows})"


@pytest.mark.parametrize("first, second, profile, equal", [
    ("(1, 'a'), (2, 'b')", "(2, 'b'), (1, 'a')", "abs6", True),
    ("(1, 'a'), (1, 'a'), (2, 'b')", "(1, 'a'), (2, 'b'), (2, 'b')", "abs6", False),
    ("(5, 'a')", "('5', 'a')", "abs6", True),
    ("(0.49999949e0, 'a'), (7e0, 'b')", "(7e0, 'b'), (0.4999996e0, 'a')", "abs6", True),  # across a rounding edge
    ("(0.4999e0, 'a')", "(0.4998e0, 'a')", "abs6", False),
    ("(10000e0, 'a')", "(10000.5e0, 'a')", "rel4", True),
    ("(1, 'Name')", "(1, 'NAME')", "abs9", True),
    ("(1, 'Name')", "(1, 'NAME')", "abs6", False),
    ("(true, 'a')", "(1, 'a')", "abs9_bool", True),
    ("(true, 'a')", "(1, 'a')", "abs9", False),
    ("(true, 'a')", "(1, 'a')", "abs6", True),
    ("(5, 'a')", "('5.0', 'a')", "typed6", False),
    ("(1e-7, 'a')", "(0e0, 'a')", "typed6", True),
    ("(NULL, 'a')", "('', 'a')", "abs6", False),
    ("('x', NULL), (NULL, 'x')", "(NULL, 'x'), ('x', NULL)", "abs6", True),
    ("('x', NULL)", "(NULL, 'x')", "abs6", False),
])
def test_equal_results(spark, first, second, profile, equal):
    (a, _), (b, _) = run_query(spark, values(first)), run_query(spark, values(second))
    assert (difference(a, b, profile) is None) == equal


def test_order_counts_when_the_query_asks_for_it(spark):
    rows = "SELECT id FROM range(40)"
    up, down, none = (run_query(spark, q)[0] for q in (f"{rows} ORDER BY id", f"{rows} ORDER BY id DESC", rows))
    assert difference(up, up, "abs6") is None
    assert difference(up, down, "abs6") == "values differ, first in row 1"
    assert difference(none, down, "abs6") is None


@pytest.mark.parametrize("sql, ordered", [
    ("SELECT 1 ORDER BY 1", True), ("select rank() over (order by a) from t", False), ("SELECT 'order by' FROM t", False),
    ("SELECT * FROM (SELECT a FROM t ORDER BY (a)) x", False), ("SELECT a FROM t -- order by a", False), ("SELECT f(g(a)) FROM t\norder  by f(a) LIMIT 3", True)])
def test_which_queries_order_their_rows(sql, ordered):
    assert orders_rows(sql) == ordered


def test_migration_with_queries(spark, odd):
    rows = workloads.migrate_with_queries(spark, odd).collect()
    given = {r.question_id for r in spark.read.parquet(os.path.join(odd, "workload_spark.parquet")).collect()}
    assert {r.question_id for r in rows} == given and len(rows) == len(given)
    assert {"same", "source_failed"} <= {r.verdict for r in rows} <= {"same", "changed", "source_failed"}
    assert all(r.source_rows == r.target_rows for r in rows if r.verdict == "same")
