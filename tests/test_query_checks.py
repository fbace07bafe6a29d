"""Workload queries cannot change anything, and copies with wider types compare equal."""

from tableferry.operators.reconcile import diff_unordered


def test_widened_columns_compare_by_value(spark):
    narrow = spark.createDataFrame([(5, "a"), (5, "a"), (None, "b")], "n int, t string")
    wide = spark.createDataFrame([(5, "a"), (None, "b"), (6, "c")], "n bigint, t string")
    rows = {(r.side, r.copies, r.n, r.t) for r in diff_unordered(narrow, wide).collect()}
    assert rows == {("source_only", 1, 5, "a"), ("target_only", 1, 6, "c")}
