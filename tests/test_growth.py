"""Work and traffic that must not grow faster than the tables."""

from pathlib import Path

from pyspark.sql import functions as F

from tableferry.jobs import conforming, reconciling, workloads
from tableferry.jobs.common import catalog, table
from tableferry.llm import repeated_lines
from tableferry.operators import reconcile
from tableferry.streaming.inspections import stream_load_inspections


def plan(df) -> str:
    """The optimized plan with every column written out."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.debug.maxToStringFields", "100000")
    try:
        return df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        conf.unset("spark.sql.debug.maxToStringFields")


def test_reconciling_counts_rows_without_fetching_them(spark, sf):
    assert "first(" not in plan(reconciling.reconcile_frpm_load(spark, sf))
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "n int, t string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (2, "x"), (4, "y")], "n int, t string")
    assert tuple(reconcile.count_differences(a, b).first()) == (2, 3)


def test_custom_code_report_fetches_no_rows(spark, sf):
    assert "first(" not in plan(conforming.custom_transform(spark, sf))


def test_queries_of_a_workload_do_not_broadcast_tables(spark, sf):
    session = workloads.query_session(spark)
    workloads.register_views(session, sf)
    df = session.sql("SELECT s.County, f.CDSCode FROM schools s JOIN frpm f ON s.CDSCode = f.CDSCode")
    df.collect()
    assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_a_batch_adds_one_file_per_block_of_ids(spark, sf, scratch):
    table(spark, sf, "inspections").withColumn("inspection_id", F.col("inspection_id") * 1000).repartition(3).write.parquet(f"{scratch}/in")
    stream_load_inspections(spark, f"{scratch}/in", table(spark, sf, "schools"), catalog(spark, sf), f"{scratch}/target", f"{scratch}/ckpt",
                            batch_bytes=1 << 30)
    folders = list(Path(f"{scratch}/target/_seen_ids/inspections").glob("*/*"))
    assert folders and {f.name for f in folders} == {"tableferry_load_id=batch-000000000000"}
    assert all(len(list(f.glob("*.parquet"))) == 1 for f in folders)


def test_profiles_are_compared_cell_by_cell(spark, sf):
    # No single step may hold the comparisons of all columns, which Spark could not compile.
    assert max(map(len, plan(reconciling.values_equal(spark, sf)).splitlines())) < 100_000


def test_a_text_is_searched_once_for_all_its_repeated_lines(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(repeated_lines, "stored", lambda df, name: plans.append(plan(df)) or df)
    repeated_lines.repeated_runs(spark.createDataFrame([(1, "One line. Another line.")], "doc_id long, text string"))
    above, _, _ = plans[0].partition("Generate")
    assert "text#" not in above
    assert sum("split(" in line for line in plans[0].splitlines()) == 1
