"""Jobs over the query workload: reading, extracting, running and verifying queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.jobs.common import catalog, table
from tableferry.operators.verdicts import compare_databases, run_queries, verify_workload as verify
from tableferry.plans.conform import MYSQL_CLEANING, conform_to_target
from tableferry.session import work_dir
from tableferry.sources import workload as wl
from tableferry.sources.target import read_table, write_table

SCHOOL_TABLES = ("schools", "frpm", "satscores")

READ_WORKLOAD_SQL = r"""
SELECT question_id, source_query FROM workload
WHERE regexp_matches(source_query, '[^\s]')
"""


def read_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The workload without empty or blank queries; invalid SQL is kept for later verdicts."""
    return wl.keep_runnable(table(spark, source_dir, "workload"))


EXTRACT_WORKLOAD_SQL = """
SELECT question_id, question, coalesce(evidence, '') AS evidence, SQL AS source_query,
       coalesce(difficulty, '') AS difficulty
FROM bench_questions WHERE db_id = 'state_schools'
"""


def extract_workload(spark: SparkSession, source_dir: str, db_id: str = "state_schools") -> DataFrame:
    """One database's questions from the benchmark file, written as a workload file with counts."""
    out = work_dir(spark, "extract_workload")
    extracted = wl.extract_workload(table(spark, source_dir, "bench_questions"), db_id)
    extracted.write.mode("overwrite").parquet(f"{out}/extracted")
    back = spark.read.parquet(f"{out}/extracted")
    wl.write_workload_csv(back, f"{out}/workload.csv")
    wl.count_by_difficulty(back).coalesce(1).write.mode("overwrite").json(f"{out}/difficulty_counts")
    return back


def register_views(spark: SparkSession, source_dir: str, names=SCHOOL_TABLES) -> None:
    """Register the school tables under their names so workload SQL can run against them."""
    for name in names:
        table(spark, source_dir, name).createOrReplaceTempView(name)


def query_session(spark: SparkSession) -> SparkSession:
    """A session of its own for a workload's queries, with its own views.

    Its joins do not send tables to the Spark driver to hand them out: small as each may be, a workload has many.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        session.conf.set(name, "-1")
    return session


def scan_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every workload query against the school tables; a failure is an error value with zero rows."""
    session = query_session(spark)
    register_views(session, source_dir)
    texts = [(r["question_id"], r["source_query"])  # query texts only
             for r in wl.keep_runnable(table(spark, source_dir, "workload_spark")).collect()]
    rows = [(qid, err is None, err, result.columns if result else None, result.rows if result else 0)
            for qid, result, err in run_queries(session, texts)]
    return spark.createDataFrame(rows, "question_id string, ok boolean, error string, columns int, row_count bigint")


def verify_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict per workload query and target from the candidates, run on the school tables."""
    session = query_session(spark)
    register_views(session, source_dir)
    return verify(session, wl.keep_runnable(table(spark, source_dir, "workload_spark")),
                  table(spark, source_dir, "candidates_spark"))


def migrate_with_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate the school tables to MySQL types and say which answers of the workload survive it.

    Source and target tables are views of the same names in two sessions.  Every row is loaded, whatever its keys, in
    its stored place, so an answer changes only if a value did.
    """
    out, known = work_dir(spark, "migrate_with_queries"), catalog(spark, source_dir)
    source, target = query_session(spark), query_session(spark)
    register_views(source, source_dir)
    for name in SCHOOL_TABLES:
        write_table(conform_to_target(table(spark, source_dir, name), "mysql", known.table(name), **MYSQL_CLEANING), f"{out}/target", name)
        read_table(target, f"{out}/target", name).createOrReplaceTempView(name)
    verdicts = compare_databases(source, target, table(spark, source_dir, "workload_spark"))
    verdicts.coalesce(1).write.json(f"{out}/verdicts")
    return spark.read.schema(verdicts.schema).json(f"{out}/verdicts")
