"""Does a top-k report give the same answer after migration?

The five customers with the highest order value in each market segment are
ranked on the source tables and again after ``customer`` and ``orders``
went through a CSV snapshot and were conformed to MySQL types.  Each source
row says whether the copy gave the same rank and value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.jobs.common import table
from tableferry.operators.ordering import top_k_per_group
from tableferry.plans.conform import conform_to_target
from tableferry.session import work_dir
from tableferry.sources import snapshot

FLAGSHIP_TOPK_SQL = """
WITH v AS (
  SELECT c.c_custkey, c.c_mktsegment, sum(CAST(o.o_totalprice AS DECIMAL(38,2))) AS order_value
  FROM customer c JOIN orders o ON o.o_custkey = c.c_custkey
  GROUP BY c.c_custkey, c.c_mktsegment),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY c_mktsegment ORDER BY order_value DESC) AS INTEGER) AS rank FROM v)
SELECT c_mktsegment, rank, c_custkey, order_value, true AS matches FROM r WHERE rank <= 5
"""


def top_customers(customer: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """Per segment, customers whose order value ranks at most ``k`` (ties kept).

    Orders are summed per customer before the join (map-side combined), so
    the join's sides are one row per customer.
    """
    value = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.sum(F.col("o_totalprice").cast("decimal(38,2)")).cast("decimal(38,2)").alias("order_value"))
    ranked_input = customer.select("c_custkey", "c_mktsegment").join(value, "c_custkey")
    top = top_k_per_group(ranked_input, ["c_mktsegment"], [F.col("order_value").desc()], k, rank_name="rank")
    return top.select("c_mktsegment", F.col("rank").cast("int"), "c_custkey", "order_value")


def topk_roundtrip(spark: SparkSession, customer: DataFrame, orders: DataFrame, folder: str,
                   target: str = "mysql") -> DataFrame:
    """The ranking on the source beside the ranking after a CSV snapshot and conform to ``target``."""
    snapshot.write_csv_snapshot(customer, f"{folder}/customer")
    snapshot.write_csv_snapshot(orders, f"{folder}/orders")
    c2 = conform_to_target(snapshot.read_csv_snapshot(spark, f"{folder}/customer"), target)
    o2 = conform_to_target(snapshot.read_csv_snapshot(spark, f"{folder}/orders"), target)
    source = top_customers(customer, orders)
    copy = top_customers(c2, o2).select("c_custkey", F.col("rank").alias("copy_rank"),
                                        F.col("order_value").alias("copy_value"))
    same = (F.col("rank") == F.col("copy_rank")) & (F.col("order_value") == F.col("copy_value"))
    return source.join(copy, "c_custkey", "left").select(
        "c_mktsegment", "rank", "c_custkey", "order_value", F.coalesce(same, F.lit(False)).alias("matches"))


def flagship_topk_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five customers per segment before and after a CSV snapshot and MySQL conform."""
    folder = work_dir(spark, "flagship_topk_roundtrip")
    return topk_roundtrip(spark, table(spark, source_dir, "customer"), table(spark, source_dir, "orders"), folder)
