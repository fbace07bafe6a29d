"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.storage import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """``low`` for each ``u``: the smallest of its neighbours and itself."""
    return edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every linked node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours too.  Groups end as stars around their smallest
    node after a few passes, however long their chains were.  A node's minimum is combined
    before the shuffle, so a node with very many links does not burden one task.  Links with a
    null end and links of a node to itself say nothing and are skipped.  ``links`` is read twice.
    """
    n = links.count()
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links", n)
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_nearest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        large = stored(large, "links", n)
        joined = large.join(_nearest(large), "u")
        small = (joined.select(F.col("u"), F.col("low").alias("v"))
                 .unionByName(joined.select(F.col("v").alias("u"), F.col("low").alias("v")))
                 .where("u != v").distinct())
        edges = stored(small, "links", n)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
