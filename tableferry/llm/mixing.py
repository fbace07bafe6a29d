"""Mixing sources to target weights by repeating or thinning out their documents.

A source's rate is its target share of all words over the words it has.  Each document is taken
floor(rate) times, and once more if a number hashed from its id and a seed is below the fraction.
Every source uses that one of several fixed seeds whose draws come nearest to its target, so
reruns agree and small sources do not stray far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.storage import stored
from tableferry.llm.words import WORD_PATTERN
from tableferry.operators.ordering import global_positions

MOST = 3
SEEDS = 32


def word_count(text: str) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _copies(seed: Column | int) -> Column:
    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed) if isinstance(seed, int) else seed), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).cast("long")


def source_rates(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = MOST) -> DataFrame:
    """One row per source of ``sized`` (doc_id, source, size): source_size, target, rate, seed.

    Sources in code-point order, null last, take the ``weights`` in turn and share the sum of all
    sizes by them.  A target stops at ``most`` times its source's size; what is left over is shared
    again by weight until no source is above.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = global_positions(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = stored(place.withColumn("weight", weight.cast("double")).drop("place"), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    full, unit, capped = F.col("source_size") * most, 0.0, -1
    while True:
        over = F.col("weight") * unit > full
        row = sources.agg(F.count_if(over).alias("n"), F.coalesce(F.sum(F.when(over, full)), F.lit(0.0)).alias("used"),
                          F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).alias("open")).first()
        if row.n == capped or not row.open:
            break
        capped, unit = row.n, (total - row.used) / row.open
    target = F.least(full, F.col("weight") * unit).cast("double")
    rated = sources.withColumn("target", target).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0))

    drawn = _with_rates(sized, rated).groupBy("source").agg(
        *[F.sum(F.col("size") * _copies(k)).alias(f"taken_{k}") for k in range(SEEDS)])
    best = F.least(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS)])
    drawn = drawn.withColumnRenamed("source", "_source")
    return stored(rated.join(drawn, F.col("source").eqNullSafe(F.col("_source")))
                  .select("source", "source_size", "target", "rate", best["seed"].alias("seed")), "rates")


def _with_rates(sized: DataFrame, rates: DataFrame) -> DataFrame:
    rates = rates.withColumnRenamed("source", "_source")
    return sized.join(rates, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mixture(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = MOST) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source, text): doc_id, size, source_size, target, taken, copies.

    ``size`` is the number of words (null or empty text: 0) and ``taken`` the words that the mix takes
    of this document, repeats counted.  Null is a source of its own.  Repeated rows draw alike.
    Other columns are ignored.
    """
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count("text").alias("size")), "sizes")
    return (_with_rates(sized, source_rates(sized, weights, most)).withColumn("copies", _copies(F.col("seed")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = MOST) -> DataFrame:
    """``docs`` with every document as many times as the mix takes it, all columns kept."""
    columns = docs.columns
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count("text").alias("size"))
    rates = source_rates(stored(sized, "sizes"), weights, most).select(F.col("source").alias("_source"), "rate", "seed")
    whole = docs.select(F.struct(*columns).alias("_row"), "doc_id", F.col("source").cast("string").alias("source"), word_count("text").alias("size"))
    taken = whole.join(rates, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", _copies(F.col("seed")))
    return taken.where("_copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")
