"""Near-duplicate vectors: spherical k-means cells, blocked cosine products within them.

Equal vectors are compared once, with their number as weight.  Every vector belongs to the cell
of its nearest centroid.  It also visits each cell whose border (the plane between the two
centroids) is closer than half the distance of two vectors at the threshold: of any pair split by
a border, one of the two is that close, so no pair is missed.  In many dimensions that border region
covers most cells, though few pairs differ in just that direction.  The likely search therefore visits
a cell only if its border is as close as a pair at the threshold reaches across it in all but about
0.3% of directions.  Cells are cut into blocks, and one task compares two blocks, however large a cell
is.  Pairs are counted, not listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.components import connected_components
from tableferry.llm.storage import stored

SAMPLE = 20_000
CELL = 2_000
MOST_CELLS = 1_024
BLOCK = 2_048
DEVIATIONS = 3.0


def spherical_kmeans(vectors: np.ndarray, cells: int, steps: int = 12, seed: int = 1) -> np.ndarray:
    """Unit centroids of unit ``vectors``; cells that run empty restart at a random vector."""
    rng = np.random.default_rng(seed)
    centers = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(steps):
        home = np.argmax(vectors @ centers.T, axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1)
        lost = length < 1e-9
        sums[lost], length[lost] = vectors[rng.integers(len(vectors), size=int(lost.sum()))], 1.0
        centers = sums / length[:, None]
    return np.unique(centers, axis=0)


def _unit(column: pd.Series) -> np.ndarray:
    values = np.array(column.tolist(), np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _borders(unit: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, and its distance to the border of every other cell."""
    near = unit @ centers.T
    home = np.argmax(near, axis=1)
    apart = np.linalg.norm(centers[:, None] - centers[None], axis=2) if len(centers) < 64 else np.sqrt(
        np.maximum(0, 2 - 2 * centers @ centers.T))
    with np.errstate(divide="ignore", invalid="ignore"):
        gap = (near[np.arange(len(unit)), home][:, None] - near) / apart[home]
    gap[np.arange(len(unit)), home] = 0
    return home, gap


def _assign(centers, reach: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 4096):
                part = frame.iloc[at:at + 4096]
                home, gap = _borders(_unit(part["vector"]), centers.value)
                row, cell = np.nonzero(gap <= reach)
                yield pd.DataFrame({"node": part["node"].to_numpy()[row], "copies": part["copies"].to_numpy()[row],
                                    "vector": part["vector"].to_numpy()[row], "home": home[row], "cell": cell})
    return run


def _lowest_reachable(size: int, a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each of ``size`` vectors the smallest id it reaches over the links (a, b)."""
    low = ids.copy()
    while True:
        best = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, best)
        np.minimum.at(new, b, best)
        if (new == low).all():
            return low
        low = new


def _compare(centers, reach: float, threshold: float):
    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        cell, one, two, guests = key
        left = frame["side"].to_numpy() == 0
        right = ~left if guests or one != two else left
        unit, ids, copies = _unit(frame["vector"]), frame["node"].to_numpy(), frame["copies"].to_numpy()
        i, j = np.nonzero(unit[left] @ unit[right].T >= threshold)
        i, j = np.flatnonzero(left)[i], np.flatnonzero(right)[j]
        if guests and len(i):
            # Both may visit the other's cell; the lower-numbered cell then counts the pair.
            home = frame["home"].to_numpy()
            gap = _borders(unit[left], centers.value)[1]
            place = np.cumsum(left) - 1
            once = (home[j] > cell) | (gap[place[i], home[j]] > reach)
            i, j = i[once], j[once]
        elif one == two:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        used = links > 0
        return pd.DataFrame({"node": ids[used], "links": links[used].astype("int64"),
                             "low": _lowest_reachable(len(ids), i, j, ids)[used]})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, sample: int = SAMPLE, certain: bool = True) -> DataFrame:
    """One row per row of ``vectors`` (vec_id long, embedding array): vec_id, n_links, component_id, kept.

    Two vectors are linked if their cosine, in double precision, is at least ``threshold`` (above 0).
    ``n_links`` counts the rows linked to this one, ``component_id`` is the smallest vec_id it reaches
    over links, and ``kept`` is true where that is the row itself.  Null, empty and all-zero vectors
    and those that hold a null, NaN or infinity have no links.  Shorter vectors count as ended with
    zeros.  Rows repeated with one vec_id count as rows of their own.  Other columns are ignored.
    The centroids are fitted on at most about ``sample`` vectors; every vector is compared.  If
    ``certain``, every linked pair is found; its work grows with the square of the table in many
    dimensions.  Otherwise a pair may be missed where the border of two cells divides it and the
    difference of the two vectors points straight across.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = sound & F.exists("vector", lambda x: x != 0)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(longest) - F.size("vector"))))
    # Adding 0.0 turns -0.0 into 0.0, so that equal vectors have equal hashes.
    rows = rows.withColumn("vector", F.when(F.coalesce(sound, F.lit(False)), F.transform(padded, lambda x: x + F.lit(0.0))))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = (rows.where("vector is not null").groupBy("node")
                .agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("low_id")))
    distinct = stored(distinct, "vectors")
    total = distinct.count()
    alone = rows.select("vec_id", "node")
    if not total:
        return alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))

    share = min(1.0, sample / total)
    seen = distinct.where(F.pmod("node", F.lit(1_000_000)) <= int(share * 1_000_000)).select("vector").toPandas()
    cells = int(min(MOST_CELLS, max(1, round(total / CELL))))
    centers = spark.sparkContext.broadcast(
        spherical_kmeans(_unit(seen["vector"]), cells) if len(seen) else np.eye(1, longest))
    # The share of a random direction that lies along a given one has a deviation of 1 / sqrt(dimensions).
    across = 1.0 if certain else min(1.0, DEVIATIONS / longest ** 0.5)
    reach = across * float(np.sqrt(2 - 2 * threshold)) / 2 + 1e-9

    placed = stored(distinct.select("node", "copies", "vector").mapInPandas(
        _assign(centers, reach), "node long, copies long, vector array<double>, home int, cell int"), "cells")
    guest = (F.col("home") != F.col("cell")).cast("int").alias("guest")
    sizes = placed.groupBy("cell", guest).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    sizes = sizes.groupBy("cell").agg(F.max(F.when(F.col("guest") == 0, F.col("blocks"))).alias("own"),
                                      F.coalesce(F.max(F.when(F.col("guest") == 1, F.col("blocks"))), F.lit(0)).alias("others"))
    # One row per cell, of which there are at most MOST_CELLS.
    blocked = placed.join(F.broadcast(sizes.where("own is not null")), "cell")
    member = blocked.where("home = cell").withColumn("block", F.pmod(F.xxhash64("node", F.lit(7)), F.col("own")).cast("int"))
    visitor = blocked.where("home != cell").withColumn("block", F.pmod(F.xxhash64("node", F.lit(7)), F.col("others")).cast("int"))
    base = ["cell", "node", "copies", "vector", "home"]
    every = F.sequence(F.lit(0), F.col("own") - 1)
    within = member.withColumn("with", F.explode(every)).select(
        *base, F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"), F.lit(0).alias("guests"),
        (F.col("block") > F.col("with")).cast("int").alias("side"))
    hosts = member.where("others > 0").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("others") - 1))).select(
        *base, F.col("block").alias("one"), F.col("with").alias("two"), F.lit(1).alias("guests"), F.lit(0).alias("side"))
    guests = visitor.withColumn("with", F.explode(every)).select(
        *base, F.col("with").alias("one"), F.col("block").alias("two"), F.lit(1).alias("guests"), F.lit(1).alias("side"))
    found = (within.unionByName(hosts).unionByName(guests).groupBy("cell", "one", "two", "guests")
             .applyInPandas(_compare(centers, reach, threshold), "node long, links long, low long"))
    found = stored(found, "near")

    group = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (distinct.select("node", "copies", "low_id").join(group, "node", "left").join(links, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = known.groupBy("component").agg(F.min("low_id").alias("component_id"))
    named = known.join(lowest, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (alone.join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
