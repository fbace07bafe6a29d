"""Similarity join of documents on the Jaccard similarity of their word shingles.

The distinct shingles of the corpus are put in one global order: rare ones first, by hash
within a class of frequency.  Two uses are made of it:

* Each set posts its first shingles in that order, just so many that an alike set cannot lack them
  all.  Sets that share a posting are candidates.
* The order is cut into fragments.  For a candidate pair the shingles in common are counted in
  each fragment separately, and the counts are summed per pair.

Documents with equal sets form one class and are compared once.  Large groups of near copies
are first joined through three leaders per posted shingle; only sets that are still apart are then
paired with each other.  Once the groups are known, the links inside each are counted block by block.

No pair at or above the threshold is missed; the only approximation is that shingles and sets are
told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.components import connected_components
from tableferry.llm.storage import stored
from tableferry.llm.words import hashed_words, mix, shingles, text_bytes

WIDTH = 5
PERCENT = 75
SPARE_POSTINGS = 4
FRAGMENTS = 4
COUNTER_BITS = 18
FILTER_BITS = 24
BLOCK_SHINGLES = 1 << 20
SET_OVERHEAD = 1000
MATRIX_COLUMNS = 4096
SLICE_ROWS = 500
DOCS_PER_FILE = 5000


def _sets(texts: list, width: int) -> Iterator[np.ndarray]:
    for words in hashed_words(texts):
        grams = np.sort(shingles(words, width))
        yield grams[np.diff(grams, prepend=~grams[:1]) != 0]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few texts at a time, as their sets take several times the memory of the texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _set_id(grams: np.ndarray) -> int:
    """One hash for a whole set, given in order."""
    return int.from_bytes(blake2b(grams, digest_size=8).digest(), "little", signed=True)


def _describe(width: int):
    """Rows (doc_id, text_id, set_id, n) of documents; rows (null, null, counter, n) with the task's shingle counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in _slices(batches):
            ids, sizes = [], []
            for grams in _sets(text_bytes(batch, "text"), width):
                sizes.append(len(grams))
                ids.append(_set_id(grams) if len(grams) else None)
                np.add.at(counts, (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array([False] * len(ids))], ["doc_id", "text_id", "set_id", "n", "counter"])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.int64()), pa.array(used), pa.array(counts[used]),
             pa.array(np.ones(len(used), bool))], ["doc_id", "text_id", "set_id", "n", "counter"])
    return run


def _frequency_classes(counters: DataFrame) -> np.ndarray:
    """Class of every counter: 0 for ordinary shingles, higher for ever more frequent ones.

    The table has a fixed size whatever the corpus.  A counter holds many shingles; what exceeds
    their usual sum by over six standard deviations is due to a frequent one.
    """
    rows = counters.groupBy("set_id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNTER_BITS)
    counts[rows["set_id"].to_numpy()] = rows["n"].to_numpy()
    usual = np.median(counts)
    excess = (counts - usual) / (6 * np.sqrt(usual) + 20)
    return np.where(excess < 1, 0, 1 + np.log(np.maximum(excess, 1)) / np.log(4)).astype(np.uint8)


def _least_shared(total, common, posted):
    """Postings that a set shares with another at least: of its ``total`` shingles ``common`` are in both, ``posted`` are looked at."""
    return np.maximum(0, posted - (total - common))


def _spare(n, percent: int):
    """Shingles that an alike set can lack of a set of ``n``."""
    return n - (percent * n + 99) // 100


def _postings(width: int, percent: int, classes):
    def chosen(grams: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        kind = classes.value[(grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
        rare, spare = grams[kind == 0], _spare(len(grams), percent)
        if len(rare) > spare:
            return len(rare), rare[:spare + SPARE_POSTINGS], grams[:0]
        # Only such sets can be alike without a rare shingle in common.
        frequent = grams[kind > 0][np.argsort(kind[kind > 0], kind="stable")]
        return len(rare), rare, frequent[:spare + 1 - len(rare)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # equal sets post once per task
        for batch in _slices(batches):
            rows = []
            for grams in _sets(text_bytes(batch, "text"), width):
                set_id = _set_id(grams) if len(grams) else None
                if set_id is not None and set_id not in seen:
                    seen.add(set_id)
                    rare, posted, frequent = chosen(grams)
                    rows.append((set_id, len(grams), rare, posted.view(np.int64), frequent.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2))],
                ["set_id", "n", "rare", "grams", "frequent"])
    return run


def _mixed(posted: DataFrame, column: str) -> DataFrame:
    """The postings of shingles for which ``column`` has more than one value."""
    meeting = Window.partitionBy("gram")
    return (posted.withColumns({"low": F.min(column).over(meeting), "high": F.max(column).over(meeting)})
            .where("low != high").drop("low", "high"))


def _may_be_alike(percent: int, na, ra, nb, rb, frequent):
    """Whether two sets that meet in a shingle can be alike, by their sizes and numbers of rare shingles."""
    # Alike sets share so many rare shingles, even if all their frequent ones are in common.  Where both post
    # frequent shingles they post all their rare ones, and need to meet in a frequent one only if none are shared.
    shared = F.ceil(percent * (na + nb) / (100 + percent)) - F.least(na - ra, nb - rb)
    return (nb * percent <= na * 100) & (na * percent <= nb * 100) & (~frequent | (shared <= 0))


def _meetings(posted: DataFrame, percent: int) -> DataFrame:
    """The postings that sets share, each with the leaders of its shingle that the set is to be compared with.

    Every pair of a leader and another set is listed once for a shingle.  ``open`` tells that there are also
    pairs without a leader.  All this is found where the postings of a shingle meet, so they are shuffled once.
    """
    # Most shingles are in one set only.
    posted = _mixed(posted, "set_id").distinct()
    meeting = Window.partitionBy("gram")
    # The set with the fewest rare shingles is the likely model of a group of edited copies.
    one = F.struct("set_id", "n", "rare")
    posted = (posted.withColumns({"low": F.min(one).over(meeting), "high": F.max(one).over(meeting), "sets": F.count(F.lit(1)).over(meeting),
                                  "model": F.min(F.struct("rare", one.alias("one"))).over(meeting)})
              .withColumn("leads", F.array_distinct(F.array("low", "high", "model.one"))))
    leads = F.exists("leads", lambda lead: lead["set_id"] == F.col("set_id"))
    other = F.filter("leads", lambda lead: (lead["set_id"] != F.col("set_id")) & (~F.col("is_lead") | (lead["set_id"] < F.col("set_id")))
                     & _may_be_alike(percent, lead["n"], lead["rare"], F.col("n"), F.col("rare"), F.col("frequent")))
    return (posted.withColumns({"is_lead": leads, "open": F.col("sets") - F.size("leads") > 1})
            .select("gram", "set_id", "n", "rare", "frequent", "open", other.alias("leads")))


def _promising(percent: int):
    """Of pairs with their number of rare postings in common and their sizes, those that may reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, na, nb, ra, rb = (batch.column(k).to_numpy() for k in range(2, 7))
            common = -(-percent * (na + nb) // (100 + percent))
            needed = [_least_shared(n, common, np.minimum(r, _spare(n, percent) + SPARE_POSTINGS)) for n, r in ((na, ra), (nb, rb))]
            yield batch.select([0, 1]).filter(pa.array(shared >= np.minimum(*needed)))
    return run


def _wanted_sets(docs: DataFrame, first: DataFrame, wanted: DataFrame):
    """Documents (text_id, text) and a filter of fixed size for those whose set is ``wanted``.

    The filter spares shuffling all texts; what it lets through by chance is dropped by a join with ``wanted``.
    """
    place = F.col("text_id").bitwiseAND((1 << FILTER_BITS) - 1)
    words = (first.join(wanted, "set_id", "left_semi").select(place.alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return docs.select("text_id", "text"), docs.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def _read_sets(batches: Iterator[pa.RecordBatch], width: int, wanted) -> Iterator[list[np.ndarray]]:
    """The sets of the wanted texts of each batch; equal texts are read once per task."""
    seen = set()
    for batch in _slices(batches):
        place = batch.column(0).to_numpy() & ((1 << FILTER_BITS) - 1)
        batch = batch.filter(pa.array((wanted.value[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1))
        new = []
        for text_id in batch.column(0).to_pylist():
            new.append(text_id not in seen)
            seen.add(text_id)
        yield [grams for grams in _sets(text_bytes(batch.filter(pa.array(new, pa.bool_())), "text"), width) if len(grams)]


def _fragments(width: int, wanted):
    """The sets of wanted documents cut along the global order of hashes: rows (set_id, n, fragment, grams)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _read_sets(batches, width, wanted):
            ids, sizes, parts, values = [], [], [], []
            for grams in sets:
                cuts = np.searchsorted(grams, [np.uint64((k << 64) // FRAGMENTS) for k in range(1, FRAGMENTS)])
                for k, part in enumerate(np.split(grams, cuts)):
                    if len(part):
                        ids.append(_set_id(grams))
                        sizes.append(len(grams))
                        parts.append(k)
                        values.append(part.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(parts, pa.int32()),
                 pa.array(values, pa.list_(pa.int64()))], ["set_id", "n", "fragment", "grams"])
    return run


def _linked(pairs: DataFrame, docs: DataFrame, first: DataFrame, width: int, percent: int) -> DataFrame:
    """Of the candidate ``pairs`` (a, b), those whose exact similarity reaches the threshold."""
    wanted = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    # All joins are on set and fragment, so that the fragments are shuffled once and read from there by each.
    each = F.explode(F.lit(list(range(FRAGMENTS))))
    texts, chosen = _wanted_sets(docs, first, wanted)
    parts = (texts.mapInArrow(_fragments(width, chosen), "set_id long, n long, fragment int, grams array<long>")
             .join(wanted.withColumn("fragment", each), ["set_id", "fragment"], "left_semi").dropDuplicates(["set_id", "fragment"]))
    pairs = pairs.withColumn("fragment", each)
    a = parts.select(F.col("set_id").alias("a"), F.col("n").alias("na"), "fragment", F.col("grams").alias("ga"))
    b = parts.select(F.col("set_id").alias("b"), F.col("n").alias("nb"), "fragment", F.col("grams").alias("gb"))
    partial = (pairs.join(a, ["a", "fragment"]).join(b, ["b", "fragment"])
               .select("a", "b", "na", "nb", "fragment", F.size(F.array_intersect("ga", "gb")).alias("common")))
    common = partial.groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("common"))
    return common.where(100 * F.col("common") >= percent * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b")


def _whole_sets(width: int, wanted):
    """The sets of wanted documents: rows (set_id, grams)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _read_sets(batches, width, wanted):
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(g) for g in sets], pa.int64()),
                                              pa.array([g.view(np.int64) for g in sets], pa.list_(pa.int64()))], ["set_id", "grams"])
    return run


def _links_between_blocks(percent: int):
    """For the sets of two blocks of a group (or of one), the documents in the other block that each is alike to."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        grams, copies, block = (rows.column(c).combine_chunks() for c in ("grams", "copies", "block"))
        copies, block = copies.to_numpy(), block.to_numpy()
        sizes = grams.value_lengths().to_numpy().astype(np.int64)
        low, high = (np.flatnonzero(block == k.as_py()) for k in key[1:])
        _, column, times = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner, met = np.repeat(np.arange(len(sizes)), sizes), times[column] > 1
        owner, column = owner[met], (np.cumsum(times > 1) - 1)[column[met]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(low), len(high)), np.int64)
        starts = np.arange(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS)
        for start, a, b in zip(starts, np.searchsorted(column, starts), np.searchsorted(column, starts + MATRIX_COLUMNS)):
            holds = np.zeros((len(sizes), MATRIX_COLUMNS), np.float32)
            holds[owner[a:b], column[a:b] - start] = 1
            common += (holds[low] @ holds[high].T).astype(np.int64)
        alike = 100 * common >= percent * (sizes[low][:, None] + sizes[high][None, :] - common)
        found = np.zeros(len(sizes), np.int64)
        if key[1] == key[2]:
            np.fill_diagonal(alike, False)
        else:
            found[high] = copies[low] @ alike
        found[low] = alike @ copies[high]
        return pa.table({"set_id": rows.column("set_id"), "found": pa.array(found)})
    return run


def _count_links(known: DataFrame, docs: DataFrame, n_docs: int, width: int, percent: int) -> DataFrame:
    """``set_id`` and ``n_links`` for the sets ``known`` with their component: other documents alike to one with this set.

    In a component of one or two sets all documents are linked.  Larger ones are cut into blocks of bounded size,
    and every two blocks are compared in a task of their own.
    """
    spread = F.ceil(F.sum(F.col("n") + SET_OVERHEAD) / BLOCK_SHINGLES).cast("int").alias("blocks")
    groups = known.groupBy("component").agg(F.count(F.lit(1)).alias("sets"), F.sum("copies").alias("members"), spread)
    placed = stored(known.join(groups, "component").select("set_id", "text_id", "copies", "component", "sets", "members", "blocks"), "groups", n_docs)
    large = placed.where("sets > 2").withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))
    texts, chosen = _wanted_sets(docs, large, large.select("set_id"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    compared = (texts.mapInArrow(_whole_sets(width, chosen), "set_id long, grams array<long>").dropDuplicates(["set_id"])
                .join(large, "set_id").select("set_id", "grams", "copies", "component", "block", other)
                .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other"))
    found = compared.groupBy("component", "low", "high").applyInArrow(_links_between_blocks(percent), "set_id long, found long")
    found = found.groupBy("set_id").agg(F.sum("found").alias("found"))
    return (placed.join(found, "set_id", "left")
            .select("set_id", F.when(F.col("sets") > 2, F.col("found") + F.col("copies")).otherwise(F.col("members")).alias("n_links"))
            .withColumn("n_links", F.col("n_links") - 1))


def _grouped(docs: DataFrame, width: int, percent: int, count_links: bool) -> tuple[DataFrame, int]:
    """See ``near_duplicates``; ``n_links`` only on demand.  Also returns the number of documents."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    described = stored(docs.mapInArrow(_describe(width), "doc_id long, text_id long, set_id long, n long, counter boolean"), "sets")
    rows = described.where("not counter").drop("counter")
    n_docs = rows.count()
    first = stored(rows.where("set_id is not null").groupBy("set_id")
                   .agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_id"))).alias("chief"), F.min("text_id").alias("text_id"),
                        F.first("n").alias("n"), F.count(F.lit(1)).alias("copies")), "classes", n_docs)

    classes = spark.sparkContext.broadcast(_frequency_classes(described.where("counter")))
    posted = (docs.mapInArrow(_postings(width, percent, classes), "set_id long, n long, rare long, grams array<long>, frequent array<long>")
              .select("set_id", "n", "rare", F.explode(F.concat(*[F.transform(c, lambda g: F.struct(g.alias("gram"), F.lit(c == "frequent").alias("frequent")))
                                                                          for c in ("grams", "frequent")])).alias("posting"))
              .select("posting.gram", "set_id", "n", "rare", "posting.frequent"))
    # Postings are by far the most rows.  They are gathered into few files without another shuffle.
    posted = stored(_meetings(posted, percent).coalesce(1 + n_docs // DOCS_PER_FILE), "postings")

    def candidates(met: DataFrame) -> DataFrame:
        """Pairs (a, b) that share enough postings, of rows with one shared posting each."""
        return (met.groupBy("a", "b").agg(F.count_if(~F.col("frequent")).alias("shared"), *(F.max(c).alias(c) for c in ("na", "nb", "ra", "rb")))
                .mapInArrow(_promising(percent), "a long, b long"))

    met = (posted.select("frequent", F.col("set_id").alias("b"), F.col("n").alias("nb"), F.col("rare").alias("rb"), F.explode("leads").alias("lead"))
           .select("*", F.col("lead.set_id").alias("a"), F.col("lead.n").alias("na"), F.col("lead.rare").alias("ra")))
    turned = {x: F.when(F.col("a") < F.col("b"), F.col(x)).otherwise(F.col(y)) for x, y in (("a", "b"), ("b", "a"), ("na", "nb"), ("nb", "na"), ("ra", "rb"), ("rb", "ra"))}
    pairs = candidates(met.select("frequent", *(c.alias(x) for x, c in turned.items())))
    judged = stored(pairs, "pairs", n_docs)
    near = stored(_linked(judged, docs, first, width, percent), "near", n_docs)

    # Two sets that always met through a leader have been judged by all that they share.
    group = connected_components(near)
    apart = (posted.drop("leads").withColumn("open", F.max("open").over(Window.partitionBy("set_id"))).where("open").drop("open")
             .join(group.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    apart = stored(_mixed(apart, "component").coalesce(1 + n_docs // DOCS_PER_FILE), "apart")
    left = apart.withColumnsRenamed({"set_id": "a", "n": "na", "rare": "ra", "component": "ca"})
    right = apart.withColumnsRenamed({"set_id": "b", "n": "nb", "rare": "rb", "component": "cb"})
    met = left.join(right, ["gram", "frequent"]).where("a < b and ca != cb")
    rest = candidates(met.where(_may_be_alike(percent, *map(F.col, ("na", "ra", "nb", "rb", "frequent"))))).join(judged, ["a", "b"], "left_anti")
    links = near.unionByName(_linked(stored(rest, "pairs", n_docs), docs, first, width, percent))
    group = connected_components(stored(links, "near", n_docs)).withColumnRenamed("node", "set_id")
    known = first.join(group, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = known.groupBy("component").agg(F.min("chief").alias("lead"), F.sum("copies").alias("members")).where("members > 1")
    named = known.join(lowest, "component").select("set_id", "lead")
    links = [F.lit(None).cast("long").alias("n_links")]
    if count_links:
        named = _count_links(known, docs, n_docs, width, percent).join(named, "set_id", "left")
        links = [F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")]
    found = (rows.join(named, "set_id", "left")
             .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("lead.doc_id", "doc_id").alias("component_id"), *links, "text_id",
                     F.coalesce((F.col("doc_id") == F.col("lead.doc_id")) & (F.col("text_id") == F.col("lead.text_id")), F.lit(True)).alias("kept")))
    return found, n_docs


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text): doc_id, n_shingles, component_id, n_links, text_id, kept.

    ``component_id`` is the smallest doc_id that a document reaches over pairs whose shingle sets
    overlap by at least ``percent`` of their union; ``n_links`` counts the other documents that
    overlap so much with it, copies included; ``kept`` is true for the document that stands for its group.  ``text_id``,
    a hash, tells apart texts that share a doc_id; one of them stands for the group.
    A null or empty text has no shingles and no links; a text below ``width`` words is one shingle.
    Of repeated rows with one doc_id all are returned alike.  A null doc_id is carried along and
    never stands for a group.  Other columns are ignored.
    """
    return _grouped(docs, width, percent, count_links=True)[0]


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of every group of near duplicates, all columns kept.

    Texts are judged one by one, also where they share a doc_id.  Of rows repeated with one doc_id
    and text, one stays.  Rows without a doc_id and texts without words all stay.
    """
    found, n_docs = _grouped(docs, width, percent, count_links=False)
    judged = (found.where("doc_id is not null and n_shingles > 0")
              .groupBy(F.col("doc_id").alias("_judged_doc"), F.col("text_id").alias("_judged_text"))
              .agg(F.first("kept").alias("_judged_kept"), F.count(F.lit(1)).alias("_judged_rows")))
    judged = stored(judged.where("not _judged_kept or _judged_rows > 1"), "judged", n_docs)
    same = (F.col("doc_id") == F.col("_judged_doc")) & (F.xxhash64("text") == F.col("_judged_text"))
    repeated = docs.join(judged.where("_judged_kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(judged, same, "left_anti").unionByName(repeated)
