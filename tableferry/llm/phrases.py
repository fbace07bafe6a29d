"""Phrases whose words stand together more often than apart, per language.

Every place of a text is counted as the up to four words that start there, in a shallow tree: its first level are
pairs of words, each with a container of what follows.  Tasks write containers out whole, as sorted runs, to the shard
of their pair, where they are merged; the container of a frequent pair is burst, one for each third word.  A phrase's
count is then the sum over its subtree.  Words that are too rare for any phrase end it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.repeated_passages import _codec, _pack, _slices, _unpack
from tableferry.llm.spans import Reading, Words, among, changes, frequent_runs, rounds, runs, words
from tableferry.llm.storage import stored
from tableferry.llm.words import mix
from tableferry.operators.ordering import top_k_per_group

READING = Reading(blanks=b"\x20\x09", ends=b".,;:!?\x0A\x0B\x0C\x0D", fold=True)
LONGEST = 4
LISTED_WORDS = 1_000_000
SHARD_PLACES = 1_500_000
UNLISTED = np.uint64(1 << 63)
TOKENS = ["t0", "t1", "t2", "t3"]


def _word_hashes(w: Words, langs: list[str]) -> np.ndarray:
    """Word hashes that differ between languages; ``langs`` has the language of every text."""
    salt = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(langs)}
    return mix(w.hash ^ np.array([salt[x] for x in langs], np.uint64)[w.text])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every word by language; the empty word stands for all of them."""
    for batch in batches:
        for rows, texts in rounds(batch, "text"):
            langs = batch.column(0)[rows].to_pylist()
            w = words([t and t.lower() for t in texts], READING)
            _, at, n = np.unique(_word_hashes(w, langs), return_index=True, return_counts=True)
            size = w.end[at] - w.start[at]
            offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            text = _slices(w.data, w.start[at], size) if len(at) else np.empty(0, np.uint8)
            found = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
            yield pa.record_batch([pa.array(langs, pa.string()).take(pa.array(w.text[at])), found, pa.array(n, pa.int64())], names=["lang", "word", "n"])
            yield pa.record_batch([pa.array(langs, pa.string()), pa.array([""] * len(langs)),
                                   pa.array(np.bincount(w.text, minlength=len(langs)), pa.int64())], names=["lang", "word", "n"])


def _numbers(hashes: np.ndarray, listed: np.ndarray, complete: bool) -> np.ndarray:
    """A small number for each listed word; others keep their hash, or count as 0 if the list is complete."""
    at = np.minimum(np.searchsorted(listed, hashes), len(listed) - 1) if len(listed) else np.zeros(len(hashes), np.int64)
    other = np.uint64(0) if complete else hashes | UNLISTED
    return np.where(among(hashes, listed), at.astype(np.uint64) + np.uint64(1), other)


def _name_words(listed: np.ndarray, complete: bool):
    """Add the number by which counting knows a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = words([x.encode() for x in batch.column(1).to_pylist()], READING)
            number = _numbers(_word_hashes(w, batch.column(0).to_pylist()), listed, complete)
            yield pa.record_batch([pa.array(number.view(np.int64)), *batch.columns], names=["id", "lang", "word", "n"])
    return run


def _merged(tokens: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of four tokens in order, equal ones added up."""
    known, dense = np.unique(tokens, return_inverse=True)
    dense = dense.reshape(tokens.shape)
    high, low = (dense[:, k] << 32 | dense[:, k + 1] for k in (0, 2))
    order = np.lexsort((low, high))
    at = np.flatnonzero(changes(high[order], low[order]))
    return tokens[order[at]], np.add.reduceat(n[order], at)


def _write_containers(listed: np.ndarray, complete: bool, burst: np.ndarray, shards: int):
    """Count places by the words that start there, and send each pair's container to its shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in rounds(batch, "text"):
                w = words(texts, READING)
                if len(w.hash) < 2:
                    continue
                token = _numbers(_word_hashes(w, batch.column(0)[rows].to_pylist()), listed, complete)
                places = np.zeros((len(token), LONGEST), np.uint64)
                places[:, 0] = token
                for k in range(1, LONGEST):
                    goes_on = (w.piece[k:] == w.piece[:-k]) & (places[:-k, k - 1] > 0)
                    places[:-k, k][goes_on] = token[k:][goes_on]
                often = np.append(among(runs(w, 2), burst), False)
                pair = places[:, 1] > 0
                prefix = mix(places[:, 0] * np.uint64(3) + mix(places[:, 1]))
                prefix[often] = mix(prefix[often] + mix(places[often, 2]))
                # Burst containers have shards of their own, the upper half.
                shard = (prefix % np.uint64(shards)).astype(np.int32) + np.int32(shards) * often
                by_shard = np.flatnonzero(pair)[np.argsort(shard[pair], kind="stable")]
                cuts = np.append(np.flatnonzero(changes(shard[by_shard])), len(by_shard))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    some, n = _merged(places[by_shard[a:b]], np.ones(b - a, np.int64))
                    body = _pack([*(np.ascontiguousarray(some[:, k]) for k in range(LONGEST)), n])
                    yield pa.record_batch([pa.array(shard[by_shard[a:a + 1]]), pa.array([len(n)], pa.int32()),
                                           pa.array([_codec().compress(body, asbytes=True)], pa.binary())], names=["shard", "n", "body"])
    return run


def _merge_containers(least: int, shards: int):
    """Counts of all phrases of a shard: frequent ones, and pairs whose containers may also lie in other shards."""
    def run(shard: pa.Table) -> pa.Table:
        parts, rows = [], shard.to_pylist()
        burst = rows[0]["shard"] >= shards
        for row in rows:
            body = np.frombuffer(_codec().decompress(row["body"], row["n"] * 8 * (LONGEST + 1)), np.uint8)
            parts.append(_unpack(body, row["n"], (np.uint64,) * LONGEST + (np.int64,))[0])
        columns = [np.concatenate(c) for c in zip(*parts)]
        places, n = _merged(np.stack(columns[:LONGEST], 1), columns[LONGEST])
        found, times = [], []
        for size in range(2, LONGEST + 1):
            at = np.flatnonzero(changes(*(places[:, k] for k in range(size))))
            total = np.add.reduceat(n, at)
            good = (places[at, size - 1] > 0) & ((total >= least) | (burst and size == 2))
            phrase = places[at[good]]
            phrase[:, size:] = 0
            found.append(phrase)
            times.append(total[good])
        phrase = np.concatenate(found).view(np.int64)
        return pa.table([*(pa.array(np.ascontiguousarray(phrase[:, k])) for k in range(LONGEST)), pa.array(np.concatenate(times))], names=[*TOKENS, "a"])
    return run


def _inner(key: str, size: int) -> list:
    """The shorter phrases, from two words on, inside one of ``size`` words."""
    return [F.slice(key, at, length) for length in range(2, size) for at in range(1, size - length + 2)]


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The first ``top`` phrases of each lang of ``docs`` (text, lang): lang, rank, phrase, a, l, r, n and score.

    A phrase has two to four words of one piece of text, in lower case (A-Z only), and at least ``least`` places, ``a``.
    Cut in two, it scores two million times ``a`` over the places of both parts, ``l`` and ``r``; its weakest cut counts,
    the first of equal ones.  A phrase goes if a longer one around it has four fifths of its places.  Equal scores are
    ordered by ``a``, then by phrase in byte order.  ``n`` counts the lang's words.  A null lang is ``und``, a null text
    is empty; other columns are not used.  The ``LISTED_WORDS`` most frequent words are known to all tasks (16 MB at
    most) and stand for short numbers; further ones are counted by their hashes.
    """
    spark = docs.sparkSession
    given = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counts = stored(given.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
                    .where((F.col("n") >= least) | (F.col("word") == "")), "words")
    vocabulary = counts.where("word != ''")
    first = vocabulary.orderBy(F.col("n").desc(), "lang", "word").limit(LISTED_WORDS).select("lang", "word").toArrow()
    complete = vocabulary.count() == len(first)
    listed = np.sort(_word_hashes(words([x.encode() for x in first.column(1).to_pylist()], READING), first.column(0).to_pylist()))
    burst, total = frequent_runs(given, "text", READING, 2)
    shards = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_PLACES)

    containers = given.mapInArrow(_write_containers(listed, complete, burst, shards), "shard int, n int, body binary")
    merged = containers.groupBy("shard").applyInArrow(_merge_containers(least, shards), ", ".join(f"{t} long" for t in TOKENS) + ", a long")
    phrases = stored(merged.groupBy(*TOKENS).agg(F.sum("a").alias("a")).where(F.col("a") >= least)
                     .select(F.filter(F.array(*TOKENS), lambda x: x != 0).alias("key"), "a"), "phrases")
    named = stored(vocabulary.mapInArrow(_name_words(listed, complete), "id long, lang string, word string, n long"), "named-words")

    part = phrases.unionByName(named.select(F.array("id").alias("key"), F.col("n").alias("a")))
    cut = phrases.select("key", "a", F.explode(F.sequence(F.lit(1), F.size("key") - 1)).alias("k"))
    cut = (cut.withColumn("left", F.slice("key", F.lit(1), F.col("k"))).withColumn("right", F.slice("key", F.col("k") + 1, F.size("key")))
           .join(part.select(F.col("key").alias("left"), F.col("a").alias("l")), "left")
           .join(part.select(F.col("key").alias("right"), F.col("a").alias("r")), "right")
           .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")))
    weakest = cut.groupBy("key", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.when(F.size("key") == 3, F.array(*_inner("key", 3))).when(F.size("key") == 4, F.array(*_inner("key", 4)))
    around = phrases.select(F.explode(inner).alias("key"), F.col("a").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    left = (weakest.join(around, "key", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < 80 * F.col("a")))
            .select("key", "a", "cut.l", "cut.r", "cut.score"))

    spelled = (left.select("*", F.posexplode("key").alias("at", "id")).join(named.drop("n"), "id")
               .groupBy("key", "lang", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("lang", F.array_join(F.col("words.word"), " ").alias("phrase"), "a", "l", "r", "score"))
    best = top_k_per_group(spelled, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], top, "rank")
    sizes = counts.where("word = ''").select("lang", "n")
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
