"""Severity of toxic text by cumulative-link ordinal regression on sparse text features.

Features are a text's words and the beginnings of its words, which catch inflected forms.  One
weight per feature serves every grade; ordered thresholds on the weighted sum separate the grades:
P(grade >= k) = sigmoid(score - threshold_k).  The expected severity is the sum of these.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.storage import stored

SAMPLE = 10_000
FEATURES = 1_000
PREFIXES = (4, 6)
WORD = re.compile(r"[^\W\d_]+")
_REMEMBERED = 200_000


def features(word: str) -> tuple[str, ...]:
    """The features of one lower-case word: itself, and its beginnings marked with a star."""
    return (word, *(word[:k] + "*" for k in PREFIXES if len(word) >= k))


@dataclass
class SeverityModel:
    """Weights per feature and ordered thresholds between the grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]
    _known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def counts(self, text: str | None) -> Counter:
        """How often each weighted feature occurs in the whole text."""
        known, found = self._known, Counter()
        for word in WORD.findall((text or "").lower()):
            used = known.get(word)
            if used is None:
                if len(known) > _REMEMBERED:
                    known.clear()
                used = known[word] = tuple(f for f in features(word) if f in self.weights)
            if used:
                found.update(used)
        return found

    def at_least(self, text: str | None) -> np.ndarray:
        """Probability of each grade from 1 on, or a higher one."""
        score = sum(self.weights[f] * (1 + np.log(n)) for f, n in self.counts(text).items())
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -50, 50)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int,
                penalty: float = 1e-4, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative-link model by gradient descent with momentum.

    ``rows``, ``columns`` and ``values`` are the entries of the sparse feature matrix.  Clean documents
    (grade 0) and all others have the same weight together, so rare toxicity is not played down.  Thresholds
    stay ordered because each is the one before plus a positive step.
    """
    top, n = int(grades.max()), len(grades)
    w, gaps = np.zeros(width), np.zeros(top)
    weight = np.where(grades > 0, 0.5 / max(1, (grades > 0).sum()), 0.5 / max(1, (grades == 0).sum()))
    rare = np.array([weight[grades >= k].sum() for k in range(1, top + 1)])
    cut = -np.log(rare / (1 - rare))
    gaps[0], gaps[1:] = cut[0], np.log(np.maximum(np.diff(cut), 1e-2))
    moment, spread = np.zeros(width + top), np.zeros(width + top)
    for step in range(1, steps + 1):
        theta = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        score = np.bincount(rows, values * w[columns], n)
        upper = 1 / (1 + np.exp(np.clip(theta - score[:, None], -50, 50)))  # P(grade >= k), k from 1
        full = np.hstack([np.ones((n, 1)), upper, np.zeros((n, 1))])
        slope = full * (1 - full)
        share = np.maximum(full[np.arange(n), grades] - full[np.arange(n), grades + 1], 1e-12)
        by_score = -(slope[np.arange(n), grades] - slope[np.arange(n), grades + 1]) / share * weight
        by_theta = np.zeros((n, top + 2))
        by_theta[np.arange(n), grades] += slope[np.arange(n), grades] / share * weight
        by_theta[np.arange(n), grades + 1] -= slope[np.arange(n), grades + 1] / share * weight
        later = np.cumsum(by_theta[:, 1:-1].sum(0)[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, values * by_score[rows], width) + penalty * w,
                                   later[:1], later[1:] * np.exp(gaps[1:])])
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        move = 0.05 * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        w, gaps = w - move[:width], gaps - move[width:]
    return w, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted({f for w in set(WORD.findall((t or "").lower())) for f in features(w)}) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["toxic", "features"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, size: int = FEATURES) -> SeverityModel | None:
    """Fit a model on at most ``sample`` labelled documents; None if either kind of label is missing.

    ``labels`` says only whether a document is toxic (doc_id, toxic 0/1; others are skipped).  Grade 0
    is a clean document.  Toxic ones are grade 2 if they hold more than the usual number of words
    typical of toxic documents, else grade 1.  The ``size`` features that tell the two kinds apart
    best get weights.
    """
    drawn = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` rows of two numbers.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(stored(drawn, "labels")), "doc_id").select("toxic", "text"), "labelled")
    kinds = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(kinds) < 2:
        return None
    clean, toxic = kinds[0], kinds[1]
    counted = (texts.mapInArrow(_document_features, "toxic int, features array<string>")
               .select("toxic", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("docs")).where("docs >= 5 or docs >= 0.2 * {}".format(toxic)))
    share = F.col("docs") / (clean + toxic)
    score = (F.col("toxic") / toxic - (F.col("docs") - F.col("toxic")) / clean) / F.sqrt(share * (1 - share) + 1e-4)
    chosen = counted.withColumn("score", score).orderBy(F.abs("score").desc(), "feature").limit(size).collect()
    typical = {r.feature for r in chosen if r.toxic > 0.9 * r.docs and "*" not in r.feature or r.toxic == r.docs}
    place = {r.feature: i for i, r in enumerate(chosen)}
    reader = SeverityModel(dict.fromkeys(place, 0.0), ())

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [reader.counts(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[place[f] for f in c] for c in counts], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int32())),
                 pa.array([sum(n for f, n in c.items() if f in typical) for c in counts], pa.int64())], ["toxic", "at", "n", "typical"])

    matrix = texts.mapInArrow(entries, "toxic int, at array<int>, n array<int>, typical long").toPandas()
    is_toxic = matrix["toxic"].to_numpy() == 1
    usual = np.median(matrix["typical"].to_numpy()[is_toxic])
    grades = np.where(is_toxic, 1 + (matrix["typical"].to_numpy() > usual), 0)
    rows = np.repeat(np.arange(len(matrix)), matrix["at"].str.len())
    columns = np.concatenate([*matrix["at"], np.empty(0)]).astype(np.int64)
    values = 1 + np.log(np.concatenate([*matrix["n"], np.empty(0)]).astype(float))
    weights, thresholds = fit_ordinal(rows, columns, values, grades, len(place))
    return SeverityModel({f: float(weights[i]) for f, i in place.items()}, tuple(map(float, thresholds)))


def score_toxicity(docs: DataFrame, model: SeverityModel | None, limit: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, expected_severity, p_toxic, grade, toxic.

    The whole text is read; a null or empty one scores like a text without any known feature.
    ``toxic`` is true if a grade of 1 or more is at least as probable as ``limit``.  Without a model
    (no labels to learn from) every document gets severity 0.  Repeated rows score alike; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            chances = [model.at_least(t) if model else np.zeros(1) for t in batch.column(1).to_pylist()]
            first = [float(c[0]) for c in chances]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(c.sum()) for c in chances], pa.float64()), pa.array(first, pa.float64()),
                 pa.array([int((c >= limit).sum()) for c in chances], pa.int32()), pa.array([p >= limit for p in first], pa.bool_())],
                ["doc_id", "expected_severity", "p_toxic", "grade", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, expected_severity double, p_toxic double, grade int, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel | None, limit: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score as toxic, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [not shared.value or shared.value.at_least(t)[0] < limit for t in batch.column(text).to_pylist()]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
