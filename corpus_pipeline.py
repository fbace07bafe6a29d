"""From raw documents to a training corpus of token ids, in five stages.

Each stage takes (spark, docs, source_dir), works on all that the stage before kept, and returns a
DataFrame that is written as Parquet and read again as the next stage's documents.  All stages but
the last return the columns of the documents they got.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.jobs import table, vocabulary
from tableferry.llm.mixing import mix_documents
from tableferry.llm.near_duplicates import drop_near_duplicates
from tableferry.llm.pieces import encode_documents
from tableferry.llm.repeated_lines import drop_repeated_lines
from tableferry.llm.storage import stored
from tableferry.llm.toxicity import drop_toxic, train


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that do not score as toxic, by a model learned from the labelled ones."""
    return drop_toxic(docs, train(docs, table(spark, source_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier one holds."""
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights.

    Documents without a word, among them those whose lines all stand in earlier ones, add nothing and go.
    """
    return mix_documents(docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs, vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
