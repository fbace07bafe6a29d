"""Jobs of this subpackage: (spark, source_dir) -> DataFrame over a folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.licenses import find_licenses
from tableferry.llm.mixing import mixture
from tableferry.llm.near_duplicates import near_duplicates
from tableferry.llm.personal_data import personal_data_report
from tableferry.llm.phrases import collocations
from tableferry.llm.pieces import encode_documents, read_vocabulary
from tableferry.llm.quality import quality_verdicts
from tableferry.llm.repeated_lines import drop_repeated_lines
from tableferry.llm.repeated_passages import without_repeated_passages
from tableferry.llm.toxicity import score_toxicity, train
from tableferry.llm.vectors import near_duplicate_vectors
from tableferry.llm.warc import archive_round_trip


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary(folder: str | None = None) -> list[tuple[str, float]]:
    """The pieces of ``piece_bpe_32k.model`` in ``folder``, by default that of TOKENIZER_DIR."""
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def join_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return near_duplicates(table(spark, source_dir, "documents"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages written to web archives and read back, equal payloads kept once."""
    return archive_round_trip(table(spark, source_dir, "pages"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of toxicity of every document, learned from the labels."""
    docs = table(spark, source_dir, "documents")
    return score_toxicity(docs, train(docs, table(spark, source_dir, "labels")))


def judge_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with the verdict on its source."""
    return quality_verdicts(table(spark, source_dir, "documents"))


def segment_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best segmentations of every document into vocabulary pieces, checked by decoding."""
    return encode_documents(table(spark, source_dir, "documents"), vocabulary())


def report_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that give it away."""
    return personal_data_report(table(spark, source_dir, "documents"))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is taken for a mix of sources by weight."""
    return mixture(table(spark, source_dir, "documents")).drop("copies")


def cut_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return drop_repeated_lines(table(spark, source_dir, "documents").select("doc_id", "text"), report=True)


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(table(spark, source_dir, "documents"))


def join_similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(table(spark, source_dir, "embeddings"), certain=False)


def cut_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that a passage of an earlier one holds too, and a digest of those that stay."""
    cut = without_repeated_passages(table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mine_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(table(spark, source_dir, "documents"))
