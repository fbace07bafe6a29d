"""Quality rules for documents, and verdicts on whole hosts from the rules' failures.

Each rule's failures are counted per host.  A host with few documents says little about itself,
so its rate is shrunk towards the corpus: a beta prior fitted to the rates of all hosts is added to
its counts.  A host is refused if a shrunk rate is above the limit; that verdict is joined back to
its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.storage import stored
from tableferry.llm.words import text_bytes

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "dup_lines": "20 * n_dup_lines > n_words",
}
BASE = ("short", "repetitive")
HOST_LIMIT = 0.8


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a run of three that the text holds more than once."""
    n = len(words)
    if n < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, n)
    if len(known) == n:
        return 0
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    _, place, times = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    start = np.flatnonzero(times[place] > 1)
    inside = np.zeros(n, bool)
    for k in range(3):
        inside[start + k] = True
    return int(inside.sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The counts of one UTF-8 text, in the order of ``COUNTS``."""
    text = text or b""
    words = text.split()
    letters = np.frombuffer(b"".join(words), np.uint8)
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return (len(words), int(((letters & 0xC0) != 0x80).sum()), sum(text.count(bytes([c])) for c in SYMBOLS),
            len(lines) - len(set(lines)), _repeated(words))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([text_counts(t) for t in text_bytes(batch, "text")], np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, counts.T)], ["doc_id", "host", *COUNTS])


def host_verdicts(counted: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """One row per host: its documents, each rule's shrunk failure rate, and host_kept."""
    hosts = stored(counted.groupBy("host").agg(F.count(F.lit(1)).alias("docs"), *[
        F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]), "hosts")
    rates = {name: F.col(name) / F.col("docs") for name in RULES}
    fit = hosts.agg(*[f(rate).alias(f"{name}_{kind}") for name, rate in rates.items()
                      for kind, f in (("mean", F.avg), ("var", F.var_pop))]).first()
    shrunk = {}
    for name in RULES:
        mean, var = fit[f"{name}_mean"] or 0.0, fit[f"{name}_var"] or 0.0
        # The beta distribution with the rates' mean and variance; at least one document's weight.
        strength = min(1e6, max(1.0, mean * (1 - mean) / var - 1 if var > 0 else 1e6))
        shrunk[name] = (F.col(name) + mean * strength) / (F.col("docs") + strength)
    return hosts.select("host", "docs", *[rate.alias(f"{name}_rate") for name, rate in shrunk.items()],
                        (F.greatest(*shrunk.values()) <= limit).alias("host_kept"))


def quality_verdicts(docs: DataFrame, host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text and the ``host`` column): counts, base_failed, host_kept, kept.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines equal
    to an earlier one) and n_repeat_words (words in three-word runs found more than once) describe the
    whole text; a null text counts as empty.  ``base_failed``: under 50 words, or over half of them
    repeated.  ``kept``: passed, on a host that is kept.  Documents without a host form one host.
    Repeated rows count each.  Other columns are ignored.
    """
    counted = stored(docs.select("doc_id", F.col(host).cast("string").alias("host"), "text").mapInArrow(
        _count, "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS)), "counts")
    hosts = host_verdicts(counted, limit).select(F.col("host").alias("_host"), "host_kept")
    failed = F.expr(" or ".join(f"({RULES[name]})" for name in BASE))
    return (counted.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
            .select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & F.col("host_kept")).alias("kept"), "host_kept"))
