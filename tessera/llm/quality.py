"""Quality rules per document, with verdicts on whole hosts.

Each text is measured once. The failures of each host (``source``) are then
summed, and its failure rate is shrunk towards that of all hosts with a beta
prior fitted to them, so that a host with few documents isn't judged by
chance. A document stays if it passes the rules itself and its host isn't
rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import as_bytes, read_table, stored

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A host goes if its failure rate is above this even at the low end of what its documents allow.
MAX_HOST_FAILURE_RATE = 0.5
LOW_END_DEVIATIONS = 2.0

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPACES = b" \t\n\v\f\r"
_NO_CODE_POINT = _SPACES + bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD], dtype=np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five which occurs more than once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(hashes[i:i + n] * _MIX[i] for i in range(WINDOW))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The figures named in ``COUNTS`` of one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _NO_CODE_POINT)), len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def text_counts(text: Column) -> Column:
    """Struct of the figures named in ``COUNTS``; all are 0 for a null or empty text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(text) for text in as_bytes(texts)], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=list(COUNTS))

    return counts(text)


def base_failed(counts: Column) -> Column:
    """Whether a text is too short or repeats itself too much."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))


def judge_hosts(failures: DataFrame) -> DataFrame:
    """Verdict per host from (``host``, ``failed``) rows: ``host, failure_rate, rejected``.

    The prior's mean and strength come from the rates of all hosts by the
    method of moments. Documents without a host are judged together.
    """
    hosts = stored(failures.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")),
                   "hosts")
    rate = F.col("bad") / F.col("n")
    seen = hosts.agg((F.sum("bad") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean = min(max(seen["mean"] or 0.0, 1e-3), 1 - 1e-3)
    strength = min(max(mean * (1 - mean) / max(seen["spread"] or 0.0, 1e-6) - 1, 2.0), 1000.0)
    weight = F.col("n") + strength
    shrunk = (F.col("bad") + mean * strength) / weight
    low_end = shrunk - LOW_END_DEVIATIONS * F.sqrt(shrunk * (1 - shrunk) / (weight + 1))
    return hosts.select("host", shrunk.alias("failure_rate"), (low_end > MAX_HOST_FAILURE_RATE).alias("rejected"))


def quality_report(documents: DataFrame) -> DataFrame:
    """One row per document row: its figures, ``base_failed``, ``kept`` and its host's ``failure_rate``."""
    measured = stored(
        documents.select("doc_id", F.col("source").alias("host"), text_counts(F.col("text")).alias("counts"))
        .select("doc_id", "host", "counts.*", base_failed(F.col("counts")).alias("base_failed")), "quality")
    hosts = judge_hosts(measured.select("host", F.col("base_failed").alias("failed")))
    return (measured.alias("d").join(hosts.alias("h"), F.expr("d.host <=> h.host"), "left")
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~F.col("rejected")).alias("kept"),
                    "failure_rate"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; rows without an id or host are judged like others."""
    judged = documents.select(F.struct("*").alias("document"), F.col("source").alias("host"),
                              base_failed(text_counts(F.col("text"))).alias("failed"))
    rejected = judge_hosts(judged.select("host", "failed")).where("rejected")
    return (judged.where("not failed").alias("d").join(rejected.alias("h"), F.expr("d.host <=> h.host"), "left_anti")
            .select("document.*"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return quality_report(read_table(spark, root, "documents"))
