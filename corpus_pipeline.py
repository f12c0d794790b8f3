"""Preparation of a training corpus: raw documents in, token ids out.

``run`` applies the stages in order. Each stage's result is written to the
cluster's shared folder and read again, so that a lost executor costs one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import credentials, decontamination, near_copies, pieces, quality
from tessera.llm.common import read_table, stored
from tessera.llm.tokens import vocabulary_file


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or come from a host that mostly does."""
    return quality.keep_good(docs)


def near_copy_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def credential_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return credentials.mask_credentials(docs)


def token_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``n_tokens``, ``ids``."""
    encoded = pieces.encode_documents(docs, vocabulary_file(pieces.VOCABULARY))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copy_removal),
    ("benchmark decontamination", benchmark_removal),
    ("credentials", credential_masking),
    ("token encoding", token_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
