"""Token counts through a lasting cache of content digests.

The cache is a Parquet table of counts by the digest of a text and the digest
of the vocabulary file. Texts whose digests are in it are never encoded
again; of the others, one copy of each distinct text is encoded and appended.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, stored
from tessera.llm.tokens import vocabulary_file, word_ids
from tessera.session import new_run_dir

VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each whole text."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        ids = word_ids(vocabulary)
        return pa.array([len(ids.encode(text)) // 4 for text in texts.to_pylist()], pa.int64())

    return count(text)


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """Stored counts of one tokenizer version, one row per content; empty before the first append."""
    try:
        stored_counts = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored_counts = spark.createDataFrame([], CACHE_SCHEMA)
    return stored_counts.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, cache: str, vocabulary: str) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_bytes``, ``n_tokens``; appends new texts to ``cache``.

    A null text counts as an empty one. Two jobs may append at the same time:
    a text that both encode has two equal rows, of which one is read. A job
    that fails leaves whole rows or none.
    """
    spark = documents.sparkSession
    with open(vocabulary, "rb") as file:
        tokenizer = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    known = texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    missing = stored(known.select("content").distinct()
                     .join(read_cache(spark, cache, tokenizer), "content", "left_anti"), "uncounted")
    (texts.groupBy("content").agg(F.min("text").alias("text"))  # equal texts: one is sent on by each task
     .join(missing, "content", "left_semi")
     .select("content", F.lit(tokenizer).alias("tokenizer"), token_count(F.col("text"), vocabulary).alias("n_tokens"))
     .write.mode("append").parquet(cache))
    counts = stored(read_cache(spark, cache, tokenizer), "counts")
    return known.join(counts, "content", "left").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the context length.

    The cache is new in each run, so that the run counts every text itself.
    Jobs that run daily pass ``count_tokens`` a lasting folder.
    """
    cache = new_run_dir(spark, "llm/token-cache")
    counts = count_tokens(read_table(spark, root, "documents"), cache, vocabulary_file(VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
