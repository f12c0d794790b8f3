"""Finds passages of benchmark items in documents by a prefix-filtered set join.

A benchmark item is cut into windows of ten words. A document can hold a
window only if it holds all the window's words, so the rarest of them is the
one necessary prefix token. Documents are joined to windows by that token
alone; where the window would reach beyond the document's ends it is passed
over, and what remains is compared word by word.

The benchmark is taken in blocks of at most ``BLOCK_WINDOWS`` windows. One
block is sent to all tasks at a time, so their memory doesn't grow with the
benchmark.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import as_bytes, plain_words, read_table

WINDOW = 10
BLOCK_WINDOWS = 50_000

Window = tuple[bytes, ...]


def windows_of(words: list[bytes]) -> set[Window]:
    """Windows of one item; a short item is one window, one without words has none."""
    return {tuple(words[i:i + WINDOW]) for i in range(max(1, len(words) - WINDOW + 1))} if words else set()


def benchmark_blocks(benchmark: DataFrame) -> Iterator[dict[Window, list[str]]]:
    """Windows with the ids of the items that hold them, a bounded number at a time."""
    block: dict[Window, list[str]] = defaultdict(list)
    for item in benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null").toLocalIterator():
        for window in windows_of(plain_words((item["text"] or "").encode())):
            block[window].append(item["item_id"])
            if len(block) >= BLOCK_WINDOWS:  # also within a long item, whose windows may lie in several blocks
                yield dict(block)
                block.clear()
    yield dict(block)


def word_frequencies(documents: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` occurs, counted over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                found.update(vocabulary.intersection(plain_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                         names=["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counted.collect()}


def by_rarest_word(block: dict[Window, list[str]], frequencies: dict[bytes, int]) -> dict[bytes, list[tuple]]:
    """Windows under their rarest word, as (offset of the word, window, item ids)."""
    index = defaultdict(list)
    for window, items in block.items():
        offset = min(range(len(window)), key=lambda i: (frequencies.get(window[i], 0), window[i]))
        index[window[offset]].append((offset, list(window), items))
    return dict(index)


def occurrences(words: list[bytes], index: dict[bytes, list[tuple]]) -> tuple[list[int], list[str]]:
    """Positions of words inside windows of the index, and the items these belong to."""
    hit: set[int] = set()
    found: set[str] = set()
    prefixes = index.keys() & set(words)
    if prefixes:
        for at, word in enumerate(words):
            if word in prefixes:
                for offset, window, items in index[word]:
                    start = at - offset
                    if 0 <= start <= len(words) - len(window) and words[start:start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        found.update(items)
    return sorted(hit), sorted(found)


def scan_block(documents: DataFrame, index: dict[bytes, list[tuple]]) -> DataFrame:
    """Number of words of each document, positions of those hit, and items found, for one block."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [plain_words(text) for text in as_bytes(batch.column(1))]
            found = [occurrences(words, shared.value) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(map(len, texts), pa.int64()),
                 pa.array([hit for hit, _ in found], pa.list_(pa.int32())),
                 pa.array([items for _, items in found], pa.list_(pa.string()))],
                names=["doc_id", "content", "n_words", "hit", "items"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        scan, f"doc_id {kind}, content long, n_words long, hit array<int>, items array<string>")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, hit word positions ``hit`` and item ids ``items``.

    Null texts have no words. Rows with the same id, or none, and the same
    text (by its hash, ``content``) are one document. Items without an id or
    without words match nothing.
    """
    scans = []
    for block in benchmark_blocks(benchmark):
        vocabulary = frozenset(word for window in block for word in window)
        frequencies = word_frequencies(documents, vocabulary) if block else {}
        scans.append(scan_block(documents, by_rarest_word(block, frequencies)))
    found = scans[0]
    for more in scans[1:]:
        found = found.unionAll(more)
    distinct = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
    return found.groupBy("doc_id", "content").agg(F.max("n_words").alias("n_words"), distinct("hit"), distinct("items"))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``benchmark_hits`` in figures: words hit, items found and a digest of their ids."""
    return benchmark_hits(documents, benchmark).select(
        "doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of the benchmark occurs, with all their columns."""
    found = benchmark_hits(documents, benchmark).where(F.size("hit") > 0).select(F.col("doc_id").alias("found"), "content")
    return (documents.select(F.struct("*").alias("document")).alias("d")
            .join(found.alias("f"), F.expr("d.document.doc_id <=> f.found and xxhash64(d.document.text) = f.content"), "left_anti").select("document.*"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
