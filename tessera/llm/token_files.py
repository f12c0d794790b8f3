"""Token ids on disk, compressed by a Re-Pair grammar.

Documents are range-partitioned by id and written in blocks. In each block
the frequent pairs of neighbouring ids are replaced by new symbols, again and
again; the block stores the rules, how many ids each new symbol expands to,
and how many symbols each document has. A reader can expand any document of a
block alone. A document's end id is never part of a rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.llm.tokens import vocabulary_file, word_ids
from tessera.session import new_run_dir

VOCABULARY = "word_bpe_49k.json"
END = 2
BLOCK_IDS = 1 << 20
FIRST_RULE = 1 << 20
"""New symbols are numbered from here; token ids are smaller."""
ROUNDS = 6
RULES_PER_ROUND = 4096
MIN_PAIRS = 24

_BUCKETS = 1 << 20


def _buckets(pairs: np.ndarray) -> np.ndarray:
    """A small hash of each pair, by which most pairs are passed over without sorting or searching."""
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).view(np.int64)


def frequent_pairs(pairs: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """The most frequent pairs (left << 32 | right) without an end id, in ascending order."""
    often = np.bincount(buckets, minlength=_BUCKETS) >= MIN_PAIRS
    found, counts = np.unique(pairs[often[buckets]], return_counts=True)
    keep = np.flatnonzero((counts >= MIN_PAIRS) & (found >> np.uint64(32) != END) & (found & np.uint64(0xFFFFFFFF) != END))
    return np.sort(found[keep[np.argsort(-counts[keep], kind="stable")[:RULES_PER_ROUND]]])


def places_to_replace(pairs: np.ndarray, buckets: np.ndarray, rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs of ``rules`` stand, and which; where they overlap, every other one from the left."""
    wanted = np.zeros(_BUCKETS, bool)
    wanted[_buckets(rules)] = True
    at = np.flatnonzero(wanted[buckets])
    rule = np.minimum(np.searchsorted(rules, pairs[at]), len(rules) - 1)
    found = rules[rule] == pairs[at]
    at, rule = at[found], rule[found]
    order = np.arange(len(at))
    run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))
    keep = (order - run) % 2 == 0
    return at[keep], rule[keep]


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (left << 32 | right) of a block of ids."""
    symbols, rules = ids.astype(np.uint32), np.empty(0, np.uint64)
    for _ in range(ROUNDS):
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        buckets = _buckets(pairs)
        found = frequent_pairs(pairs, buckets)
        if not len(found):
            break
        at, rule = places_to_replace(pairs, buckets, found)
        symbols[at] = FIRST_RULE + len(rules) + rule
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, rules = symbols[stay], np.concatenate([rules, found])
    return symbols, rules


def expansion_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(lengths[side - FIRST_RULE] if side >= FIRST_RULE else 1 for side in (pair >> 32, pair & 0xFFFFFFFF)))
    return np.array(lengths, np.int32)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for: any part of a block can be expanded alone."""
    while True:
        new = symbols >= FIRST_RULE
        if not new.any():
            return symbols
        pairs = rules[symbols[new] - FIRST_RULE]
        place = np.arange(len(symbols)) + np.cumsum(new) - new
        out = np.empty(len(symbols) + len(pairs), np.uint32)
        out[place] = symbols
        out[place[new]] = pairs >> np.uint64(32)
        out[place[new] + 1] = pairs & np.uint64(0xFFFFFFFF)
        symbols = out


BLOCK_SCHEMA = ("part int, block int, n_ids long, doc_ids array<{id}>, doc_symbols array<int>, symbols binary, "
                "rules binary, rule_lengths binary")


def write_token_files(documents: DataFrame, path: str, vocabulary: str) -> None:
    """Write the ids of every document, each with an end id, in ascending order of ``doc_id``.

    Null and empty texts have the end id alone. A null id comes first; rows
    with equal ids are all written, in the order of their texts.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part, block = word_ids(vocabulary), TaskContext.get().partitionId(), 0
        names: list = []
        texts: list[bytes] = []
        size = 0
        end = np.array([END], "<u4").tobytes()

        def packed() -> pa.RecordBatch:
            symbols, rules = compress(np.frombuffer(b"".join(texts), "<u4"))
            ends = np.flatnonzero(symbols == END)
            # A text may hold the end id as well: a document's last end is known by its count of them.
            count = np.cumsum([np.count_nonzero(np.frombuffer(text, "<u4") == END) for text in texts])
            starts = np.diff(ends[count - 1] + 1, prepend=0)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()), "n_ids": [size // 4],
                "doc_ids": pa.array([names], pa.list_(doc_type)), "doc_symbols": pa.array([starts.astype(np.int32)]),
                "symbols": [symbols.tobytes()], "rules": [rules.tobytes()],
                "rule_lengths": [expansion_lengths(rules).tobytes()]})

        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                names.append(doc_id)
                texts.append(ids.encode(text or "") + end)
                size += len(texts[-1])
                if size >= 4 * BLOCK_IDS:
                    yield packed()
                    names, texts, size, block = [], [], 0, block + 1
        if names:
            yield packed()

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCK_SCHEMA.format(id=kind)).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and its ids as binary ``ids``."""
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, rules = np.frombuffer(row["symbols"], np.uint32), np.frombuffer(row["rules"], np.uint64)
                lengths = np.frombuffer(row["rule_lengths"], np.int32)
                ids = expand(symbols, rules, lengths).astype("<u4")
                size = np.ones(len(symbols), np.int64)
                size[symbols >= FIRST_RULE] = lengths[symbols[symbols >= FIRST_RULE] - FIRST_RULE]
                ends = np.cumsum(size)[np.cumsum(row["doc_symbols"]) - 1]
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(starts + row["offset"]),
                     pa.array(ends - starts), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    sizes = files.select("part", "block", "n_ids")
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per writing task: ordered in one task
    before = parts.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    offsets = (sizes.withColumn("in_part", F.coalesce(F.sum("n_ids").over(in_part), F.lit(0))).join(before, "part")
               .select("part", "block", (F.col("in_part") + F.col("before")).alias("offset")))
    # Blocks meet their offsets while they are still compressed.
    return files.join(offsets, ["part", "block"]).mapInArrow(
        documents, f"doc_id {kind}, start long, n_tokens long, ids binary")


def checksum(ids: DataFrame) -> DataFrame:
    """``ids`` replaced by their unsigned crc32."""
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids, read the files back and return places and checksums."""
    path = new_run_dir(spark, "llm/token-files")
    write_token_files(read_table(spark, root, "documents"), path, vocabulary_file(VOCABULARY))
    return checksum(read_token_files(spark, path))
