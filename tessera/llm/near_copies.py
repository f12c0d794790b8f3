"""Groups of near copies: SimHash fingerprints linked through Golay-code keys.

A fingerprint has three segments. If two fingerprints differ in at most four
bits, some two of the segments differ in at most two, and for these the Golay
code gives both a common key (``tessera.llm.golay``). Fingerprints that share a
key are compared, and those within four bits are linked. All work is done on
distinct fingerprints, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import as_bytes, read_table, stored
from tessera.llm.components import connected_components
from tessera.llm.fingerprints import simhash
from tessera.llm.golay import pair_keys

MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
CROWDED = 2048
"""Keys shared by more fingerprints than this are linked through common neighbours instead of comparisons."""


def fingerprint(text: Column) -> Column:
    """SimHash of each text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(text) for text in as_bytes(texts)], np.uint64).view(np.int64))

    return hashes(text)


def golay_keys(prints: Column) -> Column:
    """All keys of each fingerprint, for the three pairs of its segments."""

    @F.arrow_udf("array<int>")
    def keys(values: pa.Array) -> pa.Array:
        bits = values.to_numpy(zero_copy_only=False).view(np.uint64)
        parts = [((bits >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
        found = [pair_keys(a, b) | i << 24 for i, (a, b) in enumerate(combinations(parts, 2))]
        return pa.array([np.unique(row).astype(np.int32) for row in np.concatenate(found, axis=1)], pa.list_(pa.int32()))

    return keys(prints)


def link_within(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal key, ``keys`` being sorted: each member with one other of its group.

    The links connect all that are within ``MAX_BITS`` of each other, over others too.
    """
    left, right = [], []
    at = np.arange(len(keys) - 1)
    step = 1
    while len(at := at[keys[at] == keys[np.minimum(at + step, len(keys) - 1)]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= MAX_BITS]
        left.append(near)
        right.append(near + step)
        step += 1
        at = at[at + step < len(keys)]
    if not left:
        return prints[:0], prints[:0]
    a, b = np.concatenate(left), np.concatenate(right)
    root = np.arange(len(keys))
    while (root[a] != root[b]).any():
        lower = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], lower)
        np.minimum.at(root, root[b], lower)
        root = root[root]
    moved = np.flatnonzero(root != np.arange(len(keys)))
    return prints[moved], prints[root[moved]]


def _links_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key: links, and with a null partner the members of crowded keys."""

    def rows(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), other], names=["a", "b"])

    keys, prints, crowded = np.empty(0, np.int32), np.empty(0, np.uint64), None
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        if len(keys) and keys[0] == crowded:  # the rest of a key whose first members have gone out
            done = np.searchsorted(keys, crowded, "right")
            yield rows(prints[:done], None)
            keys, prints = keys[done:], prints[done:]
        if not len(keys):
            continue
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        sizes = np.diff(starts, append=len(keys))
        many = np.repeat(sizes > CROWDED, sizes)
        crowded = keys[-1] if many[-1] else None
        held = len(keys) if many[-1] else starts[-1]  # the last key may go on in the next batch; a crowded one holds nothing back
        if many.any():
            yield rows(prints[many], None)
        few = np.flatnonzero(~many[:held])
        yield rows(*link_within(keys[few], prints[few]))
        keys, prints = keys[held:], prints[held:]
    yield rows(*link_within(keys, prints))


def _links_by_neighbour(prints: DataFrame) -> DataFrame:
    """Links between crowded fingerprints: two are within four bits if one string is within two bits of both."""
    masks = [0, *(1 << a for a in range(64)), *(1 << a | 1 << b for a, b in combinations(range(64), 2))]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    near = prints.select("a", F.explode(F.lit(signed)).alias("mask")).select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("near"))
    return near.join(near.groupBy("near").agg(F.min("a").alias("b")), "near").where("a <> b").select("a", "b").distinct()


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``print`` within ``MAX_BITS`` bits."""
    keyed = prints.select(F.explode(golay_keys(F.col("print"))).alias("key"), "print")
    found = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links_by_key, "a long, b long").distinct(),
                   "fingerprint-links")
    crowded = found.where("b is null").select("a")
    links = found.where("b is not null")
    return links if crowded.isEmpty() else links.unionAll(_links_by_neighbour(crowded))


def grouped(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fingerprint of each document row, and the ``first`` document of each fingerprint's group.

    The first is the one with the smallest id. Documents without ids come last, in order of a hash of their texts.
    """
    prints = stored(documents.select("doc_id", F.xxhash64("text").alias("content"), fingerprint(F.col("text")).alias("print")), "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "content")).alias("first")
    distinct = prints.groupBy("print").agg(first)
    roots = connected_components(fingerprint_links(distinct.select("print")))
    rooted = stored(distinct.join(roots, distinct["print"] == roots["node"], "left")
                    .select("print", "first", F.coalesce("root", "print").alias("root")), "rooted")
    return prints, stored(rooted.join(rooted.groupBy("root").agg(F.min("first").alias("of_group")), "root")
                          .select("print", F.col("of_group").alias("first")), "near-copy-groups")


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, ``fingerprint`` in hex and ``component_id``.

    Texts without words, nulls included, have fingerprint zero. Rows without
    an id don't name a group: its id is null if no member has one.
    """
    prints, groups = grouped(documents)
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The first document of each group, with all its columns; one without an id only where no member has one.

    A repeated row stays once.
    """
    first = grouped(documents)[1].select("first.doc_id", "first.content").distinct()
    kept = (documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
            .join(first, F.expr("id <=> doc_id and hash = content"), "left_semi"))
    return kept.dropDuplicates(["id", "hash"]).select("document.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document."""
    return near_copy_groups(read_table(spark, root, "documents"))
