"""Removes long passages that an earlier document has already, by a distributed sort of suffixes.

A passage is a repeat if it consists of strings of ``MATCH`` bytes that also
occur in a document with a smaller id. Sorting every suffix of every text would
move many times the corpus. Instead each string of ``MATCH`` bytes is found
through one suffix inside it: the one at its anchor, the place where the hash
of ``ANCHOR`` bytes is smallest. Equal strings have the same anchor, and
neighbouring strings mostly share one.

1. The hashes of all anchors are exchanged in sorted runs; only anchors that
   occur in several documents matter from then on.
2. The suffixes at these anchors are sorted in every task. Each run is
   front-coded (a suffix keeps only what differs from the one before it), sent
   to the task of its anchors, and merged there with the others by a loser tree
   that knows the common prefixes.
3. Suffixes with a common anchor stand together now. Their strings of ``MATCH``
   bytes are compared, and those that an earlier document has are removed.

Texts travel compressed. A task first settles repeats among its own documents,
so it sends a passage that all documents have only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import as_bytes, read_table, stored
from tessera.llm.merge import common_prefix, merged

MATCH, ANCHOR = 50, 24
BESIDE = MATCH - ANCHOR
"""So many bytes before an anchor can belong to a string with it."""
SPAN = 128
RUN_BYTES = 24 << 20
BUCKET_BYTES = 16 << 20
"""Anchors are spread over a bucket for so many bytes of text, so that a bucket's share doesn't grow with the corpus."""
FEW = 6
CROWDED = 50_000
"""If more different surroundings than this have an anchor in common, their strings are compared by Spark instead."""

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
_HASH_BITS = np.uint64(16)


def packed(text: Column) -> Column:
    """UTF-8 bytes of a text, compressed for the way between tasks."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([packed_bytes(text) for text in as_bytes(texts)], pa.binary())

    return pack(text)


def unpacked(text: bytes) -> bytes:
    return pa.decompress(text[8:], int.from_bytes(text[:8], "little"), "zstd", asbytes=True)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each anchor, and the first and last start of the strings it stands for."""
    n = len(text) - MATCH + 1
    if n < 1:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    words = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,)).copy()
    m = len(text) - ANCHOR + 1
    hashes = words[:m] * _MIX[0]
    for i in (1, 2):
        hashes ^= hashes >> np.uint64(31)
        hashes += words[8 * i:8 * i + m]
        hashes *= _MIX[i]
    hashes ^= hashes >> np.uint64(29)
    least = (hashes & _HIGH) | np.arange(m, dtype=np.uint64)  # of equal hashes the first
    size = 1
    while 2 * size <= BESIDE + 1:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[BESIDE + 1 - size:][:n])
    places = (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    places = places[first]
    return (hashes[places] * _MIX[3]) >> _HASH_BITS, places, first, np.append(first[1:], n) - 1


def _batches(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and texts, as many at a time as make up one run."""
    ids, texts, size = [], [], 0
    for batch in rows:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size >= RUN_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def by_bucket(hashes: np.ndarray, buckets: int) -> list[np.ndarray]:
    """The places of each bucket's hashes, in their order."""
    own = (hashes % hashes.dtype.type(buckets)).astype(np.int64)
    order = np.argsort(own, kind="stable")
    return np.split(order, np.searchsorted(own[order], np.arange(1, buckets)))


def shared_anchors(documents: DataFrame, buckets: int) -> DataFrame:
    """``doc_id`` and ``hash`` of the anchors that occur in more than one document (``doc_id``, ``text``)."""

    def runs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.binary())], names=["doc_id", "text"]) for batch in rows)
        for ids, batch in _batches(texts):
            found = [np.unique(anchors(text)[0]) for text in batch]
            hashes, docs = np.concatenate(found), np.repeat(np.array(ids, np.int64), [len(own) for own in found])
            order = np.argsort(hashes, kind="stable")
            hashes, docs = hashes[order], docs[order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.empty(0, np.int64)
            alone = np.diff(first, append=len(hashes)) == 1
            within = np.repeat(~alone, np.diff(first, append=len(hashes)))
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([None], pa.int32()), "single": [None], "docs": [docs[within].tobytes()],
                                              "several": [hashes[within].tobytes()]}, schema)
            single, owner, several = hashes[first[alone]], docs[first[alone]], hashes[first[~alone]]
            low = ids and min(ids)
            for bucket, (mine, ours) in enumerate(zip(by_bucket(single, buckets), by_bucket(several, buckets), strict=True)):
                if not len(mine) and not len(ours):
                    continue
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([bucket], pa.int32()), "single": [_squeeze(np.diff(single[mine], prepend=np.uint64(0)))],
                    "docs": [_squeeze((owner[mine] - low).astype(np.uint64)) + low.to_bytes(8, "little", signed=True)],
                    "several": [_squeeze(np.diff(several[ours], prepend=np.uint64(0)))]}, schema)

    schema = pa.schema([("bucket", pa.int32()), ("single", pa.binary()), ("docs", pa.binary()), ("several", pa.binary())])

    def meet(_: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, docs, several = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for batch in rows:
            for row in batch.to_pylist():
                single.append(np.cumsum(_spread(row["single"])))
                docs.append(_spread(row["docs"][:-8]).astype(np.int64) + int.from_bytes(row["docs"][-8:], "little", signed=True))
                several.append(np.cumsum(_spread(row["several"])))
        hashes, owners = np.concatenate(single), np.concatenate(docs)
        order = np.argsort(hashes)
        hashes, owners = hashes[order], owners[order]
        same = hashes[1:] == hashes[:-1]
        known = np.append(same, False) | np.append(False, same) | np.isin(hashes, np.concatenate(several))
        yield pa.RecordBatch.from_arrays([pa.array(owners[known]), pa.array(hashes[known].view(np.int64))], names=["doc_id", "hash"])

    def within(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["docs"], np.int64)),
                                                  pa.array(np.frombuffer(row["several"], np.int64))], names=["doc_id", "hash"])

    found = stored(documents.mapInArrow(runs, "bucket int, single binary, docs binary, several binary"), "anchor-runs")
    return (found.where("bucket is null").select("docs", "several").mapInArrow(within, "doc_id long, hash long")
            .unionAll(found.where("bucket is not null").groupBy("bucket").applyInArrow(meet, "doc_id long, hash long")))


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers; bytes of equal weight stand together."""
    raw = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _spread(data: bytes) -> np.ndarray:
    raw = unpacked(data)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view("<u8").ravel()


_RUN = "bucket int, common binary, lengths binary, before binary, places binary, bytes binary"
_SPANS = "doc_id long, start long, end long"


def suffix_runs(rows: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Sorted front-coded runs of the suffixes at shared anchors, by bucket.

    Repeats within the run are settled here: they come out as spans, in
    ``places`` of a row without bucket.
    """
    schema = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in ("common", "lengths", "before", "places", "bytes"))])
    for batch in rows:
        texts = [unpacked(text) for text in batch.column(1).to_pylist()]
        found, at = [], 0
        for doc_id, text, shared in zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist(), strict=True):
            hashes, places, first, last = anchors(text)
            keep = np.isin(hashes, np.array(shared, np.int64).view(np.uint64))
            found.append(np.stack([hashes[keep].view(np.int64), np.full(keep.sum(), doc_id), places[keep] + at, first[keep] + at,
                                   last[keep] + at, np.full(keep.sum(), at)]))
            at += len(text)
        if not found:
            continue
        hashes, docs, places, first, last, offsets = np.concatenate(found, axis=1)
        if not len(docs):
            continue
        buffer = np.frombuffer(b"".join(texts) + bytes(MATCH), np.uint8)
        after, before = last + MATCH - places, places - first
        # A row for each suffix: its bytes, those before the anchor, and how many there are of either.
        keys = np.zeros((len(docs), MATCH + BESIDE + 2), np.uint8)
        keys[:, :MATCH] = buffer[places[:, None] + np.arange(MATCH)] * (np.arange(MATCH) < after[:, None])
        keys[:, MATCH:-2] = buffer[np.maximum(places[:, None] - np.arange(1, BESIDE + 1), 0)] * (np.arange(BESIDE) < before[:, None])
        keys[:, -2], keys[:, -1] = after, before + 1
        order = np.lexsort([docs, keys.view(f"S{keys.shape[1]}").ravel()])
        keys, docs, hashes = keys[order], docs[order], hashes[order]
        start, end, after, before = (first - offsets)[order], (last + MATCH - offsets)[order], after[order], before[order]
        groups = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        earliest = docs[groups][np.cumsum(groups) - 1]
        repeat = docs > earliest
        spans = np.stack([docs[repeat], start[repeat], end[repeat]]).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"bucket": [None], "common": [None], "lengths": [None], "before": [None], "places": [spans.tobytes()],
                                          "bytes": [None]}, schema)
        rest = np.flatnonzero(~repeat)
        for bucket, mine in enumerate(by_bucket(hashes[rest], buckets)):
            if len(own := rest[mine]):
                suffixes, lefts = keys[own, :MATCH], keys[own, MATCH:-2]
                differ = suffixes[1:] != suffixes[:-1]
                common = np.where(differ.any(axis=1), differ.argmax(axis=1), MATCH)
                common = np.append(0, np.minimum(common, np.minimum(after[own][1:], after[own][:-1])))
                columns = np.arange(MATCH)
                tails = suffixes[(columns >= common[:, None]) & (columns < after[own][:, None])]
                yield pa.RecordBatch.from_pydict({
                    "bucket": [bucket], "common": [common.astype(np.uint8).tobytes()], "lengths": [after[own].astype(np.uint8).tobytes()],
                    "before": [before[own].astype(np.uint8).tobytes()], "places": [_squeeze(np.stack([docs[own], start[own]]).ravel())],
                    "bytes": [packed_bytes(tails.tobytes() + lefts[np.arange(BESIDE) < before[own][:, None]].tobytes())]}, schema)


def packed_bytes(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=9).compress(data, asbytes=True)


def read_run(row: dict) -> Iterator[tuple[int, bytes, tuple]]:
    """Suffixes of one run, each with (bytes before its anchor in reverse, document, start)."""
    places = _spread(row["places"]).view(np.int64).reshape(2, -1).tolist()
    data = unpacked(row["bytes"])
    at, left_at, suffix = 0, sum(row["lengths"]) - sum(row["common"]), b""
    for common, length, before, doc_id, start in zip(row["common"], row["lengths"], row["before"], *places, strict=True):
        suffix = suffix[:common] + data[at:at + length - common]
        at += length - common
        yield common, suffix, (data[left_at:left_at + before], doc_id, start)
        left_at += before


def repeated_strings(group: dict[tuple[bytes, bytes], tuple[int, list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Spans of the strings of ``MATCH`` bytes that an earlier document of the group has."""
    if len(group) <= FEW:  # what two suffixes have in common around their anchor tells which strings they share
        members = [(suffix, left, *found) for (suffix, left), found in group.items()]
        for suffix, left, doc_id, starts in members:
            for other, beside, earlier, _ in members:
                if earlier < doc_id:
                    back = common_prefix(left, beside, 0)
                    ahead = common_prefix(suffix, other, ANCHOR)
                    if back + ahead >= MATCH:
                        for start in starts:
                            yield doc_id, start + len(left) - back, start + len(left) + ahead
        return
    first: dict[tuple[bytes, bytes], int] = {}
    for (suffix, left), (doc_id, _) in group.items():
        for back in range(MATCH - len(suffix), len(left) + 1):
            string = suffix[:MATCH - back], left[:back]
            if first.get(string, doc_id) >= doc_id:
                first[string] = doc_id
    for (suffix, left), (doc_id, starts) in group.items():
        late = [len(left) - back for back in range(len(left), MATCH - len(suffix) - 1, -1)
                if first[suffix[:MATCH - back], left[:back]] < doc_id]
        if late:  # the anchor's strings overlap, so all from the first to the last repeat cover one span
            for start in starts:
                yield doc_id, start + late[0], start + late[-1] + MATCH


def merge_runs(_: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of a bucket; spans of repeats, or single strings where an anchor is crowded."""
    runs = [read_run(row) for batch in rows for row in batch.to_pylist()]
    spans: list[tuple[int, int, int]] = []
    strings: list[tuple[int, int, bytes]] = []

    def out() -> pa.RecordBatch:
        rows = [*((*span, None) for span in spans), *((doc_id, start, start + MATCH, string) for doc_id, start, string in strings)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        spans.clear()
        strings.clear()
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                                          names=["doc_id", "start", "end", "string"])

    def single(suffix: bytes, left: bytes, doc_id: int, start: int) -> None:
        for back in range(MATCH - len(suffix), len(left) + 1):
            strings.append((doc_id, start + len(left) - back, left[:back][::-1] + suffix[:MATCH - back]))

    group: dict[tuple[bytes, bytes], tuple[int, list[int]]] = {}
    crowded = False
    for common, suffix, (left, doc_id, start) in merged(runs):
        if common < ANCHOR:
            spans.extend(repeated_strings(group))
            group, crowded = {}, False
        if len(spans) + len(strings) > 50_000:
            yield out()
        if crowded:
            single(suffix, left, doc_id, start)
            continue
        earliest, starts = group.get((suffix, left), (doc_id, []))
        if doc_id == earliest:
            group[suffix, left] = doc_id, [*starts, start]
        else:
            late, late_starts = (doc_id, [start]) if doc_id > earliest else (earliest, starts)
            spans.extend((late, at, at + len(left) + len(suffix)) for at in late_starts)
            if doc_id < earliest:
                group[suffix, left] = doc_id, [start]
        if len(group) > CROWDED:
            crowded = True
            for (suffix, left), (doc_id, starts) in group.items():
                for start in starts:
                    single(suffix, left, doc_id, start)
            group = {}
    spans.extend(repeated_strings(group))
    yield out()


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans of bytes (``doc_id``, ``start``, ``end``) that repeat an earlier document; they may overlap."""
    texts = documents.where("doc_id is not null and octet_length(text) >= 50").select(F.col("doc_id").cast("long"), "text")
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // BUCKET_BYTES
    shared = shared_anchors(texts, buckets).groupBy("doc_id").agg(F.collect_list("hash").alias("shared"))
    found = stored(texts.select("doc_id", packed(F.col("text")).alias("text")).join(shared, "doc_id")
                   .mapInArrow(lambda rows: suffix_runs(rows, buckets), _RUN), "suffix-runs")

    def own_spans(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for places in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in np.frombuffer(places, np.int64).reshape(3, -1)],
                                                 names=["doc_id", "start", "end"])

    within = found.where("bucket is null").select("places").mapInArrow(own_spans, _SPANS)
    between = stored(found.where("bucket is not null").groupBy("bucket").applyInArrow(merge_runs, f"{_SPANS}, string binary"), "spans")
    single = between.where("string is not null")
    late = single.join(single.groupBy("string").agg(F.min("doc_id").alias("first")), "string").where("doc_id > first")
    return within.unionAll(between.where("string is null").drop("string")).unionAll(late.select("doc_id", "start", "end"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_bytes``, ``n_spans`` (removed runs) and the bytes ``kept``.

    A cut may fall inside a character, so ``kept`` is binary. Null texts are
    empty. Rows without an id are kept whole and make no other row a repeat.
    Rows that repeat an id are taken as the same document.
    """
    # No span is longer than a string and what can stand beside its anchor: start and length fit one number.
    span = F.col("start") * SPAN + F.col("end") - F.col("start")
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_list(span).alias("spans"))

    @F.arrow_udf("n_bytes long, n_spans long, kept binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        sizes, counts, kept = [], [], []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            text, parts, at, runs, end = unpacked(text), [], 0, 0, -1
            for start, length in zip(*(side.tolist() for side in np.divmod(np.unique(np.array(found or [], np.int64)), SPAN)), strict=True):
                if start > end:
                    parts.append(text[at:start])
                    runs += 1
                end = at = max(end, start + length)
            sizes.append(len(text))
            counts.append(runs)
            kept.append(b"".join([*parts, text[at:]]))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
                                          names=["n_bytes", "n_spans", "kept"])

    return (documents.select(F.col("doc_id"), packed(F.col("text")).alias("text")).join(spans, "doc_id", "left")
            .select("doc_id", cut("text", "spans").alias("new")).select("doc_id", "new.*"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from every document, and a digest of what stays."""
    cleaned = without_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))
