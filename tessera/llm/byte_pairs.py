"""Byte-level BPE of whole texts, split into words without a regular expression.

Every character gets a class, and a word's end follows from the classes by a
small automaton. What a block of characters does to the automaton is a function
from states to states; the functions of all blocks are found at once and
composed pairwise, so no step depends on the length of a text. The library
merges the words, each distinct one once per worker. Every id keeps its byte
offset: ids can be decoded in any part of a text by themselves.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.llm.tokens import vocabulary_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PORTION = 1 << 20
"""Texts are split together until they have so many characters."""
BLOCK = 256

# Classes of characters. White space counts by what follows it: LAST_BLANK (a space) and LAST_SPACE (any other)
# stand before a word, INNER_SPACE before more white space or the end. An apostrophe may start a suffix of one or two letters.
LETTER, NUMBER, SIGN, LAST_BLANK, LAST_SPACE, INNER_SPACE, SUFFIX_1, SUFFIX_2, BORDER = range(9)
# States: what the word so far may go on with. JOINED: with anything but white space.
ANEW, LETTERS, NUMBERS, SIGNS, JOINED, SPACES, ONE_LEFT, TWO_LEFT = range(8)

_FIRST = [LETTERS, NUMBERS, SIGNS, JOINED, ANEW, SPACES, ONE_LEFT, TWO_LEFT, ANEW]
_WITHIN = {(LETTERS, LETTER): LETTERS, (NUMBERS, NUMBER): NUMBERS, (SPACES, INNER_SPACE): SPACES,
           (TWO_LEFT, LETTER): ONE_LEFT, (ONE_LEFT, LETTER): ANEW, (JOINED, LETTER): LETTERS, (JOINED, NUMBER): NUMBERS,
           **{(state, sign): SIGNS for state in (SIGNS, JOINED) for sign in (SIGN, SUFFIX_1, SUFFIX_2)}}
NEXT = np.array([[_WITHIN.get((state, kind), _FIRST[kind]) for kind in range(9)] for state in range(8)], np.uint8)
STARTS = np.array([[(state, kind) not in _WITHIN for kind in range(9)] for state in range(8)])


@cache
def base_classes() -> np.ndarray:
    """Class of every code point by itself, with the character properties of the tokenizer library's own version."""
    chars = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    classes = np.full(0x110000, SIGN, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", INNER_SPACE)):
        matches = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        classes[np.frombuffer(bytes(matches.encode_ordinary(chars)).decode().encode("utf-32-le"), "<u4")] = kind
    return classes


def classes_of(codes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Class of each character in its place; ``borders`` are the positions between texts, the last character among them."""
    classes = base_classes()[codes]
    classes[borders] = BORDER
    spaces = np.flatnonzero(classes == INNER_SPACE)
    last = spaces[classes[spaces + 1] <= SIGN]
    classes[last] = np.where(codes[last] == ord(" "), LAST_BLANK, LAST_SPACE)
    marks = np.flatnonzero(codes == ord("'"))
    ahead = codes[marks + 1].astype(np.uint64) << np.uint64(32) | codes[np.minimum(marks + 2, len(codes) - 1)]
    one = np.isin(ahead >> np.uint64(32), [ord(char) for char in "stmd"])
    two = np.isin(ahead, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    classes[marks[one]], classes[marks[two]] = SUFFIX_1, SUFFIX_2
    return classes


def word_starts(classes: np.ndarray) -> np.ndarray:
    """Positions at which a word starts, by a scan over the transition functions of blocks."""
    blocks = np.full((-(-len(classes) // BLOCK), BLOCK), BORDER, np.uint8)
    blocks.reshape(-1)[:len(classes)] = classes
    columns, following = np.ascontiguousarray(blocks.T), NEXT.reshape(-1)
    leads_to = np.tile(np.arange(len(NEXT), dtype=np.uint8), (len(blocks), 1))
    for kinds in columns:
        leads_to = following.take(leads_to * np.uint8(NEXT.shape[1]) + kinds[:, None])
    step = 1
    while step < len(blocks):  # then each row holds the function of all blocks up to it
        leads_to[step:] = np.take_along_axis(leads_to[step:], leads_to[:-step], axis=1)
        step *= 2
    state = np.concatenate([[np.uint8(ANEW)], leads_to[:-1, ANEW]])
    starts = np.empty(columns.shape, bool)
    for i, kinds in enumerate(columns):
        at = state * np.uint8(NEXT.shape[1]) + kinds
        starts[i], state = STARTS.reshape(-1).take(at), following.take(at)
    return np.flatnonzero(starts.T.reshape(-1)[:len(classes)])


class BytePairs(dict):
    """Little-endian unsigned 32-bit ids by word; emptied when ``limit`` words are kept."""

    def __init__(self, path: str, limit: int = 100_000):
        super().__init__()
        self.limit = limit
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.library = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})  # merges what it is given
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        tokens = self.library.encode_ordinary(word)
        ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(word) <= 100:
            self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        joined = "\n".join(texts) + "\n"
        borders = np.cumsum([len(text) + 1 for text in texts]) - 1
        starts = word_starts(classes_of(np.frombuffer(joined.encode("utf-32-le"), "<u4"), borders))
        places = starts.tolist()
        words = [joined[a:b] for a, b in zip(places, places[1:])]
        ends = np.searchsorted(starts, borders).tolist()
        return [np.frombuffer(b"".join(map(self.__getitem__, words[a:b])), "<u4")
                for a, b in zip([0, *(end + 1 for end in ends)], ends)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte at which each id starts in its text."""
        sizes = self.sizes[ids]
        return np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """Bytes of neighbouring ids, given their offsets in the text."""
        sizes = self.sizes[ids]
        source = np.repeat(self.first[ids] - offsets, sizes)
        return self.bytes[source + np.arange(len(source)) + (offsets[0] if len(offsets) else 0)].tobytes()


@cache
def byte_pairs(path: str) -> BytePairs:
    """The worker's copy of a vocabulary."""
    return BytePairs(path)


def encode_bytes(documents: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """One row per document row: ``doc_id``, ``ids`` and ``offsets`` (the byte of the text at which each id starts).

    Null and empty texts have no ids. Strings of special tokens are ordinary
    text. With ``decoded``, the bytes that the ids stand for are added, by the
    same worker that has just found them.
    """
    columns = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>, offsets array<int>" + ", decoded binary" * decoded

    def lists(arrays: list[np.ndarray]) -> pa.Array:
        ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int32)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_pairs(vocabulary)
        for batch in batches:
            texts, first, size = [], 0, 0
            for row, text in enumerate(batch.column(1).to_pylist(), 1):
                texts.append(text or "")
                size += len(texts[-1])
                if size >= PORTION or row == len(batch):
                    ids = own.encode(texts)
                    offsets = [own.offsets(row) for row in ids]
                    found = {"doc_id": batch.column(0)[first:row], "ids": lists(ids), "offsets": lists(offsets)}
                    yield pa.RecordBatch.from_pydict(found | ({"decoded": pa.array(map(own.decode, ids, offsets), pa.binary())} if decoded else {}))
                    texts, first, size = [], row, 0

    return documents.select("doc_id", "text").mapInArrow(encode, columns)


def decode_bytes(ids: Column, offsets: Column, vocabulary: str) -> Column:
    """The bytes that ``ids``, or a slice of them with its ``offsets``, stand for."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        own = byte_pairs(vocabulary)
        return pa.array([own.decode(row.values.to_numpy(), at.values.to_numpy()) for row, at in zip(ids, offsets, strict=True)], pa.binary())

    return decode(ids, offsets)


def document_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the bytes decoded from them."""
    return encode_bytes(read_table(spark, root, "documents"), vocabulary_file(VOCABULARY), decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
