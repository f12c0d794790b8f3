"""SentencePiece encoding of texts of any length, and decoding.

A long text is cut into chunks that are encoded apart, although the pieces at
a cut depend on both sides. The state at a cut is the piece that covers or ends
at it. Whether one piece may follow another is known from the two alone, and
only one chain of allowed pairs covers a text: its encoding. So each chunk
yields a max-plus transfer matrix from the states at its start to those at its
end, with 0 where an allowed chain leads from one to the other and minus
infinity elsewhere. These are stored as the sets of their finite entries. Their
product over all chunks has one finite path, which fixes the state at every
cut; then each chunk finds its own pieces.

No piece reaches across the start of a word, so the search for chains is only
needed from a cut to the next word; the library encodes what lies between.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.common import read_table, stored
from tessera.llm.tokens import vocabulary_file

VOCABULARY = "piece_bpe_32k.model"
CHUNK = 16_384
BLANK = "▁"
_WORD_START = re.compile(f"(?<=[^{BLANK}]){BLANK}")

State = tuple[int, int]
"""A piece at a cut: characters before and after it. (0, 0) is the start of a text."""
START: State = (0, 0)


class Pieces:
    """One vocabulary in a worker."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        self.prefix = len(self.library.encode("\n"))
        names = [self.library.id_to_piece(i) for i in range(len(self.library))]
        self.longest = max(len(name) for i, name in enumerate(names) if not self.library.is_byte(i))
        if any(_WORD_START.search(name) for name in names):
            raise ValueError("pieces of this vocabulary reach over word starts")
        self.ids = lru_cache(50_000)(self.encode)
        self.follows = lru_cache(100_000)(lambda a, b: self.encode(a + b) == [*self.ids(a), *self.ids(b)])

    def encode(self, text: str) -> list[int]:
        """Ids of a part of a text, without the blank that the library puts before a text."""
        return self.library.encode("\n" + text)[self.prefix:]  # a line feed never joins a piece

    def is_piece(self, text: str) -> bool:
        return len(text) == 1 or len(self.ids(text)) == 1

    def chains(self, text: str, first: dict[tuple[int, int], int], stop: int) -> dict[tuple[int, int], tuple[int, tuple | None]]:
        """Pieces (start, end) that chains of allowed pairs from ``first`` lead to, up to those that end at ``stop`` or later.

        Each has the bits of the first pieces it is reached from, and one piece before it.
        """
        found = {piece: (bits, None) for piece, bits in first.items()}
        ending = defaultdict(list)
        for piece in first:
            ending[piece[1]].append(piece)
        for at in range(min(ending, default=stop), stop):
            for end in range(at + 1, min(at + self.longest, len(text)) + 1) if ending[at] else ():
                if self.is_piece(new := text[at:end]):
                    before = [piece for piece in ending[at] if piece[0] == at or self.follows(text[slice(*piece)], new)]
                    if before:
                        bits = 0
                        for piece in before:
                            bits |= found[piece][0]
                        found[at, end] = bits, before[0]
                        ending[end].append((at, end))
        return {piece: value for piece, value in found.items() if piece[1] <= stop or piece[0] < stop}

    def edges(self, chunk: dict) -> tuple[str, int, int, int, int]:
        """Text with its surroundings, where the chunk starts and ends in it, and its first and last word start."""
        text = chunk["before"] + chunk["text"] + chunk["after"]
        start = len(chunk["before"])
        end = start + len(chunk["text"])
        words = [match.start() for match in _WORD_START.finditer(text, max(0, start - 1), end) if match.start() >= start]
        return (text, start, end, 0 if chunk["i"] == 0 else words[0] if words else -1,
                end if chunk["i"] == chunk["n"] - 1 else words[-1] if words else -1)

    def transfer(self, chunk: dict) -> list[list[int]]:
        """Finite entries of the chunk's transfer matrix: characters of the piece before and after either cut."""
        text, start, end, head, tail = self.edges(chunk)
        states = [START] if chunk["i"] == 0 else [
            (back, ahead) for back in range(1, min(start, self.longest) + 1) for ahead in range(self.longest - back + 1)
            if start + ahead <= len(text) and self.is_piece(text[start - back:start + ahead])]
        first = {(start - back, start + ahead): 1 << i for i, (back, ahead) in enumerate(states)}
        if head >= 0 and tail >= 0:  # all chains pass the same word starts
            reached = 1 if chunk["i"] == 0 else 0
            for piece, (bits, _) in self.chains(text, first, head).items():
                reached |= bits if piece[1] == head else 0
            ends = {START: 1} if chunk["i"] == chunk["n"] - 1 else self.chains(text, {(tail, tail): 1}, end)
            last = {piece: reached for piece in ends}
        else:
            last = {piece: bits for piece, (bits, _) in self.chains(text, first, end).items()}
        if chunk["i"] == chunk["n"] - 1:
            bits = reached if tail >= 0 and head >= 0 else 0
            for piece, more in last.items() if not bits else ():
                bits |= more if piece[1] == end else 0
            return [[*state, *START] for i, state in enumerate(states) if bits >> i & 1]
        return [[*state, end - piece[0], piece[1] - end] for piece, bits in last.items() if piece[0] < end <= piece[1]
                for i, state in enumerate(states) if bits >> i & 1]

    def path(self, text: str, first: tuple[int, int], last: tuple[int, int] | None, stop: int) -> list[int]:
        """Ids of the pieces after ``first`` up to ``last``, or to any piece that ends at ``stop``."""
        found = self.chains(text, {first: 1}, stop)
        at = last or next(piece for piece in found if piece[1] == stop)
        pieces = []
        while at != first:
            pieces.append(text[slice(*at)])
            at = found[at][1]
        return [i for piece in reversed(pieces) for i in self.ids(piece)]

    def backtrace(self, chunk: dict) -> list[int]:
        """Ids of the pieces that start in the chunk, given the states ``enter`` and ``leave`` at its cuts."""
        text, start, end, head, tail = self.edges(chunk)
        (back, ahead), leave = chunk["enter"], chunk["leave"]
        first = (start - back, start + ahead)
        last = None if chunk["i"] == chunk["n"] - 1 else (end - leave[0], end + leave[1])
        if head < 0 or tail < 0:
            return self.path(text, first, last, end)
        ids = [] if chunk["i"] == 0 else self.path(text, first, None, head)
        ids += self.encode(text[head:tail])
        return ids if last is None else ids + self.path(text, (tail, tail), last, end)


@cache
def pieces(path: str) -> Pieces:
    """The worker's copy of a vocabulary."""
    return Pieces(path)


def chunks_of(text: str, longest: int) -> list[dict]:
    """The library's form of a text in chunks, each with as much of its surroundings as a piece can cover."""
    text = (" " + text).replace(" ", BLANK)
    n = max(1, (len(text) + CHUNK // 2) // CHUNK)
    cuts = [i * CHUNK for i in range(n)] + [len(text)]
    return [{"i": i, "n": n, "before": text[max(0, a - longest):a], "text": text[a:b], "after": text[b:b + longest]}
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def states_at_cuts(matrices: list[set[tuple[State, State]]]) -> list[State]:
    """The one state at each cut, from the start of the text to its end, that a chain through all matrices has."""
    forward = [{START}]
    for matrix in matrices:
        forward.append({b for a, b in matrix if a in forward[-1]})
    states = [next(iter(forward[-1]))]
    for matrix, before in zip(reversed(matrices), reversed(forward[:-1])):
        states.append(next(a for a, b in matrix if b == states[-1] and a in before))
    return states[::-1]


_CHUNK = "row long, i int, n int, before string, text string, after string"


def encode_long(texts: DataFrame, vocabulary: str) -> DataFrame:
    """Ids of long texts: ``row``, ``ids`` from ``row``, ``text``. The chunks of one text are spread over all tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for chunk in chunks_of(row["text"], pieces(vocabulary).longest):
                    yield pa.RecordBatch.from_pylist([{"row": row["row"], **chunk}], schema)

    schema = pa.schema([("row", pa.int64()), ("i", pa.int32()), ("n", pa.int32()), ("before", pa.string()),
                        ("text", pa.string()), ("after", pa.string())])
    parts = stored(texts.mapInArrow(cut, _CHUNK), "chunks").repartition("row", "i")

    @F.arrow_udf("array<array<int>>")
    def transfer(chunks: pa.Array) -> pa.Array:
        return pa.array([pieces(vocabulary).transfer(chunk) for chunk in chunks.to_pylist()], pa.list_(pa.list_(pa.int32())))

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("i")
        states = states_at_cuts([{((a, b), (c, d)) for a, b, c, d in matrix} for matrix in rows["matrix"]])
        return pd.DataFrame({"row": rows["row"], "i": rows["i"], "enter": list(map(list, states[:-1])), "leave": list(map(list, states[1:]))})

    @F.arrow_udf("array<int>")
    def backtrace(chunks: pa.Array) -> pa.Array:
        return pa.array([pieces(vocabulary).backtrace(chunk) for chunk in chunks.to_pylist()], pa.list_(pa.int32()))

    chunk = [F.struct("i", "n", "before", "text", "after")]
    matrices = parts.where("n > 1").select("row", "i", transfer(*chunk).alias("matrix"))
    states = stored(matrices.groupBy("row").applyInPandas(combine, "row long, i int, enter array<int>, leave array<int>"), "cuts")
    found = parts.join(states, ["row", "i"], "left").select(
        "row", "i", backtrace(F.struct("i", "n", "before", "text", "after", F.coalesce("enter", F.array(F.lit(0), F.lit(0))).alias("enter"),
                                       "leave")).alias("ids"))
    return found.groupBy("row").agg(F.flatten(F.array_sort(F.collect_list(F.struct("i", "ids")))["ids"]).alias("ids"))


def encode_documents(documents: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """One row per document row: ``doc_id``, ``ids``; a null or empty text has none.

    With ``decoded``, the ``text`` that the ids stand for is added, by the same
    worker that has just found them.
    """
    columns = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", text string" * decoded

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = pieces(vocabulary).library
        for batch in batches:
            ids = library.encode([text or "" for text in batch.column(1).to_pylist()], num_threads=1)
            found = {"doc_id": batch.column(0), "ids": pa.array(ids, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(found | ({"text": pa.array(library.decode(ids, num_threads=1), pa.string())} if decoded else {}))

    fits = F.coalesce(F.char_length("text"), F.lit(0)) < CHUNK
    short = documents.where(fits).select("doc_id", "text").mapInArrow(encode, columns)
    texts = stored(documents.where(~fits).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "long-texts")
    long = texts.select("row", "doc_id").join(encode_long(texts.select("row", "text"), vocabulary), "row").select("doc_id", "ids")
    return short.unionByName(long.withColumn("text", decode(F.col("ids"), vocabulary)) if decoded else long)


def decode(ids: Column, vocabulary: str) -> Column:
    """The texts that ``ids`` stand for."""

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        return pa.array(pieces(vocabulary).library.decode([row or [] for row in ids.to_pylist()]), pa.string())

    return texts(ids)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document, their number, and the text decoded from them."""
    vocabulary = vocabulary_file(VOCABULARY)
    encoded = encode_documents(read_table(spark, root, "documents"), vocabulary, decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")
