"""Byte-level ids against the library, on texts made up for the tests."""

import random

import pytest
import tiktoken

from tessera.llm import byte_pairs
from tessera.llm.tokens import vocabulary_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "B", "é", "'s", "'re", "'", "'ll", "'t", " ", "  ", "\n", "\t", "\xa0", "7", "½", ".", "!?", "中", "😀", "́", "re", "ve",
         "<|endoftext|>", "hello", "\x1c", "　", "\r\n"]


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_file(byte_pairs.VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.byte_pairs(vocabulary).ranks, special_tokens={})


def test_ids_are_those_of_the_library(vocabulary, library, monkeypatch):
    rng, own = random.Random(1), byte_pairs.byte_pairs(vocabulary)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(3000)] + ["ab" * 5000, "x" * 99 + "é" * 40, "", " ", "\n", "'"]
    for block in (7, 256):
        monkeypatch.setattr(byte_pairs, "BLOCK", block)
        for text, ids in zip(texts, own.encode(texts), strict=True):
            assert ids.tolist() == library.encode_ordinary(text)


def test_any_part_can_be_decoded(vocabulary):
    own, text = byte_pairs.byte_pairs(vocabulary), "It's a naïve 中文 test, isn't it?  \n"
    ids, = own.encode([text])
    offsets = own.offsets(ids)
    for a in range(len(ids)):
        for b in range(a, len(ids)):
            assert own.decode(ids[a:b], offsets[a:b]) == text.encode()[offsets[a]:offsets[b]]


def test_documents(spark, vocabulary, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PORTION", 100)
    texts = [None, "", " \n", "same text", "same text", "long 'text's " * 3000]
    rows = [(None if i == 1 else i, text, 1, "x", 2) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids int, offsets string, key int").coalesce(1)
    encoded = byte_pairs.encode_bytes(documents.unionAll(documents), vocabulary, decoded=True)
    assert all(bytes(row["decoded"]).decode() == (row["text"] or "") for row in encoded.join(documents.select("doc_id", "text"), "doc_id").collect())
    decoded = encoded.select("doc_id", "ids", byte_pairs.decode_bytes(encoded["ids"], encoded["offsets"], vocabulary).alias("text")).collect()
    assert sorted((-1 if row["doc_id"] is None else row["doc_id"], row["ids"], bytes(row["text"])) for row in decoded) == sorted(
        2 * [(-1 if i == 1 else i, library.encode_ordinary(text or ""), (text or "").encode()) for i, text in enumerate(texts)])
    assert byte_pairs.encode_bytes(documents.limit(0), vocabulary).count() == 0
