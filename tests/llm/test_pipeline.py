"""The corpus pipeline from documents to token ids, on texts made up for the test."""

import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tessera.llm import pieces
from tessera.llm.tokens import vocabulary_file


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijk", k=rng.randint(3, 8))) for _ in range(500)]
    prose = lambda: " ".join(rng.choices(vocabulary, k=120)) + "."
    good, item, secret = [prose() for _ in range(30)], prose(), f"{rng.getrandbits(160):040x}"
    texts = {**dict(enumerate(good)), 100: "too short", 101: good[3], 102: f"{prose()} {item}", 103: f'{good[0][:300]} {prose()} token = "{secret}"', None: good[4]}
    rows = [(i, text, "en", "host", len(text)) for i, text in texts.items()] + [(104, None, "en", None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {row["doc_id"]: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(30), 103}
    library = SentencePieceProcessor(model_file=vocabulary_file(pieces.VOCABULARY))
    assert all(found[i]["ids"] == library.encode(good[i]) and found[i]["n_tokens"] == len(found[i]["ids"]) for i in range(30))
    assert secret not in library.decode(found[103]["ids"])
