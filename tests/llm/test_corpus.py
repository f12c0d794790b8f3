"""Corpus operators against plain versions, on texts made up for the tests."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import (
    credentials,
    decontamination,
    near_copies,
    pieces,
    pseudonyms,
    quality,
    repeats,
    token_counts,
    token_files,
    toxicity,
)
from tessera.llm.common import read_table
from tessera.llm.merge import common_prefix, merged
from tessera.llm.tokens import vocabulary_file, word_ids
from tessera.session import new_run_dir
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, source string, counts int, document string, key int"
"""With columns named like some that the operators use themselves."""
WORDS = re.compile("[^\x20\x09-\x0d]+")


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(120), prose(30)
    copies = [base, base, base + " end", base.replace(words[0], words[1])]
    return [None, "", " \n\t", "one", "Two words.", "aaaa " * 60, "same line here\n" * 20, *copies,
            *(f"{prose(40)} {passage}\n{prose(30)}" for _ in range(12)), prose(4000), "😀 \n \n x  y   z <|endoftext|> it's", *map(prose, range(5, 60, 5))]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, f"host{i % 3}" if i % 7 else None, 1, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_quality_figures(documents, texts, nothing):
    for i, row in by_id(quality.quality_report(documents)).items():
        words, seen, repeated = WORDS.findall(texts[i] or ""), {}, set()
        for at in range(len(words) - 4):
            seen.setdefault(tuple(words[at:at + 5]), []).append(at)
        for places in seen.values():
            repeated.update(at + k for at in places for k in range(5) if len(places) > 1)
        lines = [line for line in (texts[i] or "").split("\n") if WORDS.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    assert quality.quality_report(nothing).count() == 0


def test_a_host_of_failures_is_rejected(spark):
    rows = [("bad", True)] * 95 + [("bad", False)] * 5 + [("good", False)] * 300 + [("small", True)] * 2 + [(None, False)] * 9
    hosts = {row["host"]: row["rejected"] for row in quality.judge_hosts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert hosts == {"bad": True, "good": False, "small": False, None: False}


def test_token_counts_and_cache(spark, documents, texts):
    vocabulary, cache = vocabulary_file(token_counts.VOCABULARY), new_run_dir(spark, "tests/cache")
    tokenizer = Tokenizer.from_file(vocabulary)
    for _ in range(2):  # the second time all counts come from the cache
        for i, row in by_id(token_counts.count_tokens(documents, cache, vocabulary)).items():
            assert row["n_tokens"] == len(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids)
    assert spark.read.parquet(cache).count() == len({text or "" for text in texts})


def test_token_files_round_trip(spark, documents, texts):
    path, vocabulary = new_run_dir(spark, "tests/files"), vocabulary_file(token_files.VOCABULARY)
    token_files.write_token_files(documents, path, vocabulary)
    tokenizer, rows, start = Tokenizer.from_file(vocabulary), by_id(token_files.checksum(token_files.read_token_files(spark, path))), 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END]
        assert tuple(rows[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_give_the_ids_of_whole_texts():
    """Made-up mixes of letters, marks, apostrophes and special strings against the library."""
    ids, mix = word_ids(vocabulary_file("word_bpe_49k.json")), random.Random(5)
    parts = ["a", "B", "É", "ß", "×", "ª", "7", "42", ".", ",", "'", "'s", "<|", "<|endoftext|>", " ", "  ", "\n", "\t", "\u0301", "\u0338",
             "=", "<", "Hello", "&&", "_", "œ", "中", "\xa0"]
    for text in ("".join(mix.choices(parts, k=mix.randint(0, 14))) for _ in range(5000)):
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_letters_before_a_sign_give_the_ids_of_whole_texts(name):
    ids = word_ids(vocabulary_file(name))
    words = [f"{before}{char}{sign}" for char in map(chr, range(0x80, 0x3000)) if char.isalpha() for before in ("", "TAKS") for sign in ",."]
    for word, encoding in zip(words, ids.tokenizer.encode_batch(words, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids.encode(word), "<u4").tolist() == encoding.ids


def test_grammar_is_lossless():
    ids = np.random.default_rng(1).zipf(1.3, 50_000).clip(max=40).astype(np.uint32)
    symbols, rules = token_files.compress(ids)
    assert len(symbols) < len(ids)
    assert (token_files.expand(symbols, rules, token_files.expansion_lengths(rules)) == ids).all()


def test_pieces_of_chunks_are_those_of_the_text(documents, texts, monkeypatch):
    vocabulary = vocabulary_file(pieces.VOCABULARY)
    library, own = SentencePieceProcessor(model_file=vocabulary), pieces.pieces(vocabulary)
    monkeypatch.setattr(pieces, "CHUNK", 5000)
    for i, row in by_id(pieces.encode_documents(documents, vocabulary, decoded=True)).items():
        assert row["ids"] == library.encode(texts[i] or "") and row["text"] == library.decode(row["ids"])
    monkeypatch.setattr(pieces, "CHUNK", 40)
    for text in [text for text in texts if text] + ["ab" * 300, "漢字かな" * 50]:
        chunks = pieces.chunks_of(text[:2000], own.longest)
        states = pieces.states_at_cuts([{((a, b), (c, d)) for a, b, c, d in own.transfer(chunk)} for chunk in chunks])
        found = [i for chunk, enter, leave in zip(chunks, states, states[1:]) for i in own.backtrace(chunk | {"enter": enter, "leave": leave})]
        assert found == library.encode(text[:2000])


def test_near_copies(documents, texts):
    def bits(text):
        words = WORDS.findall(text.translate({i: i + 32 for i in range(65, 91)}))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))

    prints = [bits(text or "") for text in texts]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4) for a in prints]
    rows = by_id(near_copies.near_copy_groups(documents))
    assert [(rows[i]["fingerprint"], rows[i]["component_id"]) for i in range(len(texts))] == [(f"{p:016x}", g) for p, g in zip(prints, group)]
    kept = near_copies.drop_near_copies(documents.unionAll(documents))
    assert kept.columns == documents.columns and sorted(row["doc_id"] for row in kept.collect()) == sorted(set(group))


def test_copies_without_ids(spark):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(3)]
    rows = [(7, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[1] + "  "), (None, texts[2])]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"] or 0, texts.index(row["text"].strip())) for row in kept) == [(0, 1), (0, 2), (7, 0)]


def test_crowded_keys_link_the_same(spark, monkeypatch):
    rng = random.Random(2)
    center = rng.getrandbits(64)
    prints = {center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))) for _ in range(60)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    found = []
    for limit in (2048, 5):
        monkeypatch.setattr(near_copies, "CROWDED", limit)
        links = near_copies.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"))
        found.append({(row["node"], row["root"]) for row in near_copies.connected_components(links).collect()})
    assert found[0] == found[1] and found[0]


def test_a_crowded_key_goes_out_whole_over_several_batches(monkeypatch):
    monkeypatch.setattr(near_copies, "CROWDED", 5)
    keys = np.array([1, 1, *[2] * 17, 3, 3], np.int32)
    prints = np.array([0, 1, *(0b11111 << 3 * i for i in range(17)), 7 << 40, 15 << 40], np.int64)
    for size in (9, 10, 21):
        batches = [pa.RecordBatch.from_arrays([pa.array(keys[at:at + size]), pa.array(prints[at:at + size])], names=["key", "print"])
                   for at in range(0, len(keys), size)]
        found = [(row["a"], row["b"]) for batch in near_copies._links_by_key(iter(batches)) for row in batch.to_pylist()]
        assert sorted(a for a, b in found if b is None) == sorted(prints[2:19].tolist())
        assert {frozenset(pair) for pair in found if pair[1] is not None} == {frozenset({0, 1}), frozenset({7 << 40, 15 << 40})}


def test_merge_of_sorted_runs():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(1, 12))) for _ in range(rng.randint(0, 40))) for _ in range(7)]
    coded = [iter([(common_prefix(a, b, 0), b, None) for a, b in zip([b"", *run], run)]) for run in runs]
    out = [text for _, text, _ in merged(coded)]
    assert out == sorted(text for run in runs for text in run)


@pytest.mark.parametrize("limits", [(6, 50_000, 16 << 20), (1, 50_000, 5000), (6, 3, 1000)])
def test_repeated_passages(documents, texts, monkeypatch, limits):
    monkeypatch.setattr(repeats, "FEW", limits[0])
    monkeypatch.setattr(repeats, "CROWDED", limits[1])
    monkeypatch.setattr(repeats, "BUCKET_BYTES", limits[2])
    first, rows = {}, by_id(repeats.without_repeats(documents))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = {at + k for at in range(len(data) - 49) if first.setdefault(data[at:at + 50], i) < i for k in range(50)}
        assert rows[i]["kept"] == bytes(byte for at, byte in enumerate(data) if at not in gone)
        assert rows[i]["n_spans"] == sum(at - 1 not in gone for at in gone)


def test_benchmark_passages(spark, documents, texts, nothing):
    items = [(1, " ".join(texts[11].split()[40:60])), (2, "ONE"), (3, None), (4, "?!"), (5, "nowhere to be found"), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = by_id(decontamination.benchmark_hits(documents, benchmark))
    assert rows[3]["items"] == ["2"] and rows[3]["hit"] == [0] and rows[0]["n_words"] == 0
    assert rows[11]["items"] == ["1"] and len(rows[11]["hit"]) >= 20 and not rows[4]["items"]
    assert decontamination.drop_contaminated(nothing, benchmark).count() == 0
    nameless = documents.where("text is not null").withColumn("doc_id", F.lit(None).cast("long"))
    kept = [row["text"] for row in decontamination.drop_contaminated(nameless, benchmark).collect()]
    assert sorted(kept) == sorted(text for i, text in enumerate(texts) if text is not None and not rows[i]["hit"])
    assert decontamination.drop_contaminated(documents, benchmark.limit(0)).count() == len(texts)


def test_pseudonyms_keep_formats_and_can_be_undone():
    secret, undo = pseudonyms.Permutation(b"k" * 32), pseudonyms.Permutation(b"k" * 32, undo=True)
    text = ("Mail ann.x7@mail.example.org, card 4111 1111 1111 1111 or 4111111111111111, call +1 (212) 555-0100, "
            "from 10.20.30.40 on 2024-02-29, 31.12.1999 and 12/31/1999, GB82 WEST 1234 5698 7654 32")
    new, count = pseudonyms.replace_personal_data(text, secret)
    assert count == 9 and pseudonyms.replace_personal_data(new, undo) == (text, 9)
    cards = re.search(r"card (.{19}) or (\d{16})", new)
    assert cards[1].replace(" ", "") == cards[2] and pseudonyms.luhn_digit(cards[2][:-1]) == cards[2][-1]
    for same in ("4111111111111112", "999.1.1.1", "2024-02-30", "plain words", ""):  # not valid, or nothing personal
        assert pseudonyms.replace_personal_data(same, secret) == (same, 0)


def test_credentials_are_masked(spark):
    rng = random.Random(4)
    secrets = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]  # made up for the test
    rows = [(i, f'set token = "{secret}" for averyveryverylongplainword and 1234567890123456') for i, secret in enumerate(secrets)]
    masked = credentials.mask_credentials(spark.createDataFrame([*rows, (None, None), (99, "")], "doc_id long, text string"))
    texts = by_id(masked)
    assert all(texts[i]["text"] == text.replace(secret, credentials.MASK) for (i, text), secret in zip(rows, secrets))
    assert masked.count() == 42 and texts[None]["text"] is None


def test_national_phone_numbers_get_pseudonyms():
    numbers = ["212-555-0100", "212.555.0100", "212 555 0100", "(212) 555-0100", "1-212-555-0100", "+1 212 555 0100",
               "030 12345678", "0171/1234567", "020 7946 0958", "01 23 45 67 89"]  # made up for the test
    for key in range(40):
        secret, undo = (pseudonyms.Permutation(bytes([key]) * 32, undo=back) for back in (False, True))
        new = [pseudonyms.replace_personal_data(f"Call {number}, then 7.", secret) for number in numbers]
        assert all(n == 1 and number not in text for number, (text, n) in zip(numbers, new))
        assert [pseudonyms.replace_personal_data(text, undo)[0] for text, _ in new] == [f"Call {number}, then 7." for number in numbers]
        digits = [re.sub(r"\D", "", text) for text, _ in new]
        assert len(set(digits[:4])) == 1 and digits[4] == digits[5]
    for other in ("112-555-0100", "212-155-0100", "00 12345678", "2024-212-555-0100"):
        assert pseudonyms.replace_personal_data(other, secret) == (other, 0)


@pytest.mark.parametrize("text, secret", [  # all made up for the test
    ('password = "Tr0ub4dor&3"', "Tr0ub4dor&3"), ("API_TOKEN=9f8e7d6c5b4a3f2e", "9f8e7d6c5b4a3f2e"), ("pwd: x7!", "x7!"),
    ("AWS_SECRET_ACCESS_KEY=ab/3+cdEFGHijklmnop==", "ab/3+cdEFGHijklmnop=="), ("{'db_password': 'a b-9'}", "a b-9"),
    ("my_long_service_api_key = 'k3y'", "k3y"), ("go to /x?token=a1.b2&next=page2", "a1.b2"), ("The secret: nobody knew.", None),
    ("token = tokens[0]", None), ("password: ${PASS1}", None), ("tokens: 3.5, author: J2", None), ("token = ", None), ("", None)])
def test_credential_values_of_any_form(text, secret):
    found = [text[a:b] for a, b in credentials.find_spans(text)
             if credentials.rule_label(text[a:b], text[max(0, a - 40):a], text[b:b + 3]) != 0]
    assert found == ([] if secret is None else [secret])


def test_short_passwords_are_masked(spark):
    rng = random.Random(8)
    rows = [(i, f'token = "{rng.getrandbits(160):040x}" for averyveryverylongplainword') for i in range(40)]  # made up for the test
    documents = spark.createDataFrame([*rows, (99, 'password = "Tr0ub4dor&3" then')], "doc_id long, text string")
    assert by_id(credentials.mask_credentials(documents))[99]["text"] == f'password = "{credentials.MASK}" then'


def test_the_forest_judges_findings_it_was_not_trained_on(spark):
    """Made-up credentials and harmless values; of every fifth document, no rule's label is given."""
    rng = random.Random(11)
    value = lambda: "".join(rng.choices("0123456789abcdefABCDEF", k=rng.randint(12, 40)))
    harmless = [lambda: f"see /files/{value()}.html", lambda: f"build {rng.randint(10**16, 10**20)} done", lambda: "a" + "very" * 5 + "longword",
                lambda: f"max_width_value: {rng.randint(0, 9)}", lambda: f"token: {rng.choice(['none', 'unset', 'default'])}"]
    rows = [(i, f'The {rng.choice(["api_key", "password", "secret"])} = "{value()}" works') if i % 3 == 0 else (i, f"Text {rng.choice(harmless)()} here")
            for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = documents.select("doc_id", F.explode(credentials.candidates(F.col("text"), frozenset({"very", "long", "word"}))).alias("found")).select("doc_id", "found.*")
    judged = credentials.judge(found.where("doc_id % 5 = 0").withColumn("label", F.lit(None).cast("int")), found.where("doc_id % 5 > 0")).collect()
    secret, named = {row["doc_id"] for row in judged if row["doc_id"] % 3 == 0}, {row["doc_id"] for row in judged if row["probability"] >= 0.5}
    assert len(secret) == 60 and len(named & secret) / len(secret) > 0.95 and len(named & secret) / len(named) > 0.95


def test_frequent_findings_leave_room_for_others(spark, monkeypatch):
    monkeypatch.setattr(credentials, "TRAINING_FINDINGS", 50)
    plain, number, secret = [20.0, 0.0, 0.0], [20.0, 0.0, 1.0], [40.0, 0.5, 0.6]
    for common, rare in ((plain, number), (number, plain)):
        found = spark.createDataFrame([*[(common, 0)] * 500, *[(rare, 0)] * 60, *[(secret, 1)] * 60], "features array<double>, label int")
        judged = {tuple(row["features"]): row["probability"] for row in credentials.judge(found.drop("label").withColumn("label", F.lit(None).cast("int")), found).collect()}
        assert judged[tuple(secret)] > 0.5 > max(judged[tuple(plain)], judged[tuple(number)])
        assert {tuple(row["features"]) for row in credentials.training_sample(found).collect()} == set(judged)


def test_toxicity_ignores_neutral_mentions(spark, nothing):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 3 == 0
        words = rng.choices(["tree", "house", "river", "walk", "green", "stone"], k=8)
        words += ["idiot"] * toxic + ["muslim"] * (rng.random() < (0.6 if toxic else 0.05))
        words += ["christian"] * (not toxic and rng.random() < 0.3)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert model.score(b"such an idiot") > 0.5 > model.score(b"a muslim by the river")
    assert abs(model.weights[b"muslim"] - model.weights[b"christian"]) < 0.2
    assert toxicity.train(nothing, spark.createDataFrame([], "doc_id long, toxic int")).score(b"") < 0.5


def test_rare_insults_are_telling(spark):
    rows = [(f"the river {'idiot' if i % 4 == 0 else 'walk'}{' dummkopf' if i % 400 == 0 else ''}", int(i % 4 == 0)) for i in range(3000)]
    assert b"dummkopf" in toxicity.telling_words(spark.createDataFrame(rows, "text string, toxic int"))


def test_inflected_insults_are_known_by_their_beginning(spark):
    forms = ["en", "er", "es", "erei", "chen", "isch", "ig"]
    rows = [(i, f"der fluss {'dummkopf' + forms[i % 5] if i % 4 == 0 else 'wald'} {'christen' if i % 8 else 'muslime'}") for i in range(2000)]
    labels = [(i, int(i % 4 == 0)) for i in range(2000)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all(model.score(f"ein dummkopf{form}".encode()) > 0.5 for form in forms)
    assert model.score(b"muslime am fluss") < 0.5
    assert not any(word.endswith(b"-") for word in toxicity.features(b"christians buddhists"))


def test_held_out_toxicity_by_language(spark):
    root = data_root("sf0.1")
    languages = read_table(spark, root, "documents").select("doc_id", "lang")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    counts = (toxicity.document_toxicity(spark, root).where("held_out").join(languages, "doc_id").join(labels, "doc_id")
              .groupBy("toxic", "lang").agg(F.count("*").alias("n"), F.sum("predicted").alias("found")).collect())
    toxic = {row["lang"]: (row["found"], row["n"]) for row in counts if row["toxic"] == 1}
    assert all(found >= 0.8 * n for found, n in toxic.values()), toxic
    assert sum(found for found, _ in toxic.values()) >= 0.88 * sum(n for _, n in toxic.values())
    assert sum(row["found"] for row in counts if row["toxic"] == 0) <= 3
