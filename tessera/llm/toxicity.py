"""Toxicity scores from a classifier that doesn't react to mentions of groups.

A logistic model over the words present in a text, and over the beginnings that
inflected forms share, is fitted to labelled documents. In each of them the terms for groups of people are also swapped for
others of their kind, and the fit is penalised for every change that this makes
to the score. So a neutral mention of a group that insults often name isn't
taken for an insult.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import as_bytes, plain_words, read_table

#: Terms that are swapped for each other, by kind: English, German, French, Spanish.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("old", "young"), ("blind", "deaf", "disabled"),
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("schwule", "lesben"), ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("gays", "lesbiennes"), ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("gais", "lesbianas"), ("inmigrantes", "refugiados", "extranjeros"),
)
IDENTITY_WORDS = frozenset(term.encode() for kind in IDENTITY_TERMS for term in kind)
BEGINNING = 7
"""Bytes in which the forms of an inflected word agree."""
TRAINING_DOCUMENTS = 20_000
VOCABULARY = 1_000
MIN_DOCUMENTS = 5
"""Words of fewer labelled documents say more about single texts than about insults. A share would drop insults of rarer languages."""
RIDGE = 0.3
SWAP_PENALTY = 10.0
NEWTON_STEPS = 12


def features(text: bytes) -> set[bytes]:
    """The words of a text, and the beginnings of long ones, marked by a final hyphen.

    Terms for groups have no beginnings, as these would escape the swap.
    """
    words = set(plain_words(text))
    return words | {word[:BEGINNING] + b"-" for word in words - IDENTITY_WORDS if len(word) > BEGINNING}


@dataclass
class ToxicityModel:
    """Weight of each word's or beginning's presence, and the score's base."""

    weights: dict[bytes, float]
    base: float

    def score(self, text: bytes) -> float:
        present = self.weights.keys() & features(text)
        return float(1 / (1 + np.exp(-self.base - sum(self.weights[word] for word in present))))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for tests: a fifth of all, by a checksum of the id. One without id isn't."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to ``TRAINING_DOCUMENTS`` labelled documents that aren't held out: ``text``, ``toxic``."""
    sample = (labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")


def telling_words(texts: DataFrame) -> list[bytes]:
    """The words and beginnings whose presence differs most between toxic and other documents, in standard errors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {False: Counter(), True: Counter()}
        for batch in batches:
            for text, toxic in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                found[toxic == 1].update({b"", *features(text)})  # the empty word counts the documents
        words = list(found[False].keys() | found[True].keys())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([found[False][word] for word in words], pa.int64()),
                                          pa.array([found[True][word] for word in words], pa.int64())],
                                         names=["word", "clean", "toxic"])

    counts = texts.mapInArrow(count, "word binary, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = counts.where(F.octet_length("word") == 0).first()
    if not total or not total["clean"] or not total["toxic"]:
        return []
    n, toxic = total["clean"] + total["toxic"], total["toxic"]
    seen = F.col("clean") + F.col("toxic")
    error = F.sqrt(seen / n * (1 - seen / n) * (1 / toxic + 1 / (n - toxic)))
    return [bytes(row["word"]) for row in
            counts.where((seen >= MIN_DOCUMENTS) & (seen < n) & (F.octet_length("word") > 0))
            .orderBy(F.desc(F.abs(F.col("toxic") / toxic - F.col("clean") / (n - toxic)) / error), "word")
            .limit(VOCABULARY).collect()]


def fit_weights(present: np.ndarray, toxic: np.ndarray, partners: list[np.ndarray]) -> np.ndarray:
    """Weights of the columns of ``present`` and, last, the base.

    Each of ``partners`` is a swap of identity terms, as an order of the columns. Newton's method
    on the logistic loss, plus ``RIDGE`` times the squared weights, plus
    ``SWAP_PENALTY`` times the squared change of each document's log-odds.
    """
    x = np.hstack([present, np.ones((len(present), 1), np.float32)]).astype(np.float32)
    penalty = np.diag([*[RIDGE] * present.shape[1], 1e-3])
    for partner in partners:
        moved = np.flatnonzero(partner != np.arange(len(partner)))
        change = present[:, moved].astype(np.float64) - present[:, partner[moved]]
        penalty[np.ix_(moved, moved)] += SWAP_PENALTY * change.T @ change
    weights = np.zeros(x.shape[1])
    for _ in range(NEWTON_STEPS):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - toxic) + penalty @ weights
        curve = (x * (chance * (1 - chance))[:, None].astype(np.float32)).T @ x + penalty
        weights -= np.linalg.solve(curve, slope)
    return weights


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model to a bounded number of labelled documents.

    Without documents of both kinds nothing is toxic: every score is near 0.
    """
    texts = labelled_texts(documents, labels)
    found = telling_words(texts)
    if not found:
        return ToxicityModel({}, -30.0)
    words = list(dict.fromkeys([*found, *sorted(IDENTITY_WORDS)]))
    places = {word: i for i, word in enumerate(words)}

    @F.arrow_udf("array<short>")
    def present(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(places[word] for word in places.keys() & features(text)) for text in as_bytes(texts)],
                        pa.list_(pa.int16()))

    rows = texts.select(present("text").alias("present"), "toxic").collect()  # at most TRAINING_DOCUMENTS
    matrix = np.zeros((len(rows), len(words)), np.float32)
    for i, row in enumerate(rows):
        matrix[i, row["present"]] = 1
    partners = []
    for step in range(1, max(map(len, IDENTITY_TERMS))):  # until each term was swapped for every other of its kind
        partners.append(np.arange(len(words)))
        for kind in IDENTITY_TERMS:
            columns = np.array([places[term.encode()] for term in kind])
            partners[-1][columns] = np.roll(columns, step)
    *weights, base = fit_weights(matrix, np.array([row["toxic"] == 1 for row in rows], float), partners)
    return ToxicityModel(dict(zip(words, map(float, weights), strict=True)), float(base))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that a whole text is toxic; a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text) for text in as_bytes(texts)], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; those held out had no part in the training."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              toxicity(F.col("text"), train(documents, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
