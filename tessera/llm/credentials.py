"""Scans texts for credentials, with a random forest that removes false positives.

Every run of sixteen or more characters of the usual credential alphabets is
a candidate, and so is every value, however short, that is set after the name
of a credential and a colon or equals sign. A forest judges it by its length,
how its characters change, how much of it common words cover, whether it stands
in a path or address, and the words around it. The forest is trained on
labelled findings: reviewed ones, or those that plain rules can label. The
rules serve the training alone; the forest judges every finding. Values of letters alone or digits alone can't be told from
prose and settings such as ``token: none``, and stay.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import as_bytes, plain_words, read_table, stored

TRAINING_FINDINGS = 10_000
"""Of each label, so many different feature sets at most are used for the training."""
DICTIONARY_WORDS = 2_000
TREES, DEPTH, SEED = 20, 6, 7
MASK = "[credential]"

_RUN = re.compile(r"""[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![^\s"',;.)]))?""")
_SETTING = re.compile(r"""(?ix)(?:token|secret|passw(?:or)?d|passwd|pwd|api[_-]?key|access[_-]?key|auth|credential|private[_-]?key)
    (?:[_-]?(?:key|id|value|hash) | [_-][\w-]{1,20} | \d{1,3})? ["']?[ \t]{0,3}(?:=>|:=|[:=])[ \t]{0,3}
    (?: "([^"\n]{1,512})" | '([^'\n]{1,512})' | ["']?((?:[^\s"'&]|["'](?=\w)|&(?!\w+=))+) )""")
_NAME = re.compile(r"""[A-Za-z]+(?:[_-]+[A-Za-z]+)+["']?\s?[:=]""")
_REFERENCE = re.compile(r"\$\{.*\}|\$[A-Z_][A-Z0-9_]*|\{\{.*\}\}|<[\w -]+>|[A-Za-z_][\w.]*(?:\[[^\]]*\]|\([^)]*\))")
_KEY_NAMES = re.compile(r"(?i)(?:token|secret|passw(?:or)?d|passwd|pwd|api[_-]?key|access[_-]?key|auth|credential|private[_-]?key)")
_ASSIGNED = re.compile(r"""["']?\s*(?:=>|[:=])\s*["']?$""")
_BEFORE = 40
_WORD = re.compile(r"[^\W\d_]{2,}")
NEIGHBOURS, WORD_GROUPS = 3, 24
"""So many words on each side count, by which of so many groups their hash puts them in."""


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def describe(value: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """The forest's inputs for one candidate and the text around it."""
    n, kinds = len(value), [_kind(char) for char in value]
    folded, covered, at = value.lower(), 0, 0
    while at < n:
        size = next((size for size in range(8, 2, -1) if folded[at:at + size] in dictionary), 0)
        covered += size
        at += size or 1
    assigned = _ASSIGNED.search(before)
    return [float(n), sum(a != b for a, b in zip(kinds, kinds[1:])) / max(n - 1, 1), kinds.count(0) / n, kinds.count(2) / n,
            len(set(value)) / n, covered / n, float(before[-1:] in ("/", ".", "@", "\\") or after[:1] in (".", "@") or "/" in value),
            float(assigned is not None), float(_KEY_NAMES.search(before) is not None), float(after[:1] in ("'", '"')),
            *neighbours(_WORD.findall(before)[-NEIGHBOURS:] + _WORD.findall(after)[:NEIGHBOURS])]


def neighbours(words: list[str]) -> list[float]:
    """Which groups of words occur."""
    groups = {zlib.crc32(word.lower().encode()) % WORD_GROUPS for word in words}
    return [float(group in groups) for group in range(WORD_GROUPS)]


def rule_label(value: str, before: str, after: str = "") -> int | None:
    """1 for a mixed value assigned to a name of a credential, 0 for plain words, numbers, names and references, else None."""
    signs = re.sub(r"[\W_]", "", value)
    if not signs or signs.isdigit() or "".join(value.split()).isalpha() or _REFERENCE.fullmatch(value):
        return 0
    assigned = _ASSIGNED.search(before)
    if assigned and _KEY_NAMES.search(before[max(0, assigned.start() - 16):assigned.start()]):
        return 1 if any(map(str.isdigit, value)) else None
    return 0 if _NAME.match(value + after) else None


def find_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, in order and without overlaps."""
    settings = []
    for match in _SETTING.finditer(text):
        start, end = match.span(match.lastindex)
        if match.lastindex == 3:  # without quotes, a sentence's sign may follow
            end = start + len(match[3].rstrip(".,;"))
        if start < end:
            settings.append((start, end))
    spans, at = [], 0
    for start, end in (match.span() for match in _RUN.finditer(text)):
        while at < len(settings) and settings[at][1] <= start:
            at += 1
        if at == len(settings) or end <= settings[at][0]:
            spans.append((start, end))
    return sorted(spans + settings)


def common_words(documents: DataFrame) -> frozenset[str]:
    """The most frequent words of three to eight characters, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                found.update(plain_words(text))
        short = [word for word in found if 3 <= len(word) <= 8 and word.isalpha()]
        yield pa.RecordBatch.from_arrays([pa.array(short, pa.binary()), pa.array([found[word] for word in short], pa.int64())],
                                         names=["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return frozenset(bytes(row["word"]).decode() for row in counts.orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect())


def candidates(text: Column, dictionary: frozenset[str]) -> Column:
    """Every candidate of each text: where it starts, its length, features and, where a rule has one, its label."""

    @F.arrow_udf("array<struct<start: int, length: int, features: array<double>, label: int>>")
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            rows = []
            for start, end in find_spans(text or ""):
                before, value = text[max(0, start - _BEFORE):start], text[start:end]
                rows.append({"start": start, "length": end - start, "label": rule_label(value, before, text[end:end + 3]),
                             "features": describe(value, before, text[end:end + _BEFORE], dictionary)})
            found.append(rows)
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()),
                                                   ("features", pa.list_(pa.float64())), ("label", pa.int32())])))

    return find(text)


def training_sample(labelled: DataFrame) -> DataFrame | None:
    """Different ``features`` of each ``label`` with their ``weight``, or None if a label has none.

    Frequent findings weigh more, by the root of their number, and both labels
    weigh the same: so the forest learns alike from few and from many documents.
    """
    known = (labelled.where("label is not null").groupBy("features", F.col("label").cast("double").alias("label"))
             .agg(F.sqrt(F.count("*")).alias("weight")))
    sample = None
    for label in (0, 1):
        part = stored(known.where(F.col("label") == label).orderBy(F.xxhash64("features")).limit(TRAINING_FINDINGS), "training-findings")
        total = part.agg(F.sum("weight")).first()[0]
        if total is None:
            return None
        part = part.withColumn("weight", F.col("weight") * TRAINING_FINDINGS / total)
        sample = part if sample is None else sample.unionAll(part)
    return sample


def judge(findings: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """``findings`` with ``probability``, from a forest trained on ``reviewed`` findings (``features``, ``label``).

    By default it is trained on those that a rule can label. Without labelled
    findings of both kinds there is nothing to learn: a finding is then none
    unless its rule says so.
    """
    sample = training_sample(findings if reviewed is None else reviewed)
    if sample is None:
        return findings.withColumn("probability", F.coalesce(F.col("label").cast("double"), F.lit(0.0)))
    forest = RandomForestClassifier(featuresCol="vector", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    model = forest.fit(sample.withColumn("vector", array_to_vector("features")))
    judged = model.transform(findings.drop("label").withColumn("vector", array_to_vector("features")))
    return judged.withColumn("probability", vector_to_array("probability")[1])


def find_credentials(documents: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """One row per credential: ``doc_id``, ``content`` (hash of its text), ``start``, ``length``, ``probability``.

    ``reviewed`` holds labelled findings (``features``, ``label``); by default
    those of the documents that a rule can label. Null texts hold nothing.
    Repeated rows have repeated findings.
    """
    found = stored(documents.select("doc_id", F.xxhash64("text").alias("content"),
                                    F.explode(candidates(F.col("text"), common_words(documents))).alias("found"))
                   .select("doc_id", "content", "found.*"), "candidates")
    return (judge(found, reviewed).where("probability >= 0.5")
            .select("doc_id", "content", "start", "length", "probability"))


def mask_credentials(documents: DataFrame) -> DataFrame:
    """The documents with each credential in ``text`` replaced by a mark; other columns stay as they are."""
    spans = stored(find_credentials(documents).groupBy("doc_id", "content")
                   .agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans")), "credential-spans")

    @F.arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            for span in reversed(found or []):
                text = text[:span["start"]] + MASK + text[span["start"] + span["length"]:]
            out.append(text)
        return pa.array(out, pa.string())

    joined = documents.select(F.struct("*").alias("document")).alias("d").join(
        spans.alias("s"), F.expr("d.document.doc_id <=> s.doc_id and xxhash64(d.document.text) = s.content"), "left")
    masked = mask(F.col("document.text"), F.col("spans")).alias("text")
    return joined.select(*[masked if name == "text" else F.col("document")[name].alias(name) for name in documents.columns])


def document_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return find_credentials(read_table(spark, root, "documents"))
