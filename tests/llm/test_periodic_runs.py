"""Periodic runs against a plain search, on words made up for the tests."""

import hashlib
import random

import numpy as np

from tessera.llm import periodic_runs


def plain_runs(words):
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        at = 0
        while at + period < n:
            start = at
            while at + period < n and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def made_words(rng):
    words, size = [], rng.choice([10, 60, 200, 500])
    while len(words) < size:
        block = [rng.randint(1, rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 3, 5, 8, 20, 40]))]
        words += block * rng.choice([1, 1, 2, 4, 9, 30])
        del words[len(words) - rng.randint(0, 3):]
    return words


def test_runs_equal_a_plain_search(monkeypatch):
    rng = random.Random(3)
    for limit in (1 << 21, 50):
        monkeypatch.setattr(periodic_runs, "PORTION", limit)
        for _ in range(250):
            words = made_words(rng)
            assert [tuple(run) for run in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_common_extensions():
    words = np.array([1, 2, 3, 4, 5, 6] * 30 + [7] + [1, 2, 3, 4, 5, 6] * 20, np.int64)
    a, b = (places.ravel() for places in np.meshgrid(np.arange(len(words)), np.arange(len(words) + 1)))
    a, b = a[a < b], b[a < b]
    expected = [next((k for k in range(len(words) - j) if words[i + k] != words[j + k]), len(words) - j) for i, j in zip(a.tolist(), b.tolist())]
    assert periodic_runs.Sequence(words).common(a, b).tolist() == expected


def test_documents(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "a b " * 12, "a b " * 12, "x" + " \ty" * 23, "x" + " \ty" * 24,
             *(" ".join(f"w{word}" for word in made_words(rng)) for _ in range(40))]
    rows = [(None if i == 3 else i, text, "x", 1) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    found = {3 if row["doc_id"] is None else row["doc_id"]: row for row in periodic_runs.run_report(documents).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        most = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert tuple(found[i])[1:] == (
            len(runs), *most, 1000 * most[1] // most[2] if runs else None, digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
            digest(" ".join(word for at, word in enumerate(words) if at not in dropped)))
    assert periodic_runs.run_report(documents.limit(0)).count() == 0
