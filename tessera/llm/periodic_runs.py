"""Finds periodic runs of words in whole texts and collapses them to their first period.

Two places of a run that lie one period apart go on equally. How far they do
is found from a difference-cover sample: whatever two places are given, some
few words on both lie in the sample. Those words are compared one by one; from
there the suffix array of the sample and the least common prefix between two of
its places give the rest. Only texts with repeated passages need the sample.

For each period, places are tried on a grid as wide as the shortest stretch that
a run of this period repeats, so each run is met, and all grids together grow
like the harmonic series.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import as_bytes

MIN_WORDS, MIN_PERIODS = 24, 3
PORTION = 1 << 21
"""So many places are tried at once."""

_SPACING, _FEW = 16, 8
_COVER = sorted({*range(4), *range(0, _SPACING, 4)})  # any distance is a multiple of 4 less 0 to 3, so both ends can lie in the cover
_IN_COVER = np.isin(np.arange(3 * _SPACING) % _SPACING, _COVER)
_TO_COVER = np.array([[next(k for k in range(_FEW, _SPACING + _FEW) if _IN_COVER[a + k] and _IN_COVER[b + k])
                       for b in range(_SPACING)] for a in range(_SPACING)])


class Sequence:
    """Word numbers (from 1) of one text, for longest common extensions."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.words = np.concatenate([words, np.zeros(2 * _SPACING + _FEW, words.dtype)])

    @cached_property
    def sample(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rank of each sampled place among the sampled suffixes, and the table of least common prefixes of neighbours."""
        places = np.flatnonzero(np.resize(_IN_COVER[:_SPACING], self.n + 1))
        index = np.full(self.n + 2 * _SPACING, len(places))
        index[places] = np.arange(len(places))
        blocks = np.lib.stride_tricks.sliding_window_view(self.words.astype(">u4"), _SPACING)[places]
        names = [np.unique(np.ascontiguousarray(blocks).view(f"S{4 * _SPACING}")[:, 0], return_inverse=True)[1] + 1]
        while names[-1].max() < len(places):  # ranks by twice as many words, until all differ
            later = np.append(names[-1], 0)[index[np.minimum(places + (_SPACING << len(names) - 1), self.n + _SPACING)]]
            names.append(np.unique(names[-1] * (len(places) + 1) + later, return_inverse=True)[1] + 1)
        rank = np.full(self.n + 1, -1)
        rank[places] = names[-1] - 1
        order = places[np.argsort(names[-1])]
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in reversed(range(len(names))):
            equal = names[level][index[a]] == names[level][index[b]]
            for part in (a, b, common):
                part[equal] += _SPACING << level
        rest = np.arange(len(a))
        while len(rest := rest[self.words[a[rest]] == self.words[b[rest]]]):
            for part in (a, b, common):
                part[rest] += 1
        least = [common]
        while 2 << len(least) - 1 <= len(common):
            half = 1 << len(least) - 1
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        return rank, least

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from the places ``a`` and from the later places ``b`` on."""
        length, to_cover = np.zeros(len(a), np.int64), _TO_COVER[a % _SPACING, b % _SPACING]
        rest, k, met = np.arange(len(a)), 0, []
        while len(rest := rest[self.words[a[rest] + k] == self.words[b[rest] + k]]):
            k += 1
            length[rest] = k
            met.append(rest[to_cover[rest] == k])
            rest = rest[to_cover[rest] > k]
        if len(at := np.concatenate(met) if met else rest):
            rank, least = self.sample
            ranks = rank[a[at] + to_cover[at]], rank[b[at] + to_cover[at]]
            low, high = np.minimum(*ranks), np.maximum(*ranks)
            level = np.frexp(high - low)[1] - 1
            for i in np.unique(level).tolist():
                same = level == i
                length[at[same]] += np.minimum(least[i][low[same]], least[i][high[same] - (1 << i)])
        return length


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, in order, from a text's word numbers (from 1).

    A run has at least 24 words and three periods, and can't be extended.
    """
    n, ahead, back = len(words), Sequence(words), Sequence(words[::-1])
    periods = np.arange(1, n // MIN_PERIODS + 1 if n >= MIN_WORDS else 1)
    repeated = np.maximum(MIN_WORDS, MIN_PERIODS * periods) - periods
    tries = -(-(n - periods) // repeated)
    found = [np.empty((0, 3), np.int64)]
    portions = np.flatnonzero(np.diff(np.cumsum(tries) // PORTION, prepend=-1))
    for first, last in zip(portions, [*portions[1:], len(periods)]):
        count = tries[first:last]
        period, step = np.repeat(periods[first:last], count), np.repeat(repeated[first:last], count)
        at = (np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)) * step
        same = np.flatnonzero(words[at] == words[at + period])
        at, period, step = at[same], period[same], step[same]
        after, before = ahead.common(at, at + period), back.common(n - at - period, n - at)
        runs = np.stack([at - before, after + before + period, period], axis=1)
        found.append(runs[after + before >= step])
    runs = np.concatenate(found)  # by period: of equal stretches the first has the smallest
    return runs[np.unique(runs[:, 0] * (n + 1) + runs[:, 1], return_index=True)[1]]


def number_words(words: list[bytes]) -> np.ndarray:
    """Words as numbers from 1, equal ones alike."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words), 1)}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay when of each run only the first period does."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:n] == 0


RUNS = "array<struct<start: long, length: long, period: long>>"


def collapse_runs(documents: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, its ``runs`` and ``collapsed``, the words that stay with one space between them.

    Words are separated by ASCII white space. Null and empty texts have no runs.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in as_bytes(batch.column(1)):
                words = text.split()
                runs = find_runs(number_words(words))
                found.append([dict(zip(("start", "length", "period"), row)) for row in runs.tolist()])
                texts.append(b" ".join([words[i] for i in np.flatnonzero(kept_words(len(words), runs))] if found[-1] else words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(run)), pa.array(texts, pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """``collapse_runs`` in figures: the run with the most periods, and digests of all runs and of the collapsed text."""
    most = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("periods"), run["start"].alias("start"), run["period"].alias("period"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
