"""Merging of sorted, front-coded runs that never compares a known common prefix again."""

from __future__ import annotations

from collections.abc import Iterator

Item = tuple[int, bytes, object]
"""Length of the prefix that a string has in common with the one before it in its run, the string, its payload."""
_NONE: Item = (-1, b"", None)


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known."""
    most = min(len(a), len(b))
    while known < most and a[known] == b[known]:
        known += 1
    return known


def merged(runs: list[Iterator[Item]]) -> Iterator[Item]:
    """All items of the sorted ``runs`` in order, by a tree of losers.

    Each loser keeps the length of its common prefix with the winner that beat
    it. When that winner has gone out and its successor climbs the same way,
    both know their common prefix with it: the longer one is the smaller
    string, and only for equal lengths are the bytes after it compared.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    runs = [*runs, *[iter(())] * (leaves - len(runs))]
    losers: list[tuple[Item, int]] = [(_NONE, 0)] * leaves

    def play(a: tuple[Item, int], b: tuple[Item, int]) -> tuple[tuple[Item, int], tuple[Item, int]]:
        """Winner and loser."""
        (known, left, _), (other, right, _) = a[0], b[0]
        if known != other:
            return (a, b) if known > other else (b, a)
        if known < 0:
            return a, b
        common = common_prefix(left, right, known)
        if left[common:common + 1] <= right[common:common + 1]:
            return a, ((common, right, b[0][2]), b[1])
        return b, ((common, left, a[0][2]), a[1])

    row = [(next(run, _NONE), i) for i, run in enumerate(runs)]
    row = [((0, item[1], item[2]) if item is not _NONE else item, i) for item, i in row]
    while len(row) > 1:
        half = len(row) // 2
        pairs = [play(row[2 * i], row[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [loser for _, loser in pairs]
        row = [winner for winner, _ in pairs]
    best = row[0]
    while best[0] is not _NONE:
        yield best[0]
        at = best[1]
        best = next(runs[at], _NONE), at
        node = (at + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
