"""Fuzzy keys for bit strings from the perfect binary Golay code.

Every word of 23 bits lies within three bits of exactly one of the code's
4,096 codewords. Two bit strings that differ in at most two bits have a string
between them that differs from each in at most one. So if each string gets
the codewords nearest to itself and to all its one-bit neighbours as keys, the
two share one.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS = 23
CHECK_BITS = 11
GENERATOR = 0b110001110101
"""Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1."""


def _remainder(word: int) -> int:
    """Syndrome: the rest of ``word`` as a polynomial divided by the generator."""
    for bit in range(BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the upper 12 bits, and the error pattern of up to three bits for each syndrome."""
    upper = np.array([_remainder(word << CHECK_BITS) for word in range(1 << (BITS - CHECK_BITS))], np.int64)
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    for n in range(4):
        for bits in combinations(range(BITS), n):
            word = sum(1 << bit for bit in bits)
            errors[_remainder(word)] = word
    return upper, errors


def nearest(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword within three bits of each word of up to 23 bits."""
    upper, errors = _tables()
    syndromes = upper[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))
    return (words ^ errors[syndromes]) >> CHECK_BITS


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of 24 bits for pairs of segments, one row of keys for each pair.

    Two pairs that differ in at most two bits in all have a key in common.
    """
    flips = np.concatenate([[0], 1 << np.arange(BITS)])
    near_left, near_right = nearest(left[:, None] ^ flips), nearest(right[:, None] ^ flips)
    return np.concatenate([near_left << 12 | near_right[:, :1], near_left[:, :1] << 12 | near_right], axis=1)
