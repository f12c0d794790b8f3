"""SimHash fingerprints of texts."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from xxhash import xxh64_intdigest

from tessera.llm.common import lower_ascii

SHINGLE_WORDS = 4
SEED = 42
_ROWS = 1 << 16


def shingle_hashes(text: bytes) -> np.ndarray:
    """XXH64 of each run of four lower-case words joined by blanks; of the whole text if it has fewer."""
    words = lower_ascii(text).split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = list(accumulate(words, lambda end, word: end + len(word) + 1, initial=0))
    last = ends[min(SHINGLE_WORDS, len(words)):]
    return np.array([xxh64_intdigest(joined[start:end - 1], SEED) for start, end in zip(ends, last)], np.uint64)


def simhash(text: bytes) -> int:
    """64 bits, each 1 if it is set in more than half of the text's shingle hashes; 0 without words."""
    hashes = shingle_hashes(text)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _ROWS):
        part = hashes[at:at + _ROWS].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")
