"""Fuzzy keys from the binary Golay code of 23 bits.

Every word of 23 bits is within three bits of exactly one codeword. Words that
differ in one bit therefore meet: the nearest codeword of one is within four
bits of the other, and at most six codewords are.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

BITS = 23
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The remainder of each single bit; for each remainder the errors to a codeword at most 4 bits away, and how many."""
    single = np.array([_remainder(1 << bit) for bit in range(BITS)])
    errors, known = np.zeros((2048, 6), dtype=np.int64), np.zeros(2048, dtype=np.int64)
    for weight in range(5):
        for bits in combinations(range(BITS), weight):
            remainder = int(np.bitwise_xor.reduce(single[list(bits)])) if bits else 0
            errors[remainder, known[remainder]] = sum(1 << bit for bit in bits)
            known[remainder] += 1
    return single, errors, known


def codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (0 to 4095) of the codewords within four bits of each word, nearest first, and how many there are."""
    single, errors, known = _tables()
    remainder = np.zeros(len(words), dtype=np.int64)
    for bit in range(BITS):
        remainder ^= (words >> bit & 1) * single[bit]
    return (words[:, None] ^ errors[remainder]) >> 11, known[remainder]
