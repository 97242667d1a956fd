"""Keys from the binary Golay code for finding words a few bits apart.

The (23, 12) Golay code is perfect: every 23-bit word lies within three bits of exactly one
codeword.  A word's keys are the 12-bit indices of all codewords within four bits: one key if the
nearest codeword is at most two bits away, else six.  Two words at most two bits apart always share
a key, because the codeword nearest to a word between them lies within four bits of both.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np

BITS = 23
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def remainder(word: int) -> int:
    for bit in range(BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@functools.cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the high 12 bits; key offsets per remainder; how many of the six count."""
    high = np.array([remainder(i << 11) for i in range(1 << 12)], np.int64)
    light = [w for i in range(1, 1 << 12) if (w := (i << 11) | int(high[i])).bit_count() == 7]
    offsets, used = np.zeros((1 << 11, 6), np.int64), np.ones(1 << 11, np.int64)
    for weight in range(4):
        for bits in itertools.combinations(range(BITS), weight):
            error = sum(1 << b for b in bits)
            near = [error, *(error ^ w for w in light if weight == 3 and w & error == error)]
            at = remainder(error)
            offsets[at, : len(near)], used[at] = [x >> 11 for x in near], len(near)
    return high, offsets, used


def keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, key) for every key of every 23-bit word."""
    high, offsets, used = tables()
    rest = high[words >> 11] ^ (words & 0x7FF)
    position = np.repeat(np.arange(len(words)), used[rest])
    rank = np.arange(len(position)) - np.repeat(np.cumsum(used[rest]) - used[rest], used[rest])
    return position, (words[position] >> 11) ^ offsets[rest[position], rank]
