"""The binary Golay code as a fuzzy hash of 23-bit words.

Each word lies within three bits of exactly one codeword, whose 12 message bits
are its index. Two words that differ in one bit share an index if one of them
also takes the indices of its own neighbours: one to six in all.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def _remainders(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator."""
    out = values.copy()
    for bit in range(22, 10, -1):
        out ^= np.where(out >> bit & 1, GENERATOR << (bit - 11), 0)
    return out


def corrections() -> np.ndarray:
    """The error pattern of at most three bits that leaves each remainder."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    fix = np.zeros(2048, np.int64)
    fix[_remainders(errors)] = errors
    return fix


def nearest(words: np.ndarray, fix: np.ndarray) -> np.ndarray:
    """The index of the codeword nearest to each 23-bit word."""
    return (words ^ fix[_remainders(words)]) >> 11


def neighbour_indices(words: np.ndarray, fix: np.ndarray) -> list[np.ndarray]:
    """For each word the distinct indices of itself and of all words one bit away."""
    near = np.sort(np.stack([nearest(words, fix)] + [nearest(words ^ (1 << b), fix) for b in range(23)], axis=1), axis=1)
    first = np.ones(near.shape, bool)
    first[:, 1:] = near[:, 1:] != near[:, :-1]
    return [row[keep] for row, keep in zip(near, first)]
