"""Golay-code blocking keys: 64-bit fingerprints close in Hamming distance always share a key.

The binary (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly
one codeword. Two words that differ in at most two bits are both within distance 1 of an
intermediate word, and therefore within distance 4 of that word's codeword. List decoding with
radius 4, which returns either one or six codewords, thus gives such words a common 12-bit index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _INDEX_BITS = 23, 12
_PARITY_BITS = _WORD_BITS - _INDEX_BITS
_RADIUS, _MOST_CODEWORDS = 4, 6
_QUARTER_BITS = 16

MAX_KEYS = 64 // _QUARTER_BITS * _MOST_CODEWORDS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_PARITY_BITS, _WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _PARITY_BITS)
        )
    return words


def build_error_table() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, padded with -1."""
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(_RADIUS + 1)
            for bits in combinations(range(_WORD_BITS), weight)
        ]
    )
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    error_table = np.full((1 << _PARITY_BITS, _MOST_CODEWORDS), -1, np.int32)
    error_table[
        syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)
    ] = errors
    return error_table


def find_nearby_codewords(words: np.ndarray, error_table: np.ndarray) -> np.ndarray:
    """Return the indices of codewords within distance 4 of each 23-bit word, padded with -1."""
    errors = error_table[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _PARITY_BITS)


def generate_blocking_keys(
    fingerprints: np.ndarray, error_table: np.ndarray
) -> np.ndarray:
    """Generate up to 24 blocking keys per fingerprint, padded with -1.

    Fingerprints within Hamming distance 3 always share a key. The 64 bits are treated as a cycle
    of four 16-bit quarters. Each key combines one quarter's exact bits with a codeword near the
    following 23-bit segment. Three bit flips leave at least one quarter unchanged, which yields a
    shared key unless all three fall in its segment. In that case the preceding quarter is also
    unchanged and the same argument applies. It terminates because no bit is in three segments.
    """
    rotated = fingerprints.view(np.uint64)
    keys = []
    for quarter in range(64 // _QUARTER_BITS):
        prefix = (rotated & ((1 << _QUARTER_BITS) - 1)).astype(
            np.int32
        ) | quarter << _QUARTER_BITS
        segment = (rotated >> _QUARTER_BITS) & ((1 << _WORD_BITS) - 1)
        indices = find_nearby_codewords(segment.astype(np.int32), error_table)
        keys.append(np.where(indices < 0, -1, prefix[:, None] << _INDEX_BITS | indices))
        rotated = rotated >> _QUARTER_BITS | rotated << (64 - _QUARTER_BITS)
    return np.hstack(keys)
