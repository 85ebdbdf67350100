"""Jeż's recompression algorithm, applied to word sequences.

Each phase replaces every run of one symbol, then every pair of a "left" and a "right" symbol, with
a next-level symbol. A symbol is identified by a hash of what it replaces, and one bit of that hash
determines its side. All tasks therefore produce the same symbols without a shared dictionary.

Whether two symbols merge depends only on those two, so identical passages parse identically except
near their boundaries, where a symbol may merge with one outside. A window's *core* is what remains
after excluding all such boundary symbols. It is the same wherever the window occurs.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Enough words to make coincidental phrase matches rare, even in a very large corpus.
_MAX_PHRASE_LENGTH = 12
# Stop compressing at about this many symbols per window. Each phase makes symbols a third longer.
_SYMBOLS_PER_WINDOW = 7


class _ParseLevel(NamedTuple):
    """Symbols at one parse level, with the core ranges ``left:right`` of the remaining ``windows``."""

    names: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def without_empty_cores(self) -> _ParseLevel:
        has_core = self.left < self.right
        if has_core.all():
            return self
        return _ParseLevel(
            self.names, self.starts, *(values[has_core] for values in self[2:])
        )


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single hash."""
    # The constants are the SplitMix64 increment and its two multipliers.
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def _compress_runs(level: _ParseLevel, words: np.ndarray, phase: int) -> _ParseLevel:
    symbols, starts, windows, left, right = level
    is_boundary = np.r_[True, symbols[1:] != symbols[:-1], True]
    bounds = np.flatnonzero(is_boundary)
    merged = symbols[bounds[:-1]]
    lengths = np.diff(bounds).view(np.uint64)
    is_run = lengths > 1
    merged[is_run] = combine(merged[is_run], lengths[is_run])

    # After the first phase, the words adjacent to a core are inside the window. They usually
    # rule out a run extending past the core's boundary symbols.
    may_extend_left = may_extend_right = True
    if phase:
        before = words[starts - 1]
        after = words.take(starts, mode="clip")
        may_extend_left = (before[:-1] == before[1:])[left]
        may_extend_right = (after[:-1] == after[1:])[right - 1]
    index = np.cumsum(is_boundary) - 1
    left = index[left] + may_extend_left
    right = index[right - 1] + 1 - may_extend_right
    return _ParseLevel(
        merged, starts[bounds], windows, left, right
    ).without_empty_cores()


def _compress_pairs(level: _ParseLevel, phase: int) -> _ParseLevel:
    symbols, starts, windows, left, right = level
    is_right = (symbols & np.uint64(1 << phase)) != 0
    is_boundary = np.r_[True, is_right[:-1] | ~is_right[1:], True]
    bounds = np.flatnonzero(is_boundary)
    pair_ends = np.flatnonzero(~is_boundary)
    index = np.cumsum(is_boundary) - 1
    merged = symbols[bounds[:-1]]
    merged[index[pair_ends]] = combine(symbols[pair_ends - 1], symbols[pair_ends])
    left = index[left + is_right[left]]
    right = index[right - 1 + is_right[right - 1]]
    return _ParseLevel(
        merged, starts[bounds], windows, left, right
    ).without_empty_cores()


def _find_min_phrase_hashes(
    level: _ParseLevel, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows whose core contains a phrase, and the minimum phrase hash of each.

    A phrase is the shortest symbol sequence from a given start that covers ``min_words`` words.
    """
    symbols, starts, windows, left, right = level
    ends = np.searchsorted(starts, starts[:-1] + min_words)
    stop = np.cumsum(np.bincount(ends, minlength=len(starts)))[right]
    has_phrase = left < stop
    ends = np.minimum(ends, len(symbols))
    prefix_sums = np.cumsum(np.r_[np.uint64(0), symbols])
    phrase_hashes = np.r_[
        combine(symbols, prefix_sums[ends] - prefix_sums[:-1] + symbols[ends - 1]),
        np.uint64(0),
    ]
    ranges = np.column_stack([left[has_phrase], stop[has_phrase]]).ravel()
    return windows[has_phrase], np.minimum.reduceat(phrase_hashes, ranges)[::2]


def window_digests(words: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Compute a 128-bit digest (two uint64s) of the ``width`` word hashes at each position."""
    counter = np.arange(1, 2 * width + 1, dtype=np.uint64)
    factors = (combine(counter, counter) | np.uint64(1)).reshape(width, 2, 1)
    digests = np.zeros((2, len(positions)), np.uint64)
    for offset, factor in enumerate(factors):
        digests += words[positions + offset] * factor
    return digests


def window_anchors(words: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Compute an anchor for the window of ``width`` word hashes at each position.

    The anchor is the minimum phrase hash over the top-level symbols in the window's core.
    Identical windows always share an anchor, and adjacent windows usually do. If the core is too
    small, such as inside a long run, the anchor falls back to a hash of the whole window.
    """
    level = _ParseLevel(
        words,
        np.arange(len(words) + 1),
        np.arange(len(positions)),
        positions,
        positions + width,
    )
    for phase in range(max(1, int(math.log(width / _SYMBOLS_PER_WINDOW, 4 / 3)))):
        level = _compress_pairs(_compress_runs(level, words, phase), phase)
    anchored, min_hashes = _find_min_phrase_hashes(
        level, min(max(1, width // 2), _MAX_PHRASE_LENGTH)
    )

    anchors = np.empty(len(positions), np.uint64)
    anchors[anchored] = min_hashes
    unanchored = np.delete(np.arange(len(positions)), anchored)
    anchors[unanchored] = window_digests(words, positions[unanchored], width)[0]
    return anchors
