"""Wu-Manber multi-pattern search for equal-length patterns in a sequence of word IDs.

The last words of the search window form a block. A shift table gives the distance the window can
advance without skipping a match. When the shift is zero, the block's hash selects a bucket of
patterns, a prefix hash filters it, and the remaining candidates are verified word by word. Many
cursors scan separate segments of the sequence in lockstep, so each step is vectorized.
"""

import numpy as np

from clanlens.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges

_LANE_WORDS = 256
_SLOTS_PER_PATTERN = 64
_MAX_SLOTS = 1 << 24
_COMPARISONS_PER_BATCH = 1 << 17
_HALF_BITS = np.uint64(32)


class WuManber:
    """A Wu-Manber matcher built from a matrix with one pattern per row."""

    def __init__(self, patterns: np.ndarray):
        n_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._block = min(3, (self.length + 1) // 2)
        flat_patterns = patterns.ravel()
        starts = np.arange(n_patterns) * self.length

        max_shift = min(self.length - self._block + 1, 255)
        self._shifts = np.full(
            min(n_patterns * _SLOTS_PER_PATTERN, _MAX_SLOTS), max_shift, np.uint8
        )
        for shift in reversed(range(max_shift)):
            block_hashes = self._hash(
                flat_patterns, starts + self.length - self._block - shift
            )
            self._shifts[block_hashes % len(self._shifts)] = shift

        keys = self._bucket_keys(flat_patterns, starts)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_key]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        starts = self._stops(words)
        keys = self._bucket_keys(words, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts

        matches = []
        batch_ids = np.cumsum(bucket_sizes) // _COMPARISONS_PER_BATCH
        for batch in np.split(
            np.arange(len(starts)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            positions = np.repeat(starts[batch], bucket_sizes[batch])
            pattern_ids = self._by_key[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            is_equal = (
                words[positions[:, None] + np.arange(self.length)]
                == self._patterns[pattern_ids]
            )
            matches.append(np.stack([positions, pattern_ids])[:, is_equal.all(axis=1)])
        return tuple(np.concatenate(matches, axis=1))

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return candidate match positions: the window starts where the shift is zero."""
        n_windows = max(len(words) - self.length + 1, 0)
        cursors = np.arange(0, n_windows, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            block_hashes = self._hash(words, cursors + self.length - self._block)
            shifts = self._shifts[block_hashes % len(self._shifts)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash (high bits) and prefix hash (low bits) into one key."""
        suffix_hashes = self._hash(words, starts + self.length - self._block)
        return suffix_hashes << _HALF_BITS | self._hash(words, starts)

    def _hash(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a 32-bit hash of the block at each start position."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = hashes * GOLDEN_RATIO_64 + words[starts + offset].astype(np.uint64)
        return mix64(hashes) >> _HALF_BITS
