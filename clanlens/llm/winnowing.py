"""Winnowing: sample anchor positions that identical passages are guaranteed to share.

A window is a sequence of ``length`` symbols (bytes or words) within one text. Its anchor, or
minimizer, is the seed (a shorter n-gram) with the lowest hash, taking the leftmost on a tie. The
selection depends only on the window's content, so identical windows have identical anchors at the
same offsets, and adjacent windows usually share an anchor.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash

from clanlens.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, run_start_mask
from clanlens.llm.words import VERBATIM, ngram_hashes, split_words

# Number of positions processed at a time, small enough to fit in the CPU cache.
_TILE_SIZE = 1 << 15
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """The concatenated symbols of a block of texts, and their anchors.

    Anchor ``i`` is at ``position[i]``, has seed hash ``seed[i]``, and is shared by the
    ``windows[i]`` consecutive windows beginning at ``start[i]``. ``symbol_bounds`` holds the
    symbol offsets into ``data``, or None if the symbols are bytes.
    """

    data: bytes
    symbol_bounds: np.ndarray | None
    text_bounds: np.ndarray
    position: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    seed: np.ndarray

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return an iterator over the bytes of each symbol range."""
        if self.symbol_bounds is not None:
            starts = self.symbol_bounds[starts]
            ends = self.symbol_bounds[ends]
        return _iter_slices(self.data, starts, ends)


@dataclass(frozen=True)
class Windows(ABC):
    """Sliding windows of ``length`` symbols, anchored by seeds of ``seed_length`` symbols."""

    length: int
    seed_length: int

    def __post_init__(self):
        if not 1 <= self.seed_length <= self.length:
            raise ValueError(
                "A seed must have at least one symbol and fit inside a window"
            )

    @property
    def reach(self) -> int:
        """The number of symbols in a window outside its anchor's seed."""
        return self.length - self.seed_length

    @abstractmethod
    def anchors(self, texts: list[bytes]) -> Anchors:
        """Select the anchors for a block of texts."""

    @abstractmethod
    def symbols(self, passages: list[bytes]) -> np.ndarray:
        """Encode passages from `Anchors.slices` as integer IDs, one ID per distinct symbol."""

    def _winnow(self, keys: np.ndarray, text_bounds: np.ndarray) -> list[np.ndarray]:
        """Return each anchor's position, first window and window count from per-position keys."""
        text_lengths = np.diff(text_bounds)
        window_counts = np.maximum(text_lengths - self.length + 1, 0)
        run_lengths = np.column_stack(
            [window_counts, text_lengths - window_counts]
        ).ravel()
        within_text = np.repeat(np.tile([True, False], len(text_lengths)), run_lengths)

        n_windows = max(text_bounds[-1] - self.length + 1, 0)
        minimizers = np.empty(n_windows, np.int32)
        for low in range(0, n_windows, _TILE_SIZE):
            high = min(low + _TILE_SIZE, n_windows)
            packed = (
                keys[low : high + self.reach].astype(np.uint64) * GOLDEN_RATIO_64
                & ~_LOW_32_MASK
            )
            packed |= np.arange(low, high + self.reach, dtype=np.uint64)
            minimizers[low:high] = (
                _sliding_minimum(packed, self.reach + 1) & _LOW_32_MASK
            )
        minimizers[~within_text[:n_windows]] = -1

        starts = np.flatnonzero(run_start_mask(minimizers))
        runs = [
            minimizers[starts].astype(np.int64),
            starts,
            np.diff(starts, append=n_windows),
        ]
        return [column[runs[0] >= 0] for column in runs]


class ByteWindows(Windows):
    """Sliding windows over UTF-8 bytes."""

    def anchors(self, texts: list[bytes]) -> Anchors:
        """Select anchors using each seed's leading bytes, read as an integer without copying."""
        data = b"".join(texts)
        text_bounds = lengths_to_offsets([len(text) for text in texts])
        width = 8 if self.seed_length >= 8 else 1
        keys = np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=1)
        positions, starts, window_counts = self._winnow(keys, text_bounds)
        seed_hashes = fingerprints(
            _iter_slices(data, positions, positions + self.seed_length)
        )
        return Anchors(
            data, None, text_bounds, positions, starts, window_counts, seed_hashes
        )

    def symbols(self, passages: list[bytes]) -> np.ndarray:
        """Return the concatenated passages as an array of bytes."""
        return np.frombuffer(b"".join(passages), np.uint8)


class WordWindows(Windows):
    """Sliding windows over words, tokenized on ASCII whitespace without normalization."""

    def anchors(self, texts: list[bytes]) -> Anchors:
        """Select anchors using each seed's word n-gram hash."""
        words = split_words(texts, VERBATIM)
        keys = ngram_hashes(words.hashes(), self.seed_length)
        positions, starts, window_counts = self._winnow(keys, words.text_bounds)
        return Anchors(
            *words, positions, starts, window_counts, keys[positions].view(np.int64)
        )

    def symbols(self, passages: list[bytes]) -> np.ndarray:
        """Dictionary-encode the words in these passages and return their indices."""
        return (
            split_words(passages, VERBATIM)
            .column()
            .dictionary_encode()
            .indices.to_numpy()
        )


def fingerprints(passages: Iterator[bytes]) -> np.ndarray:
    """Hash each passage with seed 42 to match Spark's ``xxhash64``."""
    hashes = (xxhash.xxh64_intdigest(passage, 42) for passage in passages)
    return np.fromiter(hashes, np.uint64).view(np.int64)


def _iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    for low in range(0, len(starts), _TILE_SIZE):
        tile = slice(low, low + _TILE_SIZE)
        yield from [
            data[a:b] for a, b in zip(starts[tile].tolist(), ends[tile].tolist())
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum over ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
