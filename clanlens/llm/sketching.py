"""Word shingling and fast similarity sketching of shingle sets.

Implements the sketch of Dahlgaard, Knudsen and Thorup (2017). With ``k`` bins, each of the first
``k`` rounds hashes every element to a random bin and value, and a bin keeps the minimum value from
the first round that fills it. The next ``k`` rounds assign all elements to each bin in turn, so no
bin stays empty. A set exits early once all its bins are filled, for ``n + k * log(k)`` total steps.
Two sketches match in a bin with probability equal to the Jaccard similarity, and the number of
matching bins satisfies the same Chernoff bounds as independent MinHashes.
"""

import math

import numpy as np

from clanlens.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64
from clanlens.llm.words import LOWER_CASED, ngram_hashes, split_words

_EMPTY_BIN = np.uint64(2**64 - 1)
_HALF_BITS = np.uint64(32)
_VALUE_BITS = 48


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``shingle_words`` lowercased words.

    A shorter text forms a single shingle, unless it has no words.
    """
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def shingle_hashes(
    texts: list[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's `shingle_set`, and the set sizes."""
    words = split_words(texts, LOWER_CASED)
    word_hashes = words.hashes()
    bounds = words.text_bounds.tolist()
    ngrams = ngram_hashes(word_hashes, shingle_words)
    hash_sets = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= shingle_words:
            sorted_hashes = np.sort(ngrams[start : end - shingle_words + 1])
            hash_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        else:
            hash_sets.append(ngram_hashes(word_hashes[start:end], max(end - start, 1)))
    return np.concatenate(hash_sets), np.array(
        [len(hash_set) for hash_set in hash_sets]
    )


def compute_sketches(
    elements: np.ndarray, set_sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return one sketch of ``num_bins`` bins per set.

    Each entry packs the round number into its high bits and the hash value into its low bits.
    """
    bins = np.full((len(set_sizes), num_bins), _EMPTY_BIN)
    active_sets = np.flatnonzero(set_sizes)
    row_offsets = np.repeat(active_sets * num_bins, set_sizes[active_sets])
    for round_index, salt in enumerate(
        mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    ):
        if not len(active_sets):
            break
        hashes = mix64(elements ^ salt)
        bin_indices = (hashes >> _HALF_BITS) * np.uint64(num_bins) >> _HALF_BITS
        flat_indices = row_offsets + (
            bin_indices.view(np.int64)
            if round_index < num_bins
            else round_index - num_bins
        )
        values = hashes & np.uint64(2**_VALUE_BITS - 1) | np.uint64(
            round_index << _VALUE_BITS
        )
        np.minimum.at(bins.ravel(), flat_indices, values)

        has_empty_bins = bins[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.all():
            element_mask = np.repeat(has_empty_bins, set_sizes[active_sets])
            elements = elements[element_mask]
            row_offsets = row_offsets[element_mask]
            active_sets = active_sets[has_empty_bins]
    return bins


def band_keys(sketches: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each LSH band of ``band_rows`` bins, together with its band index, to a 64-bit key."""
    bands = sketches.reshape(len(sketches), sketches.shape[1] // band_rows, band_rows)
    keys = mix64(np.arange(bands.shape[1], dtype=np.uint64))
    for row in range(band_rows):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def bands_needed(similarity: float, band_rows: int, miss_rate: float) -> int:
    """Return the fewest bands with a false negative rate of at most ``miss_rate`` at ``similarity``."""
    if similarity == 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_rows)))
