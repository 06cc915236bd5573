"""Vectorized word tokenization that avoids allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from clanlens.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

WHITESPACE = b" \t\n\v\f\r"

_SPACE = ord(" ")
_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases ASCII."""
    upper = string.ascii_uppercase.encode() if lower else b""
    return bytes.maketrans(separators + upper, b" " * len(separators) + upper.lower())


VERBATIM = _build_translation_table(WHITESPACE, lower=False)
LOWER_CASED = _build_translation_table(WHITESPACE, lower=True)
ALPHANUMERIC = _build_translation_table(_PUNCTUATION, lower=True)


class Words(NamedTuple):
    """The concatenated words of a block, each followed by one space.

    Word ``i`` is ``data[bounds[i]:bounds[i + 1]]``, and text ``t`` contains the words from
    ``text_bounds[t]`` to ``text_bounds[t + 1]`` (end exclusive).
    """

    data: bytes
    bounds: np.ndarray
    text_bounds: np.ndarray

    def column(self) -> pa.Array:
        """Return the words as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across blocks."""
        encoded = self.column().dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]


def split_words(texts: list[bytes], translation_table: bytes) -> Words:
    """Tokenize UTF-8 texts using `VERBATIM`, `LOWER_CASED` or `ALPHANUMERIC`."""
    joined = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
    )
    in_word = joined != _SPACE
    data = joined[1:][in_word[1:] | in_word[:-1]]
    word_starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    return Words(
        data=data.tobytes(),
        bounds=np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1]),
        text_bounds=np.searchsorted(
            word_starts, lengths_to_offsets([len(text) + 1 for text in texts])
        ),
    )


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words, including those that cross text boundaries."""
    ngram_count = max(len(word_hashes) - length + 1, 0)
    hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(length):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + ngram_count]
    return mix64(hashes)
