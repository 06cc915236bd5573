"""The pre-tokenization regex that splits text into pieces for byte-level BPE to encode separately.

Letter and number classes follow Unicode 16, as in tiktoken. Characters assigned in later versions
are treated as symbols so that token ids match tiktoken's.
"""

import re
import sys

import regex

# The split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of letters and numbers in the 2026 ``regex`` package but not in Unicode 16.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


class Splitter:
    """Pre-tokenizer that expands the pattern's character classes into ranges for speed with ``re``.

    ``re`` scans ranges outside the Basic Multilingual Plane (BMP) linearly, so most texts use a
    BMP-only pattern.
    """

    def __init__(self):
        self._basic = _compile_expanded_pattern(0xFFFF)
        self._full = _compile_expanded_pattern(sys.maxunicode)

    def pattern_for(self, text: str) -> re.Pattern:
        """Return a pattern that correctly splits ``text`` or any substring of it."""
        return (
            self._basic
            if len(text.encode("utf-16-le")) == 2 * len(text)
            else self._full
        )

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces that concatenate back to the original."""
        return self.pattern_for(text).findall(text)


def _compile_expanded_pattern(max_code_point: int) -> re.Pattern:
    characters = list(map(chr, range(max_code_point + 1)))
    for hex_range in _NEWER_CHARACTERS.split():
        bounds = [int(bound, 16) for bound in hex_range.split("-")]
        characters[bounds[0] : bounds[-1] + 1] = "\0" * (bounds[-1] + 1 - bounds[0])
    supported_characters = "".join(characters)

    letter, number, space = (
        "".join(
            f"{run[0]}-{run[-1]}"
            for run in regex.findall(f"{char_class}+", supported_characters)
        )
        for char_class in (r"\p{L}", r"\p{N}", r"\s")
    )
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )
