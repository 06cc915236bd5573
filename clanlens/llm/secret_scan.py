"""Secret scanning by pattern matching and by decoding and parsing candidate credentials."""

import base64
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from clanlens.llm.key_formats import is_signed_token, detect_private_key_kind
from clanlens.llm.texts import Columns, select_documents, map_texts

# Secret kinds detected by regex alone. This order breaks ties between spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_LOWER_HEX = re.compile(r"[0-9a-f]{24,}")

# Candidates for decoding. The smallest private key is 48 bytes. Base64 may be wrapped across
# indented lines, and the line breaks may be JSON-escaped.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_HEX = re.compile(r"[0-9A-Fa-f]{96,}")
_BASE64 = re.compile(
    rf"[\w+/-]{{40,}}(?:{_LINE_BREAK}(?!-----)[\w+/-]+)*={{0,2}}", re.ASCII
)
_BASE64_LINE = re.compile(r"(?<!\\)[\w+/=-]+", re.ASCII)
_MAX_WRAP_WIDTH = 80
_JWT = re.compile(r"(?<![\w-])e[\w-]{15,}\.[\w-]*\.[\w-]{40,}", re.ASCII)

# Maximum number of nested encodings to decode, e.g. for a base64-encoded PEM file.
_MAX_DECODE_DEPTH = 3

Span = tuple[str, int, int]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Locate the secrets in each text without copying their values into the result.

    Three kinds are detected by regex, each as leftmost non-overlapping matches: ``assign`` (a name
    such as password with a value of six or more characters), ``access`` (a cloud access key id)
    and ``hex`` (24 or more lowercase hex digits). The others are validated by decoding and parsing:
    ``jwt``, and base64 or hex private keys recognised by `detect_private_key_kind`, including those
    in nested encodings. Public keys, certificates and random key-like strings are not reported.

    Returns ``doc_id`` and ``secrets`` for each row. ``secrets`` is an array of ``kind``, ``start``
    and ``end`` (code points, end exclusive) sorted by start, and is empty for null text. Rows are
    processed independently.
    """

    def scan_block(texts: list[bytes]) -> Columns:
        return {
            "secrets": [find_secrets(text.decode(errors="replace")) for text in texts]
        }

    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return map_texts(select_documents(docs), scan_block, schema)


def find_secrets(text: str) -> list[Span]:
    """Return the kind, start and end of each secret in ``text``, sorted by start."""
    return sorted(
        [
            *_find_pattern_secrets(text),
            *_find_validated_secrets(text, _MAX_DECODE_DEPTH),
        ],
        key=lambda span: span[1],
    )


def _find_pattern_secrets(text: str) -> Iterator[Span]:
    for kind, pattern in zip(PATTERN_KINDS, (_ASSIGNMENT, _ACCESS_KEY, _LOWER_HEX)):
        for match in pattern.finditer(text):
            if pattern is not _ASSIGNMENT or len(match[2]) >= _MIN_VALUE_LENGTH:
                yield kind, *match.span()


def _find_validated_secrets(text: str, max_depth: int) -> Iterator[Span]:
    base64_matches = list(_BASE64.finditer(text))
    if not base64_matches:
        # Hex strings and JWT signatures also match the base64 pattern, so neither is present.
        return
    for match in _JWT.finditer(text):
        header, _, signature = map(_decode_base64, match[0].split("."))
        if is_signed_token(header, signature):
            yield "jwt", *match.span()
    for match in _HEX.finditer(text):
        if len(match[0]) % 2 == 0 and (
            kind := _detect_secret_kind(bytes.fromhex(match[0]), max_depth)
        ):
            yield kind, *match.span()
    for base64_match in base64_matches:
        yield from _find_base64_secrets(
            list(_BASE64_LINE.finditer(text, *base64_match.span())), max_depth
        )


def _find_base64_secrets(lines: list[re.Match], max_depth: int) -> Iterator[Span]:
    """Find secrets in base64 that may be line-wrapped.

    Each run of equal-width lines is tried with the next line, then without it, then line by line.
    """
    start = 0
    while start < len(lines):
        width, end = len(lines[start][0]), start + 1
        while end < len(lines) and len(lines[end][0]) == width:
            end += 1
        wrapped_groupings = (
            [[lines[start : end + 1]], [lines[start:end]]]
            if width <= _MAX_WRAP_WIDTH
            else []
        )
        for grouping in [*wrapped_groupings, zip(lines[start:end])]:
            spans = [
                span
                for line_group in grouping
                if (span := _decoded_span(line_group, max_depth))
            ]
            if spans:
                yield from spans
                break
        start = end


def _decoded_span(lines: list[re.Match], max_depth: int) -> Span | None:
    kind = _detect_secret_kind(
        _decode_base64("".join(line[0] for line in lines)), max_depth
    )
    return (kind, lines[0].start(), lines[-1].end()) if kind else None


def _detect_secret_kind(data: bytes, max_depth: int) -> str | None:
    """Return the secret kind if ``data`` is a private key or text containing an encoded secret."""
    if kind := detect_private_key_kind(data):
        return kind
    nested_secrets = (
        _find_validated_secrets(data.decode(), max_depth - 1)
        if max_depth > 1 and data.isascii()
        else ()
    )
    return next((kind for kind, _, _ in nested_secrets), None)


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""
