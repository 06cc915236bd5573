"""All keys, tokens and passwords here are synthetic test data, not real credentials."""

import base64
import json
import random
import textwrap

import hypothesis
import pytest
from hypothesis import strategies

from clanlens.llm.key_formats import detect_private_key_kind
from clanlens.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets
from tests.llm import brute_force, made_up
from tests.llm.made_up import table
from tests.support import assert_rows


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *parts):
    content = b"".join(parts)
    size = len(content)
    return (
        bytes([tag, size] if size < 128 else [tag, 0x82, *divmod(size, 256)]) + content
    )


def der_sequence(*parts):
    return encode_der(0x30, *parts)


def integers(*values):
    return [
        encode_der(0x02, value.to_bytes(value.bit_length() // 8 + 1, "big"))
        for value in values
    ]


def encode_length_prefixed(*fields):
    return b"".join(len(field).to_bytes(4, "big") + field for field in fields)


def token(header, signature):
    parts = [json.dumps(header).encode(), b'{"sub":"nobody"}', signature]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_wrapped_base64(data):
    return textwrap.fill(base64.b64encode(data).decode(), 64)


def find_validated_secrets(text):
    spans = find_secrets(text)
    return [
        (kind, text[start:end])
        for kind, start, end in spans
        if kind not in PATTERN_KINDS
    ]


P, Q = 3**160, 5**110
ALGORITHM_OID = encode_der(0x06, b"\x2b\x65\x70")
OPENSSH_HEADER = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4, "big")
)
KEYS = {
    "rsa_key": der_sequence(*integers(0, P * Q, 65537, 7**150, P, Q, 11, 13, 17)),
    "dsa_key": der_sequence(*integers(0, P, Q, 2, 7**90, 11**40)),
    "ec_key": der_sequence(
        *integers(1),
        encode_der(0x04, random_bytes(48)),
        encode_der(0xA0, ALGORITHM_OID),
    ),
    "pkcs8_key": der_sequence(
        *integers(0),
        der_sequence(ALGORITHM_OID),
        encode_der(0x04, encode_der(0x04, random_bytes(32))),
    ),
    "encrypted_key": der_sequence(
        der_sequence(ALGORITHM_OID, der_sequence(*integers(9))),
        encode_der(0x04, random_bytes(99)),
    ),
    "openssh_key": OPENSSH_HEADER
    + encode_length_prefixed(random_bytes(51), random_bytes(136)),
}


@pytest.mark.parametrize("kind", KEYS)
def test_detects_private_key_in_each_encoding(kind):
    body = encode_wrapped_base64(KEYS[kind])
    pem = f"-----BEGIN MADE-UP KEY-----\n{body}\n-----END MADE-UP KEY-----\n"
    assert find_validated_secrets(pem) == [(kind, body)]
    assert find_validated_secrets(json.dumps({"key": pem})) == [
        (kind, body.replace("\n", "\\n"))
    ]
    for encoded in (
        body.replace("\n", "\r\n    "),
        KEYS[kind].hex().upper(),
        base64.urlsafe_b64encode(KEYS[kind]).decode().rstrip("="),
        base64.b64encode(pem.encode()).decode(),
    ):
        assert find_validated_secrets(f"é 😀 {encoded}\nand so on") == [(kind, encoded)]


@pytest.mark.parametrize("kind", KEYS)
def test_ignores_key_with_inconsistent_length_fields(kind):
    for corrupted in (
        KEYS[kind][:-1],
        KEYS[kind][:30] + b"x" + KEYS[kind][30:] + b"xx",
    ):
        assert detect_private_key_kind(corrupted) is None
    assert find_validated_secrets(encode_wrapped_base64(KEYS[kind][:-1])) == []


def test_no_false_positives_on_key_like_data():
    public_key = der_sequence(
        der_sequence(ALGORITHM_OID), encode_der(0x03, random_bytes(65))
    )
    wrong_factors = der_sequence(
        *integers(0, P * Q + 2, 65537, 7**150, P, Q, 11, 13, 17)
    )
    digest = der_sequence(
        der_sequence(ALGORITHM_OID, encode_der(0x05)),
        encode_der(0x04, random_bytes(64)),
    )
    for data in (public_key, wrong_factors, digest, random_bytes(600)):
        assert (
            find_validated_secrets(f"{encode_wrapped_base64(data)} {data.hex()}") == []
        )


def test_jwt_algorithm_must_match_signature_length():
    valid_jwt = token({"alg": "HS256", "typ": "JWT"}, random_bytes(32))
    assert find_validated_secrets(f"Bearer {valid_jwt}.") == [("jwt", valid_jwt)]
    for header in (
        {"alg": "RS256"},
        {"alg": "none"},
        {"alg": ["HS256"]},
        {"typ": "just JSON"},
    ):
        assert find_validated_secrets(token(header, random_bytes(32))) == []


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    strategies.lists(
        strategies.sampled_from(
            [
                "token",
                "PassWord",
                "api_\u212aey",
                "\u017fecret",
                "=",
                ": ",
                '"',
                " ",
                "\n",
                "\\n",
            ]
            + ["AKIA", "Z0Z0Z0Z0", "0123456789ab", "abc", "é😀", ".", "eyJ", "A" * 40]
        ),
        max_size=25,
    )
)
def test_pattern_spans_match_brute_force(fragments):
    text = "".join(fragments)
    assert find_secrets(text) == brute_force.find_secrets_by_pattern(text)


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(strategies.sampled_from(list(KEYS.values())), strategies.data())
def test_parser_does_not_raise_on_corrupted_keys(key, data):
    offset = data.draw(strategies.integers(0, len(key)))
    corrupted = key[:offset] + data.draw(strategies.binary()) + key[offset + 1 :]
    assert detect_private_key_kind(corrupted) in {None, *KEYS}


def test_scan_handles_edge_cases_and_empty_input(spark):
    secrets = [(20, f"😀 token = '{'ab' * 20}' passwd=short"), (21, "f" * 2_000_000)]
    docs = made_up.edge_case_docs() + secrets
    expected = [
        (doc_id, brute_force.find_secrets_by_pattern(text)) for doc_id, text in docs
    ]
    assert expected[-2][1] == [("assign", 2, 51), ("hex", 11, 51)]
    assert_rows(scan_secrets(table(spark, docs)), expected)
    assert scan_secrets(table(spark, [])).isEmpty()
