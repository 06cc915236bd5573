"""Detect private keys and signed tokens by validating their structure."""

import json

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 12

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths, in bytes, for each JWT signing algorithm (RFC 7518 and RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049)
    ),
}

# A parsed DER value: (tag, raw bytes or list of nested values).
_DerValue = tuple[int, bytes | list]


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the private key format of ``data``, or None if it is not recognized.

    One of ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key`` or ``openssh_key``.
    Every nested length must fit its container exactly and the fields must match the format.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_kind(data[len(_OPENSSH_MAGIC) :])
        (tag, fields), *trailing_values = _parse_der_values(data, _MAX_NESTING_DEPTH)
    except ValueError:
        return None
    return (
        _detect_der_kind(fields) if tag == _SEQUENCE and not trailing_values else None
    )


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return whether the signature length is valid for the algorithm in the JSON header."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(signature) in _SIGNATURE_BYTES.get(
        algorithm, ()
    )


def _detect_der_kind(fields: list[_DerValue]) -> str | None:
    tags = [tag for tag, _ in fields]
    contents = [content for _, content in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        # Cipher parameters distinguish an encrypted key from a digest with the same layout.
        algorithm_tags = [tag for tag, _ in contents[0]]
        return "encrypted_key" if algorithm_tags == [_OBJECT_ID, _SEQUENCE] else None
    if tags[:1] != [_INTEGER] or contents[0] not in (b"\0", b"\1"):
        return None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        return (
            "pkcs8_key" if [tag for tag, _ in contents[1][:1]] == [_OBJECT_ID] else None
        )
    if tags[:2] == [_INTEGER, _OCTETS]:
        return "ec_key" if contents[0] == b"\1" and len(contents[1]) >= 20 else None
    if tags[:9] == [_INTEGER] * 9:
        modulus, _, _, p, q = (
            int.from_bytes(content, "big") for content in contents[1:6]
        )
        return "rsa_key" if p > 1 and q > 1 and modulus % (p * q) == 0 else None
    return "dsa_key" if tags == [_INTEGER] * 6 else None


def _parse_der_values(data: bytes, max_depth: int) -> list[_DerValue]:
    """Parse consecutive DER values, which must consume ``data`` exactly."""
    values, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            length_size = length & 0x7F
            length = int.from_bytes(data[offset : offset + length_size], "big")
            offset = offset + length_size
        if offset + length > len(data) or not max_depth:
            raise ValueError("A value does not fit its container")
        content = data[offset : offset + length]
        offset = offset + length
        values.append(
            (
                tag,
                (
                    _parse_der_values(content, max_depth - 1)
                    if tag & _CONSTRUCTED
                    else content
                ),
            )
        )
    return values


def _detect_openssh_kind(data: bytes) -> str | None:
    """Match the OpenSSH layout: cipher, KDF, KDF options, key count (1), public and private key."""
    offset = 0
    for field_idx in range(6):
        value = int.from_bytes(data[offset : offset + 4], "big")
        offset = offset + 4
        if field_idx != 3:
            offset += value
        elif value != 1:
            return None
    return "openssh_key" if offset == len(data) else None
