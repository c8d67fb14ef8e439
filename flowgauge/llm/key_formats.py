"""Structural checks for detecting private keys and signed tokens."""

import base64
import binascii
import json
import re
from collections.abc import Sequence

_SEQUENCE, _CONSTRUCTED = 0x30, 0x20
_MAX_NESTING = 16

# Hex field tags for each DER key format: 02 integer, 04 octet string, 30 sequence, and a0, a1 and
# 81 optional fields. All formats except the encrypted key start with a version number of 0 or 1.
_VERSIONED_KEY = re.compile(
    r"""
      (02){9} (30)?             # RSA, RFC 8017
    | (02){6}                   # DSA
    | 02 04 (a0)? (a1)?         # elliptic curve, RFC 5915
    | 02 30 04 (a0)? (81|a1)?   # any algorithm, RFC 5958
    """,
    re.VERBOSE,
)
_ENCRYPTED_KEY = "3004"
# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes, by algorithm (RFC 7518, RFC 8037).
_RSA_LENGTHS = range(128, 2049, 32)
_SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{scheme}{bits}": _RSA_LENGTHS
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, returning empty bytes on failure.

    Padding is optional, and characters outside both alphabets are ignored.
    """
    encoded = re.sub(r"[^A-Za-z0-9+/_-]", "", text)
    try:
        return base64.urlsafe_b64decode(encoded + "==")
    except binascii.Error:
        return b""


def _parse_der_fields(data: bytes, depth: int = 0) -> list[tuple[int, bytes]] | None:
    """Parse all of ``data`` into (tag, content) pairs; return None unless nested lengths add up."""
    fields, offset = [], 0
    while offset + 2 <= len(data) and depth < _MAX_NESTING:
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            end = offset + length - 0x80
            length = int.from_bytes(data[offset:end])
            offset = end
        content = data[offset : offset + length]
        offset = offset + length
        if (
            offset > len(data)
            or tag & _CONSTRUCTED
            and _parse_der_fields(content, depth + 1) is None
        ):
            return None
        fields.append((tag, content))
    return fields if offset == len(data) else None


def _is_der_key(data: bytes) -> bool:
    outer = _parse_der_fields(data) if data[0] == _SEQUENCE else None
    if not outer or len(outer) != 1:
        return False
    fields = _parse_der_fields(outer[0][1])
    tags_hex = bytes(tag for tag, _ in fields).hex()
    if tags_hex == _ENCRYPTED_KEY:
        return any(
            oid.startswith(_PASSWORD_SCHEMES)
            for _, oid in _parse_der_fields(fields[0][1])[:1]
        )
    return bool(_VERSIONED_KEY.fullmatch(tags_hex)) and fields[0][1] in (b"\0", b"\1")


def _is_openssh_key(data: bytes) -> bool:
    """Check for the OpenSSH layout: cipher, KDF, KDF options, key count, and one key pair."""
    if not data.startswith(_OPENSSH_MAGIC):
        return False
    offset = len(_OPENSSH_MAGIC)
    for is_count in (False, False, False, True, False, False):
        offset += 4 if is_count else 4 + int.from_bytes(data[offset : offset + 4])
    # Authenticated ciphers append a 16-byte tag.
    return len(data) - offset in (0, 16)


def _parse_json_object(data: bytes) -> dict:
    try:
        return json.loads(data) if data.startswith(b"{") else {}
    except (ValueError, RecursionError):
        return {}


def is_private_key(data: bytes) -> bool:
    """Return whether the bytes are exactly one private key in DER, OpenSSH or JWK format."""
    if len(data) < 32:
        return False
    json_fields = _parse_json_object(data)
    is_jwk = "kty" in json_fields and ("d" in json_fields or "k" in json_fields)
    return is_jwk or _is_der_key(data) or _is_openssh_key(data)


def is_encrypted_pem_key(headers: Sequence[str], data: bytes) -> bool:
    """Return whether PEM headers declare encryption (RFC 1421) and the data is block-aligned."""
    has_cipher = any(
        re.fullmatch(r"DEK-Info: [\w-]+,[0-9A-Fa-f]{16,32}", line) for line in headers
    )
    return has_cipher and len(data) >= 32 and len(data) % 8 == 0


def is_signed_token(text: str) -> bool:
    """Return whether the text is a JWT whose signature length matches the header's algorithm."""
    parts = text.split(".")
    if len(parts) != 3:
        return False
    algorithm = str(_parse_json_object(from_base64(parts[0])).get("alg"))
    return len(from_base64(parts[2])) in _SIGNATURE_BYTES.get(algorithm, ())
