"""Validate candidate private keys and signed tokens by parsing their structure to rule out false positives.

Public keys and certificates are also well-formed, but are not reported because they are not secrets.
"""

import base64
import json
import re

# DER tags (X.690) mapped to their one-letter shape codes: INTEGER, OCTET STRING, OBJECT IDENTIFIER (OID), SEQUENCE
# and the context-specific fields.
_DER_TAGS = {
    0x02: "i",
    0x04: "o",
    0x06: "d",
    0x30: "s",
    0x81: "c",
    0xA0: "c",
    0xA1: "c",
}
_CONSTRUCTED = 0x20
_MAX_DEPTH = 16

# Field patterns for each container's outer sequence: v is a version, and s is a sequence that starts with an OID.
_DER_SHAPES = {
    "rsa_private_key": "vi{8}.?",  # RFC 8017
    "dsa_private_key": "vi{5}",
    "ec_private_key": "voc{0,2}",  # RFC 5915
    "pkcs8_private_key": "vsoc{0,2}",  # RFC 5958
    "encrypted_private_key": "po",  # RFC 5958; p is a sequence that identifies a password-based encryption scheme
    "pkcs12_key_store": "vs.?",  # RFC 7292
}

# OID prefixes of the password-based encryption schemes: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each algorithm (RFC 7518, 8037, 8812).
_SIGNATURE_BYTES = {"HS256": [32], "HS384": [48], "HS512": [64], "EdDSA": [64, 114]}
_SIGNATURE_BYTES |= {"ES256": [64], "ES256K": [64], "ES384": [96], "ES512": [132]}
_SIGNATURE_BYTES |= {
    f"{family}{bits}": range(128, 2049)
    for family in ("RS", "PS")
    for bits in (256, 384, 512)
}


def decode_base64(text: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a trailing character that does not complete a byte."""
    usable_length = len(text) - (len(text) % 4 == 1)
    return base64.urlsafe_b64decode(text[:usable_length] + "=" * (-usable_length % 4))


def may_start_key(prefix: bytes) -> bool:
    """Return whether ``prefix`` could be the start of a key. The check needs the first 16 bytes."""
    return prefix.startswith((b"\x30", _OPENSSH_MAGIC))


def detect_private_key(content: bytes) -> tuple[str, int] | None:
    """Return the type and length of the private key at the start of ``content``, or None if there is none."""
    try:
        return (
            _detect_openssh_key(content)
            if content.startswith(_OPENSSH_MAGIC)
            else _detect_der_key(content)
        )
    except (ValueError, IndexError):
        return None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Return whether the base64 parts form a JSON Web Signature whose signature length matches its algorithm."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else None
    return len(payload) % 4 != 1 and len(
        decode_base64(signature)
    ) in _SIGNATURE_BYTES.get(algorithm, ())


def _parse_der_element(
    content: bytes, start: int, limit: int, depth: int
) -> tuple[int, list | bytes, int]:
    """Parse a DER element into (tag, value, end offset). A constructed element's value is its (tag, value) children."""
    tag = content[start]
    length = content[start + 1]
    start = start + 2
    if length & 0x80:
        length_bytes = content[start : start + (length & 0x7F)]
        length = int.from_bytes(length_bytes)
        start = start + len(length_bytes)
        if length < 0x80 or length_bytes[0] == 0:
            raise ValueError("the length is not in its shortest form")
    end = start + length
    if end > limit or depth > _MAX_DEPTH:
        raise ValueError("the element does not fit into its parent")
    if not tag & _CONSTRUCTED:
        return tag, content[start:end], end
    children = []
    while start < end:
        *child, start = _parse_der_element(content, start, end, depth + 1)
        children.append(child)
    return tag, children, end


def _der_shape_code(tag: int, value: list | bytes, is_first: bool) -> str:
    code = _DER_TAGS.get(tag, "?")
    if code == "i" and is_first and len(value) == 1 and value[0] <= 3:
        return "v"
    if code == "s":
        if not value or _DER_TAGS.get(value[0][0]) != "d":
            return "?"
        return "p" if value[0][1].startswith(_PASSWORD_SCHEMES) else "s"
    return code


def _detect_der_key(content: bytes) -> tuple[str, int] | None:
    tag, fields, end = _parse_der_element(content, 0, len(content), 0)
    if _DER_TAGS.get(tag) != "s":
        return None
    shape = "".join(
        _der_shape_code(*field, is_first=i == 0) for i, field in enumerate(fields)
    )
    return next(
        (
            (key_type, end)
            for key_type, pattern in _DER_SHAPES.items()
            if re.fullmatch(pattern, shape)
        ),
        None,
    )


def _detect_openssh_key(content: bytes) -> tuple[str, int] | None:
    position = len(_OPENSSH_MAGIC)

    def read_bytes(count: int) -> bytes:
        nonlocal position
        position += count
        if position > len(content):
            raise ValueError("the field does not fit into the key")
        return content[position - count : position]

    def read_string() -> bytes:
        return read_bytes(int.from_bytes(read_bytes(4)))

    cipher, _kdf, _kdf_options, key_count = (
        read_string(),
        read_string(),
        read_string(),
        int.from_bytes(read_bytes(4)),
    )
    public, private = read_string(), read_string()
    has_valid_type_length = 0 < int.from_bytes(public[:4]) < len(public) - 4
    # An unencrypted private section starts with two identical check integers.
    is_intact = (
        len(private) >= 8
        and len(private) % 8 == 0
        and (cipher != b"none" or private[:4] == private[4:8])
    )
    return (
        ("openssh_private_key", position)
        if key_count == 1 and has_valid_type_length and is_intact
        else None
    )
