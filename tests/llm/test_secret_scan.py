"""All keys, tokens and passwords here are synthetic test data, mostly random bytes. None is a real credential."""

import base64
import json
import random
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkmill.llm.key_formats import detect_private_key
from linkmill.llm.secret_scan import find_secrets, scan
from tests.llm.corpora import as_multiset, make_edge_case_rows, generate_words, table

random_bytes = random.Random(0).randbytes


def encode_der(tag, *parts):
    body = b"".join(parts)
    length_bytes = len(body).to_bytes(2).lstrip(b"\0")
    return (
        bytes([tag, len(body)]) + body
        if len(body) < 128
        else bytes([tag, 0x80 + len(length_bytes)]) + length_bytes + body
    )


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def make_openssh_key(check_ints):
    sections = encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", random_bytes(32)),
        check_ints + random_bytes(128),
    )
    return (
        b"openssh-key-v1\0"
        + encode_ssh_strings(b"none", b"none", b"")
        + (1).to_bytes(4)
        + sections
    )


def b64(content):
    return base64.b64encode(content).decode()


def token(header, signature_length):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def confirmed(text):
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in find_secrets(text)
        if finding.confirmed
    ]


ALGORITHM = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
PASSWORD_SCHEME = encode_der(
    0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
)
RSA = encode_der(
    0x30,
    encode_der(0x02, b"\0"),
    *(
        encode_der(0x02, b"\x01" + random_bytes(size))
        for size in (128, 2, 128, 64, 64, 64, 64, 64)
    ),
)
KEYS = {
    "rsa_private_key": RSA,
    "dsa_private_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        *[encode_der(0x02, b"\x01" + random_bytes(20))] * 5,
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(0x02, b"\1"),
        encode_der(0x04, random_bytes(32)),
        encode_der(0xA0, encode_der(0x06, b"\x2b\x81\x04")),
    ),
    "pkcs8_private_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        ALGORITHM,
        encode_der(0x04, encode_der(0x04, random_bytes(32))),
    ),
    "encrypted_private_key": encode_der(
        0x30, PASSWORD_SCHEME, encode_der(0x04, random_bytes(64))
    ),
    "pkcs12_key_store": encode_der(
        0x30,
        encode_der(0x02, b"\3"),
        encode_der(
            0x30,
            encode_der(0x06, b"\x2a"),
            encode_der(0xA0, encode_der(0x04, random_bytes(300))),
        ),
    ),
    "openssh_private_key": make_openssh_key(b"samesame"),
}
ENCODINGS = {
    "base64": b64,
    "wrapped": lambda key: "\r\n  ".join(textwrap.wrap(b64(key), 64)),
    "escaped": lambda key: "\\n".join(textwrap.wrap(b64(key), 70)),
    "url-safe": lambda key: base64.urlsafe_b64encode(key).decode().rstrip("="),
    "hex": lambda key: "0x" + key.hex().upper(),
}
LOOKALIKES = {
    "random": b"\x30\x82\x02\x00" + random_bytes(600),
    "cut off": RSA[:-40],
    "wrong inner length": RSA[:9] + b"\x85" + RSA[10:],
    "public key": encode_der(0x30, ALGORITHM, encode_der(0x03, random_bytes(33))),
    "digest": encode_der(0x30, ALGORITHM, encode_der(0x04, random_bytes(32))),
    "unequal check numbers": make_openssh_key(b"thisthat"),
}


@pytest.mark.parametrize("kind", KEYS)
@pytest.mark.parametrize("encoding", ENCODINGS)
def test_valid_key_is_confirmed_with_exact_span(kind, encoding):
    encoded = ENCODINGS[encoding](KEYS[kind])
    for template in (
        "😀 {} and more",
        "-----BEGIN KEY-----\\n{}\\n-----END KEY-----",
        "w" * 41 + "\n{}",
    ):
        assert confirmed(template.format(encoded)) == [(kind, encoded)]


@pytest.mark.parametrize("name", LOOKALIKES)
def test_private_key_lookalike_is_not_confirmed(name):
    assert (
        confirmed(
            f"-----BEGIN PRIVATE KEY-----\n{b64(LOOKALIKES[name])}\n-----END PRIVATE KEY-----"
        )
        == []
    )


def test_jwt_algorithm_must_match_signature_length():
    valid_tokens = token({"alg": "HS256"}, 32), token(
        {"typ": "JWT", "alg": "RS512"}, 256
    )
    invalid_tokens = (
        token({"alg": "HS512"}, 32),
        token({"typ": "JWT"}, 32),
        token({"alg": ["HS256"]}, 32),
        "eyJ" + valid_tokens[0],
    )
    for separator in (" ", "\\n"):
        assert confirmed(separator.join((*invalid_tokens, *valid_tokens)) + ".") == [
            ("signed_token", text) for text in valid_tokens
        ]


def test_detects_key_in_base64_encoded_file():
    encoded_file = b64(f'{{"key": "{b64(RSA)}"}}'.encode())
    assert [kind for kind, _ in confirmed(f"data: {encoded_file}")] == [
        "rsa_private_key"
    ]


def test_patterns_match_leftmost_before_filtering_short_matches():
    text = f"é😀 API_Key' = \"{'a1' * 12}\" token=short secret=token:hidden ſecret=abcdef AKIA{'Z' * 15} AKIA{'Z' * 16}"
    assert [finding[:3] for finding in find_secrets(text)] == [
        ("assign", 3, 39),
        ("hex", 15, 39),
        ("access", 107, 127),
    ]


@settings(deadline=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=6))
def test_parser_does_not_raise_on_corrupted_keys(key, position, replacement):
    result = detect_private_key(key[:position] + replacement + key[position + 1 :])
    assert result is None or result[0] in KEYS


def test_scans_full_text_of_every_row(spark):
    texts = [
        b64(RSA),
        token({"alg": "ES256"}, 64),
        " ".join(generate_words(0, 50_000)) + " passwd: abcdef",
        "0" * 24,
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[0]),
        (4, b64(random_bytes(300_000))),
        *make_edge_case_rows(10),
    ]
    actual = [
        (doc_id, tuple(map(tuple, findings)))
        for doc_id, findings in scan(table(spark, rows)).collect()
    ]
    assert as_multiset(actual) == as_multiset(
        (doc_id, tuple(find_secrets(text or ""))) for doc_id, text in rows
    )
    assert sum(len(findings) for _, findings in actual) == 6
    assert scan(table(spark, [])).collect() == []
