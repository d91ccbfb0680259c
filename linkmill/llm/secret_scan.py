"""Detect credentials in text with regex patterns and by decoding and parsing candidate encoded keys.

The scan is a single map-only pass with no shuffle.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkmill.llm.batches import map_batches
from linkmill.llm.documents import select_texts
from linkmill.llm.key_formats import (
    decode_base64,
    is_signed_token,
    may_start_key,
    detect_private_key,
)

# Secrets detected by regex alone, as kind -> (pattern, capture group, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# Maximum recursion depth for scanning base64-encoded text, as found in configuration files.
MAX_NESTING = 2

# Upper bound on the encoded size of a key container: DER stores such lengths in at most two bytes.
MAX_KEY_CHARS = 2 * (65_535 + 4)

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_SEPARATOR_PATTERN = r"(?:\s|\\[nr])"

# An encoded blob: lines of 32+ characters separated by whitespace or escaped newlines. The last may be shorter.
_BLOB_RE = re.compile(
    rf"(?:\\[nr])?(?:{_BASE64_CHAR}{{32,}}+{_SEPARATOR_PATTERN}*+)++{_BASE64_CHAR}*+",
    re.ASCII,
)
_LINE_RE = re.compile(rf"{_SEPARATOR_PATTERN}*+({_BASE64_CHAR}*)", re.ASCII)
_JWT_RE = re.compile(
    r"(?:\\[nr]|(?<![\w-]))(?=(e[wy][\w-]{10,}+)\.([\w-]*+)\.([\w-]{43,}))", re.ASCII
)
_HEX_BYTES_RE = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})*+)")
_PADDING_RE = re.compile("={0,2}")

# Any text with a finding matches this. Arrow's regex engine filters out most texts much faster than Python's.
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _, _ in PATTERNS.values()), f"{_BASE64_CHAR}{{32}}"]
)

_FINDINGS_SCHEMA = "doc_id bigint, findings array<struct<kind string, start bigint, end bigint, confirmed boolean>>"


class Finding(NamedTuple):
    """A secret at code point offsets ``[start, end)``. It is ``confirmed`` if its structure was parsed."""

    kind: str
    start: int
    end: int
    confirmed: bool = True


def scan(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``findings`` from :func:`find_secrets` for each row of ``docs``.

    Null or empty texts have no findings. Null and duplicate ids are passed through unchanged.
    """
    return map_batches(select_texts(docs), _scan_batch, _FINDINGS_SCHEMA)


def find_secrets(text: str) -> list[Finding]:
    """Return the secrets in a text, sorted by start offset, then in PATTERNS order with confirmed findings last.

    Each pattern contributes its leftmost non-overlapping matches, excluding those below the minimum length. Other
    base64 and hex data is reported only if it decodes to a well-formed private key or a signed token.
    """
    pattern_findings = [
        Finding(kind, *match.span(), confirmed=False)
        for kind, (pattern, group, min_chars) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_chars
    ]
    return sorted(
        [*pattern_findings, *_find_confirmed_secrets(text, MAX_NESTING)],
        key=lambda finding: finding.start,
    )


def _scan_batch(docs: pa.RecordBatch) -> list:
    flagged_texts = zip(
        docs["text"],
        pc.match_substring_regex(docs["text"], _PREFILTER_PATTERN).to_pylist(),
    )
    return [
        docs["doc_id"],
        [
            find_secrets(text.as_py()) if is_candidate else []
            for text, is_candidate in flagged_texts
        ],
    ]


def _find_confirmed_secrets(text: str, remaining_depth: int) -> Iterator[Finding]:
    for token in _JWT_RE.finditer(text):
        if is_signed_token(*token.groups()):
            yield Finding("signed_token", token.start(1), token.end(3))
    for blob in _BLOB_RE.finditer(text):
        line_spans = [
            line.span(1) for line in _LINE_RE.finditer(text, *blob.span()) if line[1]
        ]
        yield from _find_keys_in_blob(text, line_spans, remaining_depth)


def _find_keys_in_blob(
    text: str, line_spans: list[tuple[int, int]], remaining_depth: int
) -> Iterator[Finding]:
    """Yield keys that begin at the start of a line. If there are none, decode the blob and scan it recursively."""
    encoded = "".join(text[start:end] for start, end in line_spans)
    line_offsets = list(
        accumulate((end - start for start, end in line_spans), initial=0)
    )

    def to_text_end_offset(encoded_end: int) -> int:
        line_idx = bisect_left(line_offsets, encoded_end) - 1
        return _PADDING_RE.match(
            text, line_spans[line_idx][0] + encoded_end - line_offsets[line_idx]
        ).end()

    last_key_end = 0
    for (start, _), offset in zip(line_spans, line_offsets):
        if offset >= last_key_end and (key := _detect_key_at(encoded, offset)):
            kind, last_key_end = key
            yield Finding(kind, start, to_text_end_offset(last_key_end))
    if not last_key_end and remaining_depth:
        # Map decoded offsets back to encoded ones: four base64 characters encode three bytes.
        for nested in _find_confirmed_secrets(
            decode_base64(encoded).decode("latin-1"), remaining_depth - 1
        ):
            offset = nested.start * 4 // 3
            end_offset = -(-nested.end * 4 // 3)
            yield Finding(
                nested.kind,
                to_text_end_offset(offset + 1) - 1,
                to_text_end_offset(end_offset),
            )


def _detect_key_at(encoded: str, offset: int) -> tuple[str, int] | None:
    """Return the kind and end offset of the hex- or base64-encoded key starting at ``offset``, if any."""
    if may_start_key(
        bytes.fromhex(_HEX_BYTES_RE.match(encoded, offset, offset + 34)[1])
    ):
        hex_match = _HEX_BYTES_RE.match(encoded, offset, offset + MAX_KEY_CHARS)
        if key := detect_private_key(bytes.fromhex(hex_match[1])):
            return key[0], hex_match.start(1) + 2 * key[1]
    if may_start_key(decode_base64(encoded[offset : offset + 24])):
        if key := detect_private_key(
            decode_base64(encoded[offset : offset + MAX_KEY_CHARS])
        ):
            return key[0], offset + -(-key[1] * 4 // 3)
    return None
