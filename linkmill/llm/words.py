"""Vectorised word splitting and hashing for batches of texts. A null text has no words."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkmill.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

# Character class of word separators: space and the ASCII control characters from tab to carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Words up to this many bytes are hashed with NumPy, eight bytes at a time. Longer words are hashed individually.
SHORT_WORD_BYTES = 96

# Unicode assigns no letters or digits at or above this code point.
_LAST_CODE_POINT = 0x3FFFF

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word positions for a batch of texts.

    Word ``w`` is ``units[starts[w]:ends[w]]``. Text ``t`` starts at unit ``offsets[t]`` and at word ``bounds[t]``.
    """

    units: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace without normalising them. The units are UTF-8 bytes."""
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        offsets = lengths_to_offsets(pc.binary_length(terminated_texts).to_numpy())
        units = np.frombuffer(
            terminated_texts.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        return cls._of_runs(units, offsets, _is_word_byte(units))

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercased runs of letters, marks and digits. The units are code points."""
        codepoints, offsets = code_points(texts)
        units = normalise_code_points(codepoints, "LMN")
        return cls._of_runs(units, offsets + 1, units != 0)

    @classmethod
    def _of_runs(
        cls, units: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(units, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        padded = np.concatenate([self.units.view(np.uint8), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        starts = self.starts * self.units.itemsize
        lengths = (self.ends - self.starts) * self.units.itemsize
        hashes = (
            mix64(uint64_view[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    uint64_view[starts[pending] + offset]
                    & _LOW_BYTE_MASKS[remaining_bytes.clip(max=8)]
                )
            )
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                padded[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
            )
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, giving each distinct word a small integer. Valid only within this batch."""
        boundaries = (
            np.append(np.column_stack([self.starts, self.ends]), len(self.units))
            * self.units.itemsize
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.units)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        words = words_and_separators.take(np.arange(0, len(words_and_separators), 2))
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)

    def joined(self, start_indices: np.ndarray, counts: np.ndarray | int) -> list[str]:
        """Join ``counts`` consecutive words from each start index with single spaces. The units must be bytes."""
        if not len(start_indices):
            return []
        keep_mask = _is_word_byte(self.units)
        space_delimited = np.where(keep_mask, self.units, 0x20)
        keep_mask[self.ends] = True
        content = space_delimited[keep_mask].tobytes()
        word_offsets = lengths_to_offsets(self.ends - self.starts + 1)
        spans = zip(
            word_offsets[start_indices].tolist(),
            word_offsets[start_indices + counts].tolist(),
        )
        return [content[start : end - 1].decode() for start, end in spans]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and per-text offsets, padding each text with a space on both sides."""
    strings = [f" {text or ''} " for text in texts.to_pylist()]
    codepoints = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return codepoints, lengths_to_offsets(np.fromiter(map(len, strings), np.int64))


def normalise_code_points(codepoints: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase the code points in the given major Unicode categories and map all others to 0."""
    return _build_normalisation_table(categories).take(codepoints, mode="clip")


@cache
def _build_normalisation_table(categories: str) -> np.ndarray:
    characters = map(chr, range(_LAST_CODE_POINT + 1))
    lowercased = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else 0
        for char in characters
    )
    return np.fromiter(lowercased, np.uint32)


def _is_word_byte(units: np.ndarray) -> np.ndarray:
    return (units != 0x20) & ((units < 0x09) | (units > 0x0D))
