"""Encode batches of texts as token ids. The ``tokenizers`` file must be readable from every executor."""

from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from linkmill.llm.arrays import lengths_to_offsets

# Maximum number of distinct words concatenated into one tokenizer call.
WORDS_PER_CALL = 256

# The last two UTF-8 bytes of each non-ASCII whitespace character. U+180E is whitespace in older Unicode versions.
_UNICODE_SPACES = [
    chr(code_point)
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace() or code_point == 0x180E
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES
]


def encode(texts: pa.Array, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text offsets. Adds no special tokens and treats null as empty."""
    tokenizer, token_byte_lengths = _load_tokenizer(tokenizer_file)
    texts = texts.cast(pa.string()).fill_null("")
    if token_byte_lengths is None:
        ids = [_encode_text(tokenizer, text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    # Most words repeat, so encoding each distinct word once is several times faster than encoding the full texts.
    content, offsets = _get_string_buffers(texts)
    is_boundary = _mark_word_starts(content)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
    ).dictionary_encode()
    encoded = _encode_words(words.dictionary, tokenizer, token_byte_lengths).take(
        words.indices
    )
    return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
        np.searchsorted(word_offsets, offsets)
    ].astype(np.int64)


@cache
def _load_tokenizer(tokenizer_file: str) -> tuple[Tokenizer, np.ndarray | None]:
    """Return the tokenizer and each token's byte length. The lengths are None if per-word encoding is unsupported."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    can_encode_per_word = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            "!" <= character <= "~"
            for token in added_tokens
            for character in token.content
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )
    if not can_encode_per_word:
        return tokenizer, None
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return tokenizer, token_byte_lengths


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _get_string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings), ""
    )[0]
    return np.frombuffer(concatenated.as_buffer(), np.uint8), offsets


def _mark_word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow non-whitespace, with one extra element at the end.

    The byte-level split pattern never matches across these positions and has no lookbehind, so splitting a text
    there and encoding the pieces gives the same ids as encoding the whole text.
    """
    space_idx = np.flatnonzero((content[1:] == 0x20) | (content[1:] == 0x0A)) + 1
    prev_two_bytes = (
        content[np.maximum(space_idx - 2, 0)].astype(np.uint16) << 8
    ) | content[space_idx - 1]
    mask = np.zeros(len(content) + 1, bool)
    mask[space_idx] = (content[space_idx - 1] > 0x20) & ~np.isin(
        prev_two_bytes, _UNICODE_SPACE_SUFFIXES, kind="table"
    )
    return mask


def _encode_words(
    words: pa.StringArray, tokenizer: Tokenizer, token_byte_lengths: np.ndarray
) -> pa.ListArray:
    """Return each word's token ids. Words are concatenated for encoding where the pre-tokenizer will re-split them."""
    content, offsets = _get_string_buffers(words)
    is_chunk_boundary = ~_mark_word_starts(content)[offsets]
    is_chunk_boundary[::WORDS_PER_CALL] = True
    chunks = (
        content[start:end].tobytes().decode()
        for start, end in pairwise(offsets[is_chunk_boundary])
    )
    ids = np.fromiter(
        chain.from_iterable(_encode_text(tokenizer, text) for text in chunks), np.uint32
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), offsets).astype(
            np.int32
        ),
        ids,
    )
