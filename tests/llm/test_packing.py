from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkmill.llm import packing, tokens
from tests.llm.corpora import (
    TOKENIZER_DIR,
    as_multiset,
    make_edge_case_rows,
    generate_words,
    table,
)

BYTE_LEVEL, WORD_LEVEL = (
    f"{TOKENIZER_DIR}/{name}" for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
)
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0᠎ 　àÅa1.😀",
    "  ",
    "'s",
    "'",
    "ll",
    " the",
    "<|endoftext|>",
]
ROWS = [
    *((n, " ".join(generate_words(n, 9 * n))) for n in range(40)),
    (40, " ".join(generate_words("long", 20_000))),
    *[(41, "twice")] * 2,
    (None, "no id"),
    *make_edge_case_rows(100),
]

load_tokenizer = cache(Tokenizer.from_file)


def encode_text(text, file=BYTE_LEVEL):
    return load_tokenizer(file).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text(max_size=20)
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
    )
)
def test_batch_encoding_matches_per_text_tokenization(file, texts):
    token_ids, offsets = tokens.encode(
        pa.array(["sliced off", *texts], pa.string())[1:], file
    )
    assert [part.tolist() for part in np.split(token_ids, offsets)[1:-1]] == [
        encode_text(text, file) for text in texts
    ]


@pytest.fixture(scope="module")
def sequences(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packing, "SHARD_ROWS", 20)
        input_dfs = (table(spark, ROWS), table(spark, ROWS[::-1], partitions=2))
        return [
            packing.bucket(packing.decompose(docs), batch_tokens=2_048).collect()
            for docs in input_dfs
        ]


def test_splits_documents_into_power_of_two_chunks(sequences):
    expected = []
    for doc_id, text in ROWS:
        token_ids, start = [*encode_text(text), 0], 0
        while start < len(token_ids):
            length = min(1_024, 2 ** ((len(token_ids) - start).bit_length() - 1))
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    len(token_ids),
                    np.array(token_ids[start : start + length], "<u4").tobytes(),
                )
            )
            start += length
    assert as_multiset(row[:5] for row in sequences[0]) == as_multiset(expected)


def test_assigns_consecutive_sequence_ids_and_batches_by_length(sequences):
    sorted_rows = sorted(sequences[0], key=lambda row: row.sequence_id)
    assert [(row.sequence_id, row.offset) for row in sorted_rows] == [
        (index, 0) for index in range(len(sorted_rows))
    ]
    assert [row.length for row in sorted_rows] == sorted(
        (row.length for row in sorted_rows), reverse=True
    )
    tokens_by_length = Counter()
    for row in sorted_rows:
        assert row.batch == tokens_by_length[row.length] // 2_048
        tokens_by_length[row.length] += row.length


def test_sequence_ids_are_independent_of_partitioning(sequences):
    assert as_multiset(sequences[0]) == as_multiset(sequences[1])


def test_handles_empty_input_and_rejects_non_power_of_two_max_length(spark):
    assert packing.bucket(packing.decompose(table(spark, []))).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        packing.decompose(table(spark, []), max_length=1_000)
