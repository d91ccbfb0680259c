import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkmill.llm import batches
from linkmill.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, as_multiset, words_of

TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab é\n\t\x00😀", max_size=130),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_and_codes_map_one_to_one_to_distinct_words(texts):
    words = Words.split(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.joined(np.arange(len(expected)), 1) == expected
    for word_ids in (words.hashes(), words.codes()):
        assert (
            len(set(zip(expected, word_ids)))
            == len(set(expected))
            == len(set(word_ids))
        )


def test_normalization_ignores_case_and_punctuation_and_preserves_offsets():
    words = Words.normalised(pa.array(["“Über, 42…”", None, "über 42"]))
    assert words.counts.tolist() == [2, 0, 2]
    assert words.hashes()[:2].tolist() == words.hashes()[2:].tolist()
    assert (words.starts[:2] - words.offsets[0]).tolist() == [1, 7]


def test_groups_are_not_split_across_batches(spark):
    def count_by_key(batch):
        return np.unique(batch["key"], return_counts=True)

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    actual = batches.map_groups(
        df, "key", count_by_key, "key bigint, size bigint", max_bytes=100
    )
    assert as_multiset(actual) == as_multiset((key, 2 * key + 1) for key in range(20))
