"""Tests for the similarity join against a brute-force all-pairs comparison."""

import random
import string
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from linkmill import TableStore
from linkmill.operators import signatures, similarity_join
from linkmill.operators.links import is_matchable
from linkmill.operators.name_search import NameSearch
from linkmill.operators.rules import PERMIT_SPEC
from linkmill.sources.schemas import COMPANIES, PERMITS
from linkmill.sources.scratch import literal_table
from tests.brute_force import trigrams
from tests.comparison import collect_sorted_rows

SCHEMA = "block int, threshold double, text string"
THRESHOLDS = (0.1, 0.3, 0.5, 0.75, 1.0)

join_with_prefix_signatures = partial(
    similarity_join.similar_texts, signatures=signatures.prefix_signatures
)


def replicate_across_blocks(texts):
    return [
        (block, threshold, text)
        for block, threshold in enumerate(THRESHOLDS)
        for text in texts
    ]


def joined(spark, left, right, join_fn=similarity_join.similar_texts):
    pairs_df = join_fn(
        literal_table(spark, left, SCHEMA), literal_table(spark, right, SCHEMA)
    ).rows
    return collect_sorted_rows(
        pairs_df,
        "block",
        "threshold",
        "left_text",
        "right_text",
        "shared_trigrams",
        "union_trigrams",
    )


def brute_force_similar_pairs(left, right):
    pairs = []
    for block, threshold, a in set(left):
        min_similarity = Fraction(str(threshold))
        for b in {text for right_block, _, text in right if right_block == block}:
            shared = len(trigrams(a) & trigrams(b))
            union = len(trigrams(a) | trigrams(b))
            if (
                shared
                and shared * min_similarity.denominator
                >= min_similarity.numerator * union
            ):
                pairs.append((block, threshold, a, b, shared, union))
    return sorted(pairs)


def generate_random_texts(seed, count):
    """Generate texts of 1 to 80 words from a small shared vocabulary to cover the full similarity range."""
    vocabulary_rng = random.Random(0)
    vocabulary = [
        "".join(
            vocabulary_rng.choices(
                string.ascii_lowercase, k=vocabulary_rng.randint(1, 9)
            )
        )
        for _ in range(120)
    ]
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4, 5, 12, 30, 80], k=count)
    return [
        " ".join(rng.choices(vocabulary[: 8 + 2 * length], k=length))
        for length in lengths
    ]


@pytest.mark.parametrize("heavy_texts", [0, 6, 1_000])
def test_finds_all_pairs_across_thresholds_and_text_lengths(
    spark, monkeypatch, heavy_texts
):
    monkeypatch.setattr(signatures, "HEAVY_TEXTS", heavy_texts)
    left = replicate_across_blocks(generate_random_texts(1, 200))
    right = replicate_across_blocks(generate_random_texts(2, 200))
    assert joined(spark, left, right) == brute_force_similar_pairs(left, right)


TEXTS_STRATEGY = st.lists(st.text("abc1É𐐀 _'\n", max_size=12), min_size=20, max_size=40)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(left=TEXTS_STRATEGY, right=TEXTS_STRATEGY)
def test_matches_brute_force_on_arbitrary_texts(spark, left, right):
    left = replicate_across_blocks(left)
    right = replicate_across_blocks(right)
    assert joined(spark, left, right) == brute_force_similar_pairs(left, right)


def test_supports_per_row_thresholds_on_left_side(spark):
    left = [
        (0, threshold, text)
        for _, threshold, text in replicate_across_blocks(generate_random_texts(3, 80))
    ]
    right = [(0, min(THRESHOLDS), text) for text in generate_random_texts(4, 150)]
    assert joined(
        spark, left, right, join_with_prefix_signatures
    ) == brute_force_similar_pairs(left, right)


def test_sampling_and_tiling_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "SAMPLE_TEXTS", 300)
    monkeypatch.setattr(similarity_join, "BUCKET_TILE_ROWS", 4)
    left = replicate_across_blocks(generate_random_texts(5, 150))
    right = replicate_across_blocks(generate_random_texts(6, 150))
    assert joined(spark, left, right) == brute_force_similar_pairs(left, right)


def test_pairing_frequent_trigrams_reduces_comparison_count_and_growth(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(similarity_join, "MAX_SAMPLE_STRIDE", 1)

    def count_comparisons(
        data_dir, min_confidence, join_fn=similarity_join.similar_texts
    ):
        store = TableStore(spark, data_dir)
        sides = store.read(COMPANIES).filter(is_matchable()), store.read(PERMITS)
        return NameSearch.plan(
            *sides, PERMIT_SPEC, Decimal(min_confidence), join_fn
        ).pairs.comparisons

    sample_10x_dir = sample_dir.replace("sf0.01", "sf0.1")
    assert (
        count_comparisons(sample_10x_dir, "0")
        < count_comparisons(sample_10x_dir, "0", join_with_prefix_signatures) / 5
    )
    assert count_comparisons(sample_10x_dir, "0.60") < 25 * count_comparisons(
        sample_dir, "0.60"
    )


def test_text_is_replicated_at_most_once_per_token_regardless_of_pair_count(
    spark, monkeypatch
):
    monkeypatch.setattr(signatures, "HEAVY_TEXTS", 0)
    texts_df = literal_table(
        spark, replicate_across_blocks(generate_random_texts(9, 50)), SCHEMA
    )
    postings_df = similarity_join.similar_texts(texts_df, texts_df).postings
    assert all(
        count <= size
        for _, size, count in postings_df.groupBy("id", "size").count().collect()
    )


def test_exceeding_broadcast_limit_returns_same_pairs_without_bucket_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(similarity_join, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(similarity_join, "BUCKET_TILE_ROWS", 100)
    monkeypatch.setattr(similarity_join, "BUCKET_ROWS_PER_TASK", 5_000)
    left = replicate_across_blocks(generate_random_texts(10, 80))
    right = replicate_across_blocks(generate_random_texts(11, 80))
    pairs = similarity_join.similar_texts(
        literal_table(spark, left, SCHEMA), literal_table(spark, right, SCHEMA)
    )
    pairs.rows.explain()
    assert "hashpartitioning(bucket" not in capsys.readouterr().out
    assert joined(spark, left, right, lambda *_: pairs) == brute_force_similar_pairs(
        left, right
    )


def test_minhash_has_high_recall_and_finds_all_exact_matches(spark):
    left = replicate_across_blocks(generate_random_texts(7, 200))
    right = replicate_across_blocks(generate_random_texts(8, 200))
    actual_pairs = set(joined(spark, left, right, similarity_join.hashed_similar_texts))
    expected_pairs = set(brute_force_similar_pairs(left, right))
    assert actual_pairs <= expected_pairs
    assert all(shared < union for *_, shared, union in expected_pairs - actual_pairs)
    for block in range(len(THRESHOLDS)):
        assert sum(pair[0] == block for pair in actual_pairs) >= 0.97 * sum(
            pair[0] == block for pair in expected_pairs
        )


def test_exact_join_uses_equi_joins_without_python_udfs(spark, capsys):
    texts_df = literal_table(spark, replicate_across_blocks(["one", "two"]), SCHEMA)
    similarity_join.similar_texts(texts_df, texts_df).rows.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [bucket" in plan
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
    )
