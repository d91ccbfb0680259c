"""Tests for weighting candidate pairs by trigram rarity, using both broadcast and salted lookups."""

import math
import random

import pytest

from linkmill.operators import matcher
from linkmill.operators.pair_overlaps import with_overlap
from linkmill.plans import trigrams
from linkmill.plans.trigrams import rarity_weighted_similarity
from linkmill.sources.schemas import COMPANIES, PERMITS
from linkmill.sources.scratch import literal_table
from tests import brute_force
from tests.comparison import (
    assert_matches_sql,
    collect_sorted_rows,
    count_shuffled_rows,
    get_reference_sql,
)
from tests.tables import company, permit


def test_small_weight_table_skips_salted_lookup(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        trigrams,
        "salted_lookup",
        lambda *_: pytest.fail("the names' trigrams were shuffled"),
    )
    assert_matches_sql(
        rarity_weighted_similarity(spark, odd_dir),
        get_reference_sql(rarity_weighted_similarity),
        odd_dir,
    )


def test_scores_are_unchanged_when_weights_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(trigrams, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(
        rarity_weighted_similarity(spark, odd_dir),
        get_reference_sql(rarity_weighted_similarity),
        odd_dir,
    )


def test_computes_weighted_similarity_without_shuffling_pairs(spark, data):
    data.land(
        COMPANIES, [company(f"c{n}", f"Harbor Light Grill {n}") for n in range(40)]
    )
    data.land(PERMITS, [permit(f"p{n}", f"GRILL, {n} HARBOR LIGHT") for n in range(40)])
    pairs_df = rarity_weighted_similarity(spark, data.path)
    assert count_shuffled_rows(pairs_df) < pairs_df.count() == 1_600
    assert pairs_df.filter("weighted_similarity = 1").count() == 40
    assert_matches_sql(
        pairs_df, get_reference_sql(rarity_weighted_similarity), data.path
    )


@pytest.mark.parametrize("key", ["c", None])
def test_duplicate_and_null_keys_produce_one_row_per_pair_and_similarity(
    spark, data, key
):
    data.land(
        COMPANIES,
        [company(key, name) for name in ("Café A", "Café A", "Café B", None, "--")],
    )
    data.land(PERMITS, [permit("p", "CAFÉ"), permit(None, None)])
    shared_weight = 5 * math.log1p(7 / 4)
    a_weight = 2 * math.log1p(7 / 2)
    b_weight = 2 * math.log1p(7)
    assert collect_sorted_rows(rarity_weighted_similarity(spark, data.path)) == [
        (
            key,
            "p",
            pytest.approx(5 / 7),
            pytest.approx(
                3 * shared_weight / (3 * shared_weight + 2 * a_weight + b_weight)
            ),
        )
    ]


def test_name_skew_handling_does_not_change_scores(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(matcher, "CROWD_PAIRS", 0)
    assert_matches_sql(
        rarity_weighted_similarity(spark, odd_dir),
        get_reference_sql(rarity_weighted_similarity),
        odd_dir,
    )


def test_overlap_handles_null_wordless_non_ascii_and_very_long_texts(spark):
    # Synthetic strings of edge-case characters. The long strings span multiple batches.
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("abC1É𐐀—\0 _'\n", k=length))
        for length in [*range(12)] * 20 + [150_000] * 4
    ]
    pairs = list(zip([None, *texts], [*texts, None]))
    overlap_df = with_overlap(
        literal_table(spark, pairs, "a string, b string").coalesce(1), "a", "b"
    )
    trigram_sets = [
        (brute_force.trigrams(a or ""), brute_force.trigrams(b or "")) for a, b in pairs
    ]
    assert collect_sorted_rows(overlap_df, "overlap.*") == sorted(
        (len(a & b), len(a | b)) for a, b in trigram_sets
    )
