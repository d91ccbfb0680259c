"""Tests for the sharded similarity join, with limits lowered so that small synthetic inputs exercise every stage."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from linkmill.operators import (
    cells,
    matcher,
    name_index,
    overlaps,
    shards,
    similarity_join,
)
from linkmill.operators.links import find_company_candidates
from linkmill.plans.batches import refresh_batched
from linkmill.plans.match_quality import unclaimed_permits
from linkmill.sources import scratch
from linkmill.sources.schemas import COMPANIES, LINKS, PERMITS
from linkmill.sources.scratch import literal_table
from tests import brute_force
from tests.brute_force import trigrams
from tests.comparison import assert_matches_sql, collect_sorted_rows, get_reference_sql
from tests.tables import frame
from tests.test_candidates import CHAIN_COMPANIES, CHAIN_PERMITS, expected
from tests.test_similarity_join import (
    SCHEMA,
    THRESHOLDS,
    brute_force_similar_pairs,
    replicate_across_blocks,
    joined,
    generate_random_texts,
)


@pytest.fixture(autouse=True)
def sharded(monkeypatch):
    for module in (similarity_join, name_index):
        monkeypatch.setattr(module, "MAX_SIGNED_TEXTS", -1)
    monkeypatch.setattr(
        similarity_join.SignatureJoin,
        "_joined",
        lambda *_: pytest.fail("signatures were shuffled"),
    )


@pytest.mark.parametrize("characters", [10_000, 1_000_000])
def test_finds_each_pair_once_with_and_without_partitioning_and_tiling(
    spark, monkeypatch, characters
):
    monkeypatch.setattr(shards, "SHARD_CHARACTERS", characters)
    monkeypatch.setattr(shards, "task_count", lambda *_: 5)
    left = replicate_across_blocks(generate_random_texts(1, 120))
    right = replicate_across_blocks(generate_random_texts(2, 120))
    assert joined(spark, left, right) == brute_force_similar_pairs(left, right)


def test_handles_non_ascii_texts_and_texts_without_words(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("abC1É𐐀—\0 _'\n", k=rng.randrange(12))) for _ in range(300)
    ]
    left = replicate_across_blocks(texts[:150])
    right = replicate_across_blocks(texts[150:])
    assert joined(spark, left, right) == brute_force_similar_pairs(left, right)


def test_supports_per_row_thresholds_on_left_side(spark):
    left = [
        (0, threshold, text)
        for _, threshold, text in replicate_across_blocks(generate_random_texts(3, 80))
    ]
    right = [(0, min(THRESHOLDS), text) for text in generate_random_texts(4, 150)]
    assert joined(spark, left, right) == brute_force_similar_pairs(left, right)


def test_finds_all_pairs_when_bucket_spans_multiple_batches(spark):
    left, right = (
        [(0, 0.3, f"Harbor Light {step * number}") for number in range(300)]
        for step in (7, 11)
    )
    assert len(left) * len(right) > overlaps.STEP_PAIRS
    assert joined(spark, left, right) == brute_force_similar_pairs(left, right)


def test_empty_side_returns_no_pairs(spark):
    assert joined(spark, replicate_across_blocks(["one", ""]), []) == []


def test_text_is_replicated_at_most_once_per_trigram_regardless_of_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "SHARD_CHARACTERS", 10)
    texts_df = literal_table(
        spark, replicate_across_blocks(generate_random_texts(9, 50)), SCHEMA
    )
    pairs = similarity_join.similar_texts(texts_df, texts_df)
    replica_counts = Counter(
        collect_sorted_rows(pairs._shards._in_parts(pairs.postings), "id", "text")
    )
    assert max(replica_counts.values()) > 1
    assert all(
        count <= len(trigrams(text)) for (_, text), count in replica_counts.items()
    )


def test_finds_unclaimed_permits_without_signature_join(spark, odd_dir):
    assert_matches_sql(
        unclaimed_permits(spark, odd_dir), get_reference_sql(unclaimed_permits), odd_dir
    )


def test_chain_address_search_uses_sharded_join(spark, monkeypatch):
    monkeypatch.setattr(matcher, "CROWD_PAIRS", 10)
    monkeypatch.setattr(cells, "MAX_COMPARED_PAIRS", 10)
    monkeypatch.setattr(cells, "MAX_COMPARED_SOURCES", 3)
    tables = frame(spark, COMPANIES, CHAIN_COMPANIES), frame(
        spark, PERMITS, CHAIN_PERMITS
    )
    pairs_df = find_company_candidates(*tables, Decimal("0.66")).record_pairs()
    actual_pairs = collect_sorted_rows(
        pairs_df, "target_key", "source_key", "confidence"
    )
    assert actual_pairs == sorted(pair[:3] for pair in expected(Decimal("0.66")))


def generate_long_texts(seed, count, length):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé  ", k=length))
        for _ in range(count)
    ]


def test_long_text_is_sent_to_one_partition_of_multi_partition_block(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "SHARD_CHARACTERS", 10_000)
    monkeypatch.setattr(similarity_join, "MIN_SIZING_STRIDE", 1)
    texts_df = literal_table(
        spark,
        [
            (0, 0.3, text)
            for text in generate_long_texts(1, 500, 30)
            + generate_long_texts(2, 10, 600)
        ],
        SCHEMA,
    )
    pairs = similarity_join.similar_texts(texts_df, texts_df)
    replica_counts = Counter(
        collect_sorted_rows(pairs._shards._in_parts(pairs.postings), "id", "text")
    )
    assert max(replica_counts.values()) > 10
    assert {
        count for (_, text), count in replica_counts.items() if len(text) == 600
    } == {1}


@pytest.mark.parametrize(("long", "characters"), [(200, 5_000), (12, 60)])
def test_finds_each_pair_once_across_long_and_short_texts(
    spark, monkeypatch, long, characters
):
    monkeypatch.setattr(shards, "LONG_TRIGRAMS", long)
    monkeypatch.setattr(shards, "SHARD_CHARACTERS", characters)
    monkeypatch.setattr(shards, "task_count", lambda *_: 3)
    monkeypatch.setattr(similarity_join, "MIN_SIZING_STRIDE", 1)
    prefixes = [
        text[: long * step // 10]
        for text in generate_long_texts(3, 3, 2 * long)
        for step in range(1, 21)
    ]
    texts = [
        (block, threshold, text)
        for block, threshold in enumerate((0.3, 0.75, 1.0))
        for text in prefixes
    ]
    assert joined(spark, texts, texts) == brute_force_similar_pairs(texts, texts)


def test_name_pairs_are_stored_compressed_and_shuffle_is_released(spark, monkeypatch):
    release_calls = []
    original_release = scratch.shuffles_released
    monkeypatch.setattr(
        scratch,
        "shuffles_released",
        lambda session: release_calls.append(session) or original_release(session),
    )
    candidates = find_company_candidates(
        frame(spark, COMPANIES, CHAIN_COMPANIES), frame(spark, PERMITS, CHAIN_PERMITS)
    )
    assert len(release_calls) == 1
    assert {
        path.endswith(".zstd.parquet") for path in candidates.name_pairs.inputFiles()
    } == {True}
    assert collect_sorted_rows(candidates.winners()) == sorted(
        brute_force.winners(expected()).values()
    )


def test_computes_anchors_for_distinct_texts_without_extra_shuffle(spark, capsys):
    texts_df = literal_table(
        spark, replicate_across_blocks(generate_random_texts(9, 50)), SCHEMA
    )
    similarity_join.similar_texts(texts_df, texts_df).postings.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_deduplicates_texts_in_one_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(similarity_join.Texts, "measured", lambda df: df.explain())
    texts_df = literal_table(
        spark, replicate_across_blocks(generate_random_texts(9, 50)), SCHEMA
    )
    similarity_join.Texts.of(similarity_join.prepare_join_side(texts_df, is_left=True))
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("count", [1, 3])
def test_top_k_search_keeps_near_ties_and_prunes_lower_scores(spark, count):
    left, right = (
        [(0, 0.1, f"{step * number} Mill Road") for number in range(300)]
        for step in (7, 11)
    )
    top_k = overlaps.TopKLimit(count, 0.0667)
    expected_pairs = []
    for *_, left_text in left:
        ranked = sorted(
            (
                (brute_force.similarity(left_text, right_text), right_text)
                for *_, right_text in right
            ),
            reverse=True,
        )
        expected_pairs += [
            (left_text, right_text)
            for score, right_text in ranked
            if score >= ranked[count - 1][0] - top_k.margin
        ]
    pairs = similarity_join.top_similar_texts(
        literal_table(spark, left, SCHEMA), literal_table(spark, right, SCHEMA), top_k
    )
    assert collect_sorted_rows(pairs.rows, "left_text", "right_text") == sorted(
        expected_pairs
    )
    assert len(expected_pairs) < len(left) * len(right) / 10


def test_large_side_is_not_replicated_when_small_side_fits_one_tile(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_CHARACTERS", 2_000)
    monkeypatch.setattr(similarity_join, "MIN_SIZING_STRIDE", 1)
    texts = [(0, 0.3, text) for text in generate_long_texts(1, 300, 30)]
    pairs = similarity_join.similar_texts(
        *(literal_table(spark, side, SCHEMA) for side in (texts[:50], texts))
    )
    assert pairs._shards._in_parts(pairs.postings).count() == 350
    assert collect_sorted_rows(pairs.rows, "left_text", "right_text") == sorted(
        (text, text) for *_, text in texts[:50]
    )


@pytest.mark.parametrize("characters", [1_000, 2_000])
def test_multiple_large_blocks_are_tiled_instead_of_replicated_per_anchor(
    spark, monkeypatch, characters
):
    monkeypatch.setattr(shards, "SHARD_CHARACTERS", characters)
    monkeypatch.setattr(shards, "task_count", lambda *_: 3)
    monkeypatch.setattr(similarity_join, "MIN_SIZING_STRIDE", 1)
    texts = [
        (city, 0.3, text[offset:])
        for city in range(6)
        for text in generate_long_texts(city, 25, 34)
        for offset in (0, 9)
    ]
    pairs = similarity_join.similar_texts(*[literal_table(spark, texts, SCHEMA)] * 2)
    assert pairs._shards._in_parts(pairs.postings).count() == 2 * len(texts)
    assert joined(spark, texts, texts) == brute_force_similar_pairs(texts, texts)


def test_tile_sorts_anchors_in_bounded_batches(monkeypatch):
    batch_sizes = []
    original_method = overlaps._bucket_meetings
    monkeypatch.setattr(overlaps, "STEP_ANCHORS", 200)
    monkeypatch.setattr(
        overlaps,
        "_bucket_meetings",
        lambda *args: batch_sizes.append(len(args[1])) or original_method(*args),
    )
    left = ["", "--", *generate_long_texts(1, 100, 40)]
    right = ["", *(text[offset:] for text in left[2:] for offset in (5, 25))]
    texts = left + right
    thresholds = np.full(len(left + right), 0.3 - shards.TOLERANCE)
    trigram_sets = overlaps.TrigramSets.of(pa.array(texts), np.empty(0, np.int64))
    group_ids = np.zeros(len(texts), int)
    is_left = np.arange(len(texts)) < len(left)
    batches = overlaps.find_similar_pairs(
        trigram_sets,
        trigram_sets.anchors(thresholds)[1],
        group_ids,
        is_left,
        thresholds,
    )
    actual_pairs = sorted(
        (0, 0.3, texts[i], texts[j], *counts)
        for batch in batches
        for i, j, *counts in zip(*batch)
    )
    assert actual_pairs == brute_force_similar_pairs(
        *([(0, 0.3, text) for text in side] for side in (left, right))
    )
    assert max(batch_sizes) < 400 < sum(batch_sizes) / 10
