"""Tests for row numbering, skew handling, connected components and assignment operators."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from linkmill.functions.ordering import nulls_last
from linkmill.operators import assignment, matcher, ranking, skew
from linkmill.operators.components import clusters
from linkmill.operators.links import find_company_candidates
from linkmill.sources.schemas import COMPANIES, PERMITS
from linkmill.sources.scratch import literal_table
from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.tables import company, frame, permit


@pytest.fixture
def unmerged(spark):
    """Return a session with partition coalescing and auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_positions_are_consecutive_across_partitions(unmerged):
    df = unmerged.range(5000).selectExpr("string(id * 7919 % 5000) AS text")
    numbered_df = ranking.with_position(df, ["text"], "position")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df, "position", "text") == list(
        enumerate(sorted(map(str, range(5000))), start=1)
    )


@pytest.mark.parametrize("merged_rows", [1, 100])
def test_top_n_strategies_return_same_rows(unmerged, monkeypatch, merged_rows):
    monkeypatch.setattr(ranking, "MAX_MERGED_ROWS", merged_rows)
    assert collect_sorted_rows(
        ranking.top_n_rows(unmerged.range(50), [-col("id")], 2, "rank")
    ) == [(48, 2), (49, 1)]


@pytest.mark.parametrize("partitions", [4, 200])
def test_top_n_sorts_only_rows_up_to_cutoff_for_any_partition_count(
    unmerged, monkeypatch, partitions
):
    sorted_row_counts = []
    original_with_position = ranking.with_position
    monkeypatch.setattr(
        ranking,
        "with_position",
        lambda *args: sorted_row_counts.append(args[0].count())
        or original_with_position(*args),
    )
    df = unmerged.range(500_000, numPartitions=partitions).selectExpr(
        "id * 7919 % 500000 AS key"
    )
    top_n_df = ranking.top_n_rows(df, nulls_last("key"), 150, "rank")
    assert collect_sorted_rows(top_n_df) == [(key, key + 1) for key in range(150)]
    assert max(sorted_row_counts) < 150 * 150 and top_n_df.rdd.getNumPartitions() > 1


def test_salted_join_distributes_hot_key_and_matches_standard_join(unmerged):
    df = unmerged.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 999, 7)) AS key", "id"
    )
    key_counts_df = (
        df.groupBy("key").agg(F.count("*").alias("key_rows")).filter("key < 500")
    )
    joined_df = skew.salted_join(df, key_counts_df, "key", "id", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(key_counts_df, "key", "left")
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 5_000
    )


def test_running_totals_accumulate_across_chunks(unmerged, monkeypatch):
    monkeypatch.setattr(ranking, "STRETCH", 7)
    df = unmerged.range(60).selectExpr("id % 2 AS parity", "id", "id AS amount")
    totals = collect_sorted_rows(
        ranking.with_running_total(df, ["parity"], "id", "amount", "total")
    )
    assert [row[-1] for row in totals] == [
        *accumulate(range(0, 60, 2)),
        *accumulate(range(1, 60, 2)),
    ]


def test_tiled_join_distributes_hot_key_and_matches_standard_join(
    unmerged, monkeypatch
):
    monkeypatch.setattr(skew, "JOINED_ROWS_PER_TASK", 2000)
    left_df, right_df = (
        unmerged.range(300).selectExpr("if(id % 3 = 0, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = skew.tiled_join(left_df, right_df, ["key"], "a", "b", tile_rows=10)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_join_aggregates_splits_skewed_partition(unmerged, capsys):
    unmerged.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    unmerged.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = unmerged.range(50_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = skew.join_aggregates(df, df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 50_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_join_hint_broadcasts_only_within_size_limit(spark, capsys):
    for size_bytes, strategy in (
        (1, "BroadcastHashJoin"),
        (skew.MAX_BROADCAST_BYTES + 1, "SortMergeJoin"),
    ):
        spark.range(5).join(
            skew.with_join_hint(spark.range(5), size_bytes), "id"
        ).explain()
        assert strategy in capsys.readouterr().out


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(999, node) for node in range(400, 600)] + [(7, 7), (1, 0), (350, 350)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(160)]
    clusters_df = clusters(
        spark.range(1000), literal_table(spark, edges, "a bigint, b bigint")
    )
    components = brute_force.connected_components(range(1000), edges)
    assert collect_sorted_rows(clusters_df) == [
        (node, min(components[node]), len(components[node])) for node in range(1000)
    ]


def test_iterative_assignment_of_large_components_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(assignment, "MAX_WALKED_PAIRS", 40)
    monkeypatch.setattr(assignment, "STEPS_BETWEEN_WALKS", 2)
    monkeypatch.setattr(matcher, "CROWD_PAIRS", 10)
    # About 200 duplicates per side are paired in one iteration. "Tied Tavern" rows tie across profiles with interleaved keys.
    companies = [company(f"c{n}", "Copy Shop", "Waco", "1 A St") for n in range(200)]
    permits = [permit(f"p{n}", "COPY SHOP", "WACO", "1 A ST") for n in range(180)]
    companies += [
        company(f"t{n}", "Tied Tavern", "Waco", "xxyxyyxxy"[n]) for n in range(9)
    ]
    permits += [permit(f"u{n}", "TIED TAVERN", "WACO", "kkkzkzzx"[n]) for n in range(8)]
    # These pairs differ in confidence, so the highest-scoring ones can be assigned greedily first.
    companies += [
        company(f"v{n}", "Graded Grocer", "Waco", f"{n * 7} Elm St") for n in range(9)
    ]
    permits += [
        permit(f"w{n}", "GRADED GROCER", "WACO", f"{n * 4} ELM ST") for n in range(9)
    ]
    input_dfs = frame(spark, COMPANIES, companies), frame(spark, PERMITS, permits)
    assigned_df = assignment.assign_one_to_one(
        find_company_candidates(*input_dfs, Decimal("0.60"))
    )
    expected = brute_force.assign_one_to_one(
        brute_force.candidate_pairs(companies, permits, Decimal("0.60"))
    )
    assert collect_sorted_rows(assigned_df) == sorted(pair[:3] for pair in expected)
