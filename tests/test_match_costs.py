"""Tests that matching jobs avoid redundant searches, shuffles and scoring."""

from collections import Counter
from decimal import Decimal

import pytest

from linkmill.operators import candidates, cells, crowds, matcher, name_index, skew
from linkmill.operators.links import find_company_candidates
from linkmill.operators.rules import PERMIT_NAME_SPEC
from linkmill.plans import match_quality, matching
from linkmill.sources.schemas import COMPANIES, PERMITS
from tests import brute_force
from tests.comparison import (
    assert_matches_sql,
    collect_sorted_rows,
    count_shuffled_rows,
    get_reference_sql,
)
from tests.tables import company, frame, permit
from tests.test_candidates import CHAIN_COMPANIES, CHAIN_PERMITS, expected


@pytest.fixture
def tables(spark):
    return frame(spark, COMPANIES, CHAIN_COMPANIES), frame(
        spark, PERMITS, CHAIN_PERMITS
    )


@pytest.fixture
def searches(monkeypatch):
    """Record the name searches that are fully executed."""
    calls, original_listed = [], matcher._listed
    monkeypatch.setattr(
        matcher,
        "_listed",
        lambda search, threshold: calls.append(search)
        or original_listed(search, threshold),
    )
    return calls


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_candidate_set_is_scored_without_repartitioning(tables, monkeypatch):
    monkeypatch.setattr(candidates, "MAX_BROADCAST_BYTES", 0)
    pairs_df = find_company_candidates(*tables).record_pairs()
    assert "RoundRobinPartitioning" not in get_physical_plan(pairs_df)
    assert collect_sorted_rows(
        pairs_df, "target_key", "source_key", "confidence"
    ) == sorted(pair[:3] for pair in expected())


def test_both_city_rules_share_one_name_search(spark, odd_dir, searches):
    job = match_quality.match_city_rule_impact
    assert_matches_sql(job(spark, odd_dir), get_reference_sql(job), odd_dir)
    assert len(searches) == 1


def test_outcome_reasons_score_each_pair_once(spark, odd_dir):
    assert (
        get_physical_plan(match_quality.match_outcome_reasons(spark, odd_dir)).count(
            "decimal(16,15)"
        )
        == 1
    )


def test_default_and_dense_summaries_match_brute_force(tables):
    pairs, threshold = expected(), Decimal("0.95")
    scores_by_company = {
        key: [pair.confidence for pair in pairs if pair.company == key]
        for key in {pair[0] for pair in pairs}
    }
    expected_summary = sorted(
        (key, sum(score >= threshold for score in scores), max(scores))
        for key, scores in scores_by_company.items()
    )
    default_candidates = find_company_candidates(*tables)
    for candidate_set in (
        default_candidates,
        crowds.DenseCandidates(**vars(default_candidates)),
    ):
        assert (
            collect_sorted_rows(candidate_set.summary(strong=threshold))
            == expected_summary
        )


def test_counting_all_candidates_skips_scoring(tables):
    counts_df = find_company_candidates(*tables).counts(every=Decimal(0))
    assert "array_intersect" not in get_physical_plan(counts_df)
    assert collect_sorted_rows(counts_df) == sorted(
        Counter(pair.company for pair in expected()).items()
    )


def test_fully_scored_pairs_are_not_repartitioned(tables):
    pairs_df = find_company_candidates(*tables, spec=PERMIT_NAME_SPEC).record_pairs()
    assert "RoundRobinPartitioning" not in get_physical_plan(pairs_df)
    assert collect_sorted_rows(pairs_df, "target_key", "source_key") == sorted(
        pair[:2] for pair in expected()
    )


def test_changed_name_lookup_does_not_shuffle_index(spark):
    names_df = spark.range(2_000_000).selectExpr("id", "string(id) AS text")
    result_df = name_index._lookup_by_text_hash(
        names_df, names_df.filter("id % 1000000 = 7"), 2
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df, "text") == [("1000007",), ("7",)]


def test_chain_location_with_same_city_match_skips_other_blocks(spark, monkeypatch):
    request_dfs = []
    original_requests = cells.Cells._requests
    monkeypatch.setattr(matcher, "CROWD_PAIRS", 0)
    monkeypatch.setattr(
        cells.Cells,
        "_requests",
        lambda self, df: request_dfs.append(df) or original_requests(self, df),
    )
    companies = [
        company(f"c{n}", f"Harbor Light Grill #{n}", "Waco", "1 Mill Road")
        for n in range(5)
    ]
    permits = [
        permit(city, "HARBOR LIGHT GRILL", city, "1 MILL ROAD")
        for city in ("TYLER", "WACO")
    ]
    best_matches_df = find_company_candidates(
        frame(spark, COMPANIES, companies), frame(spark, PERMITS, permits)
    ).winners()
    assert collect_sorted_rows(best_matches_df, "source_key") == [("WACO",)] * 5
    assert collect_sorted_rows(request_dfs[0], "block") == [("=0:WACO",)] * 5


def test_tiled_join_does_not_shuffle_unmatched_rows(spark, monkeypatch):
    right_input_dfs = []
    original_right = skew.Tiling.right
    monkeypatch.setattr(
        skew.Tiling,
        "right",
        lambda self, df, key: right_input_dfs.append(df)
        or original_right(self, df, key),
    )
    small_df = spark.range(3).selectExpr("id AS k", "id AS a")
    large_df = spark.range(200_000).selectExpr("id AS k", "id AS b")
    assert collect_sorted_rows(
        skew.tiled_join(small_df, large_df, ["k"], "a", "b", 10)
    ) == [(n, n, n) for n in range(3)]
    assert right_input_dfs[0].count() == 3


def test_assignment_and_first_choices_share_one_name_search(spark, data, searches):
    data.land(COMPANIES, CHAIN_COMPANIES)
    data.land(PERMITS, CHAIN_PERMITS)
    assigned_pairs = collect_sorted_rows(
        matching.one_to_one_assignment(spark, data.path).drop("is_first_choice")
    )
    assert assigned_pairs == sorted(
        pair[:3] for pair in brute_force.assign_one_to_one(expected(Decimal("0.60")))
    )
    assert len(searches) == 1


def test_large_candidate_join_does_not_shuffle_records_without_similar_names(
    spark, monkeypatch
):
    monkeypatch.setattr(candidates, "MAX_BROADCAST_BYTES", 0)
    companies = [
        company("c", "Harbor Light", "Waco"),
        *(company(f"c{n}", f"Q{n}X", "Waco") for n in range(1_000)),
    ]
    permits = [
        permit("p", "HARBOR LIGHT", "WACO"),
        *(permit(f"p{n}", f"Z{n}W", "WACO") for n in range(1_000)),
    ]
    candidate_set = find_company_candidates(
        frame(spark, COMPANIES, companies),
        frame(spark, PERMITS, permits),
        Decimal("0.60"),
    )
    assert collect_sorted_rows(candidate_set.winners(), "target_key", "source_key") == [
        ("c", "p")
    ]
    assert 0 < count_shuffled_rows(candidate_set.winners()) < 100


@pytest.mark.parametrize(("words", "most"), [(1, 20_000), (1 << 20, 1_300)])
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(skew, "MAX_SIEVE_WORDS", words)
    df = spark.range(20_000).selectExpr("id DIV 2 AS k")
    join_keys_df = spark.range(0, 10_000, 20).toDF("k")
    filtered_df = skew.bloom_prefilter(
        df, join_keys_df.union(join_keys_df), ["k"], 1_000
    )
    assert collect_sorted_rows(filtered_df.filter("k % 20 = 0")) == collect_sorted_rows(
        df.filter("k % 20 = 0")
    )
    assert filtered_df.count() <= most


def test_batched_address_scores_match_row_wise_scores(spark, monkeypatch):
    addresses = (
        None,
        "",
        "--",
        "1 Mill Road",
        "1 MILL RD.",
        "1 Große Straße",
        "İ1 Мельничная",
    )
    companies = [
        company(f"c{n}", "Harbor Light", "Waco", address)
        for n, address in enumerate(addresses)
    ]
    permits = [
        permit(address, "HARBOR LIGHT", "WACO", address) for address in addresses
    ]
    input_dfs = frame(spark, COMPANIES, companies * 2), frame(spark, PERMITS, permits)
    columns = ("target_key", "source_key", "address_similarity", "confidence")
    row_wise_scores = collect_sorted_rows(
        find_company_candidates(*input_dfs, Decimal("0.60")).record_pairs(), *columns
    )
    monkeypatch.setattr(candidates, "MAX_BROADCAST_BYTES", 0)
    pairs_df = find_company_candidates(*input_dfs, Decimal("0.60")).record_pairs()
    assert "array_intersect" not in get_physical_plan(pairs_df)
    assert get_physical_plan(pairs_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(pairs_df, *columns) == row_wise_scores
