"""Compare both candidate scoring strategies with brute force on a business chain with many sites and duplicates."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest

from linkmill import TableStore, match_against_index
from linkmill.operators import (
    assignment,
    cells,
    crowds,
    matcher,
    name_index,
    similarity_join,
)
from linkmill.operators.links import find_company_candidates, find_best_company_matches
from linkmill.operators.name_search import name_thresholds
from linkmill.operators.rules import PERMIT_SPEC, Rule, score_pairs
from linkmill.plans import matching
from linkmill.plans.entities import cluster_duplicates
from linkmill.plans.match_quality import unclaimed_permits
from linkmill.sources.schemas import COMPANIES, PERMITS
from tests import brute_force
from tests.comparison import assert_matches_sql, collect_sorted_rows, get_reference_sql
from tests.tables import company, frame, permit

NAMES = ["Harbor Light Grill"] * 6 + [
    "Harbor Light Grill LLC",
    "Harbour Lights Grill",
    "Light Grill",
    "---",
    None,
]
CITIES = ["Waco"] * 3 + ["Tyler", "Paris", "", None]


def generate_site(rng):
    street = f"{rng.choice(['Oak', 'Oakland', 'Mill', 'Miller'])} {rng.choice(['Street', 'St', 'Road'])}"
    address = rng.choice(
        [None, "Rural Route", *[f"{rng.randrange(1, 30)} {street}"] * 8]
    )
    return rng.choice(NAMES), rng.choice([*CITIES, f"Town {rng.randrange(9)}"]), address


_rng = random.Random(7)
CHAIN_COMPANIES = [company(f"c{number}", *generate_site(_rng)) for number in range(150)]
CHAIN_PERMITS = [
    permit(f"p{number}", *(text and text.upper() for text in generate_site(_rng)))
    for number in range(120)
]


def expected(min_confidence=None):
    return brute_force.candidate_pairs(CHAIN_COMPANIES, CHAIN_PERMITS, min_confidence)


@pytest.fixture(params=["plain", "crowded"])
def mode(request, monkeypatch):
    """In "crowded" mode, lower the thresholds so this small dataset exercises tiling and every search level."""
    if request.param == "crowded":
        monkeypatch.setattr(matcher, "CROWD_PAIRS", 10)
        monkeypatch.setattr(cells, "MAX_COMPARED_PAIRS", 10)
        monkeypatch.setattr(cells, "MAX_COMPARED_SOURCES", 3)
        monkeypatch.setattr(cells, "TILE_ROWS", 16)
    return request.param


@pytest.fixture
def chain(spark, mode):
    def build_candidates(min_confidence=None):
        tables = frame(spark, COMPANIES, CHAIN_COMPANIES), frame(
            spark, PERMITS, CHAIN_PERMITS
        )
        candidates = find_company_candidates(*tables, min_confidence)
        assert isinstance(candidates, crowds.DenseCandidates) == (mode == "crowded")
        return candidates

    return build_candidates


@pytest.mark.parametrize("min_confidence", [None, Decimal("0.66"), Decimal("0.90")])
def test_candidate_pairs_match_brute_force(chain, min_confidence):
    pairs = (
        chain(min_confidence)
        .record_pairs()
        .select("target_key", "source_key", "confidence", *PERMIT_SPEC.scores)
    )
    assert collect_sorted_rows(pairs) == sorted(expected(min_confidence))


def test_best_match_has_highest_confidence_then_lowest_key(chain):
    assert collect_sorted_rows(chain(Decimal("0.60")).winners()) == sorted(
        brute_force.winners(expected(Decimal("0.60"))).values()
    )


def test_mirrored_candidates_rank_companies_per_permit(chain):
    ranked = defaultdict(list)
    for pair in expected():
        ranked[pair.permit].append(
            (pair.permit, len(ranked[pair.permit]) + 1, pair.company, pair.confidence)
        )
    top_matches = collect_sorted_rows(
        chain().mirrored().leaders(3), "target_key", "rank", "source_key", "confidence"
    )
    assert top_matches == sorted(row for rows in ranked.values() for row in rows[:3])


def test_counts_and_agreement_patterns(chain):
    candidates = chain()
    total_counts, strong_counts = (
        Counter(pair.company for pair in expected(threshold))
        for threshold in (None, Decimal("0.64"))
    )
    counts = candidates.counts(every=Decimal(0), strong=Decimal("0.64"))
    assert collect_sorted_rows(counts) == sorted(
        (key, total_counts[key], strong_counts[key]) for key in total_counts
    )

    patterns = Counter(
        (pair.name >= 0.75, pair.city, pair.address >= 0.5) for pair in expected()
    )
    pattern_counts = candidates.agreement_counts(
        name_similarity=0.75, address_similarity=0.5
    )
    assert collect_sorted_rows(pattern_counts) == sorted(
        (*pattern, count) for pattern, count in patterns.items()
    )


@pytest.mark.parametrize(
    "weights", [(1,), (0.7, 0.3), (0, 0.5, 0.5), (0.3, 0.1, 0.3, 0.3)]
)
def test_best_matches_with_custom_rules_equal_cross_join_results(spark, weights):
    available_rules = (
        *PERMIT_SPEC.rules,
        Rule("city_similarity", "city", "taxpayer_city", fuzzy=True, weight=0),
    )
    spec = replace(
        PERMIT_SPEC,
        rules=tuple(
            replace(rule, weight=weight)
            for rule, weight in zip(available_rules, weights)
        ),
    )
    companies = frame(spark, COMPANIES, CHAIN_COMPANIES)
    permits = frame(spark, PERMITS, CHAIN_PERMITS)
    scored_pairs = (
        score_pairs(companies.join(permits), spec)
        .filter(spec.is_candidate)
        .filter("confidence >= 0.60")
    )
    ranked = sorted(
        collect_sorted_rows(scored_pairs, "id", spec.source_key, "confidence"),
        key=lambda pair: -pair[2],
    )
    best_matches = sorted({pair[0]: pair for pair in reversed(ranked)}.values())
    default_candidates = find_company_candidates(
        companies, permits, Decimal("0.60"), spec
    )
    for candidates in (
        crowds.DenseCandidates(**vars(default_candidates)),
        default_candidates,
    ):
        assert (
            collect_sorted_rows(
                candidates.winners(), "target_key", "source_key", "confidence"
            )
            == best_matches
        )


def test_duplicate_clusters_match_connected_components(spark, mode):
    fields = ("company_name", "city", "address_line_1")
    companies_as_permits = [
        permit(row["id"], *((row[name] or "").upper() for name in fields))
        for row in CHAIN_COMPANIES
    ]
    pairs = brute_force.candidate_pairs(
        CHAIN_COMPANIES, companies_as_permits, Decimal("0.85")
    )
    components = brute_force.connected_components(
        [row["id"] for row in CHAIN_COMPANIES], [pair[:2] for pair in pairs]
    )
    clusters = cluster_duplicates(frame(spark, COMPANIES, CHAIN_COMPANIES))
    assert collect_sorted_rows(clusters) == sorted(
        (key, min(members), len(members)) for key, members in components.items()
    )


def test_one_to_one_assignment_matches_greedy_reference(chain):
    assignments = assignment.assign_one_to_one(chain(Decimal("0.60")))
    assert collect_sorted_rows(assignments) == sorted(
        pair[:3] for pair in brute_force.assign_one_to_one(expected(Decimal("0.60")))
    )


def test_matching_numbered_stores_prunes_over_90_percent_of_name_pairs(
    spark, monkeypatch
):
    captured, list_pairs = [], matcher._listed
    monkeypatch.setattr(
        matcher,
        "_listed",
        lambda *args: captured.append(list_pairs(*args)) or captured[-1],
    )
    locations = [
        (f"TOWN {number % 40}", f"{number * 37 % 1009} MILL ROAD")
        for number in range(2_000)
    ]
    companies = [
        company(f"c{n}", f"Harbor Light Grill #{n}", *location)
        for n, location in enumerate(locations)
    ]
    # Every second permit has a store number unrelated to its location.
    permits = [
        permit(
            f"p{n}", f"HARBOR LIGHT GRILL #{n * 7 ** (n % 2) % 2_000}", *locations[n]
        )
        for n in range(2_000)
    ]
    best_matches = collect_sorted_rows(
        find_best_company_matches(
            frame(spark, COMPANIES, companies), frame(spark, PERMITS, permits)
        )
    )
    assert sum(candidates.name_pairs.count() for candidates in captured) < 2_000**2 / 10
    assert len(best_matches) == 2_000
    assert set(
        brute_force.winners(
            brute_force.candidate_pairs(companies[::47], permits)
        ).values()
    ) <= set(best_matches)


@pytest.fixture
def dense_chain(spark, monkeypatch):
    """Return the chain's company and permit DataFrames and force every search to be treated as dense."""
    monkeypatch.setattr(similarity_join.TextSimilarityJoin, "is_dense", lambda _: True)
    for module in (matcher, matching):
        monkeypatch.setattr(module, "LEVELS", (0.9, 0.7))
    return frame(spark, COMPANIES, CHAIN_COMPANIES), frame(
        spark, PERMITS, CHAIN_PERMITS
    )


def test_top_k_with_descending_thresholds_matches_single_pass(dense_chain):
    single_pass = matcher.find_candidates(*dense_chain, PERMIT_SPEC).leaders(3)
    assert collect_sorted_rows(
        matcher.find_leaders(*dense_chain, PERMIT_SPEC, 3)
    ) == collect_sorted_rows(single_pass)


def test_assignment_with_descending_thresholds_matches_greedy_reference(dense_chain):
    def assign(candidates, _is_last):
        return assignment.assign_one_to_one(candidates)

    assignments = matcher.match_best_first(
        *dense_chain, PERMIT_SPEC, Decimal("0.60"), assign, retires=assignment.SIDES
    )
    assert collect_sorted_rows(assignments) == sorted(
        pair[:3] for pair in brute_force.assign_one_to_one(expected(Decimal("0.60")))
    )


def test_unclaimed_permits_with_descending_thresholds_match_reference_sql(
    spark, data, dense_chain
):
    data.land(COMPANIES, CHAIN_COMPANIES)
    data.land(PERMITS, CHAIN_PERMITS)
    assert_matches_sql(
        unclaimed_permits(spark, data.path),
        get_reference_sql(unclaimed_permits),
        data.path,
    )


def test_name_search_with_descending_thresholds_returns_closest_matches(dense_chain):
    companies, permits = dense_chain
    expected_hits = []
    for term in {row["taxpayer_name"] for row in CHAIN_PERMITS}:
        ranked = sorted(
            (-brute_force.similarity(term, row["company_name"]), row["id"])
            for row in CHAIN_COMPANIES
        )
        expected_hits += [
            (term, rank, key)
            for rank, (score, key) in enumerate(ranked[:30], 1)
            if -score >= 0.3
        ]
    actual = matching.search_names(permits.select("taxpayer_name"), companies, 30)
    assert collect_sorted_rows(
        actual, "search_name", "hit_rank", "company_id"
    ) == sorted(expected_hits)


def test_stored_index_supports_thresholds_above_its_build_threshold(
    spark, store_dir, dense_chain
):
    companies, permits = dense_chain
    store = TableStore(spark, None, store_dir)
    store.publish(PERMITS, permits)
    actual = collect_sorted_rows(
        match_against_index(store, companies, Decimal(0)),
        "target_key",
        "source_key",
        "confidence",
    )
    assert actual == sorted(
        pair[:3] for pair in brute_force.winners(expected()).values()
    )


def test_large_batch_is_matched_without_index_pruning(spark, store_dir, monkeypatch):
    monkeypatch.setattr(name_index, "MAX_NARROWING_TEXTS", 0)
    monkeypatch.setattr(
        name_index, "needed_buckets", lambda _: pytest.fail("the index was narrowed")
    )
    monkeypatch.setattr(similarity_join, "BUCKET_TILE_ROWS", 20)
    monkeypatch.setattr(similarity_join, "MAX_BROADCAST_BYTES", 0)
    store = TableStore(spark, None, store_dir)
    store.publish(PERMITS, frame(spark, PERMITS, CHAIN_PERMITS))
    actual = match_against_index(store, frame(spark, COMPANIES, CHAIN_COMPANIES))
    best_matches = brute_force.winners(expected(Decimal("0.60"))).values()
    assert collect_sorted_rows(
        actual, "target_key", "source_key", "confidence"
    ) == sorted(pair[:3] for pair in best_matches)


@pytest.mark.parametrize(
    ("min_confidence", "within", "across"),
    [
        ("0", None, 0.3),
        ("0.35", None, 0.3),
        ("0.60", 0.325, 0.7417),
        ("0.75", 0.575, 0.9917),
        ("0.76", 0.5917, None),
    ],
)
def test_min_confidence_is_pushed_down_to_name_search(min_confidence, within, across):
    assert name_thresholds(PERMIT_SPEC, Decimal(min_confidence)) == pytest.approx(
        (within, across), abs=1e-4
    )
