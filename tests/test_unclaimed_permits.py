"""Tests for unclaimed permits, which skip a second search if the best-match search found their closest company."""

from decimal import Decimal

import pytest

from linkmill.operators import matcher, similarity_join
from linkmill.plans.match_quality import unclaimed_permits
from linkmill.sources.schemas import COMPANIES, PERMITS
from tests.comparison import assert_matches_sql, collect_sorted_rows, get_reference_sql
from tests.tables import company, permit


@pytest.fixture
def rivals(data):
    """Write tables in which company a has one clear best match and outscores company b on a second permit."""
    data.land(
        COMPANIES,
        [
            company("a", "Harbor Light", "Waco", "1 Mill Road"),
            company("b", "Harbor Lights", "Waco"),
        ],
    )
    data.land(
        PERMITS,
        [
            permit("won", "HARBOR LIGHT", "WACO", "1 MILL ROAD"),
            permit("other", "HARBOR LIGHTS", "WACO"),
        ],
    )
    data.land(
        PERMITS,
        [
            permit("second", "HARBOR LIGHT", "WACO"),
            permit("weak", "HARBOR"),
            permit("alone", "KITE"),
        ],
    )
    return data.path


def test_outranked_permits_are_searched_once(spark, rivals, monkeypatch):
    searches, original_listed = [], matcher._listed
    monkeypatch.setattr(
        matcher,
        "_listed",
        lambda search, threshold: searches.append(search)
        or original_listed(search, threshold),
    )
    assert_matches_sql(
        unclaimed_permits(spark, rivals), get_reference_sql(unclaimed_permits), rivals
    )
    assert collect_sorted_rows(searches[-1].records["source"], "key") == [
        ("alone",),
        ("weak",),
    ]


def test_company_pruned_early_from_search_can_still_be_closest_match(
    spark, rivals, monkeypatch
):
    monkeypatch.setattr(similarity_join.TextSimilarityJoin, "is_dense", lambda _: True)
    monkeypatch.setattr(matcher, "LEVELS", (0.95,))
    assert_matches_sql(
        unclaimed_permits(spark, rivals), get_reference_sql(unclaimed_permits), rivals
    )


def test_name_skew_handling_does_not_change_results(spark, rivals, monkeypatch):
    monkeypatch.setattr(matcher, "CROWD_PAIRS", 0)
    assert_matches_sql(
        unclaimed_permits(spark, rivals), get_reference_sql(unclaimed_permits), rivals
    )


def test_duplicate_keys_share_closest_company_and_null_keys_or_names_have_no_candidate(
    spark, data
):
    data.land(
        COMPANIES, [company("c", "Harbor Light", "Waco")] * 2 + [company("d", None)]
    )
    data.land(PERMITS, [permit(key, "HARBOR LIGHT", "WACO") for key in ("p", "p", "q")])
    data.land(
        PERMITS,
        [
            permit("q", "RED KITE"),
            permit(None, "HARBOR LIGHTS", "WACO"),
            permit("r", None),
        ],
    )
    assert collect_sorted_rows(
        unclaimed_permits(spark, data.path).drop("total_receipts")
    ) == [
        (None, "HARBOR LIGHTS", None, None, "no_candidate"),
        ("q", "HARBOR LIGHT", "c", Decimal("0.85"), "outranked"),
        ("q", "RED KITE", "c", Decimal("0.85"), "outranked"),
        ("r", None, None, None, "no_candidate"),
    ]
