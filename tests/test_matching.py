"""Tests for matching jobs against the brute-force matcher."""

from decimal import Decimal

from linkmill.plans import matching
from tests import brute_force
from tests.comparison import collect_sorted_rows


def test_best_permits_match_brute_force(spark, any_dir):
    result_df = matching.match_best_permit(spark, any_dir)
    best_matches = brute_force.winners(brute_force.candidates_in(any_dir))
    assert collect_sorted_rows(result_df, *result_df.columns[:5]) == sorted(
        pair[:5] for pair in best_matches.values()
    )


def test_one_to_one_assignment_matches_greedy_reference(spark, any_dir):
    pairs = [
        pair
        for pair in brute_force.candidates_in(any_dir)
        if pair.confidence >= Decimal("0.60")
    ]
    best_matches = brute_force.winners(pairs)
    expected = sorted(
        (*pair[:3], pair == best_matches[pair.company])
        for pair in brute_force.assign_one_to_one(pairs)
    )
    assert (
        collect_sorted_rows(matching.one_to_one_assignment(spark, any_dir)) == expected
    )
