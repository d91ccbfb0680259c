"""Tests that approximate jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from linkmill.plans import estimates
from linkmill.plans.reports_sql import STORED_LINKS
from linkmill.sources.schemas import COMPANIES, FILINGS, IN_SCOPE
from tests import brute_force
from tests.comparison import collect_sorted_rows, run_sql
from tests.tables import read_rows


def test_approx_name_join_has_high_recall_and_no_false_positives(spark, any_dir):
    expected = {
        (*pair[:2], pair.name)
        for pair in brute_force.candidates_in(any_dir)
        if pair.name >= 0.5
    }
    actual = collect_sorted_rows(estimates.approx_name_join(spark, any_dir))
    false_negatives = expected - set(actual)
    assert len(actual) + len(false_negatives) == len(expected)
    assert len(false_negatives) <= 0.02 * len(expected)
    assert all(similarity < 1 for *_, similarity in false_negatives)


def test_approx_best_permit_rarely_misses_best_match(spark, any_dir):
    pairs = [
        pair
        for pair in brute_force.candidates_in(any_dir)
        if pair.confidence >= Decimal("0.60")
    ]
    expected = {pair[:3] for pair in brute_force.winners(pairs).values()}
    actual = set(collect_sorted_rows(estimates.approx_best_permit(spark, any_dir)))
    assert actual <= {pair[:3] for pair in pairs}
    assert len(expected - actual) <= 0.01 * len(expected)


def test_approx_match_rate_is_within_two_percentage_points(spark, any_dir):
    in_scope_count = sum(row[IN_SCOPE] for row in read_rows(any_dir, COMPANIES))
    best_matches = brute_force.winners(brute_force.candidates_in(any_dir)).values()
    rates = collect_sorted_rows(estimates.approx_match_rate(spark, any_dir))
    assert [str(row[0]) for row in rates] == ["0.60", "0.75", "0.85", "1.00"]
    for threshold, company_count, rate in rates:
        assert company_count == in_scope_count
        assert rate == pytest.approx(
            sum(pair.confidence >= threshold for pair in best_matches)
            / max(in_scope_count, 1),
            abs=0.02,
        )


def test_sampled_match_rate_is_within_sampling_error(spark, sample_dir):
    full_rates, sampled_rates = (
        collect_sorted_rows(
            estimates.approx_match_rate(spark, sample_dir, sample_share=fraction)
        )
        for fraction in (1, 0.5)
    )
    assert sampled_rates != full_rates
    assert sampled_rates == [
        (*row[:2], pytest.approx(row[2], abs=3 * 0.5 / (row[1] / 2) ** 0.5))
        for row in full_rates
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    groups = defaultdict(list, {(True, ""): read_rows(any_dir, FILINGS)})
    for row in groups[True, ""]:
        groups[False, (row["city"] or "").strip(" ").upper()].append(row)
    expected = []
    for key, rows in sorted(groups.items()):
        ids = {row["filing_id"] for row in rows if row["filing_id"]}
        names = {row["company_name"].upper() for row in rows if row["company_name"]}
        expected.append(
            (
                *key,
                len(rows),
                pytest.approx(len(ids), rel=0.03),
                pytest.approx(len(names), rel=0.03),
            )
        )
    assert (
        collect_sorted_rows(estimates.approx_distinct_filings(spark, any_dir))
        == expected
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    sql = f"SELECT source_id, list_sort(list(receipts)) FROM {STORED_LINKS} WHERE receipts NOTNULL GROUP BY 1"
    receipts_by_source = dict(run_sql(sql, any_dir)[1])
    quantiles = collect_sorted_rows(estimates.approx_revenue_quantiles(spark, any_dir))
    assert len(quantiles) == 6 * len(receipts_by_source)
    for source_id, percentile, count, receipts in quantiles:
        sorted_receipts = receipts_by_source[source_id]
        tolerance = 0.001 * count + 1
        assert count == len(sorted_receipts) and receipts in sorted_receipts
        min_rank = bisect_left(sorted_receipts, receipts) + 1
        max_rank = bisect_right(sorted_receipts, receipts)
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
