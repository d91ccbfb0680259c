"""Tests for model convergence and performance on held-out pairs."""

import math
from collections import Counter

import numpy as np
import pytest

from linkmill import TableStore
from linkmill.operators.rules import PERMIT_SPEC
from linkmill.plans import learning
from linkmill.plans.learning_sql import SCORED_REVIEWS
from linkmill.sources.schemas import COMPANIES, PERMITS, REVIEWS
from tests import brute_force, odd_tables
from tests.comparison import collect_sorted_rows, run_sql
from tests.tables import company, permit, read_rows, make_review


def compute_roc_auc(scores_and_labels):
    positives, negatives = (
        [score for score, label in scores_and_labels if label is target_label]
        for target_label in (True, False)
    )
    return np.mean(
        [
            (positive > negative) + (positive == negative) / 2
            for positive in positives
            for negative in negatives
        ]
    )


def test_regularised_loss_gradient_is_zero_at_learned_weights(spark, any_dir):
    select_list = (
        "1, name_similarity, city_match::INT, address_similarity, is_match::INT"
    )
    pairs = np.array(
        run_sql(f"SELECT {select_list} FROM {SCORED_REVIEWS}", any_dir)[1]
    ).reshape(-1, 5)
    terms = {
        term: (weight, count)
        for term, weight, count in collect_sorted_rows(
            learning.learned_match_weights(spark, any_dir)
        )
    }
    if not len(pairs):
        assert not terms
        return
    weights = np.array([terms[term][0] for term in ("intercept", *PERMIT_SPEC.scores)])
    residuals = 1 / (1 + np.exp(-pairs[:, :4] @ weights)) - pairs[:, 4]
    gradient = residuals @ pairs[:, :4] / len(pairs) + 0.001 * weights * [0, 1, 1, 1]
    assert np.abs(gradient).max() < 1e-9
    assert {count for _, count in terms.values()} == {len(pairs)}


def test_ranking_model_generalises_to_held_out_pairs_without_leakage(
    spark, sample_dir, store_dir, data
):
    ranked_pairs = collect_sorted_rows(
        learning.learned_candidate_ranking(spark, sample_dir, store_dir)
    )
    assert [row[:3] for row in ranked_pairs] == sorted(
        pair[:3] for pair in brute_force.candidates_in(sample_dir)
    )
    best_permits = {
        row[0]: row[1]
        for row in sorted(ranked_pairs, key=lambda row: (-row[4], row[1]), reverse=True)
    }
    assert all(
        is_best == (best_permits[company_id] == permit_number)
        for company_id, permit_number, *_, is_best in ranked_pairs
    )

    reviewed_pairs = run_sql(
        f"SELECT target_key, source_key, is_match, confidence FROM {SCORED_REVIEWS}",
        sample_dir,
    )[1]
    labels = {row[:2]: row[2] for row in reviewed_pairs}
    assert (
        compute_roc_auc(
            [(row[4], labels.get(row[:2])) for row in ranked_pairs if row[3]]
        )
        >= 0.85
    )
    quality_df = TableStore(spark, sample_dir, store_dir).read(learning.RANKING_QUALITY)
    baseline_auc = compute_roc_auc(
        [
            (confidence, label)
            for key, _, label, confidence in reviewed_pairs
            if key[0] in "0123"
        ]
    )
    assert dict(collect_sorted_rows(quality_df, "score_name", "roc_auc"))[
        "confidence"
    ] == pytest.approx(baseline_auc)

    for table_name in (COMPANIES, PERMITS):
        data.land(table_name, read_rows(sample_dir, table_name))
    data.land(
        REVIEWS,
        [
            row
            for row in read_rows(sample_dir, REVIEWS)
            if row["company_id"][0] not in "0123"
        ],
    )
    assert (
        collect_sorted_rows(learning.learned_candidate_ranking(spark, data.path))
        == ranked_pairs
    )


def test_single_class_labels_skip_training_and_fall_back_to_confidence(spark, data):
    data.land(COMPANIES, odd_tables.COMPANIES)
    data.land(PERMITS, odd_tables.PERMITS)
    data.land(REVIEWS, [make_review(1, "L-upper", "p-x", True)])
    assert learning.learned_match_weights(spark, data.path).isEmpty()
    scores = collect_sorted_rows(
        learning.learned_candidate_ranking(spark, data.path),
        "confidence",
        "match_probability",
    )
    assert scores and all(
        float(confidence) == probability for confidence, probability in scores
    )


def test_unlabelled_model_matches_reference_expectation_maximisation(spark, any_dir):
    pattern_counts = Counter(
        (pair.name >= 0.75, pair.city, pair.address >= 0.5)
        for pair in brute_force.candidates_in(any_dir)
    )
    prior, m_probs, u_probs = 0.5, [0.9] * 3, [0.1] * 3

    def compute_posterior(pattern):
        m_likelihood, u_likelihood = (
            math.prod(p if agrees else 1 - p for p, agrees in zip(probs, pattern))
            for probs in (m_probs, u_probs)
        )
        return (
            prior * m_likelihood / (prior * m_likelihood + (1 - prior) * u_likelihood)
        )

    def compute_agreement_rates(weights):
        return [
            sum(w for pattern, w in weights.items() if pattern[field])
            / sum(weights.values())
            for field in range(3)
        ]

    for _ in range(20 if pattern_counts else 0):
        matches = {
            pattern: count * compute_posterior(pattern)
            for pattern, count in pattern_counts.items()
        }
        non_matches = {
            pattern: count - matches[pattern]
            for pattern, count in pattern_counts.items()
        }
        estimates = (
            sum(matches.values()) / pattern_counts.total(),
            compute_agreement_rates(matches),
            compute_agreement_rates(non_matches),
        )
        prior, m_probs, u_probs = (
            np.clip(estimate, 0.001, 0.999) for estimate in estimates
        )
    expected = [
        (*pattern, count, pytest.approx(compute_posterior(pattern)))
        for pattern, count in sorted(pattern_counts.items())
    ]
    assert (
        collect_sorted_rows(learning.learned_unlabelled_match_model(spark, any_dir))
        == expected
    )


def test_blocking_rules_prune_most_pairs_with_high_held_out_recall(spark, sample_dir):
    *_, pair_fraction, training_recall, held_out_recall = collect_sorted_rows(
        learning.learned_blocking_rules(spark, sample_dir)
    )[-1]
    assert pair_fraction < 0.01
    assert min(training_recall, held_out_recall) > 0.9


def test_blocking_rule_cost_counts_all_pairs_in_each_block(spark, data):
    data.land(
        COMPANIES,
        [
            company("a", "One", "Waco"),
            company("b", "Two", " waco"),
            company("c", "Six", None),
        ],
    )
    data.land(
        PERMITS,
        [
            permit(key, "OTHER", city)
            for key, city in zip("wxyz", ["WACO", "WACO", "Waco", None])
        ],
    )
    data.land(REVIEWS, [make_review(1, "a", "x", True), make_review(2, "c", "z", True)])
    assert collect_sorted_rows(learning.learned_blocking_rules(spark, data.path)) == [
        (1, "city", 6, 0.5, 0.5, None)
    ]
