"""Jobs that evaluate the rule-based score against manual review labels and train models to improve on it."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from linkmill.functions.ordering import first_by
from linkmill.functions.text import city_key, house_number
from linkmill.operators import blocking, fitting
from linkmill.operators.links import find_company_candidates
from linkmill.operators.reviews import is_held_out, labelled_pairs
from linkmill.operators.rules import PERMIT_SPEC, score_pairs, with_derived_rule
from linkmill.operators.skew import join_aggregates
from linkmill.operators.thresholds import totals_by_threshold
from linkmill.plans.matching import PAIR_KEYS
from linkmill.sources import scratch
from linkmill.sources.schemas import COMPANIES, CONFIDENCE, PERMITS, REVIEWS
from linkmill.sources.store import Tables, TableStore

MATCH_WEIGHTS = "match_weights"
CALIBRATION = "confidence_calibration"
RANKING_MODEL = "ranking_model"
RANKING_QUALITY = "ranking_quality"
AGREEMENT_MODEL = "agreement_model"
BLOCKING_RULES = "blocking_rules"

WEIGHT_PENALTY = 0.0005

# Features of the unsupervised model, and the similarity thresholds at which two records agree on a field.
AGREEMENTS = ("name_agrees", "city_agrees", "address_agrees")
AGREEING_SIMILARITY = {"name_similarity": 0.75, "address_similarity": 0.5}


def _score_reviews(tables: Tables) -> DataFrame:
    pairs = labelled_pairs(
        tables.read(REVIEWS), tables.read(COMPANIES), tables.read(PERMITS)
    )
    return score_pairs(pairs, PERMIT_SPEC)


def _publish_model(
    store: TableStore, name: str, model: fitting.LogisticModel
) -> DataFrame:
    rows = [(term, weight, model.pair_count) for term, weight in model.weights.items()]
    return store.publish_values(
        name, rows, "term string, weight double, pair_count bigint"
    )


def review_accuracy_by_threshold(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the rule-based score's precision, recall and F1 on reviewed pairs per threshold, and flag the best F1."""
    pairs = _score_reviews(TableStore(spark, data_dir, store_dir)).withColumn(
        "passes", PERMIT_SPEC.is_candidate
    )
    totals = totals_by_threshold(
        pairs,
        true_positives=expr("int(passes AND is_match)"),
        false_positives=expr("int(passes AND NOT is_match)"),
        matches=expr("int(is_match)"),
    )
    counts = totals.selectExpr(
        "* EXCEPT (matches)", "max(matches) OVER () - true_positives AS false_negatives"
    )
    metrics = counts.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
        "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        "try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives) AS f1",
    )
    return metrics.selectExpr(
        "*",
        "row_number() OVER (ORDER BY f1 DESC NULLS LAST, min_confidence DESC) = 1 AS is_best",
    )


def learned_match_weights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit and store logistic regression weights for name, city and address from the reviewed pairs."""
    store = TableStore(spark, data_dir, store_dir)
    model = fitting.fit_logistic(
        _score_reviews(store), PERMIT_SPEC.scores, "is_match", WEIGHT_PENALTY
    )
    return _publish_model(store, MATCH_WEIGHTS, model)


def learned_confidence_calibration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit and store an isotonic (non-decreasing) calibration from confidence to match probability."""
    store = TableStore(spark, data_dir, store_dir)
    # Safe to collect: there are at most 101 distinct confidence values, however many pairs were reviewed.
    levels = sorted(
        _score_reviews(store)
        .groupBy("confidence")
        .agg(count("*"), count_if("is_match"))
        .collect()
    )
    rates = fitting.isotonic_rates(
        [(pair_count, match_count) for _, pair_count, match_count in levels]
    )
    rows = [(*level, rate) for level, rate in zip(levels, rates)]
    schema = f"confidence {CONFIDENCE}, pair_count bigint, match_count bigint, match_probability double"
    return store.publish_values(CALIBRATION, rows, schema)


def learned_candidate_ranking(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train and store a match model, score every candidate pair and flag each company's best match.

    Features are the three rule-based scores, city equality (ignoring case and padding) and house number
    equality. ROC AUC on held-out companies is stored for both the model and the rule-based score.
    If the training data lacks either class, the probability falls back to the rule-based confidence.
    """
    store = TableStore(spark, data_dir, store_dir)
    _, city_rule, address_rule = PERMIT_SPEC.rules
    match_inputs = with_derived_rule(
        store.read(COMPANIES),
        store.read(PERMITS),
        PERMIT_SPEC,
        city_rule,
        "same_city",
        city_key,
    )
    companies, permits, spec = with_derived_rule(
        *match_inputs, address_rule, "same_house_number", house_number
    )
    reviewed_pairs = scratch.checkpoint(
        score_pairs(
            labelled_pairs(store.read(REVIEWS), companies, permits), spec
        ).select(
            *spec.scores,
            "confidence",
            "is_match",
            is_held_out("id").alias("is_held_out"),
        )
    )
    model = fitting.fit_logistic(
        reviewed_pairs.filter("NOT is_held_out"),
        spec.scores,
        "is_match",
        WEIGHT_PENALTY,
    )
    weights = dict(
        _publish_model(store, RANKING_MODEL, model).select("term", "weight").collect()
    )
    probability = (
        fitting.logistic_probability(weights)
        if weights
        else col("confidence").cast("double")
    )
    held_out = reviewed_pairs.filter("is_held_out").withColumn(
        "match_probability", probability
    )
    store.publish(
        RANKING_QUALITY,
        fitting.roc_auc(held_out, "is_match", "match_probability", "confidence"),
    )

    candidates = find_company_candidates(companies, permits, spec=spec)
    pair_columns = (
        "target_key",
        "source_key",
        "target_copies",
        "source_copies",
        "confidence",
    )
    scored = scratch.checkpoint(
        candidates.profile_pairs.select(
            *pair_columns, probability.alias("match_probability")
        )
    )
    best_source = first_by([-col("match_probability"), "source_key"], "source_key")[
        "source_key"
    ]
    scored_with_best = join_aggregates(
        scored,
        scored.groupBy("target_key").agg(best_source.alias("best_source")),
        "target_key",
    )
    return (
        candidates.record_pairs(scored_with_best)
        .withColumn("is_held_out", is_held_out("target_key"))
        .selectExpr(
            *PAIR_KEYS,
            "confidence",
            "is_held_out",
            "match_probability",
            "source_key = best_source AS is_best",
        )
    )


def learned_unlabelled_match_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    updates: int = 20,
    margin: float = 0.001,
) -> DataFrame:
    """Estimate the match probability of each field agreement pattern with an unsupervised model."""
    store = TableStore(spark, data_dir, store_dir)
    candidates = find_company_candidates(store.read(COMPANIES), store.read(PERMITS))
    pattern_counts = sorted(
        candidates.agreement_counts(**AGREEING_SIMILARITY).collect()
    )
    patterns = np.array([row[:-1] for row in pattern_counts], dtype=bool).reshape(
        -1, len(AGREEMENTS)
    )
    model = fitting.AgreementModel.fit(
        patterns, np.array([row[-1] for row in pattern_counts]), updates, margin
    )

    parameters = [("match_share", None, float(model.match_share))]
    for name, probabilities in (
        ("agree_if_match", model.agree_if_match),
        ("agree_otherwise", model.agree_otherwise),
    ):
        parameters += [
            (name, field, probability)
            for field, probability in zip(AGREEMENTS, probabilities.tolist())
        ]
    store.publish_values(
        AGREEMENT_MODEL, parameters, "parameter string, field string, value double"
    )
    rows = [
        (*row, probability)
        for row, probability in zip(
            pattern_counts, model.match_probability(patterns).tolist()
        )
    ]
    fields = ", ".join(f"{name} boolean" for name in AGREEMENTS)
    return scratch.literal_table(
        spark, rows, f"{fields}, pair_count bigint, match_probability double"
    )


def learned_blocking_rules(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    max_rules: int = 5,
    recall: float = 0.99,
) -> DataFrame:
    """Learn and store a few cheap blocking keys that retain most true matches while pruning most pairs.

    Returns one row per rule, in selection order. ``rule_pairs`` is the number of company-permit pairs the
    rule generates. The other metrics are cumulative: an upper bound on the fraction of all pairs retained,
    and recall on the training and held-out companies.
    """
    store = TableStore(spark, data_dir, store_dir)
    rows = blocking.learn_rules(
        store.read(REVIEWS),
        store.read(COMPANIES),
        store.read(PERMITS),
        max_rules,
        recall,
    )
    schema = (
        "rule_number int, rule string, rule_pairs bigint, pair_share double, "
        "training_recall double, held_out_recall double"
    )
    return store.publish_values(BLOCKING_RULES, rows, schema)
