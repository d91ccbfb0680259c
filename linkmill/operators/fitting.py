"""Small match probability models. Spark aggregates the pairs, and only the aggregates are collected."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, expr, lit

from linkmill.sources import scratch

INTERCEPT = "intercept"
MAX_NEWTON_STEPS = 50

# Newton's method converges quadratically, so a step this small leaves an error far below WEIGHT_DIGITS precision.
CONVERGENCE_TOLERANCE = 1e-6

# Round weights to this many decimal places to mask floating-point noise from nondeterministic summation order.
WEIGHT_DIGITS = 10

# Scores that are equal to this many decimal places are treated as ties when computing ROC AUC.
AUC_DIGITS = 4


@dataclass(frozen=True)
class LogisticModel:
    """Feature and ``intercept`` weights, plus the training pair count. Weights are empty unless both labels occur."""

    weights: dict[str, float]
    pair_count: int


def fit_logistic(
    pairs: DataFrame, feature_cols: Sequence[str], label_col: str, l2_penalty: float
) -> LogisticModel:
    """Fit a logistic regression, minimising mean log loss plus ``l2_penalty`` times the squared feature weights.

    With a handful of features, Newton's method needs about seven passes where a gradient method needs dozens.
    """
    input_exprs = ["1D", *(f"double({name})" for name in feature_cols)]
    grouped_counts, totals = scratch.measure(
        pairs.groupBy(*feature_cols).agg(
            count("*").alias("n"), count_if(label_col).alias("matches")
        ),
        n=F.sum("n"),
        matches=F.sum("matches"),
    )
    if not totals["matches"] or totals["matches"] == totals["n"]:
        return LogisticModel({}, totals["n"] or 0)
    gradient_sql = ", ".join(f"sum((n * p - matches) * {x})" for x in input_exprs)
    hessian_sql = ", ".join(
        f"sum(n * p * (1 - p) * {x} * {y})" for x in input_exprs for y in input_exprs
    )
    log_loss_sql = "sum(n * (greatest(z, 0) + log1p(exp(-abs(z)))) - matches * z)"
    ridge = np.diag([0.0] + [2 * l2_penalty] * len(feature_cols))

    weights, step, best_loss = (
        np.zeros(len(input_exprs)),
        np.zeros(len(input_exprs)),
        np.inf,
    )
    for _ in range(MAX_NEWTON_STEPS):
        logit_sql = " + ".join(
            f"{float(weight)!r}D * {x}" for weight, x in zip(weights, input_exprs)
        )
        sums = (
            grouped_counts.selectExpr(
                "*", f"{logit_sql} AS z", "1 / (1 + exp(-z)) AS p"
            )
            .selectExpr(log_loss_sql, f"array({gradient_sql})", f"array({hessian_sql})")
            .first()
        )
        loss, gradient, hessian = (np.array(total) / totals["n"] for total in sums)
        loss += weights @ ridge @ weights / 2
        if loss > best_loss + 1e-12:
            step /= 2
            weights += step
            continue
        step = np.linalg.solve(
            hessian.reshape(ridge.shape) + ridge, gradient + ridge @ weights
        )
        weights, best_loss = weights - step, loss
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            rounded_weights = weights.round(WEIGHT_DIGITS).tolist()
            return LogisticModel(
                dict(zip([INTERCEPT, *feature_cols], rounded_weights)), totals["n"]
            )
    raise ArithmeticError(
        f"the logistic model did not converge in {MAX_NEWTON_STEPS} steps"
    )


def logistic_probability(weights: dict[str, float]) -> Column:
    """Return the match probability given the weights of a :class:`LogisticModel`."""
    terms = [
        col(name).cast("double") * weight
        for name, weight in sorted(weights.items())
        if name != INTERCEPT
    ]
    return 1 / (1 + exp(-sum(terms, lit(weights[INTERCEPT]))))


def roc_auc(pairs: DataFrame, label_col: str, *score_cols: str) -> DataFrame:
    """Return ``score_name``, ``pair_count`` and ``roc_auc`` for each score column. Scores range from 0 to 1."""
    stack_args = ", ".join(
        f"'{name}', round(double({name}), {AUC_DIGITS})" for name in score_cols
    )
    counts_by_score = (
        pairs.selectExpr(
            label_col, f"stack({len(score_cols)}, {stack_args}) AS (score_name, score)"
        )
        .groupBy("score_name", "score")
        .agg(
            count_if(label_col).alias("matches"),
            count_if(~col(label_col)).alias("others"),
        )
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy("score_name").orderBy("score"))
        - col("others") / 2
    )
    return (
        counts_by_score.withColumn("outranked", negatives_below)
        .groupBy("score_name")
        .agg(
            expr("sum(matches + others) AS pair_count"),
            expr(
                "try_divide(sum(matches * outranked), double(sum(matches)) * sum(others)) AS roc_auc"
            ),
        )
    )


def isotonic_rates(bins: Sequence[tuple[int, int]]) -> list[float]:
    """Fit non-decreasing rates to ordered (trials, successes) bins using the pool adjacent violators algorithm."""
    pools: list[tuple[int, int, int]] = []
    for trials, successes in bins:
        width = 1
        while pools and pools[-1][1] * trials > successes * pools[-1][0]:
            trials, successes, width = (
                a + b for a, b in zip(pools.pop(), (trials, successes, width))
            )
        pools.append((trials, successes, width))
    return [
        successes / trials for trials, successes, width in pools for _ in range(width)
    ]


@dataclass(frozen=True)
class AgreementModel:
    """Fellegi-Sunter (1969) model: field agreements are conditionally independent given match status."""

    match_share: float
    agree_if_match: np.ndarray
    agree_otherwise: np.ndarray

    def match_probability(self, patterns: np.ndarray) -> np.ndarray:
        """Return the match probability for each agreement pattern."""

        def likelihood(agreement_probs: np.ndarray) -> np.ndarray:
            return np.where(patterns, agreement_probs, 1 - agreement_probs).prod(axis=1)

        joint_match_prob = self.match_share * likelihood(self.agree_if_match)
        return joint_match_prob / (
            joint_match_prob + (1 - self.match_share) * likelihood(self.agree_otherwise)
        )

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, iterations: int, epsilon: float
    ) -> "AgreementModel":
        """Fit to pattern counts by expectation-maximisation, clipping parameters to ``[epsilon, 1 - epsilon]``."""
        field_count = patterns.shape[1]
        model = cls(0.5, np.full(field_count, 0.9), np.full(field_count, 0.1))
        for _ in range(iterations if len(counts) else 0):
            matches = counts * model.match_probability(patterns)
            non_matches = counts - matches
            agreement_probs = (
                weights @ patterns / weights.sum() for weights in (matches, non_matches)
            )
            estimates = (matches.sum() / counts.sum(), *agreement_probs)
            model = cls(
                *(np.clip(estimate, epsilon, 1 - epsilon) for estimate in estimates)
            )
        return model
