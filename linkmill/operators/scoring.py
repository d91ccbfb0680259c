"""Scoring for the candidate profile pairs produced by a name search.

Columns are prefixed with their side: ``target_key``, ``source_text``, ``target_<score>`` and so on.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from linkmill.functions.evaluation import prevent_pushdown
from linkmill.operators.name_search import IS_WITHIN_BLOCK, NameSearch
from linkmill.operators.ranking import top_per_group
from linkmill.operators.rules import MatchSpec, Rule

# Join keys between name pairs and each side's profiles.
TARGET_NAME_KEY = ["block", "target_text"]
SOURCE_NAME_KEY = ["block", "source_text"]


def prepare_scoring_side(
    side: str, profiles: DataFrame, search: NameSearch
) -> DataFrame:
    """Return one row per profile and block, including ``copies``, with columns prefixed by 'target' or 'source'."""
    columns = ("key", "copies", "text", *search.spec.scores[1:])
    return search.in_blocks(profiles).selectExpr(
        "block", *(f"{name} AS {side}_{name}" for name in columns)
    )


def prepared(
    side: str, df: DataFrame, spec: MatchSpec, excluded_rule: Rule | None = None
) -> DataFrame:
    """Prepare one side's values for comparison, skipping the first rule and ``excluded_rule``."""
    rules_by_col = {
        f"{side}_{rule.score}": rule for rule in spec.rules[1:] if rule != excluded_rule
    }
    return df.withColumns(
        {name: rule.prepared(col(name)) for name, rule in rules_by_col.items()}
    )


def with_scores(pairs: DataFrame, search: NameSearch) -> DataFrame:
    """Add any missing score columns and ``confidence``, and drop both sides' prepared values.

    Pairs that match on the blocking rule may be found both within and across blocks; these are deduplicated.
    """
    spec = search.spec
    first_rule, *other_rules = spec.rules
    if search.within and search.across:
        pairs = pairs.filter(expr(IS_WITHIN_BLOCK) | ~spec.blocking_rule.outcome)
    existing_cols = set(pairs.columns)
    scores = {
        rule.score: rule.outcome
        for rule in other_rules
        if rule.score not in existing_cols
    }
    scores[first_rule.score] = col("similarity")
    prepared_cols = (
        f"{side}_{rule.score}" for side in ("target", "source") for rule in other_rules
    )
    return (
        pairs.withColumns(scores)
        .drop(*prepared_cols)
        .withColumn("confidence", prevent_pushdown(spec.confidence))
    )


def best_pairs(pairs: DataFrame, count: int) -> DataFrame:
    """Return each target's top ``count`` pairs by confidence with their ``rank``; ties go to the lowest source key."""
    return top_per_group(
        pairs, ["target_key"], [desc("confidence"), "source_key"], count, "rank"
    )
