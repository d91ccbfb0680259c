"""Match rules and confidence scoring for record pairs."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, upper

from linkmill.functions.confidence import to_confidence
from linkmill.functions.evaluation import prevent_pushdown
from linkmill.functions.text import null_to_empty, jaccard_similarity, trigrams
from linkmill.sources.schemas import COMPANY_FIELDS, PERMIT_FIELDS, PERMIT_KEY

# Minimum similarity under the first rule for a pair to be a candidate.
MIN_NAME_SIMILARITY = 0.3

# A weighted sum this far below a confidence value can still round up to it (including a margin for float error).
ROUNDING_TOLERANCE = 0.005 + 1e-6


@dataclass(frozen=True)
class Rule:
    """A comparison between a target field and a source field, written to the column named by ``score``.

    A fuzzy rule contributes its weight times the trigram similarity; an exact rule contributes its full weight
    when the values are equal.
    """

    score: str
    target_field: str
    source_field: str
    fuzzy: bool
    weight: float

    @property
    def points(self) -> Column:
        """The rule's weighted contribution to the confidence."""
        return col(self.score).cast("double") * self.weight

    def prepared(self, value: Column) -> Column:
        """Return the value's trigrams for a fuzzy rule, or the unchanged value for an exact rule."""
        return trigrams(value) if self.fuzzy else value

    @property
    def outcome(self) -> Column:
        """The pair's score, computed from the prepared values in ``target_<score>`` and ``source_<score>``."""
        target = col(f"target_{self.score}")
        source = col(f"source_{self.score}")
        return jaccard_similarity(target, source) if self.fuzzy else target == source


@dataclass(frozen=True)
class MatchSpec:
    """Configuration for matching target records to source records.

    The first rule must be fuzzy: only pairs whose similarity under it meets the ``gate`` threshold are candidates.
    Nulls are treated as '' and values are not trimmed. Target values are upper-cased; source values must already
    be upper case unless ``upper_source`` is set. If ``partition`` names a column of both tables, only records
    with the same value in that column are compared.
    """

    rules: tuple[Rule, ...]
    source_key: str
    target_key: str = "id"
    gate: float = MIN_NAME_SIMILARITY
    upper_source: bool = False
    partition: str | None = None

    def __post_init__(self) -> None:
        if not self.rules:
            raise ValueError("there must be at least one rule")
        if not self.rules[0].fuzzy:
            raise ValueError("the first rule must be fuzzy")
        if len(set(self.scores)) < len(self.rules):
            raise ValueError("every rule needs a score column of its own")
        if not all(
            re.fullmatch(r"[a-z]\w*_\w+", score_col) for score_col in self.scores
        ):
            raise ValueError(
                "score columns must be named like 'name_similarity'; single words are the matcher's own"
            )
        if any(rule.weight < 0 for rule in self.rules):
            raise ValueError("weights must not be negative")
        if sum(Decimal(str(rule.weight)) for rule in self.rules) > 1:
            raise ValueError("weights must total at most 1")
        if not 0 < self.gate <= 1:
            raise ValueError("the gate must be above 0 and at most 1")

    @property
    def scores(self) -> list[str]:
        """The score column names, in rule order."""
        return [rule.score for rule in self.rules]

    @property
    def blocking_rule(self) -> Rule | None:
        """The highest-weighted exact rule, if any, whose values can serve as the blocking key."""
        return max(
            (rule for rule in self.rules if not rule.fuzzy),
            key=lambda rule: rule.weight,
            default=None,
        )

    @property
    def confidence(self) -> Column:
        """The pair's confidence, computed from its score columns."""
        return to_confidence(reduce(add, (rule.points for rule in self.rules)))

    @property
    def is_candidate(self) -> Column:
        """Whether a scored pair's first-rule similarity meets the ``gate`` threshold."""
        return col(self.scores[0]) >= lit(self.gate).cast("float")

    def target_value(self, rule: Rule) -> Column:
        """Return the rule's target field, normalised for comparison."""
        return upper(null_to_empty(col(rule.target_field).cast("string")))

    def source_value(self, rule: Rule) -> Column:
        """Return the rule's source field, normalised for comparison."""
        value = null_to_empty(col(rule.source_field).cast("string"))
        return upper(value) if self.upper_source else value

    def similarity_needed(
        self, min_confidence: Decimal, failed: Rule | None = None
    ) -> float:
        """Return the minimum first-rule similarity that can reach ``min_confidence``.

        Assumes that all other rules except ``failed`` match fully.
        """
        first_rule, *other_rules = self.rules
        if first_rule.weight == 0:
            return self.gate
        other_weight = sum(rule.weight for rule in other_rules if rule != failed)
        return max(
            self.gate,
            (float(min_confidence) - ROUNDING_TOLERANCE - other_weight)
            / first_rule.weight,
        )


def standard_rules(
    source_fields: Sequence[str], target_fields: Sequence[str] = COMPANY_FIELDS
) -> tuple[Rule, ...]:
    """Build fuzzy name (60%), exact city (25%) and fuzzy address (15%) rules from fields given in that order."""
    name, city, address = zip(target_fields, source_fields, strict=True)
    return (
        Rule("name_similarity", *name, fuzzy=True, weight=0.6),
        Rule("city_match", *city, fuzzy=False, weight=0.25),
        Rule("address_similarity", *address, fuzzy=True, weight=0.15),
    )


PERMIT_SPEC = MatchSpec(standard_rules(PERMIT_FIELDS), PERMIT_KEY)
PERMIT_NAME_SPEC = replace(PERMIT_SPEC, rules=PERMIT_SPEC.rules[:1])
COMPANY_SPEC = MatchSpec(standard_rules(COMPANY_FIELDS), "id", upper_source=True)


def score_pairs(pairs: DataFrame, spec: MatchSpec) -> DataFrame:
    """Add the score columns and ``confidence`` to rows containing both target and source fields."""
    prepared_cols = {}
    for rule in spec.rules:
        prepared_cols[f"target_{rule.score}"] = rule.prepared(spec.target_value(rule))
        prepared_cols[f"source_{rule.score}"] = rule.prepared(spec.source_value(rule))
    scored = pairs.withColumns(prepared_cols).withColumns(
        {rule.score: rule.outcome for rule in spec.rules}
    )
    return scored.drop(*prepared_cols).withColumn(
        "confidence", prevent_pushdown(spec.confidence)
    )


def with_derived_rule(
    targets: DataFrame,
    sources: DataFrame,
    spec: MatchSpec,
    base_rule: Rule,
    score_col: str,
    key_fn: Callable[[str], Column],
) -> tuple[DataFrame, DataFrame, MatchSpec]:
    """Add a zero-weight exact rule that checks whether the fields of ``base_rule`` yield the same non-empty key.

    ``key_fn`` must produce upper-case text. Returns both tables with the derived key column, and the extended spec.
    """
    rule = Rule(
        score_col,
        f"target_{score_col}_key",
        f"source_{score_col}_key",
        fuzzy=False,
        weight=0,
    )
    # Replace empty keys with a lower-case sentinel on the source side only, so no target value can match them.
    source_key = coalesce(
        nullif(key_fn(base_rule.source_field), lit("")), lit("missing")
    )
    return (
        targets.withColumn(rule.target_field, key_fn(base_rule.target_field)),
        sources.withColumn(rule.source_field, source_key),
        replace(spec, rules=(*spec.rules, rule)),
    )
