"""Candidate generation: find the distinct names that are similar enough for their records to be compared."""

from dataclasses import dataclass, replace
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from linkmill.operators.rules import MatchSpec
from linkmill.operators.similarity_join import SimilarityJoin, TextSimilarityJoin

# SQL predicate: the row's block contains only records with the same blocking key.
IS_WITHIN_BLOCK = "startswith(block, '=')"

# A separate within-block search is only worthwhile if it raises the cross-block threshold by at least this much.
MIN_THRESHOLD_GAIN = 0.1


def name_thresholds(
    spec: MatchSpec, min_confidence: Decimal
) -> tuple[float | None, float | None]:
    """Return the within-block and cross-block name similarity thresholds, with None where no search is needed.

    This pushes the confidence filter down into the join. Pairs that fail the blocking rule need very similar
    names, which are cheap to find. Pairs that pass it may have less similar names, but fall in small blocks.
    """
    lenient = min(1.0, spec.similarity_needed(min_confidence))
    strict = spec.similarity_needed(min_confidence, failed=spec.blocking_rule)
    if spec.blocking_rule and strict > 1:
        return lenient, None
    if spec.blocking_rule and strict - lenient >= MIN_THRESHOLD_GAIN:
        return lenient, strict
    return None, lenient


def prepare_records(df: DataFrame, spec: MatchSpec, side: str) -> DataFrame:
    """Project 'target' or 'source' rows to ``key``, ``partition`` and each rule's value, named after its score."""
    key, get_value = (
        (spec.target_key, spec.target_value)
        if side == "target"
        else (spec.source_key, spec.source_value)
    )
    partition = col(spec.partition).cast("string") if spec.partition else lit("")
    return df.select(key, partition, *map(get_value, spec.rules)).toDF(
        "key", "partition", *spec.scores
    )


def in_blocks(
    records: DataFrame,
    spec: MatchSpec,
    within_threshold: float | None,
    across_threshold: float | None,
) -> DataFrame:
    """Explode each record into one row per search, adding the ``block``, ``threshold`` and ``text`` columns."""
    partition_sql = "length(partition), ':', partition"
    blocks = []
    if within_threshold:
        blocks.append(
            (
                f"concat('=', {partition_sql}, {spec.blocking_rule.score})",
                within_threshold,
            )
        )
    if across_threshold:
        blocks.append((f"concat('*', {partition_sql})", across_threshold))
    structs = ", ".join(
        f"struct({block} AS block, {threshold}D AS threshold)"
        for block, threshold in blocks
    )
    return records.selectExpr(
        "*", f"{spec.scores[0]} AS text", f"inline(array({structs}))"
    )


@dataclass(frozen=True)
class NameSearch:
    """A name search plan: the prepared target and source records, and the similarity thresholds to apply.

    ``records`` maps 'target' and 'source' to the output of :func:`prepare_records`.
    """

    spec: MatchSpec
    records: dict[str, DataFrame]
    join: SimilarityJoin
    within: float | None
    across: float | None

    @classmethod
    def plan(
        cls,
        targets: DataFrame,
        sources: DataFrame,
        spec: MatchSpec,
        min_confidence: Decimal,
        join: SimilarityJoin,
    ) -> "NameSearch":
        """Plan the cheapest name search that covers every pair at or above ``min_confidence``."""
        records = {
            "target": prepare_records(targets, spec, "target"),
            "source": prepare_records(sources, spec, "source"),
        }
        return cls(spec, records, join, *name_thresholds(spec, min_confidence))

    def in_blocks(self, records: DataFrame) -> DataFrame:
        """Apply :func:`in_blocks` with this search's spec and thresholds."""
        return in_blocks(records, self.spec, self.within, self.across)

    @cached_property
    def pairs(self) -> TextSimilarityJoin:
        """The similarity join of target and source names, sized but not yet executed."""
        return self.join(
            self.in_blocks(self.records["target"]),
            self.in_blocks(self.records["source"]),
        )

    def run(self) -> DataFrame:
        """Return the similar name pairs in each ``block``, renaming the join's left/right columns to target/source."""
        pairs = self.pairs.rows
        return pairs.toDF(
            *(
                name.replace("left_", "target_").replace("right_", "source_")
                for name in pairs.columns
            )
        )

    def mirrored(self) -> "NameSearch":
        """Return a copy of this search with targets and sources swapped."""
        return replace(
            self,
            records={
                "target": self.records["source"],
                "source": self.records["target"],
            },
        )
