"""Second stage of matching: score, rank and count the record pairs that have similar names."""

from dataclasses import dataclass, fields, replace
from decimal import Decimal
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from linkmill.functions.ordering import first_by
from linkmill.operators.name_search import NameSearch
from linkmill.operators.pair_overlaps import with_similarity
from linkmill.operators.rules import MatchSpec
from linkmill.operators.scoring import (
    SOURCE_NAME_KEY,
    TARGET_NAME_KEY,
    prepare_scoring_side,
    best_pairs,
    prepared,
    with_scores,
)
from linkmill.operators.skew import (
    MAX_BROADCAST_BYTES,
    join_aggregates,
    bloom_prefilter,
    task_count,
)
from linkmill.sources import scratch

PAIRS_PER_TASK = 100_000

_MIRRORED = {
    f"target_{name}": f"source_{name}" for name in ("text", "rows", "key", "copies")
}
_MIRRORED |= {source: target for target, source in _MIRRORED.items()}


@dataclass(frozen=True)
class Candidates:
    """Candidate pairs between two tables that meet ``min_confidence``. Ties are broken by lowest source key.

    A *profile* is a group of records that are identical under every rule, identified by its lowest key. This
    class treats each record as its own profile and scores all pairs, which is fastest when few records
    share a name.
    """

    search: NameSearch
    min_confidence: Decimal
    name_pairs: DataFrame
    name_bytes: int
    record_pair_count: float

    @property
    def spec(self) -> MatchSpec:
        """The specification of the matching rules."""
        return self.search.spec

    def mirrored(self) -> Self:
        """Return the candidates with source and target swapped, to rank the targets of each source record."""
        return replace(
            self, search=self.search.mirrored(), name_pairs=_swap_sides(self.name_pairs)
        )

    def scored_once(self) -> "Candidates":
        """Materialise the scored pairs so that multiple queries can reuse them without rescoring."""
        profile_columns = ("target_key", "source_key", "target_copies", "source_copies")
        scored_pairs, _ = scratch.materialize_with_count(
            self.profile_pairs.select(*profile_columns, "confidence", *self.spec.scores)
        )
        return ScoredCandidates(
            *(getattr(self, field.name) for field in fields(Candidates)), scored_pairs
        )

    @cached_property
    def profile_pairs(self) -> DataFrame:
        """One row per profile pair, with the score columns, ``confidence`` and the name pair columns.

        Includes each side's key (``target_key``, ``source_key``) and size (``target_copies``, ``source_copies``).
        """
        targets = self._side("target")
        sources = self._side("source")
        if self.name_bytes <= MAX_BROADCAST_BYTES:
            # Semi-join first so that a small set of targets shuffles only the source records it needs.
            sources = sources.join(
                broadcast(self.name_pairs.select(SOURCE_NAME_KEY)),
                SOURCE_NAME_KEY,
                "left_semi",
            )
            pairs = targets.join(broadcast(self.name_pairs), TARGET_NAME_KEY).join(
                sources, SOURCE_NAME_KEY
            )
            if len(self.spec.rules) > 1:
                pairs = pairs.repartition(
                    task_count(
                        pairs.sparkSession, self.record_pair_count, PAIRS_PER_TASK
                    )
                )
        else:
            # Most records have no similar name in a block, so filter them out before the shuffle.
            targets = bloom_prefilter(
                targets, self.name_pairs, TARGET_NAME_KEY, self.record_pair_count
            )
            sources = bloom_prefilter(
                sources, self.name_pairs, SOURCE_NAME_KEY, self.record_pair_count
            )
            # There are enough pairs to saturate the sort-merge join's tasks, so score them without repartitioning.
            pairs = targets.join(self.name_pairs.hint("merge"), TARGET_NAME_KEY).join(
                sources.hint("merge"), SOURCE_NAME_KEY
            )
            # Batch scoring also pays off at this volume. Scores added here are not recomputed below.
            for score in (rule.score for rule in self.spec.rules[1:] if rule.fuzzy):
                pairs = with_similarity(
                    pairs, score, f"target_{score}", f"source_{score}"
                )
        pairs = prepared("target", prepared("source", pairs, self.spec), self.spec)
        return with_scores(pairs, self.search).filter(
            f"confidence >= {self.min_confidence}"
        )

    def members(self, side: str) -> DataFrame:
        """Map each record's ``<side>_key`` to its ``<side>_profile``, where ``side`` is 'target' or 'source'."""
        return self.search.records[side].selectExpr(
            f"key AS {side}_key", f"key AS {side}_profile"
        )

    def for_targets(self, profile_results: DataFrame) -> DataFrame:
        """Expand results with a few rows per target profile (``target_key``) to every record in the profile."""
        return profile_results

    def record_pairs(self, profile_pairs: DataFrame | None = None) -> DataFrame:
        """Expand the given profile pairs (all of them by default) into record pairs."""
        return self.profile_pairs if profile_pairs is None else profile_pairs

    def winners(self) -> DataFrame:
        """Return the best pair per target: ``target_key``, ``source_key``, ``confidence`` and the score columns."""
        best_match = first_by(
            [-col("confidence"), "source_key"],
            "source_key",
            "confidence",
            *self.spec.scores,
        )
        best_per_profile = (
            self._contenders(1).groupBy("target_key").agg(best_match.alias("best"))
        )
        return self.for_targets(best_per_profile).select("target_key", "best.*")

    def leaders(self, count: int) -> DataFrame:
        """Return the top ``count`` pairs per ``target_key``, with ``rank``, ``source_key``, ``confidence`` and scores."""
        ranked = best_pairs(self._contenders(count), count)
        return self.for_targets(
            ranked.select(
                "target_key", "rank", "source_key", "confidence", *self.spec.scores
            )
        )

    def counts(self, **min_confidences: Decimal) -> DataFrame:
        """Count the pairs per ``target_key`` that meet each named confidence threshold. A missing row means zero."""
        if self.min_confidence or any(min_confidences.values()):
            return self.summary(**min_confidences).drop("best_confidence")
        # With all thresholds at zero, derive the counts from the name pairs and skip scoring.
        counts_per_name = self.name_pairs.groupBy(TARGET_NAME_KEY).agg(
            *map(F.sum("source_rows").alias, min_confidences)
        )
        return join_aggregates(
            self._side("target"), counts_per_name, TARGET_NAME_KEY
        ).select("target_key", *min_confidences)

    def summary(self, **min_confidences: Decimal) -> DataFrame:
        """Return :meth:`counts` and ``best_confidence`` for every target with at least one pair."""
        count_exprs = [
            expr(f"sum(if(confidence >= {threshold}, source_copies, 0)) AS {name}")
            for name, threshold in min_confidences.items()
        ]
        return self.profile_pairs.groupBy("target_key").agg(
            *count_exprs, F.max("confidence").alias("best_confidence")
        )

    def agreement_counts(self, **min_similarities: float) -> DataFrame:
        """Count ``pairs`` per agreement pattern, with one boolean column per rule, named after its score.

        A fuzzy rule agrees when its similarity meets the threshold passed under its score name.
        """
        agreements = [
            (
                f"{rule.score} >= float({min_similarities[rule.score]}) AS {rule.score}"
                if rule.fuzzy
                else rule.score
            )
            for rule in self.spec.rules
        ]
        pair_count = expr("sum(target_copies * source_copies) AS pairs")
        return self.profile_pairs.groupBy(*map(expr, agreements)).agg(pair_count)

    def spanning_pairs(self) -> DataFrame:
        """Return (``target_key``, ``source_key``) edges that preserve the connected components of a self-match."""
        return self.record_pairs().select("target_key", "source_key")

    def _side(self, side: str) -> DataFrame:
        return prepare_scoring_side(
            side, self.search.records[side].selectExpr("*", "1L AS copies"), self.search
        )

    def _contenders(self, count: int) -> DataFrame:
        """Return (target profile, source record) pairs that include each target's top ``count``."""
        return self.profile_pairs


@dataclass(frozen=True)
class ScoredCandidates(Candidates):
    """Candidates whose profile pairs are materialised in ``table``, without the name pair columns."""

    table: DataFrame

    @property
    def profile_pairs(self) -> DataFrame:
        return self.table

    def mirrored(self) -> Self:
        return replace(super().mirrored(), table=_swap_sides(self.table))


def _swap_sides(pairs: DataFrame) -> DataFrame:
    return pairs.toDF(*(_MIRRORED.get(name, name) for name in pairs.columns))
