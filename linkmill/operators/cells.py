"""Prune candidate pairs with confidence bounds to avoid exhaustive scoring when many records have similar names.

A *cell* holds the records for one name pair in one block. All its pairs get the same ``points`` from the
name and blocking rules; they differ mainly in the *second rule*, the highest-weighted remaining fuzzy rule
(usually the address). A *request* is a lookup of one target profile in one cell. Its ``floor`` is the minimum
confidence a pair must reach, which determines ``needed``, the minimum similarity under the second rule.
Requests that need a similarity above 1 are pruned, those with a selective threshold use a similarity join,
and only the rest are compared against their entire cell with a tiled join.
"""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from linkmill.functions.confidence import to_confidence
from linkmill.functions.text import WORD_PATTERN
from linkmill.operators.name_search import IS_WITHIN_BLOCK, NameSearch
from linkmill.operators.overlaps import TopKLimit
from linkmill.operators.ranking import top_per_group
from linkmill.operators.rules import ROUNDING_TOLERANCE
from linkmill.operators.scoring import (
    SOURCE_NAME_KEY,
    TARGET_NAME_KEY,
    prepare_scoring_side,
    best_pairs,
    prepared,
    with_scores,
)
from linkmill.operators.signatures import prefix_signatures
from linkmill.operators.similarity_join import top_similar_texts, similar_texts
from linkmill.operators.skew import join_aggregates, with_join_hint, tiled_join
from linkmill.sources import scratch

TILE_ROWS = 512

# Exhaustive comparison is cheaper than a similarity join up to this total pair count, up to this many
# source records per cell, or when the required similarity is below this threshold.
MAX_COMPARED_PAIRS = 1_000_000
MAX_COMPARED_SOURCES = 32
MIN_SEARCHED_SIMILARITY = 0.1

# The top-k search tries these similarity thresholds in descending order until a target has matches. Those
# matches raise the required similarity, leaving one final, selective search.
LEVELS = (0.5, 0.3, 0.2, MIN_SEARCHED_SIMILARITY)


class Cells:
    """The cells of a name search, with the target and source profiles.

    ``rows`` holds the name pairs with ``points``, ``lowest`` (``points`` rounded to a confidence) and
    ``by_name`` (the confidence from the name alone).
    """

    def __init__(self, search: NameSearch, name_pairs: DataFrame):
        spec = search.spec
        name_rule, *other_rules = spec.rules
        blocking_rule = spec.blocking_rule
        if blocking_rule and not search.within:
            # The confidence threshold did not require blocking, but it tightens each cell's confidence bounds.
            search = replace(search, within=search.across)
            name_pairs = name_pairs.unionByName(
                scratch.checkpoint(replace(search, across=None).run())
            )
        self._search = search

        fuzzy_rules = [rule for rule in other_rules if rule.fuzzy and rule.weight]
        self.second_rule = max(fuzzy_rules, key=lambda rule: rule.weight, default=None)
        self._further_weight = sum(
            rule.weight
            for rule in other_rules
            if rule not in (self.second_rule, blocking_rule)
        )

        name_points = col("similarity").cast("double") * name_rule.weight
        points = name_points + expr(IS_WITHIN_BLOCK).cast("double") * (
            blocking_rule.weight if blocking_rule else 0
        )
        self.rows = name_pairs.withColumns(
            {
                "points": points,
                "lowest": to_confidence(points),
                "by_name": to_confidence(name_points),
            }
        )
        profile_aggs = F.min("key").alias("key"), F.count("*").alias("copies")
        self._profiles = {
            side: scratch.checkpoint(
                records.groupBy("partition", *spec.scores).agg(*profile_aggs)
            )
            for side, records in search.records.items()
        }
        self._members: dict[str, DataFrame] = {}

    def members(self, side: str) -> DataFrame:
        """Map each ``<side>_key`` to its ``<side>_profile``."""
        if side not in self._members:
            profiles = (
                self._profiles[side].withColumnRenamed("key", "profile").hint("merge")
            )
            records = join_aggregates(
                self._search.records[side],
                profiles,
                ["partition", *self._search.spec.scores],
            )
            # Checkpoint this join because AQE may not split its skewed partitions inside a larger plan.
            members = records.selectExpr(
                f"key AS {side}_key", f"profile AS {side}_profile"
            )
            self._members[side] = scratch.checkpoint(members)
        return self._members[side]

    def side(self, side: str) -> DataFrame:
        """Return the 'target' or 'source' profiles, prepared for joining to cells."""
        return prepare_scoring_side(side, self._profiles[side], self._search)

    def pairs_reaching(self, min_confidence: Decimal, where: str = "true") -> DataFrame:
        """Return the scored profile pairs that meet ``min_confidence``, from the cells matching ``where``."""
        cells = self._with_need(
            self.rows.filter(where).withColumn("floor", lit(min_confidence))
        )
        return self._answered(self._requests(cells)).filter("confidence >= floor")

    def pairs_alike(self, min_similarity: float) -> DataFrame:
        """Return a superset of the scored profile pairs that meet ``min_similarity`` under the second rule."""
        return self._answered(
            self._requests(self.rows).withColumn("needed", lit(min_similarity))
        )

    def best_pairs(self, count: int, min_confidence: Decimal) -> DataFrame:
        """Return each target profile's top ``count`` profile pairs that meet ``min_confidence``, with ``rank``."""
        # A cell with at least `count` source records gives a confidence lower bound. Apply it per name, then per target.
        lower_bound = expr(f"max(if(source_rows >= {count}, lowest, NULL))")
        floors = self._name_floors(greatest(lower_bound, lit(min_confidence)))
        requests = self._requests(
            self._with_need(self.rows.join(floors, TARGET_NAME_KEY))
        )
        requests = self._raise_floors(
            requests, requests.groupBy("target_key").agg(lower_bound)
        )
        if not self.second_rule:
            return self._best_so_far(None, self._answered(requests), count)

        top_pairs = top_k_limit = None
        if not self._further_weight:
            # Within a cell, pairs whose similarities differ by this margin cannot tie after rounding.
            top_k_limit = TopKLimit(
                count, 2 * ROUNDING_TOLERANCE / self.second_rule.weight
            )
            # If a target has no words in the second field, all its pairs in a cell tie, so take the lowest keys.
            requests = scratch.checkpoint(requests)
            has_words = col(f"target_{self.second_rule.score}").rlike(WORD_PATTERN)
            lowest_keys = top_per_group(
                self.side("source"), SOURCE_NAME_KEY, ["source_key"], count, "place"
            )
            top_pairs = self._best_so_far(
                None, self._compared(requests.filter(~has_words), lowest_keys), count
            )
            requests = requests.filter(has_words)

        for threshold in LEVELS:
            requests, exceeds_limit = _checkpoint_and_check_size(
                requests, _in_large_cell() & ~_is_selective()
            )
            if not exceeds_limit:
                break
            search_requests = requests.filter(_in_large_cell()).withColumn(
                "needed", greatest("needed", lit(threshold))
            )
            top_pairs = scratch.checkpoint(
                self._best_so_far(
                    top_pairs, self._searched(search_requests, top_k_limit), count
                )
            )
            kth_confidences = top_pairs.filter(f"rank = {count}").select(
                "target_key", "confidence"
            )
            requests = self._raise_floors(requests, kth_confidences).filter(
                ~_in_large_cell() | (col("needed") < threshold)
            )
        return self._best_so_far(
            top_pairs, self._answered(requests, top_k_limit), count
        )

    def _name_floors(self, lower_bound: Column) -> DataFrame:
        """Return, per target name, the ``floor`` guaranteed for each of its targets in at least one block.

        There are far fewer names than cells, so these bounds prune most cells before any are shuffled.
        """
        bounds_per_name = self.rows.groupBy(TARGET_NAME_KEY).agg(
            lower_bound.alias("floor")
        )
        targets = join_aggregates(
            self.side("target"), bounds_per_name, TARGET_NAME_KEY
        ).selectExpr(
            *TARGET_NAME_KEY, "max(floor) OVER (PARTITION BY target_key) AS floor"
        )
        floors, metrics = scratch.measure(
            targets.groupBy(TARGET_NAME_KEY).agg(F.min("floor").alias("floor")),
            bytes=expr("sum(48 + octet_length(concat(block, target_text)))"),
        )
        return with_join_hint(floors, metrics["bytes"])

    def _best_so_far(
        self, previous_top: DataFrame | None, pairs: DataFrame, count: int
    ) -> DataFrame:
        """Merge new pairs into each target's top ``count``, deduplicating pairs found again at a lower threshold."""
        columns = ["target_key", "source_key", "confidence", *self._search.spec.scores]
        new_top = best_pairs(pairs.filter("confidence >= floor").select(columns), count)
        return (
            new_top
            if previous_top is None
            else best_pairs(
                new_top.union(previous_top).select(columns).distinct(), count
            )
        )

    def _with_need(self, df: DataFrame) -> DataFrame:
        """Keep the cells or requests that can reach their ``floor`` and add the required similarity as ``needed``."""
        weight = self.second_rule.weight if self.second_rule else 0
        score_gap = (
            col("floor").cast("double")
            - col("points")
            - (ROUNDING_TOLERANCE + self._further_weight)
        )
        return df.filter(score_gap <= weight).withColumn(
            "needed", score_gap / weight if weight else lit(0.0)
        )

    def _raise_floors(self, df: DataFrame, lower_bounds: DataFrame) -> DataFrame:
        """Raise each cell's or request's ``floor`` to the last column of ``lower_bounds``, joining on the rest."""
        join_keys = lower_bounds.columns[:-1]
        joined = join_aggregates(
            df, lower_bounds.toDF(*join_keys, "reached"), join_keys, "left"
        )
        return self._with_need(
            joined.withColumn("floor", greatest("floor", "reached")).drop("reached")
        )

    def _requests(self, cells: DataFrame) -> DataFrame:
        return tiled_join(
            cells,
            self.side("target"),
            TARGET_NAME_KEY,
            "source_text",
            "target_key",
            TILE_ROWS,
        )

    def _answered(
        self, requests: DataFrame, lead: TopKLimit | None = None
    ) -> DataFrame:
        """Score a superset of the pairs meeting ``needed`` (their top k if ``lead`` is set), using the cheaper join."""
        is_searchable = _in_large_cell() & _is_selective()
        requests, exceeds_limit = _checkpoint_and_check_size(requests, is_searchable)
        if not exceeds_limit:
            return self._compared(requests, self.side("source"))
        compared_pairs = self._compared(
            requests.filter(~is_searchable), self.side("source")
        )
        return compared_pairs.unionByName(
            self._searched(requests.filter(is_searchable), lead)
        )

    def _compared(self, requests: DataFrame, sources: DataFrame) -> DataFrame:
        spec = self._search.spec
        join_inputs = prepared("target", requests, spec), prepared(
            "source", sources, spec
        )
        return with_scores(
            tiled_join(
                *join_inputs, SOURCE_NAME_KEY, "target_key", "source_key", TILE_ROWS
            ),
            self._search,
        )

    def _searched(self, requests: DataFrame, lead: TopKLimit | None) -> DataFrame:
        """Run a similarity join on the second rule's field, blocking by source name."""
        spec = self._search.spec
        second_rule = self.second_rule
        target_field = f"target_{second_rule.score}"
        source_field = f"source_{second_rule.score}"
        min_thresholds = requests.groupBy(SOURCE_NAME_KEY).agg(
            F.min("needed").alias("needed")
        )
        sources = join_aggregates(self.side("source"), min_thresholds, SOURCE_NAME_KEY)
        search_exprs = ("struct(block, source_text) AS block", "needed AS threshold")
        left = requests.selectExpr(*search_exprs, f"{target_field} AS text")
        right = sources.selectExpr(*search_exprs, f"{source_field} AS text")
        text_pairs = (
            top_similar_texts(left, right, lead)
            if lead
            else similar_texts(left, right, prefix_signatures)
        ).rows
        pairs = (
            text_pairs.select(
                "block.*", "threshold", "left_text", "right_text", "similarity"
            )
            .toDF(
                *SOURCE_NAME_KEY,
                "needed",
                target_field,
                source_field,
                second_rule.score,
            )
            .join(
                prepared("target", requests, spec, second_rule).hint("merge"),
                [*SOURCE_NAME_KEY, target_field, "needed"],
            )
            .join(
                prepared("source", sources.drop("needed"), spec, second_rule).hint(
                    "merge"
                ),
                [*SOURCE_NAME_KEY, source_field],
            )
        )
        return with_scores(pairs, self._search)


def _in_large_cell() -> Column:
    return col("source_rows") > MAX_COMPARED_SOURCES


def _is_selective() -> Column:
    return col("needed") >= MIN_SEARCHED_SIMILARITY


def _checkpoint_and_check_size(
    requests: DataFrame, condition: Column
) -> tuple[DataFrame, bool]:
    """Checkpoint the requests and report whether those matching ``condition`` expand to too many pairs to compare."""
    requests, metrics = scratch.measure(
        requests, pairs=F.sum(when(condition, col("source_rows").cast("double")))
    )
    return requests, (metrics["pairs"] or 0) > MAX_COMPARED_PAIRS
