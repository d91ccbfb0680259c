"""Candidate pairs for skewed data where many records on both sides share a name, such as chain locations."""

from decimal import Decimal
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkmill.operators.candidates import Candidates
from linkmill.operators.cells import TILE_ROWS, Cells
from linkmill.operators.name_search import IS_WITHIN_BLOCK
from linkmill.operators.ranking import top_per_group
from linkmill.operators.scoring import SOURCE_NAME_KEY, TARGET_NAME_KEY
from linkmill.operators.skew import join_aggregates, tiled_join
from linkmill.sources import scratch


class DenseCandidates(Candidates):
    """A variant of :class:`Candidates` with identical results that avoids the quadratic cost of scoring every pair.

    Duplicate records are grouped into one profile, and results are computed at the cell level (see
    :mod:`linkmill.operators.cells`) wherever the cell's confidence bounds determine the outcome.
    """

    @cached_property
    def _cells(self) -> Cells:
        return Cells(self.search, self.name_pairs)

    @cached_property
    def profile_pairs(self) -> DataFrame:
        return self._cells.pairs_reaching(self.min_confidence)

    def scored_once(self) -> Candidates:
        # Each query scores only the few pairs it needs, which is cheaper than scoring all pairs up front.
        return self

    def members(self, side: str) -> DataFrame:
        return self._cells.members(side)

    def for_targets(self, profile_results: DataFrame) -> DataFrame:
        by_profile = profile_results.withColumnRenamed("target_key", "target_profile")
        return join_aggregates(
            self.members("target"), by_profile, "target_profile"
        ).drop("target_profile")

    def record_pairs(self, profile_pairs: DataFrame | None = None) -> DataFrame:
        pairs, max_copies = scratch.measure(
            super().record_pairs(profile_pairs),
            target=F.max("target_copies"),
            source=F.max("source_copies"),
        )
        for side, other_side in (("target", "source"), ("source", "target")):
            if (max_copies[side] or 0) > 1:
                profile_col = f"{side}_profile"
                join_inputs = pairs.withColumnRenamed(
                    f"{side}_key", profile_col
                ), self.members(side)
                pairs = tiled_join(
                    *join_inputs,
                    [profile_col],
                    f"{other_side}_key",
                    f"{side}_key",
                    TILE_ROWS,
                ).drop(profile_col)
        return pairs

    def counts(self, **min_confidences: Decimal) -> DataFrame:
        partial_counts = []
        for name, requested_threshold in min_confidences.items():
            threshold = max(requested_threshold, self.min_confidence)
            # Cross-block cells already include the within-block records, so avoid counting those twice.
            qualifying_cells = self._cells.rows.filter(
                f"lowest >= {threshold} AND NOT ({IS_WITHIN_BLOCK} AND by_name >= {threshold})"
            )
            counts_per_name = qualifying_cells.groupBy(TARGET_NAME_KEY).agg(
                F.sum("source_rows").alias("source_copies")
            )
            for pairs in (
                join_aggregates(
                    self._cells.side("target"), counts_per_name, TARGET_NAME_KEY
                ),
                self._cells.pairs_reaching(threshold, where=f"lowest < {threshold}"),
            ):
                partial_counts.append(
                    pairs.selectExpr(
                        "target_key", f"'{name}' AS counted", "source_copies"
                    )
                )
        count_exprs = (
            expr(f"sum(if(counted = '{name}', source_copies, 0)) AS {name}")
            for name in min_confidences
        )
        return self.for_targets(
            reduce(DataFrame.union, partial_counts)
            .groupBy("target_key")
            .agg(*count_exprs)
        )

    def summary(self, **min_confidences: Decimal) -> DataFrame:
        best_confidences = self.winners().selectExpr(
            "target_key", "confidence AS best_confidence"
        )
        return (
            self.counts(**min_confidences)
            .join(best_confidences, "target_key", "right")
            .fillna(0, list(min_confidences))
        )

    def agreement_counts(self, **min_similarities: float) -> DataFrame:
        name_rule, *other_rules = self.spec.rules
        blocking_rule = self.spec.blocking_rule
        second_rule = self._cells.second_rule
        if self.min_confidence or set(other_rules) != {blocking_rule, second_rule}:
            return super().agreement_counts(**min_similarities)

        def build_count_deltas(
            df: DataFrame, blocking_agrees_sql: str, second_agrees: bool, delta_sql: str
        ) -> DataFrame:
            name_agrees_sql = (
                f"similarity >= float({min_similarities[name_rule.score]})"
            )
            return df.selectExpr(
                name_agrees_sql, blocking_agrees_sql, str(second_agrees), delta_sql
            ).toDF(name_rule.score, blocking_rule.score, second_rule.score, "pairs")

        # First count every pair as disagreeing on the blocking and second rules. Signed deltas then reclassify
        # within-block pairs as agreeing on the blocking rule, and similarity matches as agreeing on the second.
        cross_block = self._cells.rows.filter(f"NOT {IS_WITHIN_BLOCK}")
        within_block = self._cells.rows.filter(IS_WITHIN_BLOCK)
        threshold = min_similarities[second_rule.score]
        similar_pairs = scratch.checkpoint(
            self._cells.pairs_alike(threshold).filter(
                f"{second_rule.score} >= float({threshold})"
            )
        )
        cell_pair_count_sql = "target_rows * source_rows"
        similar_pair_count_sql = "target_copies * source_copies"
        deltas = [
            build_count_deltas(cross_block, "false", False, cell_pair_count_sql),
            build_count_deltas(within_block, "false", False, f"-{cell_pair_count_sql}"),
            build_count_deltas(within_block, "true", False, cell_pair_count_sql),
            build_count_deltas(
                similar_pairs, blocking_rule.score, False, f"-{similar_pair_count_sql}"
            ),
            build_count_deltas(
                similar_pairs, blocking_rule.score, True, similar_pair_count_sql
            ),
        ]
        totals = (
            reduce(DataFrame.union, deltas)
            .groupBy(self.spec.scores)
            .agg(F.sum("pairs").alias("pairs"))
        )
        return totals.filter("pairs > 0")

    def spanning_pairs(self) -> DataFrame:
        # In cells where every pair meets the threshold, each name's lowest key represents all its profiles.
        cells = self._cells
        threshold = self.min_confidence
        representatives = (
            cells.side("source")
            .groupBy(SOURCE_NAME_KEY)
            .agg(F.min("source_key").alias("source_key"))
        )
        qualifying_cells = join_aggregates(
            cells.rows.filter(f"lowest >= {threshold}"),
            representatives,
            SOURCE_NAME_KEY,
        )
        representative_edges = join_aggregates(
            qualifying_cells,
            representatives.toDF(*TARGET_NAME_KEY, "target_key"),
            TARGET_NAME_KEY,
        )
        min_source_keys = qualifying_cells.groupBy(TARGET_NAME_KEY).agg(
            F.min("source_key").alias("source_key")
        )
        profile_edges = join_aggregates(
            cells.side("target"), min_source_keys, TARGET_NAME_KEY
        )
        edge_sets = (
            representative_edges,
            profile_edges,
            cells.pairs_reaching(threshold, where=f"lowest < {threshold}"),
        )
        pairs = scratch.checkpoint(
            reduce(
                DataFrame.union,
                (edges.select("target_key", "source_key") for edges in edge_sets),
            )
        )
        return pairs.union(
            self.for_targets(pairs.groupBy("target_key").agg(F.min("source_key")))
        )

    def _contenders(self, count: int) -> DataFrame:
        top_pairs = self._cells.best_pairs(count, self.min_confidence).drop("rank")
        if count == 1:
            return top_pairs
        lowest_keys = top_per_group(
            self.members("source"), ["source_profile"], ["source_key"], count, "copy"
        )
        return join_aggregates(
            top_pairs.withColumnRenamed("source_key", "source_profile"),
            lowest_keys,
            "source_profile",
        )
