"""Greedy one-to-one assignment of targets to sources.

The result is equivalent to scanning all pairs by descending confidence, then target key, then source key, and
accepting a pair when both its records are unassigned. Pairs affect each other only within a connected component,
so each component is scanned sequentially and components run in parallel. For a large component, only the
highest-confidence pairs are scanned; their assignments eliminate most other pairs, and the rest go to the next
iteration. When too many pairs tie even for that, as with duplicate records, distributed steps assign all mutual
best pairs, which no competing pair can outrank.
"""

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, xxhash64

from linkmill.operators.candidates import Candidates
from linkmill.operators.components import connected_components
from linkmill.operators.ranking import top_per_group, with_position
from linkmill.operators.skew import join_aggregates, task_count
from linkmill.sources import scratch

# Maximum number of record pairs per component that a task scans sequentially.
MAX_WALKED_PAIRS = 1_000_000

# Maximum number of distributed steps over tied pairs before the components are recomputed.
STEPS_BETWEEN_WALKS = 4

EDGES_PER_TASK = 2_000_000

SIDES = ("target", "source")


def assign_one_to_one(candidates: Candidates) -> DataFrame:
    """Return the assigned pairs as ``target_key``, ``source_key`` and ``confidence``."""
    edges = candidates.profile_pairs.selectExpr(
        "target_key AS target_profile",
        "source_key AS source_profile",
        "confidence",
        "target_copies",
        "source_copies",
    )
    unassigned = {side: candidates.members(side) for side in SIDES}
    assignments = []

    def add_assignments(pairs: DataFrame) -> int:
        pairs, count = scratch.materialize_with_count(pairs)
        assignments.append(pairs)
        for side in SIDES:
            unassigned[side], _ = scratch.materialize_with_count(
                unassigned[side].join(pairs, f"{side}_key", "left_anti")
            )
        return count

    while True:
        edges, edge_counts = scratch.measure(
            _with_scheduling_flags(*scratch.materialize_with_count(edges)),
            waiting=count_if(~col("is_walked")),
            tied=count_if("is_tied"),
        )
        greedy_pairs = _assign_greedily(edges.where("is_walked"), unassigned)
        if not edge_counts["waiting"]:
            return reduce(DataFrame.unionByName, assignments, greedy_pairs)
        add_assignments(greedy_pairs)
        edges = edges.where("NOT is_walked").select(
            "target_profile", "source_profile", "confidence"
        )
        unassigned.update(
            {
                side: _rank_within_profiles(records, edges, side)
                for side, records in unassigned.items()
            }
        )
        for _ in range(STEPS_BETWEEN_WALKS if edge_counts["tied"] else 0):
            if not add_assignments(
                _find_mutual_best_pairs(
                    _with_first_unassigned(edges, unassigned), unassigned
                )
            ):
                break
        edges = _with_first_unassigned(edges, unassigned)


def _with_scheduling_flags(edges: DataFrame, edge_count: int) -> DataFrame:
    """Add each edge's ``component`` and scheduling flags.

    ``is_walked`` marks edges to scan in this iteration. ``is_tied`` marks edges at the component's highest
    confidence when too many pairs tie there to be scanned.
    """
    # Node ids are hashes. A collision is harmless because it only merges two components.
    edges = edges.withColumn("node", xxhash64("target_profile"))
    hubs = edges.groupBy("source_profile").agg(F.min("node").alias("hub"))
    labels = connected_components(
        join_aggregates(edges, hubs, "source_profile").select("node", "hub")
    )
    edges = join_aggregates(edges, labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    scheduling_flags = (
        edges.groupBy("component", "confidence")
        .agg(expr("sum(double(target_copies) * source_copies) AS pairs"))
        .selectExpr(
            "*",
            "sum(pairs) OVER (PARTITION BY component ORDER BY confidence DESC) AS so_far",
        )
        .selectExpr(
            "component",
            "confidence",
            f"so_far <= {MAX_WALKED_PAIRS} AS is_walked",
            "NOT is_walked AND so_far = pairs AS is_tied",
        )
    )
    num_partitions = task_count(edges.sparkSession, edge_count, EDGES_PER_TASK)
    return join_aggregates(
        edges, scheduling_flags, ["component", "confidence"]
    ).repartition(num_partitions)


def _assign_greedily(edges: DataFrame, unassigned: dict[str, DataFrame]) -> DataFrame:
    """Assign each component's record pairs in sorted order, keeping state for only one component at a time."""

    def assign_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_component = None
        assigned_targets = set()
        assigned_sources = set()
        for batch in batches:
            selected_indices = []
            for row_idx, (component, target, source) in enumerate(
                zip(batch.component, batch.target_key, batch.source_key)
            ):
                if component != current_component:
                    current_component = component
                    assigned_targets = set()
                    assigned_sources = set()
                if target not in assigned_targets and source not in assigned_sources:
                    assigned_targets.add(target)
                    assigned_sources.add(source)
                    selected_indices.append(row_idx)
            yield batch.iloc[selected_indices]

    pairs = (
        edges.join(unassigned["target"], "target_profile")
        .join(unassigned["source"], "source_profile")
        .select("component", "target_key", "source_key", "confidence")
        .repartition("component")
        .sortWithinPartitions(
            "component", desc("confidence"), "target_key", "source_key"
        )
    )
    return pairs.mapInPandas(assign_partition, pairs.schema).drop("component")


def _rank_within_profiles(records: DataFrame, edges: DataFrame, side: str) -> DataFrame:
    """Keep the side's records that have an edge and number them consecutively per profile as ``<side>_place``."""
    profile_col = f"{side}_profile"
    key_col = f"{side}_key"
    records_with_edges = join_aggregates(
        records.select(profile_col, key_col),
        edges.select(profile_col).distinct(),
        profile_col,
        "left_semi",
    )
    return with_position(records_with_edges, [profile_col, key_col], f"{side}_place")


def _with_first_unassigned(
    edges: DataFrame, unassigned: dict[str, DataFrame]
) -> DataFrame:
    """Keep the edges that have unassigned records on both sides.

    Adds the count of those records (``<side>_copies``), their lowest key (``<side>_head``) and its position
    (``<side>_start``).
    """
    for side in SIDES:
        profile_stats = (
            unassigned[side]
            .groupBy(f"{side}_profile")
            .agg(
                F.count("*").alias(f"{side}_copies"),
                F.min(f"{side}_key").alias(f"{side}_head"),
                F.min(f"{side}_place").alias(f"{side}_start"),
            )
        )
        edges = join_aggregates(edges, profile_stats, f"{side}_profile")
    return edges


def _select_best_edges(edges: DataFrame, side: str, other_side: str) -> DataFrame:
    """Return the best edge per profile on ``side``, with any tied runner-up's lowest key as ``<other_side>_rival``."""
    profile_col = f"{side}_profile"
    top_two = top_per_group(
        edges, [profile_col], [desc("confidence"), f"{other_side}_head"], 2, "rank"
    )
    best_edge = expr(
        f"min_by(struct({other_side}_profile, {other_side}_start, confidence), rank) AS best"
    )
    runner_up_key = expr(
        f"if(count(*) = 2 AND min(confidence) = max(confidence), max({other_side}_head), NULL) AS rival"
    )
    return (
        top_two.groupBy(profile_col)
        .agg(best_edge, runner_up_key)
        .selectExpr(profile_col, "best.*", f"rival AS {other_side}_rival")
    )


def _find_mutual_best_pairs(
    edges: DataFrame, unassigned: dict[str, DataFrame]
) -> DataFrame:
    """Return the record pairs that no competing pair can outrank.

    When two profiles are each other's best match, their unassigned records are paired in key order until
    either side passes the lowest key of a runner-up with the same confidence.
    """
    edges = scratch.checkpoint(edges)
    best_by_target = _select_best_edges(edges, "target", "source")
    best_by_source = _select_best_edges(edges, "source", "target")
    mutual_best = scratch.checkpoint(
        best_by_target.join(
            best_by_source, ["target_profile", "source_profile", "confidence"]
        )
    )
    ranked_records = [
        join_aggregates(unassigned[side], mutual_best, f"{side}_profile")
        .where(f"{side}_rival IS NULL OR {side}_key < {side}_rival")
        .selectExpr(
            "target_profile",
            "confidence",
            f"{side}_key",
            f"{side}_place - {side}_start AS turn",
        )
        for side in SIDES
    ]
    pairs = ranked_records[0].join(
        ranked_records[1], ["target_profile", "turn", "confidence"]
    )
    return pairs.select("target_key", "source_key", "confidence")
