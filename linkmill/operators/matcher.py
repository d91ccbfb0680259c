"""Matcher entry points: find all candidate pairs, or only the best ones, given two tables and a match spec."""

from collections.abc import Callable
from dataclasses import replace
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkmill.operators.candidates import Candidates
from linkmill.operators.crowds import DenseCandidates
from linkmill.operators.name_search import NameSearch
from linkmill.operators.rules import MatchSpec
from linkmill.operators.similarity_join import (
    ShardedJoin,
    SimilarityJoin,
    similar_texts,
)
from linkmill.sources import scratch

# Confidence thresholds for successive search passes, as fractions of the maximum possible confidence.
LEVELS = (0.95, 0.85, 0.76, 0.68, 0.60, 0.50)

# Candidates are dense if one name pair expands to more than CROWD_PAIRS record pairs, or if the total
# exceeds a baseline of USUAL_PAIRS per name pair by more than CROWD_PAIRS.
CROWD_PAIRS = 1_000_000
USUAL_PAIRS = 4


def find_candidates(
    targets: DataFrame,
    sources: DataFrame,
    spec: MatchSpec,
    min_confidence: Decimal | None = None,
    join: SimilarityJoin = similar_texts,
) -> Candidates:
    """Run the name search eagerly and return the candidate record pairs for ranking, counting or listing.

    Keys must be unique. The inputs are read more than once, so checkpoint those that are costly to compute.
    """
    min_confidence = _validate_min_confidence(min_confidence)
    return _listed(
        NameSearch.plan(targets, sources, spec, min_confidence, join), min_confidence
    )


def find_winners(
    targets: DataFrame,
    sources: DataFrame,
    spec: MatchSpec,
    min_confidence: Decimal | None = None,
    join: SimilarityJoin = similar_texts,
    first_search: list[Candidates] | None = None,
) -> DataFrame:
    """Return each target's best match, like :meth:`Candidates.winners`, without fully materialising a dense join.

    Pass an empty list as ``first_search`` to capture the first pass's candidates for reuse. They include all pairs
    from both tables at or above that pass's threshold, which may exceed ``min_confidence`` if the join is dense.
    """

    def select_matches(candidates: Candidates, is_last: bool) -> DataFrame:
        if first_search == []:
            candidates = candidates.scored_once()
            first_search.append(candidates)
        return _select_best_matches(candidates, is_last)

    return match_best_first(
        targets, sources, spec, min_confidence, select_matches, join
    )


def find_best_matches_per_spec(
    targets: DataFrame, sources: DataFrame, *specs: MatchSpec
) -> list[DataFrame]:
    """Return :func:`find_winners` results per spec. The specs must compare names identically to share a search."""
    if (
        len(
            {
                (spec.rules[0], spec.gate, spec.upper_source, spec.partition)
                for spec in specs
            }
        )
        != 1
    ):
        raise ValueError(
            "the specs must agree in their first rule, gate, source case and partition"
        )
    searches = [
        NameSearch.plan(targets, sources, spec, Decimal(0), similar_texts)
        for spec in specs
    ]
    if searches[0].pairs.is_dense():
        return [
            _match_by_confidence_level(
                targets, sources, spec, Decimal(0), _select_best_matches
            )
            for spec in specs
        ]
    candidates = _listed(searches[0], Decimal(0))
    return [replace(candidates, search=search).winners() for search in searches]


def find_leaders(
    targets: DataFrame,
    sources: DataFrame,
    spec: MatchSpec,
    count: int,
    min_confidence: Decimal | None = None,
) -> DataFrame:
    """Return each target's top matches, like :meth:`Candidates.leaders`, without fully materialising a dense join."""

    def select_top_candidates(candidates: Candidates, is_last: bool) -> DataFrame:
        top_k = candidates.leaders(count)
        return (
            top_k
            if is_last
            else top_k.join(
                top_k.filter(col("rank") == count), "target_key", "left_semi"
            )
        )

    return match_best_first(
        targets, sources, spec, min_confidence, select_top_candidates
    )


def find_top_candidates_until(
    targets: DataFrame,
    sources: DataFrame,
    spec: MatchSpec,
    min_confidence: Decimal,
    get_resolved_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Fetch progressively more top candidates per target until it is resolved or its candidates are exhausted.

    Use this when a constraint outside the match rules may reject the best candidate. ``get_resolved_keys``
    receives the current top candidates and returns the ``target_key`` of each target that needs no more.
    """
    result_dfs, count = [], 8
    while True:
        top_k, _ = scratch.materialize_with_count(
            find_leaders(targets, sources, spec, count, min_confidence)
        )
        keys_at_limit = top_k.filter(col("rank") == count).select("target_key")
        pending_keys, pending_count = scratch.materialize_with_count(
            keys_at_limit.join(get_resolved_keys(top_k), "target_key", "left_anti")
        )
        result_dfs.append(top_k.join(pending_keys, "target_key", "left_anti"))
        if not pending_count:
            return reduce(DataFrame.union, result_dfs)
        targets = targets.join(
            pending_keys.toDF(spec.target_key), spec.target_key, "left_semi"
        )
        count = 8 * count


def match_best_first(
    targets: DataFrame,
    sources: DataFrame,
    spec: MatchSpec,
    min_confidence: Decimal | None,
    settle: Callable[[Candidates, bool], DataFrame],
    join: SimilarityJoin = similar_texts,
    *,
    retires: tuple[str, ...] = ("target",),
) -> DataFrame:
    """Return the pairs selected by ``settle``. Lower-confidence pairs must never affect higher-confidence ones.

    If the similarity join is dense, search in passes with decreasing confidence thresholds. High thresholds require
    near-identical names, so they yield few pairs. Records matched in one pass are excluded from later passes on
    the sides named in ``retires``. The second argument to ``settle`` indicates whether this is the last pass.
    """
    min_confidence = _validate_min_confidence(min_confidence)
    search = NameSearch.plan(targets, sources, spec, min_confidence, join)
    if not search.pairs.is_dense():
        return settle(_listed(search, min_confidence), True)
    return _match_by_confidence_level(
        targets, sources, spec, min_confidence, settle, join, retires
    )


def find_best_and_resolved_matches(
    targets: DataFrame,
    sources: DataFrame,
    spec: MatchSpec,
    min_confidence: Decimal | None,
    settle: Callable[[Candidates, bool], DataFrame],
    retires: tuple[str, ...],
) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`find_winners` and :func:`match_best_first`, sharing a search unless it is dense."""
    min_confidence = _validate_min_confidence(min_confidence)
    search = NameSearch.plan(targets, sources, spec, min_confidence, similar_texts)
    if search.pairs.is_dense():
        match_by_level = partial(
            _match_by_confidence_level, targets, sources, spec, min_confidence
        )
        return match_by_level(_select_best_matches), match_by_level(
            settle, retires=retires
        )
    candidates = _listed(search, min_confidence)
    return candidates.winners(), settle(candidates, True)


def _select_best_matches(candidates: Candidates, _is_last: bool) -> DataFrame:
    return candidates.winners()


def _match_by_confidence_level(
    targets: DataFrame,
    sources: DataFrame,
    spec: MatchSpec,
    min_confidence: Decimal,
    settle: Callable[[Candidates, bool], DataFrame],
    join: SimilarityJoin = similar_texts,
    retires: tuple[str, ...] = ("target",),
) -> DataFrame:
    max_confidence = sum(rule.weight for rule in spec.rules)
    levels = [
        level
        for fraction in LEVELS
        if (level := Decimal(f"{fraction * max_confidence:.2f}")) > min_confidence
    ]
    match_dfs = []
    remaining = {"target": targets, "source": sources}
    for level in (*levels, min_confidence):
        pairs, _ = scratch.materialize_with_count(
            settle(
                find_candidates(*remaining.values(), spec, level, join),
                level == min_confidence,
            )
        )
        match_dfs.append(pairs)
        for side in retires:
            key = spec.target_key if side == "target" else spec.source_key
            remaining[side], _ = scratch.materialize_with_count(
                remaining[side].join(
                    pairs.select(f"{side}_key").toDF(key), key, "left_anti"
                )
            )
        if any(remaining[side].isEmpty() for side in retires):
            break
    return reduce(DataFrame.unionByName, match_dfs)


def _validate_min_confidence(min_confidence: Decimal | None) -> Decimal:
    min_confidence = Decimal(str(min_confidence or 0))
    if not 0 <= min_confidence <= 1:
        raise ValueError(
            f"the minimum confidence must lie from 0 to 1, not at {min_confidence}"
        )
    return min_confidence


def _listed(search: NameSearch, min_confidence: Decimal) -> Candidates:
    materialize = (
        scratch.store_alone
        if isinstance(search.pairs, ShardedJoin)
        else scratch.measure
    )
    name_pairs, stats = materialize(
        search.run(),
        pairs=expr("coalesce(sum(double(target_rows) * source_rows), 0)"),
        largest=expr("coalesce(max(double(target_rows) * source_rows), 0)"),
        bytes=expr(
            "coalesce(sum(96 + octet_length(concat(block, target_text, source_text))), 0)"
        ),
    )
    is_dense = (
        max(stats["largest"], stats["pairs"] - USUAL_PAIRS * stats["rows"])
        > CROWD_PAIRS
    )
    candidates_cls = DenseCandidates if is_dense else Candidates
    return candidates_cls(
        search, min_confidence, name_pairs, stats["bytes"], stats["pairs"]
    )
