"""Backfill permit link history from the change tables without replaying changes sequentially."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from linkmill.functions.confidence import MIN_CONFIDENCE
from linkmill.operators.changes import DELETE
from linkmill.operators.matcher import find_top_candidates_until
from linkmill.operators.periods import (
    EVER,
    as_timestamp,
    merge_adjacent_periods,
    build_periods,
)
from linkmill.operators.rules import PERMIT_SPEC
from linkmill.operators.skew import tiled_join
from linkmill.sources import scratch
from linkmill.sources.schemas import (
    COMPANIES,
    COMPANY_CHANGES,
    COMPANY_FIELDS,
    IN_SCOPE,
    PERMIT_CHANGES,
    PERMIT_FIELDS,
    PERMIT_KEY,
    PERMITS,
)
from linkmill.sources.store import TableStore

LINK_HISTORY = "link_history"
TILE_ROWS = 2_000


def link_history_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
) -> DataFrame:
    """Publish the SCD Type 2 history of each company's permit, confidence and receipts.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; a null bound means before the first change or after
    the last. All company versions are matched against all permit versions at once. A company's link at any
    point in time is its best candidate valid at that time.
    """
    store = TableStore(spark, data_dir, store_dir)
    company_tables = store.read(COMPANIES), store.read(
        COMPANY_CHANGES
    ).withColumnRenamed("company_id", "id")
    permit_tables = store.read(PERMITS), store.read(PERMIT_CHANGES)
    companies = _build_version_history(
        *company_tables,
        "id",
        when(expr(f"{IN_SCOPE} IS NOT FALSE"), struct(*COMPANY_FIELDS)),
    )
    # Version receipts separately: they change far more often than names and do not affect matching.
    permits = _build_version_history(*permit_tables, PERMIT_KEY, struct(*PERMIT_FIELDS))
    receipts = _build_version_history(
        *permit_tables, PERMIT_KEY, struct("total_receipts")
    )

    spec = replace(PERMIT_SPEC, target_key="version", source_key="version")
    top_candidates = find_top_candidates_until(
        companies, permits, spec, min_confidence, _find_continuously_linked
    )
    links = scratch.checkpoint(
        _split_validity_intervals(top_candidates).filter("permit_number IS NOT NULL")
    )
    receipts = receipts.withColumn("permit_number", col("version.key"))
    periods = (
        tiled_join(
            links,
            receipts,
            ["permit_number"],
            "struct(target_key, start)",
            "version",
            TILE_ROWS,
        )
        .selectExpr(
            "target_key.key",
            "greatest(start, version.valid_from) AS valid_from",
            "least(end, version.valid_to) AS valid_to",
            "struct(permit_number, confidence, total_receipts) AS state",
        )
        .filter("valid_from < valid_to")
    )
    history = merge_adjacent_periods(periods).select(
        col("key").alias("company_id"),
        as_timestamp("valid_from"),
        as_timestamp("valid_to"),
        "state.*",
    )
    return store.publish(LINK_HISTORY, history)


def _build_version_history(
    table: DataFrame, changes: DataFrame, key: str, state: Column
) -> DataFrame:
    """Return each row's ``state`` fields over time, identified by a ``version`` struct that sorts by key first."""
    latest_state = max_by(when(col("change_kind") != DELETE, state), "change_id")
    change_events = changes.groupBy(key, unix_micros("changed_at")).agg(latest_state)
    events = (
        table.select(key, lit(EVER), state)
        .union(change_events)
        .toDF("key", "at", "state")
    )
    return scratch.checkpoint(
        build_periods(events).selectExpr(
            "struct(key, valid_from, valid_to) AS version", "state.*"
        )
    )


def _split_validity_intervals(leaders: DataFrame) -> DataFrame:
    """Split each company version at its candidates' validity boundaries and pick the best valid one per interval."""
    boundaries_expr = """array_sort(array_distinct(filter(
        concat(leaders.valid_from, leaders.valid_to, array(target_key.valid_from, target_key.valid_to)),
        time -> time >= target_key.valid_from AND time <= target_key.valid_to))) AS cuts"""
    best_candidate_expr = "get(filter(leaders, it -> it.valid_from <= start AND start < it.valid_to), 0) AS best"
    return (
        leaders.groupBy("target_key")
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, confidence, source_key.*))) AS leaders"
            )
        )
        .selectExpr("*", boundaries_expr)
        .selectExpr(
            "*", "inline(arrays_zip(cuts, slice(cuts, 2, size(cuts)))) AS (start, end)"
        )
        .filter("end IS NOT NULL")
        .selectExpr("target_key", "start", "end", best_candidate_expr)
        .selectExpr(
            "target_key", "start", "end", "best.key AS permit_number", "best.confidence"
        )
    )


def _find_continuously_linked(leaders: DataFrame) -> DataFrame:
    gap_counts = (
        _split_validity_intervals(leaders)
        .groupBy("target_key")
        .agg(count_if(isnull("permit_number")).alias("gaps"))
    )
    return gap_counts.filter("gaps = 0")
