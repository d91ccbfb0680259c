"""Validity periods built from state-change events. Times are epoch microseconds stored as bigints."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    lag,
    lead,
    timestamp_micros,
    when,
)

from linkmill.operators.ranking import with_position
from linkmill.sources import scratch

# Sentinel values for an unbounded start and end.
EVER, FOREVER = -(2**63) + 1, 2**63 - 1

# A key with more events than this is a hot key, too large for one task. Hot keys are detected by sampling one event
# in BUSY_STRIDE.
BUSY_EVENTS = 10_000
BUSY_STRIDE = 100


def build_periods(events: DataFrame) -> DataFrame:
    """Return the maximal periods ``[valid_from, valid_to)`` in which a ``key`` has a constant ``state``.

    ``events`` must have at most one row per ``key`` and time ``at``, holding the new state, or null for no state.
    """
    events = scratch.checkpoint(events)
    sample_counts = (
        events.filter(f"pmod(xxhash64(key, at), {BUSY_STRIDE}) = 0")
        .groupBy("key")
        .count()
    )
    hot_keys, metrics = scratch.measure(
        sample_counts.filter(f"count * {BUSY_STRIDE} > {BUSY_EVENTS}").selectExpr(
            "key AS busy_key"
        )
    )
    if not metrics["rows"]:
        return _events_to_periods(events, _with_adjacent_event)
    regular_events, skewed_events = (
        events.join(broadcast(hot_keys), expr("key <=> busy_key"), how)
        for how in ("anti", "semi")
    )
    return _events_to_periods(regular_events, _with_adjacent_event).union(
        _events_to_periods(skewed_events, _with_adjacent_event_across_partitions)
    )


def merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge adjacent periods with the same key and state. A key's periods must not overlap."""
    boundaries_expr = "inline(array(struct(valid_from AS at, state), struct(valid_to AS at, NULL AS state)))"
    return build_periods(
        periods.selectExpr("key", boundaries_expr)
        .groupBy("key", "at")
        .agg(F.max("state").alias("state"))
    )


def as_timestamp(time_col: str) -> Column:
    """Convert a microsecond column to a timestamp, mapping the unbounded sentinels to null."""
    return when(~col(time_col).isin(EVER, FOREVER), timestamp_micros(time_col)).alias(
        time_col
    )


def _events_to_periods(
    events: DataFrame, with_adjacent_event: Callable[[DataFrame, int, str], DataFrame]
) -> DataFrame:
    changes = (
        with_adjacent_event(events, -1, "state")
        .filter("NOT state <=> neighbour")
        .drop("neighbour")
    )
    return (
        with_adjacent_event(changes, 1, "at")
        .filter("state IS NOT NULL")
        .selectExpr(
            "key",
            "at AS valid_from",
            f"coalesce(neighbour, {FOREVER}L) AS valid_to",
            "state",
        )
    )


def _with_adjacent_event(events: DataFrame, step: int, column: str) -> DataFrame:
    """Add ``column`` from the key's previous or next event as ``neighbour``, which is null for null keys."""
    adjacent_value = (lead if step > 0 else lag)(column).over(
        Window.partitionBy("key").orderBy("at")
    )
    return events.withColumn("neighbour", when(isnotnull("key"), adjacent_value))


def _with_adjacent_event_across_partitions(
    events: DataFrame, step: int, column: str
) -> DataFrame:
    """Compute :func:`_with_adjacent_event` with a self-join, as a window would send each hot key to a single task."""
    numbered = with_position(events, ["key", "at"], "position")
    adjacent_events = numbered.selectExpr(
        "key", f"position - ({step}) AS position", f"{column} AS neighbour"
    )
    return numbered.join(adjacent_events, ["key", "position"], "left").drop("position")
