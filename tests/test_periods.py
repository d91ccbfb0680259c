"""Tests for building validity periods with and without key skew."""

import random
from itertools import groupby

import pytest

from linkmill.operators import periods
from linkmill.sources.scratch import literal_table
from tests.comparison import collect_sorted_rows, count_shuffled_rows


@pytest.fixture
def numbered(monkeypatch):
    """Record the keys whose events go through distributed row numbering."""
    keys = set()
    original_with_position = periods.with_position
    monkeypatch.setattr(
        periods,
        "with_position",
        lambda *args: keys.update(collect_sorted_rows(args[0], "key"))
        or original_with_position(*args),
    )
    return keys


def test_events_without_key_skew_are_shuffled_once(spark, numbered):
    events_df = spark.range(3_000).selectExpr(
        "id DIV 3 AS key", "id % 3 AS at", "id % 3 DIV 2 AS state"
    )
    periods_df = periods.build_periods(events_df)
    assert (count_shuffled_rows(periods_df), numbered) == (3_000, set())
    assert collect_sorted_rows(periods_df) == [
        (key, *period)
        for key in range(1_000)
        for period in ((0, 2, 0), (2, periods.FOREVER, 1))
    ]


def test_build_periods_distributes_only_hot_keys_and_merges_unchanged_states(
    spark, monkeypatch, numbered
):
    monkeypatch.setattr(periods, "BUSY_EVENTS", 100)
    monkeypatch.setattr(periods, "BUSY_STRIDE", 2)
    rng = random.Random(5)
    events = [(None, ts, "a") for ts in (1, 2)]
    expected = [(None, ts, periods.FOREVER, "a") for ts in (1, 2)]
    for key, event_count in (("busy", 500), ("lone", 1), ("quiet", 30)):
        key_events = [
            (key, ts, rng.choice(["a", "b", None])) for ts in range(event_count)
        ]
        state_changes = [
            next(group) for _, group in groupby(key_events, lambda event: event[2])
        ]
        end_times = [*(ts for _, ts, _ in state_changes[1:]), periods.FOREVER]
        events += key_events
        expected += [
            (key, start, end, state)
            for (_, start, state), end in zip(state_changes, end_times)
            if state
        ]
    rng.shuffle(events)
    assert (
        collect_sorted_rows(
            periods.build_periods(
                literal_table(spark, events, "key string, at bigint, state string")
            )
        )
        == expected
    )
    assert numbered == {("busy",)}
