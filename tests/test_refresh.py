"""Tests for the state of the table store after install and refresh."""

import json
import uuid
from decimal import Decimal

import pyarrow as pa
import pytest

from linkmill import TableStore, install, refresh_in_batches
from linkmill.operators.constraints import ConstraintError
from linkmill.operators.rules import PERMIT_SPEC
from linkmill.plans import batches, registry
from linkmill.sources import schemas
from linkmill.sources.schemas import (
    COMPANIES,
    COMPANY_CHANGES,
    LINKS,
    PERMIT_CHANGES,
    PERMITS,
    SUMMARY_COLUMNS,
)
from tests import odd_tables, worked_example
from tests.comparison import collect_sorted_rows
from tests.tables import make_arrow_table, at, company, permit

PAIR_COLUMNS = ("company_id", "source_record_id", "match_confidence")
EXPECTED_LINKS = [
    ("a", "p1", Decimal("1.00")),
    ("b", "p1", Decimal("0.85")),
    ("c", "p3", Decimal("0.65")),
]
DEFAULT_THRESHOLD = Decimal("0.60")


@pytest.fixture
def store(spark, data, store_dir):
    companies = make_arrow_table(COMPANIES, worked_example.COMPANIES)
    data.land_arrow(
        COMPANIES, companies.append_column("owner", pa.array(list("rstuvwxyz")))
    )
    data.land(PERMITS, worked_example.PERMITS)
    data.land(LINKS, worked_example.LINKS)
    return TableStore(spark, data.path, store_dir)


@pytest.fixture
def passes(monkeypatch):
    """Record the company IDs processed by a batched refresh, as one concatenated string per pass."""
    ids_per_pass = []
    original_best_matches = batches.best_matches

    def spy_best_matches(companies_df, *args, **kwargs):
        ids_per_pass.append(
            "".join(key for (key,) in collect_sorted_rows(companies_df, "id"))
        )
        return original_best_matches(companies_df, *args, **kwargs)

    monkeypatch.setattr(batches, "best_matches", spy_best_matches)
    return ids_per_pass


def reopen_store(store):
    return TableStore(store.spark, store.data_dir, store.store_dir)


@pytest.mark.parametrize("count", [60, 600])
def test_pass_count_does_not_grow_with_batch_count(spark, data, monkeypatch, count):
    data.land(COMPANIES, [company(f"c{n}", "Owl") for n in range(count)])
    data.land(PERMITS, worked_example.PERMITS)
    pass_boundaries = []

    def stub_match_through(_store, progress, last_batch, _min_confidence):
        pass_boundaries.append(last_batch)
        return progress._replace(batches_processed=last_batch)

    monkeypatch.setattr(batches, "_match_through", stub_match_through)
    refresh_in_batches(
        TableStore(spark, data.path), DEFAULT_THRESHOLD, 1, stop_after=count
    )
    assert pass_boundaries == [count // 3, 2 * count // 3, count]


def test_batch_count_includes_unnamed_companies(spark, data):
    data.land(
        COMPANIES, [worked_example.COMPANIES[0], company("x", ""), company("y", None)]
    )
    data.land(PERMITS, worked_example.PERMITS)
    report_df = batches.refresh_batched(spark, data.path, batch_size=1)
    assert collect_sorted_rows(report_df) == [
        (1, 1, "a", "a", 1, 1),
        (2, 0, None, None, 0, 1),
        (3, 0, None, None, 0, 1),
    ]


def test_rejects_batch_size_below_one(store):
    with pytest.raises(ValueError, match="at least 1"):
        refresh_in_batches(store, Decimal("0.60"), 0)


def test_install_adds_missing_tables_and_columns_idempotently(spark, data):
    companies = make_arrow_table(COMPANIES, worked_example.COMPANIES[5:7])
    data.land_arrow(
        COMPANIES, companies.drop_columns(["has_revenue_data", "enrichment_count"])
    )
    data.land(PERMITS, worked_example.PERMITS)
    store = TableStore(spark, data.path)
    install(store)
    install(store)
    assert store.release_number == 1
    assert store.read(LINKS).isEmpty()
    summaries = collect_sorted_rows(store.read(COMPANIES), *SUMMARY_COLUMNS)
    assert summaries == [
        (False, None, 0, None),
        (False, Decimal(7), 0, Decimal("0.65")),
    ]
    assert registry.resolve_runnable_sources(store) == (
        {"tabc_permits": (schemas.PERMIT_TABLE, PERMIT_SPEC)},
        {},
    )


def test_skipped_sources_include_reason(spark, odd_dir):
    runnable, skipped = registry.resolve_runnable_sources(TableStore(spark, odd_dir))
    assert sorted(runnable) == ["sales_tax_permits", "tabc_permits"]
    assert len(runnable) + len(skipped) == len(odd_tables.REGISTRY)
    assert skipped["undecided"] == "the source is not active"
    assert skipped["overweight"] == "weights must total at most 1"
    assert (
        skipped["not_text"]
        == "total_receipts is not a text column of sales_tax_permits_raw"
    )
