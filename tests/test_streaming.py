"""Tests that streaming jobs produce the same result regardless of batching, arrival order and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linkmill import TableStore
from linkmill.sources import files, scratch
from linkmill.sources.schemas import (
    COMPANY_CHANGES,
    FILING_PAGES,
    FILINGS,
    LINKS,
    PERMIT_CHANGES,
    PERMITS,
)
from linkmill.streaming import filings, links, new_companies, runner
from tests import odd_tables
from tests.comparison import assert_matches_sql, collect_sorted_rows, get_reference_sql
from tests.tables import at, make_filing, frame

STREAMED_TABLES = {
    filings.stream_filings_dedup: [FILINGS],
    filings.stream_filing_pages_ingest: [FILING_PAGES],
    links.stream_daily_link_quality: [LINKS],
    links.stream_company_link_upkeep: [COMPANY_CHANGES],
    links.stream_permit_rematch: [PERMIT_CHANGES],
    new_companies.stream_new_company_match: [COMPANY_CHANGES],
    new_companies.stream_new_company_permit_pairs: [COMPANY_CHANGES, PERMIT_CHANGES],
}


def split_into_thirds(rows):
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def get_rows_in_arrival_order(table_name):
    """Return a table's rows in random order, except for change feeds, which already have late and duplicate rows."""
    rows = odd_tables.TABLES[table_name]
    return (
        rows
        if table_name in (COMPANY_CHANGES, PERMIT_CHANGES)
        else random.Random(5).sample(rows, len(rows))
    )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_restarted_for_each_increment_matches_batch_result(
    spark, data, store_dir, job
):
    streamed_tables = STREAMED_TABLES[job]
    for table_name in odd_tables.TABLES.keys() - streamed_tables:
        data.land(table_name, odd_tables.TABLES[table_name])
    for batch_index in range(3):
        for table_name in streamed_tables:
            data.land(
                table_name,
                split_into_thirds(get_rows_in_arrival_order(table_name))[batch_index],
            )
        assert_matches_sql(
            job(spark, data.path, store_dir), get_reference_sql(job), data.path
        )


@pytest.mark.parametrize(
    "job", [links.stream_company_link_upkeep, new_companies.stream_new_company_match]
)
def test_micro_batches_reuse_index_and_clean_up_scratch_files(
    spark, data, store_dir, monkeypatch, job
):
    monkeypatch.setattr(runner, "FILES_PER_BATCH", 1)
    for table_name in (PERMITS, LINKS):
        data.land(table_name, odd_tables.TABLES[table_name])
    for batch in split_into_thirds(odd_tables.COMPANY_CHANGES):
        data.land(COMPANY_CHANGES, batch)
    scratch_dir = Path(scratch.checkpoint_dir(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    assert_matches_sql(
        job(spark, data.path, store_dir), get_reference_sql(job), data.path
    )
    assert len(list(Path(store_dir, "permit_name_index_postings").iterdir())) == 1
    assert set(scratch_dir.iterdir()) <= paths_before


def test_employers_are_derived_from_staged_filings(spark, worked_dir, store_dir):
    TableStore(spark, worked_dir, store_dir).publish(
        FILINGS, frame(spark, FILINGS, [make_filing("7", "Parent", "Ram")])
    )
    assert collect_sorted_rows(
        filings.stream_filings_dedup(spark, worked_dir, store_dir), "company_name"
    ) == [("Ram",)]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, data, store_dir, monkeypatch, published
):
    job = filings.stream_filing_pages_ingest
    original_create_text = files.create_text
    monkeypatch.setattr(runner, "FILES_PER_BATCH", 1)
    data.land(FILING_PAGES, odd_tables.RESPONSES[::2])
    data.land(FILING_PAGES, odd_tables.RESPONSES[1::2])

    def simulate_crash(*args):
        if published:
            original_create_text(*args)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(files, "create_text", simulate_crash)
        job(spark, data.path, store_dir)
    assert_matches_sql(
        job(spark, data.path, store_dir), get_reference_sql(job), data.path
    )
    rejected_df = TableStore(spark, data.path, store_dir).read(
        filings.REJECTED_RESPONSES
    )
    assert [key for (key,) in collect_sorted_rows(rejected_df, "response_id")] == [
        3,
        6,
        7,
        9,
        10,
        11,
        12,
        13,
        18,
    ]


def test_link_maintenance_preserves_links_of_unchanged_companies(
    spark, odd_dir, store_dir
):
    links.stream_company_link_upkeep(spark, odd_dir, store_dir)
    links_before, links_after = (
        collect_sorted_rows(
            store.read(LINKS).join(
                store.read(COMPANY_CHANGES), "company_id", "left_anti"
            )
        )
        for store in (TableStore(spark, odd_dir), TableStore(spark, odd_dir, store_dir))
    )
    assert links_before == links_after != []


def test_accepted_registrations_are_stored_as_links_with_evidence(
    spark, odd_dir, store_dir
):
    new_companies.stream_new_company_match(spark, odd_dir, store_dir)
    (stored_link,) = (
        TableStore(spark, odd_dir, store_dir)
        .read(new_companies.NEW_COMPANY_LINKS)
        .collect()
    )
    assert (stored_link.company_id, stored_link.source_record_id) == ("new", "P10")
    assert '"total_receipts":9999999999999.99' in stored_link.match_details
