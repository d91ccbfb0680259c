"""Tests for exporting, ingesting and sampling filings."""

import csv
import json
from pathlib import Path

import pytest

from linkmill import TableStore
from linkmill.plans import filings
from linkmill.sources import filing_csv
from linkmill.sources.schemas import COMPANIES, FILING_COLUMNS, FILINGS, LINKS, PERMITS
from tests import odd_tables
from tests.comparison import collect_sorted_rows


def as_exported(row):
    return tuple(
        (row.get(name) or "").replace("\r", " ").replace("\n", " ")
        for name in FILING_COLUMNS
    )


def read_csv_folder(directory):
    """Read all CSV records in filename order, checking each file's header and trailing newline."""
    records = []
    for path in sorted(Path(directory).glob("*.csv")):
        header, *lines, trailing_text = path.read_bytes().decode().split("\n")
        assert (header, trailing_text) == (filing_csv.HEADER, "")
        records += map(tuple, csv.reader(lines))
    return records


def write_files(directory, files, line_end="\n"):
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(directory)


def test_csv_export_round_trips(spark, odd_dir, store_dir):
    filings.filings_csv_export(spark, odd_dir, store_dir)
    csv_dir = TableStore(spark, odd_dir, store_dir).note(filings.FILINGS_CSV)
    expected = sorted(map(as_exported, odd_tables.FILINGS))
    assert sorted(read_csv_folder(csv_dir)) == expected
    assert (
        collect_sorted_rows(
            filings.filings_csv_load(spark, odd_dir, csv_dir=csv_dir), *FILING_COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_load_matches_landing_table_and_quarantines_malformed_lines(
    spark, odd_dir, store_dir, tmp_path, line_end
):
    csv_dir = write_files(tmp_path / "csv", odd_tables.CSV_FILES, line_end)
    loaded_df = filings.filings_csv_load(spark, odd_dir, store_dir, csv_dir=csv_dir)
    assert collect_sorted_rows(loaded_df, *FILING_COLUMNS) == collect_sorted_rows(
        filings.filings_csv_load(spark, odd_dir), *FILING_COLUMNS
    )
    store = TableStore(spark, odd_dir, store_dir)
    rejected_lines = {
        Path(name).stem: line_number
        for name, line_number, _ in collect_sorted_rows(
            store.read(filings.REJECTED_LINES)
        )
    }
    assert store.note("staged_rows") == 6
    assert rejected_lines == {
        "seven": 3,
        **dict.fromkeys(
            [
                "nine",
                "open_quote",
                "inner_quote",
                "after_quote",
                "empty_line",
                "inner_return",
            ],
            2,
        ),
    }


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    csv_dir = write_files(
        tmp_path, {name: map(str, range(1, 1501)) for name in ("a.csv", "b.csv")}
    )
    lines_df = filing_csv.read_lines(session, csv_dir)
    assert collect_sorted_rows(lines_df, "line_number", "csv_line") == sorted(
        [(n, str(n)) for n in range(1, 1501)] * 2
    )


def test_download_to_csv_writes_only_complete_downloads_and_reports_failures(
    spark, odd_dir, store_dir
):
    filings.filings_download_to_csv(spark, odd_dir, store_dir)
    store = TableStore(spark, odd_dir, store_dir)
    (partition_dir,) = Path(store.note(filings.DOWNLOAD_CSV)).glob("download_id=*")
    expected_records = [odd_tables.FILINGS[7], {"filing_id": "10", "zip_code": "7"}, {}]
    assert (partition_dir.name, read_csv_folder(partition_dir)) == (
        "download_id=1",
        list(map(as_exported, expected_records)),
    )
    assert collect_sorted_rows(
        store.read(filings.FAILED_DOWNLOADS), "download_id", "outcome", "reason"
    ) == [
        (2, "bad_body", "page 1 is unusable"),
        (3, "http_error", "page 1 is unusable"),
        (4, "missing_page", "the pages are not numbered from 1 without gaps"),
        (5, "too_few", "1 records, but 2 requested"),
        (7, "http_error", "page 1 is unusable"),
    ]


def test_json_ingest_stages_valid_pages_and_quarantines_invalid_pages(
    spark, data, store_dir, tmp_path
):
    pages = {
        "4/1.json": json.dumps([{"filing_id": 7}], indent=2).splitlines(),
        "4/2.json": ['{"error": 1}'],
    }
    staged_df = filings.filings_json_ingest(
        spark, data.path, store_dir, pages_dir=write_files(tmp_path / "pages", pages)
    )
    rejected_df = TableStore(spark, data.path, store_dir).read(
        filings.REJECTED_RESPONSES
    )
    assert collect_sorted_rows(
        staged_df, "download_id", "page_number", "record_number", "filing_id"
    ) == [(4, 1, 1, "7")]
    assert collect_sorted_rows(rejected_df, "page_number", "problem", "body") == [
        (2, "bad_body", '{"error": 1}\n')
    ]


def test_undersized_sample_is_not_published(spark, odd_dir, store_dir):
    filings.filings_ordered_sample(spark, odd_dir, store_dir, sample_size=17)
    store = TableStore(spark, odd_dir, store_dir)
    assert not store.exists(filings.SAMPLE)
    assert (
        store.note("sample_failure")
        == "the sample needs 17 rows, but only 16 are staged"
    )
    with pytest.raises(ValueError, match="17 rows, but only 16"):
        filings.filings_ordered_sample(spark, odd_dir, sample_size=17, strict=True)
    with pytest.raises(ValueError, match="at least 1"):
        filings.filings_ordered_sample(spark, odd_dir, sample_size=0)


def test_complete_sample_is_published_in_lexicographic_order(spark, odd_dir, store_dir):
    filings.filings_ordered_sample(spark, odd_dir, store_dir, sample_size=2)
    sample_df = TableStore(spark, odd_dir, store_dir).read(filings.SAMPLE)
    assert collect_sorted_rows(
        sample_df, "sample_rank", "filing_id", "record_type"
    ) == [(1, "", "parent"), (2, "10", "Affiliate")]
