"""Jobs that ingest public filings into the staging table, audit them and export them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    nullif,
    when,
)

from linkmill.functions.ordering import nulls_last
from linkmill.functions.text import city_key, is_non_empty, parse_date_prefix
from linkmill.operators.filings import PARENT
from linkmill.operators.ranking import top_n_rows, with_running_total
from linkmill.operators.skew import join_aggregates, repartition_small_scan
from linkmill.sources import filing_csv, filing_pages, scratch
from linkmill.sources.schemas import (
    FILING_COLUMNS,
    FILING_CSV_LINES,
    FILING_PAGES,
    FILINGS,
)
from linkmill.sources.store import Release, TableStore

log = logging.getLogger(__name__)

REJECTED_RESPONSES = "rejected_filing_responses"
REJECTED_LINES = "rejected_filing_lines"
FAILED_DOWNLOADS = "failed_downloads"
DOWNLOAD_CSV = "download_csv"
FILINGS_CSV = "filings_csv"
SAMPLE = "filing_sample"


def _load_parsed_responses(
    store: TableStore, pages_dir: str | None = None
) -> DataFrame:
    responses = (
        filing_pages.read_page_files(store.spark, pages_dir)
        if pages_dir
        else store.read(FILING_PAGES)
    )
    return filing_pages.parse_responses(repartition_small_scan(responses))


def filings_json_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pages_dir: str | None = None,
) -> DataFrame:
    """Stage the records from each page's latest valid response and quarantine invalid responses with a reason.

    Reads the raw responses table, or ``<download id>/<page number>.json`` files under ``pages_dir`` if given.
    """
    store = TableStore(spark, data_dir, store_dir)
    parsed = scratch.checkpoint(_load_parsed_responses(store, pages_dir))
    with store.release() as release:
        records = filing_pages.extract_page_records(
            parsed, filing_pages.deduplicate_page_responses(parsed)
        )
        release.set_note("staged_rows", release.overwrite(FILINGS, records))
        release.overwrite(
            REJECTED_RESPONSES, filing_pages.find_rejected_responses(parsed)
        )
    return store.read(FILINGS)


def download_completeness_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report whether each paginated download is complete and, if not, why it must be retried."""
    parsed = _load_parsed_responses(TableStore(spark, data_dir, store_dir))
    return filing_pages.summarise_downloads(
        filing_pages.deduplicate_page_responses(parsed)
    )


def filings_download_to_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each complete download as CSV, truncated to the requested row count, and report failed downloads.

    Each download has its own directory, where file name order preserves record order. Returns the CSV lines.
    """
    store = TableStore(spark, data_dir, store_dir)
    parsed = scratch.checkpoint(_load_parsed_responses(store))
    pages = scratch.checkpoint(filing_pages.deduplicate_page_responses(parsed))
    outcomes = filing_pages.summarise_downloads(pages)
    complete_pages = join_aggregates(
        pages,
        outcomes.filter("outcome = 'complete'").select("download_id", "requested"),
        "download_id",
    )
    complete_pages = with_running_total(
        complete_pages, ["download_id"], "page_number", "record_count", "records_so_far"
    )
    records = scratch.checkpoint(
        filing_pages.extract_page_records(
            parsed, complete_pages, "requested", "record_count", "records_so_far"
        )
        .withColumn(
            "record_number", expr("records_so_far - record_count + record_number")
        )
        .filter("record_number <= requested")
        .select("download_id", "record_number", *FILING_COLUMNS)
    )
    reason_expr = """
        CASE outcome WHEN 'too_few' THEN format_string('%d records, but %d requested', record_count, requested)
                     WHEN 'missing_page' THEN 'the pages are not numbered from 1 without gaps'
                     ELSE format_string('page %d is unusable', first_bad_page) END AS reason"""
    with store.release() as release:
        output_dir = release.new_folder(DOWNLOAD_CSV)
        filing_csv.write_filings(
            records.orderBy("download_id", "record_number"), output_dir, "download_id"
        )
        release.set_note(DOWNLOAD_CSV, output_dir)
        release.overwrite(
            FAILED_DOWNLOADS,
            outcomes.filter("outcome != 'complete'").selectExpr("*", reason_expr),
        )
    return records.select(
        "download_id", "record_number", filing_csv.csv_line().alias("csv_line")
    )


def filings_csv_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the staging table as fully quoted CSV files, one record per line, and return the lines written."""
    store = TableStore(spark, data_dir, store_dir)
    with store.release() as release:
        output_dir = release.new_folder(FILINGS_CSV)
        filing_csv.write_filings(store.read(FILINGS), output_dir)
        release.set_note(FILINGS_CSV, output_dir)
    return filing_csv.read_exported_lines(spark, output_dir)


def read_raw_csv_lines(store: TableStore, csv_dir: str | None) -> DataFrame:
    """Read CSV lines from the files under ``csv_dir`` if given, otherwise from the raw lines table."""
    return (
        filing_csv.read_lines(store.spark, csv_dir)
        if csv_dir
        else store.read(FILING_CSV_LINES)
    )


def stage_csv_lines(release: Release, lines: DataFrame) -> int:
    """Quarantine malformed lines, stage the files that have none and return the staged row count."""
    release.overwrite(REJECTED_LINES, filing_csv.find_malformed_lines(lines))
    rejected_files = release.read(REJECTED_LINES).select("file_name").distinct()
    staged_count = release.overwrite(
        FILINGS,
        filing_csv.parse_lines(
            join_aggregates(lines, rejected_files, "file_name", "left_anti")
        ),
    )
    release.set_note("staged_rows", staged_count)
    return staged_count


def filings_csv_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load filing CSV files into the staging table, accepting or rejecting each file as a whole.

    Reads the raw lines table, or the files under ``csv_dir`` if given.
    """
    store = TableStore(spark, data_dir, store_dir)
    with store.release() as release:
        stage_csv_lines(release, read_raw_csv_lines(store, csv_dir))
    return store.read(FILINGS)


def filings_ordered_sample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    sample_size: int = 21_875,
    strict: bool = False,
) -> DataFrame:
    """Publish a deterministic sample of the first ``sample_size`` staged rows in a fixed sort order.

    An incomplete sample is returned but not published, and the failure is recorded. With ``strict``, raises instead.
    """
    store = TableStore(spark, data_dir, store_dir)
    leading_columns = ("filing_id", "record_type", "company_name")
    sort_order = nulls_last(*dict.fromkeys([*leading_columns, *FILING_COLUMNS]))
    filings = store.read(FILINGS).select(*FILING_COLUMNS)
    sample, metrics = scratch.measure(
        top_n_rows(filings, sort_order, sample_size, "sample_rank")
    )
    is_complete = metrics["rows"] == sample_size
    error_message = (
        None
        if is_complete
        else f"the sample needs {sample_size} rows, but only {metrics['rows']} are staged"
    )
    if error_message and strict:
        raise ValueError(error_message)
    with store.release() as release:
        release.set_note("sample_failure", error_message)
        if is_complete:
            release.overwrite(SAMPLE, sample)
        else:
            log.warning("No sample published: %s", error_message)
    return sample.select(
        "sample_rank", *FILING_COLUMNS, lit(is_complete).alias("is_complete")
    )


def filing_structure_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Profile each filing for duplicate rows, missing or multiple parent rows, missing names and invalid dates."""
    row_counts = (
        TableStore(spark, data_dir, store_dir)
        .read(FILINGS)
        .groupBy(*FILING_COLUMNS)
        .count()
    )

    def count_rows_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        row_counts.withColumn("received", parse_date_prefix("filing_date_received"))
        .groupBy("filing_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            count_rows_where(col("record_type") == PARENT).alias("parent_rows"),
            count_rows_where(~is_non_empty("company_name")).alias("unnamed_rows"),
            count_distinct(nullif(city_key("city"), lit(""))).alias("city_count"),
            F.min("received").alias("first_received"),
            F.max("received").alias("last_received"),
            count_rows_where(isnull("received")).alias("bad_date_rows"),
        )
    )
