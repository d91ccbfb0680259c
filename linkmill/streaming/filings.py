"""Streaming jobs that ingest filing pages and deduplicate filing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from linkmill.operators.filings import PARENT, employers
from linkmill.sources import filing_pages, scratch
from linkmill.sources.filing_pages import PAGE_KEY
from linkmill.sources.schemas import FILING_PAGES, FILINGS, SCHEMAS
from linkmill.sources.store import Release, TableStore
from linkmill.streaming.runner import maintain_aggregate, read_stream, run_stream

CURRENT_EMPLOYERS = "current_employers"
STAGED_RECORDS = "streamed_filing_records"
STAGED_PAGES = "streamed_filing_pages"
REJECTED_RESPONSES = "streamed_rejected_responses"

_PAGE = "download_id bigint, page_number int"


def stream_filings_dedup(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate to one employer row per filing, upserting whenever a higher-ranked row arrives."""
    store = TableStore(spark, data_dir, store_dir)
    return maintain_aggregate(
        store, FILINGS, employers, CURRENT_EMPLOYERS, ["filing_id"], interval
    )


def stream_filing_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Stage incoming filing pages, keeping the latest valid response per page, and return totals per filing."""
    store = TableStore(spark, data_dir, store_dir)
    run_stream(
        store,
        STAGED_RECORDS,
        filing_pages.parse_responses(read_stream(store, FILING_PAGES)),
        _stage_pages,
        interval,
    )
    records = store.read_or_empty(
        STAGED_RECORDS, f"{SCHEMAS[FILINGS]}, response_id bigint, fetched_at timestamp"
    )
    return records.groupBy("filing_id").agg(
        count("*").alias("record_count"),
        count_if(col("record_type") == PARENT).alias("parent_count"),
        count_distinct("response_id").alias("page_count"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def _stage_pages(release: Release, parsed: DataFrame) -> None:
    release.append(REJECTED_RESPONSES, filing_pages.find_rejected_responses(parsed))
    staged_pages = release.read_or_empty(
        STAGED_PAGES, f"{_PAGE}, staged_response bigint"
    )
    updates = scratch.checkpoint(
        filing_pages.deduplicate_page_responses(parsed.filter("problem IS NULL"))
        .join(staged_pages, PAGE_KEY, "left")
        .filter("staged_response IS NULL OR response_id > staged_response")
    )
    stale_keys = updates.filter("staged_response IS NOT NULL").select(PAGE_KEY)
    release.upsert(
        STAGED_RECORDS,
        filing_pages.extract_page_records(parsed, updates, "response_id", "fetched_at"),
        stale_keys,
    )
    release.upsert(
        STAGED_PAGES,
        updates.selectExpr(*PAGE_KEY, "response_id AS staged_response"),
        stale_keys,
    )
