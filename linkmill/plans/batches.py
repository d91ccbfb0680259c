"""Resumable batched refresh with progress tracking.

Companies are matched independently of each other, so consecutive batches are processed together in one
distributed *pass*, against a permit name index that is built once. Each pass stages its links as drafts,
together with per-batch statistics. New links are not visible to readers until the last pass completes.
"""

import logging
import math
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from linkmill.functions.confidence import MIN_CONFIDENCE
from linkmill.operators.links import best_matches, is_matchable, build_links
from linkmill.operators.name_index import NameIndex
from linkmill.operators.ranking import with_position
from linkmill.operators.similarity_join import similar_texts
from linkmill.plans.refresh import mark_links_current, replace_links, summarise
from linkmill.sources import scratch
from linkmill.sources.schemas import (
    COMPANIES,
    COMPANY_FIELDS,
    IN_SCOPE,
    LINKS,
    PERMIT_SOURCE_ID,
    PERMITS,
    SCHEMAS,
)
from linkmill.sources.store import TableStore

log = logging.getLogger(__name__)

BATCHED_COMPANIES = "batched_companies"
DRAFT_LINKS = "draft_links"
BATCH_REPORT = "batch_report"

# Metadata keys for the last run's progress and, while it is unfinished, its input versions and settings.
PROGRESS = "batched_refresh"
UNFINISHED = "unfinished_batched_refresh"

# A crash loses at most one pass of work, but every pass scans the full index. By default a pass therefore covers
# BATCHES_PER_PASS batches, or more if needed to finish within MAX_PASSES.
BATCHES_PER_PASS = 5
MAX_PASSES = 3

_REPORT = (
    "batch_number bigint, company_count bigint, first_id string, last_id string, "
    "batch_matches bigint, total_matches bigint"
)


class BatchProgress(NamedTuple):
    """Progress of a batched refresh."""

    batch_count: int
    batches_processed: int = 0
    total_matches: int = 0


def assign_batches(companies: DataFrame, batch_size: int) -> DataFrame:
    """Split matchable companies into batches in id order, adding ``batch_number`` and ``batch_position``."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, not {batch_size}")
    return with_position(
        companies.filter(is_matchable()), ["id"], "position"
    ).selectExpr(
        *companies.columns,
        f"(position - 1) DIV {batch_size} + 1 AS batch_number",
        f"int((position - 1) % {batch_size} + 1) AS batch_position",
    )


def refresh_in_batches(
    store: TableStore,
    min_confidence: Decimal,
    batch_size: int,
    stop_after: int | None = None,
    batches_per_pass: int | None = None,
) -> BatchProgress:
    """Run or resume a batched refresh. With ``stop_after``, process at most that many batches and publish no links.

    An unfinished run is resumed only if its settings and input tables are unchanged.
    """
    if batches_per_pass is not None and batches_per_pass < 1:
        raise ValueError(f"a pass must have at least 1 batch, not {batches_per_pass}")
    settings = [store.version(COMPANIES, PERMITS), float(min_confidence), batch_size]
    if store.note(UNFINISHED) != settings:
        _start(store, batch_size, settings)
    progress = BatchProgress(**store.note(PROGRESS))
    batches_per_pass = batches_per_pass or max(
        BATCHES_PER_PASS, math.ceil(progress.batch_count / MAX_PASSES)
    )
    target_batch = progress.batch_count
    if stop_after is not None:
        target_batch = min(target_batch, progress.batches_processed + stop_after)
    while progress.batches_processed < target_batch:
        end_batch = min(target_batch, progress.batches_processed + batches_per_pass)
        progress = _match_through(store, progress, end_batch, min_confidence)
    if stop_after is None:
        _publish_draft_links(store, min_confidence)
    return progress


def _start(store: TableStore, batch_size: int, settings: list) -> None:
    """Start a new run, persisting the batch assignments once so that each pass reads only its own range."""
    companies = store.read(COMPANIES).select("id", *COMPANY_FIELDS, IN_SCOPE)
    with store.release() as release:
        release.overwrite(BATCHED_COMPANIES, assign_batches(companies, batch_size))
        release.withdraw(DRAFT_LINKS)
        release.withdraw(BATCH_REPORT)
        # The count includes unnamed companies, which are not assigned to a batch, so trailing batches may be empty.
        batch_count = math.ceil(companies.filter(IN_SCOPE).count() / batch_size)
        release.set_note(PROGRESS, BatchProgress(batch_count)._asdict())
        release.set_note(UNFINISHED, settings)


def _match_through(
    store: TableStore, progress: BatchProgress, end_batch: int, min_confidence: Decimal
) -> BatchProgress:
    """Run one pass up to and including ``end_batch``, committing its draft links and updated progress together."""
    batch_numbers = range(progress.batches_processed + 1, end_batch + 1)
    companies = store.read(BATCHED_COMPANIES).filter(
        col("batch_number").between(batch_numbers[0], end_batch)
    )
    with scratch.temporary(store.spark), store.release() as release:
        join = similar_texts
        if len(batch_numbers) < progress.batch_count:
            index = NameIndex(PERMITS, min_confidence)
            index.sync(release)
            join = index.join(release)
        links = scratch.checkpoint(
            build_links(
                best_matches(companies, store.read(PERMITS), min_confidence, join=join)
            )
        )
        report_rows = _build_batch_report_rows(
            batch_numbers, companies, links, progress.total_matches
        )
        match_count = release.append(DRAFT_LINKS, links)
        release.append(
            BATCH_REPORT,
            scratch.literal_table(store.spark, report_rows, _REPORT).coalesce(1),
        )
        progress = BatchProgress(
            progress.batch_count, end_batch, progress.total_matches + match_count
        )
        release.set_note(PROGRESS, progress._asdict())
    for row in report_rows:
        log.info("Batch %d: %d companies from %s to %s, %d matches, %d so far", *row)
    return progress


def _build_batch_report_rows(
    batch_numbers: range, companies: DataFrame, links: DataFrame, total: int
) -> list[tuple]:
    """Build one report row per batch in a pass. ``total`` is the cumulative match count before the pass."""
    batch_stats = (
        companies.join(
            links.selectExpr("company_id AS id", "true AS is_linked"), "id", "left"
        )
        .groupBy("batch_number")
        .agg(count("*"), F.min("id"), F.max("id"), count("is_linked"))
    )
    stats_by_batch = {
        batch_number: stats for batch_number, *stats in batch_stats.collect()
    }
    report_rows = []
    for batch_number in batch_numbers:
        company_count, first_id, last_id, match_count = stats_by_batch.get(
            batch_number, (0, None, None, 0)
        )
        total += match_count
        report_rows.append(
            (batch_number, company_count, first_id, last_id, match_count, total)
        )
    return report_rows


def _publish_draft_links(store: TableStore, min_confidence: Decimal) -> None:
    with store.release() as release:
        replace_links(
            release,
            [PERMIT_SOURCE_ID],
            store.read_or_empty(DRAFT_LINKS, SCHEMAS[LINKS]),
        )
        summarise(release)
        mark_links_current(release, min_confidence)
        release.withdraw(DRAFT_LINKS)
        release.set_note(UNFINISHED, None)


def company_batch_assign(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    batch_size: int = 2_000,
) -> DataFrame:
    """Assign every matchable company to a fixed-size batch, in id order."""
    companies = (
        TableStore(spark, data_dir, store_dir)
        .read(COMPANIES)
        .select("id", "company_name", IN_SCOPE)
    )
    return assign_batches(companies, batch_size).selectExpr(
        "id AS company_id", "batch_number", "batch_position"
    )


def refresh_batched(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
    batch_size: int = 5_000,
    batches_per_pass: int | None = None,
) -> DataFrame:
    """Refresh the permit links in batches, resuming any interrupted run, and return the per-batch report."""
    store = TableStore(spark, data_dir, store_dir)
    refresh_in_batches(
        store, min_confidence, batch_size, batches_per_pass=batches_per_pass
    )
    return store.read_or_empty(BATCH_REPORT, _REPORT)


def refresh_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
    batch_size: int = 2_000,
    batches_per_pass: int | None = None,
    stop_after: int = 1,
) -> DataFrame:
    """Simulate failure recovery: stop a batched refresh early, resume it from the store, and return all links."""
    initial_store = TableStore(spark, data_dir, store_dir)
    refresh_in_batches(
        initial_store, min_confidence, batch_size, stop_after, batches_per_pass
    )
    resumed_store = TableStore(spark, data_dir, initial_store.store_dir)
    refresh_in_batches(
        resumed_store, min_confidence, batch_size, batches_per_pass=batches_per_pass
    )
    return resumed_store.read(LINKS).selectExpr(
        "company_id",
        "source_id",
        "source_record_id",
        "match_confidence",
        "is_verified",
        f"if(source_id = '{PERMIT_SOURCE_ID}', NULL, id) AS kept_link_id",
    )
