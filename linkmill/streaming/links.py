"""Streaming jobs that maintain the link table and monitor its quality."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit

from linkmill.functions.confidence import MIN_CONFIDENCE, confidence_band_counts
from linkmill.functions.time import utc_day
from linkmill.operators import changes
from linkmill.operators.incremental import update_links
from linkmill.operators.links import best_matches, build_links
from linkmill.operators.name_index import NameIndex
from linkmill.plans.refresh import (
    mark_links_current,
    permit_links,
    refresh_unless_current,
)
from linkmill.sources.schemas import (
    COMPANIES,
    COMPANY_CHANGES,
    LINKS,
    PERMIT_CHANGES,
    PERMIT_SOURCE_ID,
    PERMITS,
)
from linkmill.sources.store import Release, TableStore
from linkmill.streaming.runner import maintain_aggregate, read_stream, run_stream

DAILY_QUALITY = "daily_link_quality"
APPLIED_COMPANY_CHANGES = "applied_company_changes"

_APPLIED_CHANGE = "company_id string, last_change_id bigint, is_deleted boolean"


def stream_daily_link_quality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate link counts and confidence bands per UTC day and source; late links count toward their event date.

    The metrics reflect the current link table, including both input files and links published by jobs.
    """
    high, medium, total = confidence_band_counts("match_confidence")
    verified_count = count_if("is_verified").alias("verified_count")
    mean_confidence = expr(
        "double(sum(match_confidence)) / count(*) AS mean_confidence"
    )

    def aggregate_metrics(links: DataFrame) -> DataFrame:
        grouped = links.filter("matched_at IS NOT NULL").groupBy(
            utc_day("matched_at").alias("match_day"), "source_id"
        )
        return grouped.agg(total, high, medium, verified_count, mean_confidence)

    store = TableStore(spark, data_dir, store_dir)
    return maintain_aggregate(
        store,
        LINKS,
        aggregate_metrics,
        DAILY_QUALITY,
        ["match_day", "source_id"],
        interval,
    )


def stream_company_link_upkeep(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the link table as companies are inserted, updated, moved out of scope or deleted.

    Return the latest applied change, permit link and link count for each changed company.
    """
    store = TableStore(spark, data_dir, store_dir)
    permits = store.read(PERMITS)
    index = NameIndex(PERMITS, min_confidence)

    def relink_companies(release: Release, batch_df: DataFrame) -> None:
        updates = batch_df.selectExpr(
            "id AS company_id", "change_id AS last_change_id", "is_deleted"
        )
        changed = updates.select("company_id")
        deleted = updates.filter("is_deleted").select("company_id")
        index.sync(release)
        matches = best_matches(
            batch_df.filter("NOT is_deleted"),
            permits,
            min_confidence,
            join=index.join(release),
        )
        release.upsert(
            LINKS,
            build_links(matches),
            deleted,
            changed.withColumn("source_id", lit(PERMIT_SOURCE_ID)),
        )
        release.upsert(APPLIED_COMPANY_CHANGES, updates, changed)

    latest_changes = changes.latest_company_changes(read_stream(store, COMPANY_CHANGES))
    run_stream(
        store, APPLIED_COMPANY_CHANGES, latest_changes, relink_companies, interval
    )

    is_permit = f"source_id = '{PERMIT_SOURCE_ID}'"
    permit_link = expr(
        f"max(struct(source_record_id, match_confidence)) FILTER (WHERE {is_permit}) AS permit"
    )
    link_summary = (
        store.read_or_empty(LINKS)
        .groupBy("company_id")
        .agg(permit_link, count("*").alias("links"))
    )
    applied_changes = store.read_or_empty(APPLIED_COMPANY_CHANGES, _APPLIED_CHANGE)
    return applied_changes.join(link_summary, "company_id", "left").selectExpr(
        *applied_changes.columns,
        "permit.source_record_id AS permit_number",
        "permit.match_confidence AS confidence",
        "coalesce(links, 0) AS link_count",
    )


def stream_permit_rematch(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the permit table and each company's permit link as permits are inserted, updated or deleted.

    Each micro-batch queries the stored name indexes for the changed permits and the companies that lose a link.
    The company table is not rewritten per micro-batch; rebuild its summaries from the links when needed.
    """
    store = TableStore(spark, data_dir, store_dir)
    refresh_unless_current(store, min_confidence)

    def rematch_permits(release: Release, batch_df: DataFrame) -> None:
        permits = NameIndex(PERMITS, min_confidence).apply_changes(release, batch_df)
        update_links(release, release.read(COMPANIES).limit(0), permits, min_confidence)
        mark_links_current(release, min_confidence)

    latest_changes = changes.latest_permit_changes(read_stream(store, PERMIT_CHANGES))
    run_stream(store, "permit_rematch", latest_changes, rematch_permits, interval)
    return permit_links(store)
