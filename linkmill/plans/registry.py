"""Jobs that set up enrichment and manage the source registry."""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, isnotnull, struct

from linkmill.functions.confidence import MIN_CONFIDENCE
from linkmill.operators import registry
from linkmill.operators.links import best_matches, build_links
from linkmill.operators.rules import PERMIT_SPEC, MatchSpec
from linkmill.operators.summaries import add_summary_columns, summarise_all_sources
from linkmill.sources import scratch
from linkmill.sources.schemas import (
    COMPANIES,
    LINKS,
    OUTLET_SOURCE_ID,
    OUTLETS,
    PERMIT_SOURCE_ID,
    PERMITS,
    REGISTRATIONS,
    REGISTRY,
    SCHEMAS,
    SOURCE_TABLES,
    SUMMARY_COLUMNS,
    SourceTable,
)
from linkmill.sources.store import Tables, TableStore

log = logging.getLogger(__name__)

REJECTED_REGISTRATIONS = "rejected_registrations"
SKIPPED_SOURCES = "skipped_sources"

PERMIT_DISPLAY_NAME = "TABC Liquor Permits"


def install(store: TableStore) -> None:
    """Add missing summary columns, create the link table and register the permit source, each only if needed."""
    companies = store.read(COMPANIES)
    sources = store.read_or_empty(REGISTRY)
    entry = (
        0,
        PERMIT_SOURCE_ID,
        PERMIT_DISPLAY_NAME,
        PERMITS,
        registry.match_config(PERMIT_SPEC),
    )
    registration = scratch.literal_table(
        store.spark, [(*entry, datetime.now(timezone.utc))], SCHEMAS[REGISTRATIONS]
    )
    updated_sources = registry.upsert_sources(sources, registration)
    with store.release() as release:
        if not set(SUMMARY_COLUMNS) <= set(companies.columns):
            release.overwrite(COMPANIES, add_summary_columns(companies))
        if not store.exists(LINKS):
            release.overwrite(LINKS, store.read_or_empty(LINKS))
        if not updated_sources.subtract(sources).isEmpty():
            release.overwrite(REGISTRY, updated_sources)


def enrichment_install(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Prepare the company table for enrichment and return it. This job is idempotent."""
    store = TableStore(spark, data_dir, store_dir)
    install(store)
    return store.read(COMPANIES)


def registry_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new sources, update the names and rules of existing ones, and quarantine invalid registrations."""
    store = TableStore(spark, data_dir, store_dir)
    registrations = registry.with_rejection_reason(store.read(REGISTRATIONS))
    with store.release() as release:
        valid_registrations = registrations.filter("rejection IS NULL")
        release.overwrite(
            REGISTRY,
            registry.upsert_sources(store.read_or_empty(REGISTRY), valid_registrations),
        )
        release.overwrite(
            REJECTED_REGISTRATIONS, registrations.filter("rejection IS NOT NULL")
        )
    return store.read(REGISTRY)


def match_config_rules(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse each source's match rules into typed rows and flag invalid rules."""
    return registry.parse_rules(TableStore(spark, data_dir, store_dir).read(REGISTRY))


def resolve_runnable_sources(
    tables: Tables,
) -> tuple[dict[str, tuple[SourceTable, MatchSpec]], dict[str, str]]:
    """Return the runnable sources with their tables and match specs, and the skipped sources with their reasons.

    The registry is collected to the driver because it is configuration: each entry defines a separate match.
    """
    sources = tables.read(REGISTRY)
    rules = (
        registry.parse_rules(sources)
        .groupBy("source_id")
        .agg(collect_list(struct("*")).alias("rules"))
    )
    entries = sources.selectExpr("id AS source_id", "source_table", "is_active").join(
        rules, "source_id", "left"
    )
    runnable, skipped = {}, {}
    for entry in sorted(entries.collect(), key=lambda entry: entry.source_id):
        table = SOURCE_TABLES.get(entry.source_table)
        if not entry.is_active:
            skipped[entry.source_id] = "the source is not active"
        elif table is None or not tables.exists(table.name):
            skipped[entry.source_id] = f"there is no source table {entry.source_table}"
        else:
            try:
                runnable[entry.source_id] = table, registry.spec_from_rules(
                    entry.rules or [], table
                )
            except ValueError as error:
                skipped[entry.source_id] = str(error)
    return runnable, skipped


def retire_inactive_sources(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the links of inactive and unregistered sources, then recompute and return the affected summaries."""
    store = TableStore(spark, data_dir, store_dir)
    links = store.read(LINKS)
    companies = store.read(COMPANIES)
    active_sources = (
        store.read(REGISTRY)
        .filter("is_active IS NOT FALSE")
        .selectExpr("id AS source_id")
    )
    removed_link_counts = (
        links.join(active_sources, "source_id", "left_anti")
        .groupBy(col("company_id").alias("id"))
        .agg(count("*").alias("removed_links"))
    )
    with store.release() as release:
        release.overwrite(
            LINKS,
            links.join(active_sources, "source_id", "left_semi").select(links.columns),
        )
        with_counts = companies.join(removed_link_counts, "id", "left")
        updated_companies = summarise_all_sources(
            with_counts, release.read(LINKS), only=isnotnull("removed_links")
        )
        release.overwrite(COMPANIES, updated_companies.drop("removed_links"))
    return (
        store.read(COMPANIES)
        .join(removed_link_counts, "id")
        .selectExpr(
            "id AS company_id",
            "removed_links",
            "has_revenue_data",
            "enrichment_count",
            "best_match_confidence",
            "total_annual_revenue",
        )
    )
