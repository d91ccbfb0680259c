"""Enrichment summary columns for the companies table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from linkmill.functions.evidence import evidence_receipts
from linkmill.functions.ordering import first_by
from linkmill.sources.schemas import IN_SCOPE, SUMMARY_COLUMNS


def summary_defaults() -> dict[str, Column]:
    """Return the default summary values for a company with no links."""
    return {
        name: lit(default).cast(data_type)
        for name, (data_type, default) in SUMMARY_COLUMNS.items()
    }


def add_summary_columns(companies: DataFrame) -> DataFrame:
    """Add any missing summary columns with their default values. Existing columns are unchanged."""
    existing = set(companies.columns)
    return companies.withColumns(
        {
            name: value
            for name, value in summary_defaults().items()
            if name not in existing
        }
    )


def aggregate_links_by_company(links: DataFrame) -> DataFrame:
    """Return ``link_count``, ``best_confidence``, ``top_source_id`` and ``top_revenue`` for each ``company_id``.

    The last three come from the highest-confidence link, even if that link has no receipts.
    """
    top_link = first_by(
        [-col("match_confidence"), "source_id", "source_record_id", "id"],
        col("match_confidence").alias("best_confidence"),
        col("source_id").alias("top_source_id"),
        "top_revenue",
    )
    return (
        links.withColumn("top_revenue", evidence_receipts("match_details"))
        .groupBy("company_id")
        .agg(F.count("*").alias("link_count"), top_link.alias("top"))
        .select("company_id", "link_count", "top.*")
    )


def _with_summary(
    companies: DataFrame, links: DataFrame, count: str, should_update: Column
) -> DataFrame:
    summaries = aggregate_links_by_company(links).selectExpr(
        "company_id AS id",
        f"struct(true AS has_revenue_data, top_revenue AS total_annual_revenue, "
        f"int({count}) AS enrichment_count, best_confidence AS best_match_confidence) AS from_links",
    )
    updates = {
        name: when(should_update, coalesce(f"from_links.{name}", default)).otherwise(
            col(name)
        )
        for name, default in summary_defaults().items()
    }
    with_defaults = add_summary_columns(companies)
    return (
        with_defaults.join(summaries, "id", "left")
        .withColumns(updates)
        .select(with_defaults.columns)
    )


def summarise_one_source(companies: DataFrame, source_links: DataFrame) -> DataFrame:
    """Update each linked company's summary from its best link in one source, and reset unlinked in-scope companies."""
    return _with_summary(
        companies, source_links, "1", col(IN_SCOPE) | isnotnull("from_links")
    )


def summarise_all_sources(
    companies: DataFrame, links: DataFrame, only: Column | None = None
) -> DataFrame:
    """Recompute in-scope company summaries from the links of all sources, restricted to ``only`` if given."""
    should_update = col(IN_SCOPE) if only is None else col(IN_SCOPE) & only
    return _with_summary(companies, links, "link_count", should_update)
