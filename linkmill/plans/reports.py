"""Read-only reports over the stored companies and links. They neither run matching nor publish tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    sha2,
    sort_array,
)

from linkmill.functions.confidence import band, confidence_band_counts
from linkmill.functions.evidence import EVIDENCE_TYPES, evidence_receipts, read_evidence
from linkmill.functions.ordering import nulls_last
from linkmill.operators.links import is_matchable, join_companies, filter_by_source
from linkmill.operators.ranking import top_n_rows, top_per_group
from linkmill.operators.summaries import aggregate_links_by_company
from linkmill.sources import scratch
from linkmill.sources.schemas import COMPANIES, FILINGS, IN_SCOPE, LINKS, PERMITS
from linkmill.sources.store import TableStore


def run_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return summary counts for the staging, company, permit and link tables in a single row."""
    store = TableStore(spark, data_dir, store_dir)
    row_count = count("*")
    table_counts = [
        store.read(FILINGS).agg(
            row_count.alias("staged_rows"),
            count_distinct("filing_id").alias("distinct_filings"),
        ),
        store.read(COMPANIES).agg(
            row_count.alias("company_count"),
            count_if(IN_SCOPE).alias("in_scope_companies"),
            count_if(is_matchable()).alias("matchable_companies"),
            count_if("has_revenue_data").alias("enriched_companies"),
        ),
        store.read(PERMITS).agg(row_count.alias("permit_count")),
        filter_by_source(store.read(LINKS)).agg(row_count.alias("permit_links")),
    ]
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_counts
    )
    return all_counts.selectExpr(
        *(f"max({name}) AS {name}" for name in all_counts.columns)
    )


def confidence_bands(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count high-confidence, medium-confidence and total links per source."""
    links = TableStore(spark, data_dir, store_dir).read(LINKS)
    return links.groupBy("source_id").agg(*confidence_band_counts("match_confidence"))


def top_matches_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Return the highest-confidence permit links with their company details and receipts."""
    store = TableStore(spark, data_dir, store_dir)
    links = join_companies(
        filter_by_source(store.read(LINKS)),
        store.read(COMPANIES),
        "company_name",
        "city",
    )
    sort_keys = [
        -col("match_confidence"),
        *nulls_last("company_name"),
        "company_id",
        "id",
    ]
    return top_n_rows(links, sort_keys, top, "report_rank").select(
        col("report_rank").cast("int"),
        "company_name",
        "city",
        col("source_record_id").alias("permit_number"),
        "match_confidence",
        evidence_receipts("match_details").cast("string").alias("receipts"),
    )


def top_revenue_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Return the enriched companies with the highest revenue."""
    columns = ("company_name", "city", "total_annual_revenue", "best_match_confidence")
    enriched = (
        TableStore(spark, data_dir, store_dir)
        .read(COMPANIES)
        .filter("has_revenue_data")
        .select("id", *columns)
    )
    revenue = col("total_annual_revenue")
    ranked = top_n_rows(enriched, [revenue.isNull(), -revenue, "id"], top, "rank")
    return ranked.selectExpr("int(rank) AS report_rank", "id AS company_id", *columns)


def link_evidence_extract(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the permit links with their company details and JSON evidence parsed into typed columns."""
    store = TableStore(spark, data_dir, store_dir)
    links = filter_by_source(store.read(LINKS)).withColumn(
        "evidence", read_evidence("match_details", *EVIDENCE_TYPES)
    )
    return join_companies(
        links, store.read(COMPANIES), "company_name", "city"
    ).selectExpr(
        "id AS link_id",
        "company_name",
        "city",
        "source_record_id",
        "match_confidence",
        "evidence.*",
        "string(evidence.total_receipts) AS receipts_text",
    )


def company_link_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate each company's links across all sources and flag stale stored summaries."""
    store = TableStore(spark, data_dir, store_dir)
    rollup = aggregate_links_by_company(store.read(LINKS)).withColumnRenamed(
        "company_id", "id"
    )
    summary_matches = (
        "has_revenue_data <=> (link_count > 0) AND enrichment_count <=> link_count "
        "AND best_match_confidence <=> best_confidence AND total_annual_revenue <=> top_revenue"
    )
    return (
        store.read(COMPANIES)
        .join(rollup, "id", "left")
        .fillna({"link_count": 0})
        .selectExpr(
            "id AS company_id",
            "link_count > 0 AS has_link",
            "link_count",
            "best_confidence",
            "top_source_id",
            "top_revenue",
            f"NOT ({summary_matches}) AS is_stale",
        )
    )


def source_overlap(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the Jaccard overlap of the in-scope companies covered by each pair of sources.

    Companies are first counted per combination of sources; only those combinations are exploded into pairs.
    """
    store = TableStore(spark, data_dir, store_dir)
    per_company = (
        store.read(LINKS)
        .groupBy("company_id")
        .agg(sort_array(collect_set("source_id")).alias("sources"))
    )
    in_scope = join_companies(per_company, store.read(COMPANIES).filter(IN_SCOPE))
    exploded = scratch.checkpoint(in_scope.groupBy("sources").count()).selectExpr(
        "*", "explode(sources) AS source_a"
    )
    intersection_counts = (
        exploded.selectExpr("source_a", "explode(sources) AS source_b", "count")
        .groupBy("source_a", "source_b")
        .agg(F.sum("count").alias("in_both"))
    )
    source_totals = exploded.groupBy("source_a").agg(F.sum("count").alias("covered"))
    source_pairs = (
        source_totals.selectExpr("collect_list(struct(source_a, covered)) AS totals")
        .selectExpr("totals", "inline(totals) AS (source_a, covered_a)")
        .selectExpr("source_a", "covered_a", "inline(totals) AS (source_b, covered_b)")
        .filter("source_a < source_b")
    )
    return (
        source_pairs.join(intersection_counts, ["source_a", "source_b"], "left")
        .fillna(0)
        .selectExpr(
            "source_a",
            "source_b",
            "in_both",
            "covered_a - in_both AS only_a",
            "covered_b - in_both AS only_b",
            "in_both / (covered_a + covered_b - in_both) AS overlap",
        )
    )


def review_sample_by_band(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    per_band: int = 50,
) -> DataFrame:
    """Deterministically sample unverified links for manual review, stratified by source and confidence band."""
    links = (
        TableStore(spark, data_dir, store_dir)
        .read(LINKS)
        .filter("is_verified IS NOT TRUE")
    )
    banded_links = links.withColumn("band", band("match_confidence"))
    stratum_keys = ["source_id", "band"]
    sample = top_per_group(
        banded_links, stratum_keys, [sha2("id", 256)], per_band, "sample_rank"
    )
    return sample.join(
        banded_links.groupBy(stratum_keys).count(), stratum_keys
    ).selectExpr(
        "id AS link_id",
        *stratum_keys,
        "sample_rank",
        "count AS band_size",
        "company_id",
        "source_record_id",
    )
