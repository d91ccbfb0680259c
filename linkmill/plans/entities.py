"""Entity resolution jobs that identify and deduplicate rows representing the same business."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from linkmill.functions.confidence import HIGH_CONFIDENCE, MIN_CONFIDENCE
from linkmill.functions.ordering import first_by
from linkmill.operators.components import clusters
from linkmill.operators.constraints import LINK_UNIQUE_KEY
from linkmill.operators.links import join_companies
from linkmill.operators.matcher import find_candidates
from linkmill.operators.rules import COMPANY_SPEC
from linkmill.operators.skew import join_aggregates
from linkmill.operators.summaries import summarise_all_sources
from linkmill.sources import scratch
from linkmill.sources.schemas import COMPANIES, COMPANY_FIELDS, IN_SCOPE, LINKS
from linkmill.sources.store import TableStore

SURVIVORS = "company_survivors"


def company_duplicate_pairs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = HIGH_CONFIDENCE,
) -> DataFrame:
    """Find high-confidence duplicate pairs among all companies, including those out of scope."""
    companies = TableStore(spark, data_dir, store_dir).read(COMPANIES)
    pairs = find_candidates(
        companies, companies, COMPANY_SPEC, min_confidence
    ).record_pairs()
    return pairs.filter("target_key < source_key").selectExpr(
        "target_key AS company_id",
        "source_key AS other_id",
        "name_similarity",
        "address_similarity",
        "confidence",
    )


def cluster_duplicates(
    companies: DataFrame, min_confidence: Decimal = HIGH_CONFIDENCE
) -> DataFrame:
    """Cluster duplicates transitively, returning ``cluster_id`` and ``cluster_size`` for each company id (``node``)."""
    duplicates = find_candidates(companies, companies, COMPANY_SPEC, min_confidence)
    return clusters(companies.select("id"), duplicates.spanning_pairs())


def company_duplicate_clusters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group company rows into businesses using the connected components of likely duplicate pairs."""
    companies = TableStore(spark, data_dir, store_dir).read(COMPANIES)
    return cluster_duplicates(companies).withColumnRenamed("node", "company_id")


def duplicate_companies_consolidate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each cluster of duplicates into the row with the lowest id, and reassign the cluster's links to it.

    Missing values in the survivor are filled from the other members, and summaries of merged companies are recomputed.
    """
    store = TableStore(spark, data_dir, store_dir)
    companies = store.read(COMPANIES)
    links = store.read(LINKS)
    with store.release() as release:
        release.overwrite(
            SURVIVORS,
            cluster_duplicates(companies)
            .drop("cluster_size")
            .toDF("id", "survivor_id"),
        )
        survivors = release.read(SURVIVORS)
        release.overwrite(LINKS, _reassign_links(links, survivors))
        merged = scratch.checkpoint(_merge_companies(companies, survivors))
        summarised = summarise_all_sources(
            merged, release.read(LINKS), only=col("member_count") > 1
        )
        release.overwrite(COMPANIES, summarised.drop("member_count"))
    link_stats = (
        store.read(LINKS)
        .groupBy("company_id")
        .agg(count("*"), F.max("match_confidence"))
    )
    return (
        merged.select("id", "member_count", *COMPANY_FIELDS, IN_SCOPE)
        .join(link_stats.toDF("id", "link_count", "best_confidence"), "id", "left")
        .fillna({"link_count": 0})
    )


def _merge_companies(companies: DataFrame, survivors: DataFrame) -> DataFrame:
    """Merge each cluster into a single company row with its ``member_count``."""
    merge_rules = {
        name: f"min_by({name}, id) FILTER (WHERE {name} != '')"
        for name in COMPANY_FIELDS
    }
    merge_rules[IN_SCOPE] = f"bool_or({IN_SCOPE})"
    agg_exprs = [
        expr(merge_rules.get(name, f"min_by(`{name}`, id)")).alias(name)
        for name in companies.columns
    ]
    members = companies.join(survivors, "id").groupBy("survivor_id")
    return members.agg(*agg_exprs, count("*").alias("member_count")).drop("survivor_id")


def _reassign_links(links: DataFrame, survivors: DataFrame) -> DataFrame:
    """Reassign links to surviving companies and deduplicate by highest confidence. Orphaned links are unchanged."""
    joined = links.join(
        survivors.withColumnRenamed("id", "company_id"), "company_id", "left"
    )
    reassigned = joined.filter("survivor_id IS NOT NULL").withColumn(
        "company_id", col("survivor_id")
    )
    best_link = first_by(
        [-col("match_confidence"), expr("is_verified IS NOT TRUE"), "id"],
        *links.columns,
    )
    orphans = joined.filter("survivor_id IS NULL").select(links.columns)
    return (
        reassigned.groupBy(*LINK_UNIQUE_KEY)
        .agg(best_link.alias("best"))
        .select("best.*")
        .union(orphans)
    )


def cross_source_entities(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
) -> DataFrame:
    """Assign one entity id to each group of companies connected by trusted links to shared records in any source."""
    store = TableStore(spark, data_dir, store_dir)
    trusted = store.read(LINKS).filter(
        (col("match_confidence") >= min_confidence) | col("is_verified")
    )
    links = scratch.checkpoint(
        join_companies(
            trusted.select(*LINK_UNIQUE_KEY).distinct(), store.read(COMPANIES)
        )
    )
    record_key = ["source_id", "source_record_id"]
    # Connect each record's companies to the one with the lowest id (a star graph) to avoid generating all pairs.
    hubs = links.groupBy(record_key).agg(F.min("company_id").alias("hub"))
    edges = join_aggregates(links, hubs, record_key).select("company_id", "hub")
    members = scratch.checkpoint(
        clusters(links.select("company_id").distinct(), edges).toDF(
            "company_id", "entity_id", "company_count"
        )
    )
    counts = (
        join_aggregates(links, members, "company_id")
        .groupBy("entity_id", "source_id")
        .agg(count_distinct("source_record_id").alias("records"))
        .groupBy("entity_id")
        .agg(F.sum("records").alias("record_count"), count("*").alias("source_count"))
    )
    return join_aggregates(members, counts, "entity_id").select(
        *members.columns, "record_count", "source_count"
    )
