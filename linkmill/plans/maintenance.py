"""Jobs that apply changes to the company, permit and link tables and keep them consistent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull

from linkmill.functions.ordering import first_by
from linkmill.operators import changes
from linkmill.operators.constraints import (
    LINK_UNIQUE_KEY,
    enforce,
    foreign_key_violations,
    link_checks,
)
from linkmill.operators.links import join_companies
from linkmill.operators.reviews import get_latest_labels
from linkmill.operators.skew import join_aggregates, salted_join
from linkmill.operators.summaries import add_summary_columns, summarise_all_sources
from linkmill.plans.refresh import summarise
from linkmill.sources import scratch
from linkmill.sources.schemas import (
    COMPANIES,
    COMPANY_CHANGES,
    LINKS,
    PERMIT_CHANGES,
    PERMIT_KEY,
    PERMIT_SOURCE_ID,
    PERMITS,
    REGISTRY,
    REVIEWS,
    SUMMARY_COLUMNS,
)
from linkmill.sources.store import TableStore

REJECTED_COMPANIES = "rejected_companies"
DELETED_PERMITS = "deleted_permits"
QUARANTINED_LINKS = "quarantined_links"


def companies_append(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append newly registered companies with default summaries and quarantine those with conflicting ids.

    If a new id has multiple inserts, only the first is appended. Returns all companies with an ``is_new`` flag.
    """
    store = TableStore(spark, data_dir, store_dir)
    existing_ids = store.read(COMPANIES).selectExpr("id", "false AS is_new")
    inserts = (
        changes.company_inserts(store.read(COMPANY_CHANGES))
        .distinct()
        .withColumnRenamed("company_id", "id")
    )
    first_inserts = (
        inserts.groupBy("id")
        .agg(F.min("change_id").alias("change_id"))
        .join(existing_ids, "id", "left_anti")
    )
    flagged_inserts = scratch.checkpoint(
        inserts.join(
            first_inserts.selectExpr("change_id", "true AS is_first"),
            "change_id",
            "left",
        )
    )
    with store.release() as release:
        appended_count = release.append(
            COMPANIES, add_summary_columns(flagged_inserts.filter("is_first"))
        )
        release.set_note("appended_companies", appended_count)
        rejected = flagged_inserts.filter("is_first IS NULL").drop("is_first")
        release.overwrite(
            REJECTED_COMPANIES, rejected.withColumnRenamed("id", "conflicting_id")
        )
    return (
        store.read(COMPANIES).join(existing_ids, "id", "left").fillna({"is_new": True})
    )


def company_changes_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the companies table, regardless of arrival order.

    Links of deleted companies are removed in the same release.
    """
    store = TableStore(spark, data_dir, store_dir)
    merged, counts = scratch.measure(
        changes.merge_companies(
            store.read(COMPANIES),
            changes.latest_company_changes(store.read(COMPANY_CHANGES)),
        ),
        inserted=expr("count_if(effect = 'new')"),
        updated=expr(
            "count_if(last_change_id IS NOT NULL AND effect NOT IN ('new', 'deleted'))"
        ),
        deleted=expr("count_if(effect = 'deleted')"),
    )
    with store.release() as release:
        release.overwrite(COMPANIES, changes.finalise_merge(merged))
        if counts["deleted"]:
            release.delete(LINKS, changes.deleted_companies(merged))
        release.set_note(
            "company_merge",
            {kind: counts[kind] for kind in ("inserted", "updated", "deleted")},
        )
    return merged.filter("effect != 'deleted'").drop("effect")


def permit_changes_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge changes into the permits table and report whether each permit needs rematching."""
    store = TableStore(spark, data_dir, store_dir)
    latest_changes = changes.latest_permit_changes(store.read(PERMIT_CHANGES))
    merged = scratch.checkpoint(
        changes.merge_permits(store.read(PERMITS), latest_changes)
    )
    with store.release() as release:
        release.overwrite(PERMITS, changes.finalise_merge(merged))
        release.overwrite(
            DELETED_PERMITS, merged.filter("effect = 'deleted'").select(PERMIT_KEY)
        )
    return merged.filter("effect != 'deleted'").drop("last_change_id")


def company_delete_cascade(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remove companies whose latest change is a delete, drop all orphaned links and return the remaining links."""
    store = TableStore(spark, data_dir, store_dir)
    deleted_ids = (
        changes.latest_company_changes(store.read(COMPANY_CHANGES))
        .filter("is_deleted")
        .select("id")
    )
    with store.release() as release:
        release.overwrite(
            COMPANIES, store.read(COMPANIES).join(deleted_ids, "id", "left_anti")
        )
        release.overwrite(
            LINKS, join_companies(store.read(LINKS), release.read(COMPANIES))
        )
    return store.read(LINKS).selectExpr(
        "id AS link_id",
        "company_id",
        "source_id",
        "source_record_id",
        "match_confidence",
        "is_verified",
    )


def review_verdicts_apply(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply review labels to permit links: mark confirmed links verified, drop rejected ones and update summaries.

    Summaries are recomputed only for companies that lose a link, using their remaining links from all sources.
    Returns every reviewed link with the ``action`` taken: 'verified', 'removed' or 'unchanged'.
    """
    store = TableStore(spark, data_dir, store_dir)
    links = store.read(LINKS)
    labels = get_latest_labels(store.read(REVIEWS)).selectExpr(
        "company_id",
        f"'{PERMIT_SOURCE_ID}' AS source_id",
        f"{PERMIT_KEY} AS source_record_id",
        "is_match",
    )
    labelled_links = join_aggregates(links, labels, list(LINK_UNIQUE_KEY), "left")
    with store.release() as release:
        retained_links = labelled_links.filter("is_match IS NOT FALSE").withColumn(
            "is_verified", coalesce("is_match", "is_verified")
        )
        release.overwrite(LINKS, retained_links.select(links.columns))
        affected_ids = (
            labelled_links.filter("NOT is_match")
            .selectExpr("company_id AS id", "true AS loses_link")
            .distinct()
        )
        flagged_companies = store.read(COMPANIES).join(affected_ids, "id", "left")
        updated_companies = summarise_all_sources(
            flagged_companies, release.read(LINKS), only=isnotnull("loses_link")
        )
        release.overwrite(COMPANIES, updated_companies.drop("loses_link"))
    action_expr = "CASE WHEN NOT is_match THEN 'removed' WHEN is_verified THEN 'unchanged' ELSE 'verified' END AS action"
    return labelled_links.filter("is_match IS NOT NULL").selectExpr(
        "id AS link_id",
        "company_id",
        "source_record_id AS permit_number",
        "match_confidence",
        action_expr,
    )


def link_table_repair(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Enforce all link constraints by moving violating rows to a quarantine table.

    Checks for an out-of-range confidence, an unknown company and an unknown source, in that order. Deduplication
    prefers verified links, then the highest confidence, then the lowest id. Returns every link's ``outcome``.
    """
    store = TableStore(spark, data_dir, store_dir)
    links = store.read(LINKS)
    parent_tables = {
        "company_id": store.read(COMPANIES),
        "source_id": store.read(REGISTRY),
    }
    checked_links = links.select(
        "id", *LINK_UNIQUE_KEY, "match_confidence", "is_verified"
    )
    for column, table in parent_tables.items():
        key_counts = links.groupBy(column).agg(count("*").alias("key_rows"))
        orphan_keys = key_counts.join(
            table.selectExpr(f"id AS {column}"), column, "left_anti"
        )
        checked_links = salted_join(
            checked_links, orphan_keys, column, "id", "left"
        ).withColumnRenamed("key_rows", f"unknown_{column}")
    violation_expr = """
        CASE WHEN match_confidence NOT BETWEEN 0 AND 1 THEN 'bad_confidence'
             WHEN unknown_company_id > 0 THEN 'unknown_company'
             WHEN unknown_source_id > 0 THEN 'unknown_source' END AS fault"""
    checked_links = scratch.checkpoint(
        checked_links.selectExpr(
            "*", violation_expr, f"struct({', '.join(LINK_UNIQUE_KEY)}) AS identity"
        )
    )
    preferred_id = first_by(
        [expr("is_verified IS NOT TRUE"), -col("match_confidence"), "id"], "id"
    )["id"]
    duplicate_keys = (
        checked_links.filter("fault IS NULL")
        .groupBy("identity")
        .agg(preferred_id, count("*"))
    )
    duplicate_keys = duplicate_keys.toDF("identity", "preferred", "key_rows").filter(
        "key_rows > 1"
    )
    outcomes = scratch.checkpoint(
        salted_join(checked_links, duplicate_keys, "identity", "id", "left").selectExpr(
            "id",
            "coalesce(fault, if(preferred != id, 'duplicate', 'kept')) AS outcome",
            "if(fault IS NULL, coalesce(preferred, id), NULL) AS kept_link_id",
        )
    )
    rejected = outcomes.filter("outcome != 'kept'")
    with store.release() as release:
        release.overwrite(LINKS, links.join(rejected, "id", "left_anti"))
        release.append(QUARANTINED_LINKS, links.join(rejected, "id"))
        retained_links = release.read(LINKS)
        foreign_key_checks = {
            column: foreign_key_violations(retained_links, column, table)
            for column, table in parent_tables.items()
        }
        enforce(link_checks(retained_links) | foreign_key_checks)
    return outcomes.withColumnRenamed("id", "link_id")


def summary_rebuild_from_links(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reset and recompute company summaries from the stored permit links, without rematching."""
    store = TableStore(spark, data_dir, store_dir)
    with store.release() as release:
        summarise(release)
    return store.read(COMPANIES).selectExpr("id AS company_id", *SUMMARY_COLUMNS)
