"""Data quality jobs that audit constraints, profile match fields and revalidate stored links."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    trim,
    upper,
    when,
)

from linkmill.functions.confidence import MIN_CONFIDENCE
from linkmill.functions.evaluation import prevent_pushdown
from linkmill.functions.evidence import read_evidence
from linkmill.functions.text import WORD_PATTERN, is_non_empty
from linkmill.operators import constraints
from linkmill.operators.links import join_companies, filter_by_source
from linkmill.operators.rules import PERMIT_SPEC, score_pairs
from linkmill.sources import scratch
from linkmill.sources.schemas import (
    COMPANIES,
    COMPANY_FIELDS,
    IN_SCOPE,
    LINKS,
    OUTLET_SOURCE_ID,
    OUTLET_TABLE,
    PERMIT_KEY,
    PERMIT_SOURCE_ID,
    PERMIT_TABLE,
    PERMITS,
    REGISTRY,
    REGISTRY_FIELDS,
    SOURCE_TABLES,
)
from linkmill.sources.store import TableStore

OFFENDERS = "constraint_offenders"
VERDICT = "constraints_hold"


def constraint_audit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Count the rows that violate each primary key, unique, not-null, foreign key and range constraint.

    Publishes the violating keys and the pass/fail status. With ``strict``, a failed audit then raises ConstraintError.
    """
    store = TableStore(spark, data_dir, store_dir)
    companies, permits, sources, links = map(
        store.read, (COMPANIES, PERMITS, REGISTRY, LINKS)
    )
    tables = {
        "companies": companies,
        "permits": permits,
        "sources": sources,
        "links": links,
    }
    checks = {
        "companies_key": constraints.primary_key_violations(companies, "id"),
        "companies_required": constraints.not_null_violations(
            companies, "id", IN_SCOPE
        ),
        "permits_key": constraints.primary_key_violations(permits, PERMIT_KEY),
        "sources_key": constraints.primary_key_violations(sources, "id"),
        "sources_required": constraints.not_null_violations(
            sources, "id", *REGISTRY_FIELDS
        ),
        **constraints.link_checks(links),
        "links_company": constraints.foreign_key_violations(
            links, "company_id", companies
        ),
        "links_source": constraints.foreign_key_violations(links, "source_id", sources),
    }
    with store.release() as release:
        invalid_key_count = release.overwrite(
            OFFENDERS, constraints.union_violations(checks)
        )
        release.set_note(VERDICT, invalid_key_count == 0)
    if strict and invalid_key_count:
        raise constraints.ConstraintError(
            f"{invalid_key_count} keys break a constraint; see the table {OFFENDERS}"
        )

    def count_rows(table: str) -> DataFrame:
        names = lit([name for name in checks if name.startswith(f"{table}_")])
        return (
            tables[table]
            .agg(count("*").alias("rows_checked"))
            .withColumn("constraint_name", explode(names))
        )

    violations = (
        store.read(OFFENDERS)
        .groupBy("constraint_name")
        .agg(F.sum("violations").alias("violations"))
    )
    return (
        reduce(DataFrame.union, map(count_rows, tables))
        .join(violations, "constraint_name", "left")
        .fillna(0)
    )


def stored_links_rescore(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
) -> DataFrame:
    """Rescore stored permit links against current company and permit data, and flag those that still qualify."""
    store = TableStore(spark, data_dir, store_dir)
    links = join_companies(
        filter_by_source(store.read(LINKS)),
        store.read(COMPANIES),
        *COMPANY_FIELDS,
        IN_SCOPE,
    )
    pairs = links.join(store.read(PERMITS), col("source_record_id") == col(PERMIT_KEY))
    is_acceptable = (
        col(IN_SCOPE) & PERMIT_SPEC.is_candidate & (col("confidence") >= min_confidence)
    )
    return score_pairs(pairs, PERMIT_SPEC).select(
        col("id").alias("link_id"),
        "company_id",
        col(PERMIT_KEY).alias("permit_number"),
        *PERMIT_SPEC.scores,
        "confidence",
        col("match_confidence").alias("stored_confidence"),
        is_acceptable.alias("still_acceptable"),
    )


def stale_evidence_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find permit and outlet links whose source record is missing or no longer matches the stored evidence."""
    store = TableStore(spark, data_dir, store_dir)
    tables = {PERMIT_SOURCE_ID: PERMIT_TABLE, OUTLET_SOURCE_ID: OUTLET_TABLE}
    current_records = [
        store.read(table.name).selectExpr(
            f"'{source_id}' AS source_id",
            f"{table.key} AS source_record_id",
            f"struct({table.fields[0]} AS source_name, {table.fields[1]} AS source_city, total_receipts) AS today",
        )
        for source_id, table in tables.items()
    ]
    flags = {
        "name_changed": "source_name",
        "city_changed": "source_city",
        "receipts_changed": "total_receipts",
    }
    links = store.read(LINKS).filter(col("source_id").isin(list(tables)))
    return (
        links.withColumn(
            "evidence",
            prevent_pushdown(read_evidence("match_details", *flags.values())),
        )
        .join(
            reduce(DataFrame.union, current_records),
            ["source_id", "source_record_id"],
            "left",
        )
        .selectExpr(
            "id AS link_id",
            "source_id",
            "today IS NULL AS record_missing",
            *(
                f"today IS NOT NULL AND NOT (evidence.{key} <=> today.{key}) AS {flag}"
                for flag, key in flags.items()
            ),
            "evidence.total_receipts AS evidence_receipts",
            "today.total_receipts AS current_receipts",
        )
        .filter(" OR ".join(["record_missing", *flags]))
    )


def match_field_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Profile name, city and address fields for missing values, formatting issues and skew that degrade matching."""
    store = TableStore(spark, data_dir, store_dir)
    fields = {
        COMPANIES: COMPANY_FIELDS,
        **{table.name: table.fields for table in SOURCE_TABLES.values()},
    }
    unpivoted = [
        store.read(table).unpivot([], list(names), "field_name", "value")
        for table, names in fields.items()
    ]
    counts = reduce(DataFrame.union, unpivoted).groupBy("field_name", "value").count()
    # Add a zero-count row per field so that the fields of an empty table still appear in the result.
    placeholders = [(name, None, 0) for names in fields.values() for name in names]
    counts = counts.union(
        scratch.literal_table(
            spark, placeholders, "field_name string, value string, count bigint"
        )
    )
    value = col("value")

    def count_when(condition):
        return when(condition, col("count")).otherwise(0)

    return counts.groupBy("field_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(count_when(value.isNull())).alias("null_count"),
        F.sum(count_when(value == "")).alias("empty_count"),
        F.sum(count_when(is_non_empty(value) & ~value.rlike(WORD_PATTERN))).alias(
            "wordless_count"
        ),
        F.sum(count_when(value != trim(value))).alias("padded_count"),
        F.sum(count_when(value != upper(value))).alias("not_upper_count"),
        count_if(is_non_empty(value)).alias("distinct_count"),
        expr("min_by(value, struct(-count, value)) FILTER (WHERE value != '')").alias(
            "top_value"
        ),
        F.max(count_when(is_non_empty(value))).alias("top_count"),
    )
