"""DuckDB reference queries for the audit jobs."""

from linkmill.plans.matching_sql import ALL_PERMITS, as_targets, scored_pairs_sql
from linkmill.plans.reports_sql import STORED_LINKS, STORED_PERMIT_LINKS, evidence
from linkmill.sources.schemas import COMPANIES, LINKS, PERMITS, REGISTRY


def _invalid_key_condition(key: str) -> str:
    return f"{key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1"


_CONSTRAINT_VIOLATIONS = {
    "companies_key": (COMPANIES, _invalid_key_condition("id")),
    "companies_required": (COMPANIES, "is_non_subscriber_in_tx IS NULL"),
    "permits_key": (PERMITS, _invalid_key_condition("tabc_permit_number")),
    "sources_key": (REGISTRY, _invalid_key_condition("id")),
    "sources_required": (
        REGISTRY,
        "display_name || source_table || match_config IS NULL",
    ),
    "links_key": (LINKS, _invalid_key_condition("id")),
    "links_required": (
        LINKS,
        "company_id || source_id || source_record_id || match_confidence IS NULL",
    ),
    "links_unique": (
        LINKS,
        "count(*) OVER (PARTITION BY company_id, source_id, source_record_id) > 1",
    ),
    "links_company": (LINKS, "(company_id IN (SELECT id FROM companies)) IS NOT TRUE"),
    "links_source": (
        LINKS,
        "(source_id IN (SELECT id FROM enrichment_sources)) IS NOT TRUE",
    ),
    "links_confidence": (LINKS, "match_confidence < 0 OR match_confidence > 1"),
}

CONSTRAINT_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS constraint_name, count(*) AS rows_checked, count(*) FILTER (is_broken) AS violations
        FROM (SELECT {condition} AS is_broken FROM {table})"""
    for name, (table, condition) in _CONSTRAINT_VIOLATIONS.items()
)

_LINKED_PAIRS = f"""(
    SELECT id AS link_id, company_id AS target_key, source_record_id AS source_key, match_confidence
    FROM {STORED_PERMIT_LINKS})"""

STORED_LINKS_RESCORE = f"""
SELECT link_id, target_key AS company_id, source_key AS permit_number, name_similarity, city_match,
       address_similarity, confidence, match_confidence AS stored_confidence,
       is_non_subscriber_in_tx AND name_similarity::DOUBLE >= 0.3 AND confidence >= 0.60 AS still_acceptable
FROM {scored_pairs_sql(_LINKED_PAIRS, as_targets("companies"), ALL_PERMITS)} JOIN companies ON id = target_key
"""

STALE_EVIDENCE_AUDIT = f"""
WITH records(source_id, source_record_id, name, city, current_receipts, is_found) AS (
    SELECT 'tabc_permits', tabc_permit_number, taxpayer_name, taxpayer_city, total_receipts, true
    FROM tx_franchise_permits_raw
    UNION ALL
    SELECT 'sales_tax_permits', outlet_number, outlet_name, outlet_city, total_receipts, true
    FROM sales_tax_permits_raw),
flagged AS (
    SELECT id AS link_id, source_id, is_found IS NULL AS record_missing,
           NOT record_missing AND {evidence("source_name", "VARCHAR")} IS DISTINCT FROM name AS name_changed,
           NOT record_missing AND {evidence("source_city", "VARCHAR")} IS DISTINCT FROM city AS city_changed,
           NOT record_missing AND receipts IS DISTINCT FROM current_receipts AS receipts_changed,
           receipts AS evidence_receipts, current_receipts
    FROM {STORED_LINKS} LEFT JOIN records USING (source_id, source_record_id)
    WHERE source_id IN ('tabc_permits', 'sales_tax_permits'))
SELECT * FROM flagged WHERE record_missing OR name_changed OR city_changed OR receipts_changed
"""

_FIELDS = {
    "companies": ("company_name", "city", "address_line_1"),
    "tx_franchise_permits_raw": ("taxpayer_name", "taxpayer_city", "taxpayer_address"),
    "sales_tax_permits_raw": ("outlet_name", "outlet_city", "outlet_address"),
}


def _profile(table: str, field: str) -> str:
    top_value_sql = f"FROM {table} WHERE {field} != '' GROUP BY {field} ORDER BY count(*) DESC, {field} LIMIT 1"
    return rf"""
        SELECT '{field}' AS field_name, count(*) AS row_count, count(*) - count({field}) AS null_count,
               count(*) FILTER ({field} = '') AS empty_count,
               count(*) FILTER (regexp_full_match({field}, '[^\p{{L}}\p{{Nd}}]+')) AS wordless_count,
               count(*) FILTER ({field} LIKE ' %' OR {field} LIKE '% ') AS padded_count,
               count(*) FILTER ({field} != upper({field})) AS not_upper_count,
               count(DISTINCT nullif({field}, '')) AS distinct_count,
               (SELECT {field} {top_value_sql}) AS top_value, coalesce((SELECT count(*) {top_value_sql}), 0) AS top_count
        FROM {table}"""


MATCH_FIELD_PROFILE = "\nUNION ALL".join(
    _profile(table, field) for table in _FIELDS for field in _FIELDS[table]
)
