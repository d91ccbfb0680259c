"""DuckDB SQL reference queries for the reports."""


def evidence(key: str, data_type: str = "DECIMAL(15, 2)") -> str:
    """Build SQL that extracts a field from a link's JSON evidence and casts it to ``data_type``."""
    return f"try_cast(json_extract_string(try_cast(match_details AS JSON), '$.{key}') AS {data_type})"


def link_rollup_sql(links: str) -> str:
    """Build a subquery with the link count and the highest-confidence link's values per company ``id``."""
    return f"""(
        SELECT company_id AS id, count(*) OVER (PARTITION BY company_id) AS links,
               match_confidence AS best_confidence, source_id AS top_source_id, receipts AS top_revenue
        FROM {links} link
        QUALIFY row_number() OVER (
            PARTITION BY company_id ORDER BY match_confidence DESC, source_id, source_record_id, link.id) = 1)"""


STORED_LINKS = (
    f"(SELECT *, {evidence('total_receipts')} AS receipts FROM company_enrichments)"
)
STORED_PERMIT_LINKS = f"(SELECT * FROM {STORED_LINKS} WHERE source_id = 'tabc_permits')"

BAND_COUNTS = """
    count(*) FILTER (match_confidence >= 0.85) AS high_confidence,
    count(*) FILTER (match_confidence >= 0.60 AND match_confidence < 0.85) AS medium_confidence"""

RUN_COUNTS = f"""
SELECT (SELECT count(*) FROM public_filing_records) AS staged_rows,
       (SELECT count(DISTINCT filing_id) FROM public_filing_records) AS distinct_filings,
       count(*) AS company_count,
       count(*) FILTER (is_non_subscriber_in_tx) AS in_scope_companies,
       count(*) FILTER (is_non_subscriber_in_tx AND company_name != '') AS matchable_companies,
       count(*) FILTER (has_revenue_data) AS enriched_companies,
       (SELECT count(*) FROM tx_franchise_permits_raw) AS permit_count,
       (SELECT count(*) FROM {STORED_PERMIT_LINKS}) AS permit_links
FROM companies
"""

CONFIDENCE_BANDS = f"SELECT source_id, {BAND_COUNTS}, count(*) AS total_matches FROM company_enrichments GROUP BY ALL"

TOP_MATCHES_REPORT = f"""
SELECT (row_number() OVER (ORDER BY match_confidence DESC, company_name, company_id, link.id))::INT AS report_rank,
       company_name, city, source_record_id AS permit_number, match_confidence, receipts::VARCHAR AS receipts
FROM {STORED_PERMIT_LINKS} link JOIN companies ON company_id = companies.id
QUALIFY report_rank <= 10
"""

TOP_REVENUE_REPORT = """
SELECT (row_number() OVER (ORDER BY total_annual_revenue DESC NULLS LAST, id))::INT AS report_rank,
       id AS company_id, company_name, city, total_annual_revenue, best_match_confidence
FROM companies WHERE has_revenue_data
QUALIFY report_rank <= 10
"""

LINK_EVIDENCE_EXTRACT = f"""
SELECT link.id AS link_id, company_name, city, source_record_id, match_confidence,
       {evidence("name_similarity", "DOUBLE")}::FLOAT AS name_similarity,
       {evidence("city_match", "BOOLEAN")} AS city_match,
       {evidence("source_name", "VARCHAR")} AS source_name, {evidence("source_city", "VARCHAR")} AS source_city,
       receipts AS total_receipts, {evidence("liquor_receipts")} AS liquor_receipts,
       {evidence("wine_receipts")} AS wine_receipts, {evidence("beer_receipts")} AS beer_receipts,
       receipts::VARCHAR AS receipts_text
FROM {STORED_PERMIT_LINKS} link JOIN companies ON company_id = companies.id
"""

COMPANY_LINK_ROLLUP = f"""
SELECT id AS company_id, links IS NOT NULL AS has_link, coalesce(links, 0) AS link_count,
       best_confidence, top_source_id, top_revenue,
       has_revenue_data IS DISTINCT FROM has_link OR enrichment_count IS DISTINCT FROM link_count
       OR best_match_confidence IS DISTINCT FROM best_confidence
       OR total_annual_revenue IS DISTINCT FROM top_revenue AS is_stale
FROM companies LEFT JOIN {link_rollup_sql(STORED_LINKS)} USING (id)
"""

SOURCE_OVERLAP = """
WITH covered AS (
    SELECT source_id, list(DISTINCT company_id) AS ids
    FROM company_enrichments JOIN companies ON company_id = companies.id
    WHERE is_non_subscriber_in_tx GROUP BY ALL)
SELECT a.source_id AS source_a, b.source_id AS source_b, len(list_intersect(a.ids, b.ids)) AS in_both,
       len(a.ids) - in_both AS only_a, len(b.ids) - in_both AS only_b, in_both / (in_both + only_a + only_b) AS overlap
FROM covered a JOIN covered b ON a.source_id < b.source_id
"""

REVIEW_SAMPLE_BY_BAND = """
WITH banded AS (
    SELECT *, CASE WHEN match_confidence >= 0.85 THEN 'high' WHEN match_confidence >= 0.60 THEN 'medium'
                   ELSE 'low' END AS band
    FROM company_enrichments WHERE is_verified IS NOT TRUE)
SELECT id AS link_id, source_id, band,
       (row_number() OVER (PARTITION BY source_id, band ORDER BY sha256(id)))::INT AS sample_rank,
       count(*) OVER (PARTITION BY source_id, band) AS band_size, company_id, source_record_id
FROM banded
QUALIFY sample_rank <= 50
"""
