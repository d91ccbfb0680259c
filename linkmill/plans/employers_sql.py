"""DuckDB reference queries for the employer jobs."""

from linkmill.plans.entities_sql import duplicate_clusters_sql
from linkmill.plans.filings_sql import FILINGS_CSV_LOAD, RECEIVED_DATE
from linkmill.plans.matching_sql import (
    ALL_PERMITS,
    as_sources,
    as_targets,
    candidate_pairs_sql,
    companies_as_sources,
    winners,
    with_permit,
)


def employers(filings: str) -> str:
    """Build SQL that deduplicates each filing to its preferred row, with a non-null surrogate key ``id``."""
    return f"""(
        SELECT coalesce('#' || filing_id, '') AS id, filing_id, record_type, company_name, city,
               address_1 AS address_line_1, count(*) OVER (PARTITION BY filing_id) AS rows_seen
        FROM {filings} WHERE company_name != ''
        QUALIFY row_number() OVER (
            PARTITION BY filing_id
            ORDER BY CASE WHEN record_type IS NULL THEN 0 WHEN record_type = 'Parent' THEN 1 ELSE 2 END,
                     record_type, company_name, address_1, city) = 1)"""


def _synthetic_permits_sql(companies: str, tiebreaker: str) -> str:
    return f"""
        SELECT printf('SYNTH-%04d', r) AS tabc_permit_number,
               regexp_replace(upper(company_name), '[^A-Z0-9 ]', '', 'g') || ' HOLDINGS' AS taxpayer_name,
               upper(city) AS taxpayer_city, upper(address_line_1) AS taxpayer_address,
               (100000 + 5000 * r)::DECIMAL(15, 2) AS total_receipts,
               (25000 + 1000 * r)::DECIMAL(15, 2) AS liquor_receipts,
               (25000 + 1000 * r)::DECIMAL(15, 2) AS wine_receipts,
               (50000 + 3000 * r)::DECIMAL(15, 2) AS beer_receipts, id AS company_id
        FROM (SELECT *, row_number() OVER (ORDER BY company_name, {tiebreaker}) AS r
              FROM {companies} WHERE company_name != '')"""


STAGED_EMPLOYERS = employers("public_filing_records")

COMPANIES_FROM_FILINGS = f"""
SELECT filing_id, concat_ws('-', h[1:8], h[9:12], '3' || h[14:16], '8' || h[18:20], h[21:32]) AS id,
       company_name, city, address_line_1, true AS is_non_subscriber_in_tx
FROM (SELECT *, md5(to_json([filing_id, company_name, city, address_line_1])::VARCHAR) AS h FROM {STAGED_EMPLOYERS})
"""

FILINGS_MERGE_INTO_COMPANIES = f"""
WITH employers AS {STAGED_EMPLOYERS}
SELECT filing_id, company_name, source_key IS NULL AS is_new, source_key AS company_id, confidence
FROM employers
LEFT JOIN {winners(candidate_pairs_sql(as_targets("employers"), companies_as_sources("companies")), "0.85")} ON id = target_key
"""

FILING_LOCATION_REVENUE = f"""
WITH sites AS (
    SELECT *, row_number() OVER (ORDER BY filing_id, company_name, city, address_line_1) AS id
    FROM (SELECT DISTINCT filing_id, upper(company_name) AS company_name, upper(coalesce(city, '')) AS city,
                 upper(coalesce(address_1, '')) AS address_line_1
          FROM public_filing_records WHERE filing_id != '' AND company_name != '')),
per_permit AS (
    SELECT filing_id, source_key, total_receipts, count(*) AS sites, count(source_key) AS matched
    FROM sites LEFT JOIN {with_permit(winners(candidate_pairs_sql(as_targets("sites"), ALL_PERMITS), "0.75"))} ON id = target_key
    GROUP BY ALL)
SELECT filing_id, sum(sites)::BIGINT AS site_count, sum(matched)::BIGINT AS matched_sites,
       count(source_key) AS permit_count, sum(total_receipts)::DECIMAL(25, 2) AS total_receipts
FROM per_permit
GROUP BY filing_id
"""

EMPLOYER_FILING_HISTORY = f"""
WITH employers AS (SELECT * REPLACE (filing_id AS id) FROM {STAGED_EMPLOYERS} WHERE filing_id != '')
SELECT DISTINCT filing_id, cluster_id AS employer_id, cluster_size AS filing_count,
       min({RECEIVED_DATE}) OVER employer AS first_filed, max({RECEIVED_DATE}) OVER employer AS last_filed
FROM ({duplicate_clusters_sql("employers")}) JOIN public_filing_records ON filing_id = company_id
WINDOW employer AS (PARTITION BY cluster_id)
"""

VARIANT_PERMITS_DERIVE = _synthetic_permits_sql("companies", "id")

FILINGS_TO_MATCH_REPORT = f"""
WITH employers AS {employers(f"({FILINGS_CSV_LOAD})")},
permits AS ({_synthetic_permits_sql("employers", "filing_id")})
SELECT row_number() OVER (ORDER BY confidence DESC, company_name, filing_id) AS report_rank,
       filing_id, company_name, city, source_key AS synthetic_permit, confidence AS match_confidence,
       total_receipts::VARCHAR AS synthetic_receipts
FROM {with_permit(winners(candidate_pairs_sql(as_targets("employers"), as_sources("permits")), "0.75"), "permits")}
JOIN employers ON id = target_key
"""
