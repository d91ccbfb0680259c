"""Expected results of the maintenance jobs, in DuckDB SQL."""

from linkmill.plans.reports_sql import STORED_PERMIT_LINKS, link_rollup_sql


def _latest_changes_sql(changes: str, key: str) -> str:
    return f"""(
        SELECT * FROM {changes}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1)"""


def summary(condition: str, count: str) -> str:
    """Build the summary column expressions for companies joined to a link rollup.

    Rows that satisfy ``condition`` are recomputed from the links. Other rows keep their stored values.
    """
    return f"""
        if({condition}, links IS NOT NULL, has_revenue_data) AS has_revenue_data,
        if({condition}, top_revenue, total_annual_revenue) AS total_annual_revenue,
        if({condition}, if(links IS NULL, 0, {count}), enrichment_count)::INT AS enrichment_count,
        if({condition}, best_confidence, best_match_confidence) AS best_match_confidence"""


COMPANY_CHANGES = """(
    SELECT * REPLACE (is_non_subscriber_in_tx IS NOT FALSE AS is_non_subscriber_in_tx) FROM company_changes)"""
COMPANY_INSERTS = (
    f"(SELECT DISTINCT * FROM {COMPANY_CHANGES} WHERE change_kind = 'insert')"
)
LATEST_COMPANY_CHANGES = _latest_changes_sql(COMPANY_CHANGES, "company_id")
LATEST_PERMIT_CHANGES = _latest_changes_sql("permit_changes", "tabc_permit_number")

COMPANIES_APPEND = f"""
SELECT *, false AS is_new FROM companies
UNION ALL
SELECT company_id, company_name, city, address_line_1, is_non_subscriber_in_tx, false, NULL, 0, NULL, true
FROM {COMPANY_INSERTS}
WHERE company_id NOT IN (SELECT id FROM companies)
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY change_id) = 1
"""

COMPANY_CHANGES_MERGE = f"""
SELECT *, NULL::BIGINT AS last_change_id FROM companies WHERE id NOT IN (SELECT company_id FROM company_changes)
UNION ALL
SELECT company_id, c.company_name, c.city, c.address_line_1, c.is_non_subscriber_in_tx,
       if(id IS NULL, false, has_revenue_data), total_annual_revenue, if(id IS NULL, 0, enrichment_count),
       best_match_confidence, change_id
FROM {LATEST_COMPANY_CHANGES} c LEFT JOIN companies ON id = company_id
WHERE change_kind != 'delete'
"""

CHANGED_PERMITS = f"""(
    SELECT * FROM tx_franchise_permits_raw ANTI JOIN permit_changes USING (tabc_permit_number)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_kind, changed_at, received_at) FROM {LATEST_PERMIT_CHANGES}
    WHERE change_kind != 'delete')"""

PERMIT_CHANGES_MERGE = f"""
SELECT n.*,
       CASE WHEN o.tabc_permit_number IS NULL THEN 'new'
            WHEN [n.taxpayer_name, n.taxpayer_city, n.taxpayer_address]
                IS DISTINCT FROM [o.taxpayer_name, o.taxpayer_city, o.taxpayer_address] THEN 'rematch'
            WHEN [n.total_receipts, n.liquor_receipts, n.wine_receipts, n.beer_receipts]
                IS DISTINCT FROM [o.total_receipts, o.liquor_receipts, o.wine_receipts, o.beer_receipts]
                THEN 'receipts'
            ELSE 'none' END AS effect
FROM {CHANGED_PERMITS} n LEFT JOIN tx_franchise_permits_raw o ON n.tabc_permit_number = o.tabc_permit_number
"""

COMPANY_DELETE_CASCADE = f"""
SELECT id AS link_id, company_id, source_id, source_record_id, match_confidence, is_verified
FROM company_enrichments
WHERE company_id IN (
    SELECT id FROM companies EXCEPT SELECT company_id FROM {LATEST_COMPANY_CHANGES} WHERE change_kind = 'delete')
"""

VERDICTS = """(
    SELECT company_id AS target_key, tabc_permit_number AS source_key,
           last(is_match ORDER BY reviewed_at, review_id) AS is_match
    FROM match_reviews WHERE is_match IS NOT NULL GROUP BY company_id, tabc_permit_number)"""

REVIEW_VERDICTS_APPLY = f"""
SELECT id AS link_id, company_id, source_key AS permit_number, match_confidence,
       if(is_match, if(is_verified, 'unchanged', 'verified'), 'removed') AS action
FROM {STORED_PERMIT_LINKS} JOIN {VERDICTS} ON target_key = company_id AND source_key = source_record_id
"""

SUMMARY_REBUILD_FROM_LINKS = f"""
SELECT id AS company_id, {summary("is_non_subscriber_in_tx OR links IS NOT NULL", "1")}
FROM companies LEFT JOIN {link_rollup_sql(STORED_PERMIT_LINKS)} USING (id)
"""

LINK_TABLE_REPAIR = """
SELECT id AS link_id, coalesce(fault, if(id = preferred, 'kept', 'duplicate')) AS outcome,
       if(fault IS NULL, preferred, NULL) AS kept_link_id
FROM (SELECT id, fault,
             first(id) OVER (PARTITION BY company_id, source_id, source_record_id, fault
                             ORDER BY is_verified IS TRUE DESC, match_confidence DESC, id) AS preferred
      FROM (SELECT *, CASE WHEN match_confidence < 0 OR match_confidence > 1 THEN 'bad_confidence'
                           WHEN company_id NOT IN (SELECT id FROM companies) THEN 'unknown_company'
                           WHEN source_id NOT IN (SELECT id FROM enrichment_sources) THEN 'unknown_source' END AS fault
            FROM company_enrichments))
"""
