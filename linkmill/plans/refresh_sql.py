"""Expected results of the refresh jobs, in DuckDB SQL."""

from linkmill.plans.maintenance_sql import (
    CHANGED_PERMITS,
    COMPANY_CHANGES_MERGE,
    summary,
)
from linkmill.plans.matching_sql import (
    ACCEPTED_MATCHES,
    CANDIDATES,
    as_sources,
    as_targets,
    candidate_pairs_sql,
    winners,
    with_permit,
)
from linkmill.plans.reports_sql import (
    BAND_COUNTS,
    STORED_LINKS,
    STORED_PERMIT_LINKS,
    link_rollup_sql,
)

REFRESHED_LINKS = f"""(
    SELECT id, company_id, source_id, source_record_id, match_confidence, is_verified, receipts
    FROM {STORED_LINKS} WHERE source_id != 'tabc_permits'
    UNION ALL
    SELECT NULL, target_key, 'tabc_permits', source_key, confidence, false, total_receipts FROM {ACCEPTED_MATCHES})"""

REFRESH_STANDARD = f"""
WITH refreshed AS {REFRESHED_LINKS},
permit_links AS (SELECT * FROM refreshed WHERE source_id = 'tabc_permits')
SELECT id AS company_id,
       (SELECT source_record_id FROM permit_links p WHERE p.company_id = companies.id) AS permit_number,
       {summary("is_non_subscriber_in_tx", "1")},
       (SELECT count(*) FROM refreshed r WHERE r.company_id = companies.id) AS link_count
FROM companies LEFT JOIN {link_rollup_sql("permit_links")} USING (id)
"""

REFRESH_ALL_SOURCES = f"""
SELECT id AS company_id, {summary("is_non_subscriber_in_tx", "links")}
FROM companies LEFT JOIN {link_rollup_sql(REFRESHED_LINKS)} USING (id)
"""

REFRESH_KEEP_VERIFIED = f"""
WITH kept AS (SELECT * FROM {STORED_PERMIT_LINKS} WHERE is_verified AND company_id IN (SELECT id FROM companies))
SELECT company_id, source_record_id AS permit_number, match_confidence, is_verified, id AS kept_link_id FROM kept
UNION ALL
SELECT target_key, source_key, confidence, false, NULL FROM {ACCEPTED_MATCHES}
WHERE target_key NOT IN (SELECT company_id FROM kept)
"""

REFRESH_RERUN_AND_VERIFY = f"""
SELECT run_number, min_confidence, count(match_confidence) AS inserted, count(match_confidence) AS total_matches,
       {BAND_COUNTS},
       (SELECT count(*) FROM company_enrichments WHERE source_id != 'tabc_permits') AS other_links,
       count(match_confidence)
       + (SELECT count(*) FROM companies WHERE has_revenue_data AND NOT is_non_subscriber_in_tx) AS enriched_companies
FROM (VALUES (1, 0.60), (2, 0.60), (3, 1.00)) runs(run_number, min_confidence)
LEFT JOIN (SELECT confidence AS match_confidence FROM {ACCEPTED_MATCHES}) ON match_confidence >= min_confidence
GROUP BY run_number, min_confidence
"""


def links_to_changed_permits(companies: str) -> str:
    """Build a query for the links from a full match of ``companies`` against the permits with all changes applied."""
    targets = as_targets(f"(SELECT * FROM {companies} WHERE is_non_subscriber_in_tx)")
    accepted = winners(
        candidate_pairs_sql(targets, as_sources(CHANGED_PERMITS)), "0.60"
    )
    return f"""
        SELECT target_key AS company_id, source_key AS permit_number, confidence, total_receipts
        FROM {with_permit(accepted, CHANGED_PERMITS)}"""


REFRESH_INCREMENTAL = f"""
SELECT * FROM ({links_to_changed_permits(f"({COMPANY_CHANGES_MERGE})")})
LEFT JOIN (SELECT target_key AS company_id, source_key AS previous_permit FROM {ACCEPTED_MATCHES}) USING (company_id)
"""

REFRESH_RESPECT_REJECTIONS = f"""
WITH rejected AS (
    SELECT company_id AS target_key, tabc_permit_number AS source_key FROM match_reviews WHERE is_match NOTNULL
    GROUP BY ALL HAVING NOT last(is_match ORDER BY reviewed_at, review_id)),
allowed AS (SELECT * FROM {CANDIDATES} ANTI JOIN rejected USING (target_key, source_key)),
linked AS (
    SELECT target_key AS id, source_key AS permit_number, 1 AS links, total_receipts AS top_revenue,
           confidence AS best_confidence
    FROM {with_permit(winners("allowed", "0.60"))}),
blocked AS (
    SELECT target_key AS id, source_key AS blocked_permit FROM {ACCEPTED_MATCHES} JOIN rejected USING (target_key, source_key))
SELECT id AS company_id, permit_number, {summary("is_non_subscriber_in_tx", "1")},
       (SELECT count(*) FROM company_enrichments e WHERE e.company_id = companies.id AND source_id != 'tabc_permits')
       + coalesce(links, 0) AS link_count,
       blocked_permit
FROM companies LEFT JOIN linked USING (id) LEFT JOIN blocked USING (id)
"""

NIGHTLY_ENRICHMENT_RUN = f"""
WITH merged AS ({COMPANY_CHANGES_MERGE}),
fresh AS ({links_to_changed_permits("merged")}),
refreshed AS (
    SELECT id, company_id, source_id, source_record_id, match_confidence, receipts
    FROM {STORED_LINKS} WHERE source_id != 'tabc_permits'
    UNION ALL SELECT NULL, company_id, 'tabc_permits', permit_number, confidence, total_receipts FROM fresh)
SELECT id AS company_id, is_non_subscriber_in_tx, permit_number, coalesce(links, 0) AS link_count,
       {summary("is_non_subscriber_in_tx", "links")}
FROM merged LEFT JOIN {link_rollup_sql("refreshed")} USING (id) LEFT JOIN fresh ON fresh.company_id = merged.id
"""

REFRESH_PREVIEW_DIFF = f"""
WITH stored AS (
    SELECT company_id, first(source_record_id ORDER BY match_confidence DESC, source_record_id) AS old_permit,
           max(match_confidence) AS old_confidence, bool_or(is_verified) AS verified
    FROM {STORED_PERMIT_LINKS} GROUP BY ALL),
fresh AS (SELECT target_key AS company_id, source_key AS new_permit, confidence AS new_confidence FROM {ACCEPTED_MATCHES})
SELECT company_id,
       CASE WHEN old_permit IS NULL THEN 'added' WHEN new_permit IS NULL THEN 'removed'
            WHEN old_permit != new_permit THEN 'relinked' WHEN old_confidence != new_confidence THEN 'rescored'
            ELSE 'unchanged' END AS outcome,
       old_permit, old_confidence, new_permit, new_confidence, verified IS TRUE AS loses_verification
FROM stored FULL JOIN fresh USING (company_id)
"""
