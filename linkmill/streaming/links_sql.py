"""DuckDB SQL that computes the expected final output of the link streams from the full input."""

from linkmill.plans.maintenance_sql import LATEST_COMPANY_CHANGES
from linkmill.plans.matching_sql import (
    ALL_PERMITS,
    as_targets,
    candidate_pairs_sql,
    winners,
)
from linkmill.plans.refresh_sql import links_to_changed_permits
from linkmill.plans.reports_sql import BAND_COUNTS

STREAM_DAILY_LINK_QUALITY = f"""
SELECT make_timestamp(epoch_us(matched_at))::DATE AS match_day, source_id, count(*) AS total_matches, {BAND_COUNTS},
       count(*) FILTER (is_verified) AS verified_count, sum(match_confidence)::DOUBLE / count(*) AS mean_confidence
FROM company_enrichments WHERE matched_at IS NOT NULL
GROUP BY match_day, source_id
"""

STREAM_COMPANY_LINK_UPKEEP = f"""
WITH latest AS (SELECT *, change_kind = 'delete' AS is_deleted FROM {LATEST_COMPANY_CHANGES}),
active AS (SELECT * FROM latest WHERE is_non_subscriber_in_tx AND NOT is_deleted),
kept AS (SELECT company_id, count(*) AS links FROM company_enrichments WHERE source_id != 'tabc_permits' GROUP BY ALL)
SELECT company_id, change_id AS last_change_id, is_deleted, source_key AS permit_number, confidence,
       if(is_deleted, 0, coalesce(links, 0) + (source_key IS NOT NULL)::INT) AS link_count
FROM latest LEFT JOIN kept USING (company_id)
LEFT JOIN {winners(candidate_pairs_sql(as_targets("active", "company_id"), ALL_PERMITS), "0.60")} ON target_key = company_id
"""

STREAM_PERMIT_REMATCH = links_to_changed_permits("companies")
