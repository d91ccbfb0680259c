"""DuckDB reference queries for the batched refresh jobs."""

from linkmill.plans.matching_sql import ACCEPTED_MATCHES, IN_SCOPE_COMPANIES
from linkmill.plans.refresh_sql import REFRESHED_LINKS

_NUMBERED_COMPANIES = f"""(
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS place FROM {IN_SCOPE_COMPANIES} WHERE company_name != '')"""

COMPANY_BATCH_ASSIGN = f"""
SELECT id AS company_id, place // 2000 + 1 AS batch_number, (place % 2000 + 1)::INT AS batch_position
FROM {_NUMBERED_COMPANIES}
"""

REFRESH_BATCHED = f"""
WITH batches AS (SELECT unnest(range(ceil(count(*) / 5000)::BIGINT)) + 1 AS batch_number FROM {IN_SCOPE_COMPANIES})
SELECT batch_number, count(id) AS company_count, min(id) AS first_id, max(id) AS last_id,
       count(target_key) AS batch_matches,
       (sum(count(target_key)) OVER (ORDER BY batch_number))::BIGINT AS total_matches
FROM batches LEFT JOIN {_NUMBERED_COMPANIES} ON place // 5000 + 1 = batch_number LEFT JOIN {ACCEPTED_MATCHES} ON target_key = id
GROUP BY batch_number
"""

REFRESH_RESUME_AFTER_STOP = f"""
SELECT company_id, source_id, source_record_id, match_confidence, is_verified, id AS kept_link_id
FROM {REFRESHED_LINKS}
"""
