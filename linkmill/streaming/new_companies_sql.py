"""DuckDB SQL that computes the expected final output of the new-company streams from the full input."""

from linkmill.plans.maintenance_sql import COMPANY_INSERTS
from linkmill.plans.matching_sql import (
    ALL_PERMITS,
    as_sources,
    as_targets,
    candidate_pairs_sql,
    winners,
    with_permit,
)

_NEW_COMPANIES = as_targets(
    f"(SELECT * FROM {COMPANY_INSERTS} WHERE is_non_subscriber_in_tx)", "change_id"
)

STREAM_NEW_COMPANY_MATCH = f"""
SELECT change_id, company_id, source_key AS permit_number, confidence, total_receipts
FROM {COMPANY_INSERTS}
LEFT JOIN {with_permit(winners(candidate_pairs_sql(_NEW_COMPANIES, ALL_PERMITS), "0.60"))} ON target_key = change_id
"""

STREAM_NEW_COMPANY_PERMIT_PAIRS = f"""
WITH new_permits AS (SELECT DISTINCT * FROM permit_changes WHERE change_kind = 'insert')
SELECT target_key AS company_change_id, source_key AS permit_change_id, company_id,
       tabc_permit_number AS permit_number, confidence,
       c.changed_at AS company_changed_at, p.changed_at AS permit_changed_at
FROM {candidate_pairs_sql(_NEW_COMPANIES, as_sources("new_permits", "change_id"))}
JOIN {COMPANY_INSERTS} c ON c.change_id = target_key JOIN new_permits p ON p.change_id = source_key
WHERE confidence >= 0.60 AND abs(epoch_us(c.changed_at) - epoch_us(p.changed_at)) <= 604800 * 1000000::BIGINT
"""
