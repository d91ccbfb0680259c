"""DuckDB reference query for link history, recomputing each company's best match at every change point."""

from linkmill.plans.maintenance_sql import COMPANY_CHANGES
from linkmill.plans.matching_sql import as_sources, as_targets, candidate_pairs_sql


def _version_history_sql(table: str, changes: str, key: str) -> str:
    return f"""(
        SELECT *, {{'key': {key}, 'since': since, 'until': until}} AS version
        FROM (SELECT *, lead(since, 1, 'infinity') OVER (PARTITION BY {key} ORDER BY since, change_id) AS until
              FROM (SELECT *, '-infinity'::TIMESTAMPTZ AS since FROM {table}
                    UNION ALL BY NAME SELECT *, changed_at::TIMESTAMPTZ AS since FROM {changes}))
        WHERE since < until AND change_kind IS DISTINCT FROM 'delete')"""


LINK_HISTORY_BACKFILL = f"""
WITH firms AS (
    FROM {_version_history_sql("companies", f"(SELECT * RENAME (company_id AS id) FROM {COMPANY_CHANGES})", "id")}
    WHERE is_non_subscriber_in_tx),
permits AS {_version_history_sql("tx_franchise_permits_raw", "permit_changes", "tabc_permit_number")},
pairs AS (
    SELECT target_key.key AS company_id, source_key.key AS permit_number, confidence, total_receipts,
           greatest(target_key.since, source_key.since) AS since, least(target_key.until, source_key.until) AS until
    FROM {candidate_pairs_sql(as_targets("firms", "version"), as_sources("permits", "version"))}
    JOIN permits ON version = source_key WHERE confidence >= 0.60),
moments AS (SELECT DISTINCT company_id, unnest([since, until]) AS moment FROM pairs),
states AS (
    SELECT m.company_id, moment, permit_number, confidence, total_receipts
    FROM moments m LEFT JOIN pairs p ON p.company_id = m.company_id AND since <= moment AND moment < until
    QUALIFY row_number() OVER (PARTITION BY m.company_id, moment ORDER BY confidence DESC, permit_number) = 1),
changes AS (
    FROM states
    QUALIFY (permit_number, confidence, total_receipts) IS DISTINCT FROM
        lag((permit_number, confidence, total_receipts)) OVER (PARTITION BY company_id ORDER BY moment))
SELECT company_id, nullif(moment, '-infinity') AS valid_from,
       nullif(lead(moment) OVER (PARTITION BY company_id ORDER BY moment), 'infinity') AS valid_to,
       permit_number, confidence, total_receipts
FROM changes QUALIFY permit_number IS NOT NULL
"""
