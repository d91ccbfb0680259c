"""DuckDB SQL that computes the expected final output of the filing streams from the full input."""

from linkmill.plans.employers_sql import STAGED_EMPLOYERS
from linkmill.plans.filings_sql import PAGE_RECORDS

STREAM_FILINGS_DEDUP = f"""
SELECT filing_id, record_type, company_name, address_line_1 AS address_1, city, rows_seen FROM {STAGED_EMPLOYERS}
"""

STREAM_FILING_PAGES_INGEST = f"""
SELECT filing_id, count(*) AS record_count, count(*) FILTER (record_type = 'Parent') AS parent_count,
       count(DISTINCT response_id) AS page_count, max(fetched_at) AS last_fetched_at
FROM {PAGE_RECORDS}
GROUP BY filing_id
"""
