"""DuckDB SQL reference queries for the trigram jobs."""

from linkmill.plans.maintenance_sql import CHANGED_PERMITS
from linkmill.plans.matching_sql import CANDIDATES, IN_SCOPE_COMPANIES, trigrams


def _permit_trigrams_sql(permits: str) -> str:
    return f"SELECT tabc_permit_number AS permit_number, unnest({trigrams('taxpayer_name')}) AS trigram FROM {permits}"


def _trigram_occurrences_sql(companies: str) -> str:
    return f"""(
        SELECT 'company' AS side, id AS record_key, unnest({trigrams("upper(company_name)")}) AS trigram
        FROM {companies}
        UNION ALL SELECT 'permit', * FROM ({_permit_trigrams_sql("tx_franchise_permits_raw")}))"""


TRIGRAM_POSTINGS = f"""
SELECT side, record_key, trigram, (count(*) OVER (PARTITION BY side, record_key))::INT AS set_size, record_count,
       (row_number() OVER (PARTITION BY side, record_key ORDER BY record_count, trigram))::INT AS rarity_rank
FROM (SELECT *, count(*) OVER (PARTITION BY trigram) AS record_count FROM {_trigram_occurrences_sql("companies")})
"""

TRIGRAM_POSTINGS_UPDATE = f"""
WITH stored AS ({_permit_trigrams_sql("tx_franchise_permits_raw")}), rebuilt AS ({_permit_trigrams_sql(CHANGED_PERMITS)})
SELECT *, true AS is_added FROM (FROM rebuilt EXCEPT FROM stored)
UNION ALL
SELECT *, false FROM (FROM stored EXCEPT FROM rebuilt)
"""

TRIGRAM_FREQUENCIES = f"""
SELECT *, pair_count / greatest(sum(pair_count) OVER (), 1) AS pair_share
FROM (SELECT trigram, count(*) FILTER (side = 'company') AS company_count,
             count(*) FILTER (side = 'permit') AS permit_count, company_count * permit_count AS pair_count
      FROM {_trigram_occurrences_sql(IN_SCOPE_COMPANIES)} GROUP BY trigram)
"""

RARITY_WEIGHTED_SIMILARITY = f"""
WITH weights AS (
    SELECT trigram,
           ln(1 + ((SELECT count(*) FROM companies) + (SELECT count(*) FROM tx_franchise_permits_raw)) / count(*))
           AS weight
    FROM {_trigram_occurrences_sql("companies")} GROUP BY trigram)
SELECT target_key AS company_id, source_key AS permit_number, name_similarity,
       sum(weight) FILTER (trigram IN target_name AND trigram IN source_name) / sum(weight) AS weighted_similarity
FROM (SELECT *, unnest(list_distinct(target_name || source_name)) AS trigram FROM {CANDIDATES})
JOIN weights USING (trigram)
GROUP BY target_key, source_key, name_similarity
"""
