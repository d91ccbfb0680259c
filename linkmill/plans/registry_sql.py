"""DuckDB SQL reference queries for the registry jobs."""

from linkmill.plans.maintenance_sql import summary
from linkmill.plans.matching_sql import (
    IN_SCOPE_COMPANIES,
    round_confidence,
    similarity,
    trigrams,
)
from linkmill.plans.reports_sql import STORED_LINKS, link_rollup_sql
from linkmill.sources.schemas import OUTLET_TABLE, PERMIT_TABLE

REGISTRY_UPSERT = """
WITH history AS (
    SELECT NULL AS step, * FROM enrichment_sources
    UNION ALL
    SELECT registration_id, source_id, display_name, source_table, match_config, true, submitted_at
    FROM source_registrations
    WHERE source_id IS NOT NULL AND display_name IS NOT NULL AND source_table IS NOT NULL
      AND json_valid(match_config))
SELECT id, last(display_name ORDER BY step NULLS FIRST) AS display_name,
       first(source_table ORDER BY step NULLS FIRST) AS source_table,
       last(match_config ORDER BY step NULLS FIRST) AS match_config,
       first(is_active ORDER BY step NULLS FIRST) AS is_active,
       first(created_at ORDER BY step NULLS FIRST) AS created_at
FROM history
GROUP BY id
"""

MATCH_CONFIG_RULES = """
WITH lists AS (SELECT id, json_extract(try_cast(match_config AS JSON), '$[*]') AS items FROM enrichment_sources),
elements AS (
    SELECT id, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists
    WHERE len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0)
SELECT id AS source_id, place::INT AS rule_number, item ->> 'sourceField' AS source_field,
       item ->> 'targetField' AS target_field, item ->> 'matchType' AS match_type,
       if(json_type(item, '$.weight') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(item ->> 'weight' AS DOUBLE), NULL) AS weight,
       (source_field != '' AND target_field != '' AND match_type IN ('fuzzy', 'exact')
        AND weight BETWEEN 0 AND 1) IS TRUE AS is_valid
FROM elements
"""


def _cells(table: str, key: str, *fields: str) -> str:
    """Build SQL that unpivots a table into one row per record and text field."""
    return " UNION ALL ".join(
        f"SELECT {key} AS key, '{field}' AS field, coalesce({field}, '') AS text FROM {table}"
        for field in (key, *fields)
    )


_PERMIT_CELLS = _cells(PERMIT_TABLE.name, PERMIT_TABLE.key, *PERMIT_TABLE.fields)
_OUTLET_CELLS = _cells(OUTLET_TABLE.name, OUTLET_TABLE.key, *OUTLET_TABLE.fields)

_SCORED_BY_REGISTRY = f"""
targets AS (
    SELECT key, field, upper(text) AS text, {trigrams("upper(text)")} AS grams
    FROM ({_cells(IN_SCOPE_COMPANIES, "id", "company_name", "city", "address_line_1")})),
records AS (
    SELECT *, {trigrams("text")} AS grams
    FROM (SELECT 'tx_franchise_permits_raw' AS source_table, * FROM ({_PERMIT_CELLS})
          UNION ALL SELECT 'sales_tax_permits_raw', * FROM ({_OUTLET_CELLS}))),
checked AS (
    SELECT r.*, s.source_table,
           is_valid AND (rule_number > 1 OR match_type = 'fuzzy') AND target_field IN (SELECT field FROM targets)
           AND [s.source_table, source_field] IN (SELECT [source_table, field] FROM records) AS is_usable
    FROM ({MATCH_CONFIG_RULES}) r JOIN enrichment_sources s ON id = source_id WHERE is_active),
rules AS (
    SELECT * FROM checked
    WINDOW entry AS (PARTITION BY source_id)
    QUALIFY bool_and(is_usable IS TRUE) OVER entry AND sum(weight::DECIMAL(38, 15)) OVER entry <= 1),
pairs AS (
    SELECT source_id, t.key AS company_id, s.key AS source_record_id
    FROM rules
    JOIN (SELECT key, field, len(grams) AS size, unnest(grams) AS gram FROM targets) t ON t.field = target_field
    JOIN (SELECT source_table, key, field, len(grams) AS size, unnest(grams) AS gram FROM records) s
        ON s.source_table = rules.source_table AND s.field = source_field AND s.gram = t.gram
    WHERE rule_number = 1
    GROUP BY source_id, t.key, s.key, t.size, s.size
    HAVING 10 * count(*) >= 3 * (t.size + s.size - count(*))),
points AS (
    SELECT pairs.*, rule_number,
           weight * if(match_type = 'fuzzy', {similarity("t.grams", "s.grams")}::DOUBLE, (t.text = s.text)::INT)
           AS earned
    FROM pairs JOIN rules USING (source_id)
    JOIN targets t ON t.key = company_id AND t.field = target_field
    JOIN records s ON s.source_table = rules.source_table AND s.key = source_record_id AND s.field = source_field),
scored AS (
    SELECT source_id, company_id, source_record_id,
           {round_confidence("list_reduce(list(earned ORDER BY rule_number), lambda a, b: a + b)")} AS match_confidence
    FROM points GROUP BY source_id, company_id, source_record_id),
accepted AS (
    SELECT * FROM scored WHERE match_confidence >= 0.60
    QUALIFY row_number() OVER (PARTITION BY source_id, company_id ORDER BY match_confidence DESC, source_record_id) = 1)
"""

REFRESH_REGISTERED_SOURCES = f"WITH {_SCORED_BY_REGISTRY} SELECT * FROM accepted"

RETIRE_INACTIVE_SOURCES = f"""
WITH judged AS (
    SELECT *, source_id IN (SELECT id FROM enrichment_sources WHERE is_active IS NOT FALSE) AS stays
    FROM {STORED_LINKS}),
repaired AS (
    SELECT id AS company_id, removed_links, {summary("is_non_subscriber_in_tx", "links")}
    FROM companies
    JOIN (SELECT company_id AS id, count(*) AS removed_links FROM judged WHERE NOT stays GROUP BY company_id) USING (id)
    LEFT JOIN {link_rollup_sql("(SELECT * FROM judged WHERE stays)")} USING (id))
SELECT company_id, removed_links, has_revenue_data, enrichment_count, best_match_confidence, total_annual_revenue
FROM repaired
"""

SOURCE_LINKS_REPLACE = f"""
WITH {_SCORED_BY_REGISTRY},
refreshed AS (
    SELECT source_id FROM rules WHERE source_id = 'sales_tax_permits' AND source_table = 'sales_tax_permits_raw')
SELECT company_id, source_id, source_record_id, match_confidence, is_verified, id AS kept_link_id
FROM company_enrichments ANTI JOIN refreshed USING (source_id) WHERE source_id != 'lodging_returns'
UNION ALL
SELECT company_id, source_id, source_record_id, match_confidence, false, NULL
FROM accepted SEMI JOIN refreshed USING (source_id)
"""
