"""DuckDB reference queries for the entity resolution jobs."""

from linkmill.plans.matching_sql import (
    as_targets,
    candidate_pairs_sql,
    companies_as_sources,
)


def _duplicate_pairs_sql(companies: str) -> str:
    return f"(FROM {candidate_pairs_sql(as_targets(companies), companies_as_sources(companies))} WHERE confidence >= 0.85)"


def _connected_components_sql(nodes: str, edges: str) -> str:
    """Build SQL for the lowest id and size of each node's connected component. ``edges`` must list both directions."""
    return f"""
        WITH RECURSIVE edges(a, b) AS MATERIALIZED ({edges}),
        reach(node, other) AS (
            SELECT id, id FROM ({nodes}) UNION SELECT node, b FROM reach JOIN edges ON a = other)
        SELECT node AS company_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY node"""


def duplicate_clusters_sql(companies: str) -> str:
    """Build SQL that labels each company with the lowest id and the size of its duplicate cluster."""
    return _connected_components_sql(
        f"SELECT id FROM {companies}",
        f"SELECT target_key, source_key FROM {_duplicate_pairs_sql(companies)}",
    )


COMPANY_DUPLICATE_PAIRS = f"""
SELECT target_key AS company_id, source_key AS other_id, name_similarity, address_similarity, confidence
FROM {_duplicate_pairs_sql("companies")} WHERE target_key < source_key
"""

COMPANY_DUPLICATE_CLUSTERS = duplicate_clusters_sql("companies")

DUPLICATE_COMPANIES_CONSOLIDATE = f"""
WITH members AS ({COMPANY_DUPLICATE_CLUSTERS}),
merged AS (
    SELECT cluster_id, count(*) AS member_count,
           first(company_name ORDER BY id) FILTER (company_name != '') AS company_name,
           first(city ORDER BY id) FILTER (city != '') AS city,
           first(address_line_1 ORDER BY id) FILTER (address_line_1 != '') AS address_line_1,
           bool_or(is_non_subscriber_in_tx) AS is_non_subscriber_in_tx
    FROM members JOIN companies ON id = company_id GROUP BY cluster_id),
moved AS (
    SELECT cluster_id, count(DISTINCT [source_id, source_record_id]) AS links, max(match_confidence) AS best_confidence
    FROM members JOIN company_enrichments USING (company_id) GROUP BY cluster_id)
SELECT cluster_id AS id, merged.* EXCLUDE (cluster_id), coalesce(links, 0) AS link_count, best_confidence
FROM merged LEFT JOIN moved USING (cluster_id)
"""

_SHARED_RECORD_EDGES = "SELECT a.company_id, b.company_id FROM links a JOIN links b USING (source_id, source_record_id)"

CROSS_SOURCE_ENTITIES = f"""
WITH links AS (
    SELECT * FROM company_enrichments
    WHERE (match_confidence >= 0.60 OR is_verified) AND company_id IN (SELECT id FROM companies)),
members AS ({_connected_components_sql("SELECT company_id AS id FROM links", _SHARED_RECORD_EDGES)}),
counts AS (
    SELECT cluster_id, count(DISTINCT [source_id, source_record_id]) AS record_count,
           count(DISTINCT source_id) AS source_count
    FROM members JOIN links USING (company_id) GROUP BY cluster_id)
SELECT company_id, cluster_id AS entity_id, cluster_size AS company_count, record_count, source_count
FROM members JOIN counts USING (cluster_id)
"""
