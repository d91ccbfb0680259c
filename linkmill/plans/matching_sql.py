"""Expected results of the matching jobs, in DuckDB SQL that counts shared trigrams for every pair without pruning.

The functions here build the fragments shared by the other SQL modules.
"""

from linkmill.plans.maintenance_sql import CHANGED_PERMITS, COMPANY_CHANGES_MERGE


def trigrams(text: str) -> str:
    """Build an expression that lists the distinct trigrams of ``text``."""
    words = rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{Nd}}]+')"
    word_trigrams = "list_transform(range(length(word) + 1), lambda i: substr('  ' || word || ' ', i + 1, 3))"
    return (
        f"list_distinct(flatten(list_transform({words}, lambda word: {word_trigrams})))"
    )


def as_targets(
    table: str,
    key: str = "id",
    name: str = "company_name",
    address: str = "address_line_1",
) -> str:
    """Project a table of companies to the target schema that :func:`scored_pairs_sql` expects."""
    return f"""(
        SELECT {key} AS target_key, {trigrams(f"upper({name})")} AS target_name,
               upper(coalesce(city, '')) AS target_city, {trigrams(f"upper({address})")} AS target_address
        FROM {table})"""


def as_sources(
    table: str,
    key: str = "tabc_permit_number",
    name: str = "taxpayer_name",
    city: str = "taxpayer_city",
    address: str = "taxpayer_address",
) -> str:
    """Project a table of source records to the source schema that :func:`scored_pairs_sql` expects."""
    return f"""(
        SELECT {key} AS source_key, {trigrams(name)} AS source_name,
               coalesce({city}, '') AS source_city, {trigrams(address)} AS source_address
        FROM {table})"""


def companies_as_sources(table: str) -> str:
    """Project a table of companies to the source schema, upper-cased like the targets."""
    return as_sources(
        table, "id", "upper(company_name)", "upper(city)", "upper(address_line_1)"
    )


def similarity(left: str, right: str) -> str:
    """Build an expression for the Jaccard similarity of two trigram lists."""
    overlap = f"len(list_intersect({left}, {right}))"
    return f"({overlap} / greatest(len({left}) + len({right}) - {overlap}, 1))::FLOAT"


def round_confidence(score: str) -> str:
    """Build an expression that rounds a weighted score to a two-decimal confidence."""
    return f"({score})::DECIMAL(16, 15)::DECIMAL(3, 2)"


def confidence(city_match: str = "city_match") -> str:
    """Build the standard confidence expression from a pair's score columns."""
    city_score = f"if({city_match}, 0.25, 0)::DOUBLE"
    return round_confidence(
        f"name_similarity::DOUBLE * 0.6 + {city_score} + address_similarity::DOUBLE * 0.15"
    )


def scored_pairs_sql(pairs: str, targets: str, sources: str) -> str:
    """Build a subquery that adds scores and confidence to pairs of ``target_key`` and ``source_key``."""
    return f"""(
        SELECT *, {confidence()} AS confidence
        FROM (SELECT *, {similarity("target_name", "source_name")} AS name_similarity,
                     target_city = source_city AS city_match,
                     {similarity("target_address", "source_address")} AS address_similarity
              FROM {pairs} JOIN {targets} USING (target_key) JOIN {sources} USING (source_key)))"""


def candidate_pairs_sql(targets: str, sources: str) -> str:
    """Build a subquery for the scored pairs whose names have a trigram Jaccard similarity of at least 0.3."""
    pairs = f"""(
        SELECT target_key, source_key, count(*) AS shared, target_size + source_size - count(*) AS united
        FROM (SELECT target_key, len(target_name) AS target_size, unnest(target_name) AS trigram FROM {targets})
        JOIN (SELECT source_key, len(source_name) AS source_size, unnest(source_name) AS trigram FROM {sources})
            USING (trigram)
        GROUP BY target_key, source_key, target_size, source_size
        HAVING 10 * shared >= 3 * united)"""
    return scored_pairs_sql(pairs, targets, sources)


def winners(pairs: str, min_confidence: str = "0") -> str:
    """Build a subquery that selects each target's best match at or above ``min_confidence``."""
    return f"""(
        SELECT * FROM {pairs} WHERE confidence >= {min_confidence}
        QUALIFY row_number() OVER (PARTITION BY target_key ORDER BY confidence DESC, source_key) = 1)"""


def with_permit(pairs: str, permits: str = "tx_franchise_permits_raw") -> str:
    """Build a subquery that joins each pair to its permit."""
    return f"(SELECT * FROM {pairs} JOIN {permits} ON source_key = tabc_permit_number)"


IN_SCOPE_COMPANIES = "(SELECT * FROM companies WHERE is_non_subscriber_in_tx)"
ALL_PERMITS = as_sources("tx_franchise_permits_raw")
CANDIDATES = candidate_pairs_sql(as_targets(IN_SCOPE_COMPANIES), ALL_PERMITS)
BEST_MATCHES = with_permit(winners(CANDIDATES))
ACCEPTED_MATCHES = with_permit(winners(CANDIDATES, "0.60"))

MATCH_BEST_PERMIT = f"""
SELECT target_key AS company_id, source_key AS permit_number, confidence, name_similarity, city_match,
       taxpayer_name AS source_name, taxpayer_city AS source_city,
       total_receipts, liquor_receipts, wine_receipts, beer_receipts
FROM {BEST_MATCHES}
"""

CHAIN_SITE_MATCH = f"""
SELECT target_key AS site_id, source_key AS permit_number, confidence,
       name_similarity, city_match, address_similarity, total_receipts
FROM {with_permit(winners(candidate_pairs_sql(as_targets("chain_sites", "site_id"), ALL_PERMITS)))}
"""

_NEXT_LOAD = as_targets(
    f"(FROM ({COMPANY_CHANGES_MERGE}) WHERE is_non_subscriber_in_tx AND last_change_id NOTNULL)"
)
_NEXT_LOAD_MATCHES = with_permit(
    winners(candidate_pairs_sql(_NEXT_LOAD, as_sources(CHANGED_PERMITS)), "0.60"),
    CHANGED_PERMITS,
)

MATCH_FROM_STORED_INDEX = f"""
SELECT run_number, target_key AS company_id, source_key AS permit_number, confidence,
       taxpayer_name AS source_name, total_receipts
FROM (SELECT 1 AS run_number, * FROM {ACCEPTED_MATCHES} UNION ALL SELECT 2, * FROM {_NEXT_LOAD_MATCHES})
"""

NAME_SIMILARITY_JOIN = f"""
SELECT target_key AS company_id, source_key AS permit_number,
       shared::INT AS shared_trigrams, united::INT AS union_trigrams, name_similarity
FROM {CANDIDATES}
"""


def _strip_legal_suffixes(name: str) -> str:
    words = (
        rf"regexp_extract_all(replace(lower({name}), '.', ''), '[\p{{L}}\p{{Nd}}]+')"
    )
    suffixes = "'llc', 'inc', 'co', 'corp', 'ltd', 'lp', 'company', 'holdings'"
    return f"array_to_string(list_filter({words}, lambda word: word NOT IN ({suffixes})), ' ')"


_CLEAN_CANDIDATES = candidate_pairs_sql(
    as_targets("clean_companies", name="clean_name"),
    as_sources("clean_permits", name="clean_name"),
)

MATCH_WITHOUT_LEGAL_SUFFIXES = f"""
WITH clean_companies AS (SELECT *, {_strip_legal_suffixes("company_name")} AS clean_name FROM {IN_SCOPE_COMPANIES}),
clean_permits AS (SELECT *, {_strip_legal_suffixes("taxpayer_name")} AS clean_name FROM tx_franchise_permits_raw)
SELECT id AS company_id, clean_name, source_key AS permit_number, name_similarity, confidence
FROM {winners(_CLEAN_CANDIDATES, "0.60")} JOIN clean_companies ON id = target_key
"""

_PERMITS_AS_TARGETS = as_targets(
    "(SELECT *, taxpayer_city AS city FROM tx_franchise_permits_raw)",
    "tabc_permit_number",
    "taxpayer_name",
    "taxpayer_address",
)
_OUTLETS = as_sources(
    "sales_tax_permits_raw",
    "outlet_number",
    "upper(outlet_name)",
    "upper(outlet_city)",
    "upper(outlet_address)",
)

PERMIT_OUTLET_CROSSWALK = f"""
SELECT target_key AS permit_number, outlet_number, confidence,
       p.total_receipts AS permit_receipts, o.total_receipts AS outlet_receipts,
       (p.total_receipts - o.total_receipts)::DECIMAL(25, 2) AS receipts_gap
FROM {winners(candidate_pairs_sql(_PERMITS_AS_TARGETS, _OUTLETS), "0.85")}
JOIN tx_franchise_permits_raw p ON tabc_permit_number = target_key
JOIN sales_tax_permits_raw o ON outlet_number = source_key
"""

_SEARCH_TERMS = as_sources(
    "(SELECT DISTINCT outlet_name FROM sales_tax_permits_raw)",
    "outlet_name",
    "outlet_name",
    "''",
    "''",
)

COMPANY_NAME_SEARCH = f"""
SELECT source_key AS search_name,
       (row_number() OVER (PARTITION BY source_key ORDER BY name_similarity DESC, id))::INT AS hit_rank,
       id AS company_id, company_name, name_similarity
FROM {candidate_pairs_sql(as_targets("companies"), _SEARCH_TERMS)} JOIN companies ON id = target_key
QUALIFY hit_rank <= 5
"""
