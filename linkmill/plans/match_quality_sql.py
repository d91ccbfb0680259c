"""Expected results of the match quality jobs, in DuckDB SQL."""

from linkmill.plans.matching_sql import (
    ACCEPTED_MATCHES,
    CANDIDATES,
    IN_SCOPE_COMPANIES,
    BEST_MATCHES,
    confidence,
    trigrams,
    winners,
)

THRESHOLDS = "(SELECT (range * 0.01)::DECIMAL(3, 2) AS min_confidence FROM range(101))"

MATCH_OUTCOME_REASONS = f"""
WITH counted AS (
    SELECT id, company_name, is_non_subscriber_in_tx, count(confidence) AS candidate_count,
           count(*) FILTER (confidence >= 0.60) AS acceptable_count, max(confidence) AS best_confidence
    FROM companies LEFT JOIN {CANDIDATES} ON id = target_key
    GROUP BY ALL)
SELECT id AS company_id,
       CASE WHEN NOT is_non_subscriber_in_tx THEN 'out_of_scope'
            WHEN coalesce(company_name, '') = '' THEN 'no_name'
            WHEN len({trigrams("company_name")}) = 0 THEN 'no_trigrams'
            WHEN candidate_count = 0 THEN 'no_candidate'
            WHEN best_confidence < 0.60 THEN 'below_threshold'
            ELSE 'linked' END AS outcome,
       candidate_count, acceptable_count, best_confidence
FROM counted
"""

MATCH_REVIEW_QUEUE = f"""
WITH ranked AS (
    SELECT *, row_number() OVER company AS place, count(*) OVER company AS candidate_count,
           first_value(confidence) OVER company AS best, nth_value(confidence, 2) OVER company AS runner_up
    FROM {CANDIDATES}
    WINDOW company AS (PARTITION BY target_key ORDER BY confidence DESC, source_key
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT target_key AS company_id, place::INT AS candidate_rank, source_key AS permit_number, confidence,
       (best - confidence)::DECIMAL(3, 2) AS behind_best, candidate_count
FROM ranked
WHERE place <= 3 AND best >= 0.60 AND (best < 0.85 OR best = runner_up)
"""

MATCH_THRESHOLD_SWEEP = f"""
WITH per_permit AS (
    SELECT min_confidence, source_key, total_receipts, count(source_key) AS wins
    FROM {THRESHOLDS} LEFT JOIN {BEST_MATCHES} ON confidence >= min_confidence
    GROUP BY ALL)
SELECT min_confidence, sum(wins)::BIGINT AS linked_companies, count(source_key) AS distinct_permits,
       coalesce(sum(total_receipts * wins), 0)::DECIMAL(25, 2) AS attributed_revenue,
       coalesce(sum(total_receipts), 0)::DECIMAL(25, 2) AS distinct_revenue
FROM per_permit
GROUP BY ALL
"""

_SAME_CITY = "trim(target_city, ' ') != '' AND trim(target_city, ' ') = upper(trim(source_city, ' '))"

MATCH_CITY_RULE_IMPACT = f"""
WITH pairs AS {CANDIDATES},
rescored AS (SELECT target_key, source_key, {confidence(_SAME_CITY)} AS confidence FROM pairs)
SELECT target_key AS company_id, a.source_key AS standard_permit, a.confidence AS standard_confidence,
       b.source_key AS revised_permit, b.confidence AS revised_confidence,
       (a.confidence >= 0.60) != (b.confidence >= 0.60) AS acceptance_changes
FROM {winners("pairs")} a JOIN {winners("rescored")} b USING (target_key)
WHERE a.source_key != b.source_key OR a.confidence != b.confidence
"""

SHARED_PERMIT_REVENUE = f"""
SELECT source_key AS permit_number, count(*) AS company_count,
       first(target_key ORDER BY confidence DESC, target_key) AS best_company_id,
       max(confidence) AS best_confidence, min(confidence) AS lowest_confidence, total_receipts,
       (total_receipts * (count(*) - 1))::DECIMAL(25, 2) AS overcounted_revenue
FROM {ACCEPTED_MATCHES}
GROUP BY source_key, total_receipts
HAVING count(*) > 1
"""

UNCLAIMED_PERMITS = f"""
WITH pairs AS {CANDIDATES}
SELECT tabc_permit_number AS permit_number, taxpayer_name, total_receipts,
       target_key AS closest_company_id, confidence,
       CASE WHEN confidence IS NULL THEN 'no_candidate' WHEN confidence < 0.60 THEN 'below_threshold'
            ELSE 'outranked' END AS reason
FROM tx_franchise_permits_raw LEFT JOIN pairs ON source_key = tabc_permit_number
WHERE tabc_permit_number NOT IN (SELECT source_key FROM {winners("pairs", "0.60")})
QUALIFY row_number() OVER (PARTITION BY tabc_permit_number ORDER BY confidence DESC, target_key) = 1
"""

CITY_ENRICHMENT_COVERAGE = f"""
SELECT upper(trim(coalesce(city, ''), ' ')) AS city_key, count(*) AS company_count,
       count(confidence) AS linked_count, count(*) FILTER (confidence >= 0.85) AS high_count,
       count(confidence) / count(*) AS coverage, sum(total_receipts)::DECIMAL(25, 2) AS revenue,
       first(id ORDER BY total_receipts DESC, id) FILTER (total_receipts IS NOT NULL) AS top_company_id
FROM {IN_SCOPE_COMPANIES} LEFT JOIN {ACCEPTED_MATCHES} ON id = target_key
GROUP BY city_key
"""
