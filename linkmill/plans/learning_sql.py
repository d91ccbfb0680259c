"""DuckDB reference queries for the learning jobs that have a closed-form solution."""

from linkmill.plans.maintenance_sql import VERDICTS
from linkmill.plans.match_quality_sql import THRESHOLDS
from linkmill.plans.matching_sql import ALL_PERMITS, as_targets, scored_pairs_sql

SCORED_REVIEWS = scored_pairs_sql(VERDICTS, as_targets("companies"), ALL_PERMITS)

REVIEW_ACCURACY_BY_THRESHOLD = f"""
WITH pairs AS {SCORED_REVIEWS},
counts AS (
    SELECT min_confidence, count(*) FILTER (is_match) AS tp, count(*) FILTER (NOT is_match) AS fp,
           (SELECT count(*) FROM pairs WHERE is_match) - count(*) FILTER (is_match) AS fn
    FROM {THRESHOLDS} LEFT JOIN pairs ON confidence >= min_confidence AND name_similarity::DOUBLE >= 0.3
    GROUP BY min_confidence)
SELECT min_confidence, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
       tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       row_number() OVER (ORDER BY f1 DESC NULLS LAST, min_confidence DESC) = 1 AS is_best
FROM counts
"""

# Max-min formula for isotonic regression: among the intervals containing a level, take the minimum
# mean for each lower bound, then the maximum of those minima.
LEARNED_CONFIDENCE_CALIBRATION = f"""
WITH levels AS (
    SELECT confidence, count(*) AS pair_count, count(*) FILTER (is_match) AS match_count
    FROM {SCORED_REVIEWS} GROUP BY confidence),
stretches AS (
    SELECT a.confidence AS low, b.confidence AS high,
           sum(b.match_count) OVER so_far / sum(b.pair_count) OVER so_far AS rate
    FROM levels a JOIN levels b ON a.confidence <= b.confidence
    WINDOW so_far AS (PARTITION BY a.confidence ORDER BY b.confidence))
SELECT confidence, pair_count, match_count, max(smallest) AS match_probability
FROM (SELECT levels.*, low, min(rate) AS smallest
      FROM levels JOIN stretches ON confidence BETWEEN low AND high GROUP BY ALL)
GROUP BY ALL
"""
