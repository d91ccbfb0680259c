"""Approximate jobs that trade a small, documented error for much less compute. Matching is deterministic."""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from linkmill.functions.confidence import HIGH_CONFIDENCE, MIN_CONFIDENCE
from linkmill.functions.evaluation import prevent_pushdown
from linkmill.functions.evidence import evidence_receipts
from linkmill.functions.text import city_key
from linkmill.operators.links import find_company_candidates, find_best_company_matches
from linkmill.operators.rules import PERMIT_NAME_SPEC
from linkmill.operators.similarity_join import hashed_similar_texts
from linkmill.operators.thresholds import totals_by_threshold
from linkmill.plans.matching import PAIR_KEYS
from linkmill.sources import scratch
from linkmill.sources.schemas import COMPANIES, FILINGS, IN_SCOPE, LINKS, MONEY, PERMITS
from linkmill.sources.store import TableStore

# Number of hash buckets used for optional sampling.
SAMPLE_LOTS = 1 << 30

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_name_join(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Find company-permit pairs with clearly similar names, with about 99% recall and no false positives."""
    store = TableStore(spark, data_dir, store_dir)
    name_spec = replace(PERMIT_NAME_SPEC, gate=min_similarity)
    companies = store.read(COMPANIES)
    permits = store.read(PERMITS)
    pairs = find_company_candidates(
        companies, permits, spec=name_spec, join=hashed_similar_texts
    ).record_pairs()
    return pairs.selectExpr(*PAIR_KEYS, "name_similarity")


def approx_best_permit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
) -> DataFrame:
    """Link companies to permits using hash-based candidates, missing the best permit for under 1% of companies."""
    store = TableStore(spark, data_dir, store_dir)
    companies = store.read(COMPANIES)
    permits = store.read(PERMITS)
    best_matches = find_best_company_matches(
        companies, permits, min_confidence, join=hashed_similar_texts
    )
    return best_matches.selectExpr(*PAIR_KEYS, "confidence")


def approx_match_rate(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    thresholds: Sequence[Decimal] = (
        MIN_CONFIDENCE,
        Decimal("0.75"),
        HIGH_CONFIDENCE,
        Decimal("1.00"),
    ),
    sample_share: float = 1.0,
) -> DataFrame:
    """Estimate the match rate of in-scope companies at each confidence threshold.

    Matching uses hash-based candidates, which miss under 1% of links. A ``sample_share`` below 1 samples that
    fraction of companies by id hash; a sample of n companies adds a standard error of at most 0.5 / sqrt(n).
    """
    if not 0 < sample_share <= 1:
        raise ValueError(
            f"the sampled share must be above 0 and at most 1, not {sample_share}"
        )
    store = TableStore(spark, data_dir, store_dir)
    companies = store.read(COMPANIES).filter(IN_SCOPE)
    sample = companies.filter(
        pmod(xxhash64("id"), lit(SAMPLE_LOTS)) < sample_share * SAMPLE_LOTS
    )
    population_size = companies.count()
    sample_size = sample.count()
    best_matches = find_best_company_matches(
        sample, store.read(PERMITS), min(thresholds), join=hashed_similar_texts
    )
    link_counts = totals_by_threshold(best_matches, linked=lit(1)).filter(
        col("min_confidence").isin(list(thresholds))
    )
    return link_counts.selectExpr(
        "min_confidence",
        f"{population_size}L AS in_scope_companies",
        f"linked / {max(sample_size, 1)} AS estimated_rate",
    )


def approx_distinct_filings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct filings and employer names per city, and overall by merging the per-city HLL sketches."""
    filings = TableStore(spark, data_dir, store_dir).read(FILINGS)
    city_sketches = scratch.checkpoint(
        filings.groupBy(city_key("city").alias("city_key")).agg(
            count("*").alias("row_count"),
            expr(f"hll_sketch_agg(nullif(filing_id, ''), {SKETCH_BITS}) AS filings"),
            expr(
                f"hll_sketch_agg(nullif(upper(company_name), ''), {SKETCH_BITS}) AS names"
            ),
        )
    )
    total = city_sketches.selectExpr(
        "true",
        "''",
        "coalesce(sum(row_count), 0)",
        "hll_union_agg(filings)",
        "hll_union_agg(names)",
    )
    return (
        city_sketches.selectExpr("false AS is_total", "*")
        .union(total)
        .selectExpr(
            "is_total",
            "city_key",
            "row_count",
            "hll_sketch_estimate(filings) AS filing_estimate",
            "hll_sketch_estimate(names) AS name_estimate",
        )
    )


def approx_revenue_quantiles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    percent_levels: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of link receipts per source, using mergeable quantile sketches."""
    links = TableStore(spark, data_dir, store_dir).read(LINKS)
    amounts = links.withColumn(
        "amount", prevent_pushdown(evidence_receipts("match_details"))
    ).filter("amount IS NOT NULL")
    probabilities = [level / 100 for level in percent_levels]
    # The sketches store doubles, so convert to whole cents to keep amounts exact.
    quantile_cents = percentile_approx(
        expr("bigint(amount * 100)"), probabilities, QUANTILE_ACCURACY
    )
    quantiles = amounts.groupBy("source_id").agg(
        count("*").alias("amount_count"),
        arrays_zip(lit(list(percent_levels)), quantile_cents).alias("quantiles"),
    )
    return quantiles.selectExpr(
        "*", "inline(quantiles) AS (percent_level, cents)"
    ).selectExpr(
        "source_id",
        "percent_level",
        "amount_count",
        f"CAST(cents * 0.01 AS {MONEY}) AS receipts",
    )
