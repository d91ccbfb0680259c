"""Jobs that explain match outcomes and measure the impact of alternative matcher settings."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    upper,
    when,
)

from linkmill.functions.confidence import HIGH_CONFIDENCE, MIN_CONFIDENCE
from linkmill.functions.ordering import first_by
from linkmill.functions.text import WORD_PATTERN, city_key, is_non_empty
from linkmill.operators.candidates import Candidates
from linkmill.operators.links import (
    best_matches,
    find_company_candidates,
    find_best_company_matches,
    is_matchable,
)
from linkmill.operators.matcher import match_best_first, find_best_matches_per_spec
from linkmill.operators.overlaps import TopKLimit
from linkmill.operators.rules import PERMIT_SPEC, with_derived_rule
from linkmill.operators.similarity_join import top_similar_texts
from linkmill.operators.skew import bloom_prefilter
from linkmill.operators.thresholds import totals_by_threshold
from linkmill.sources import scratch
from linkmill.sources.schemas import (
    COMPANIES,
    CONFIDENCE,
    IN_SCOPE,
    MONEY_TOTAL,
    PERMIT_FIELDS,
    PERMIT_KEY,
    PERMITS,
)
from linkmill.sources.store import TableStore


def _select_receipts(permits: DataFrame) -> DataFrame:
    return permits.selectExpr(f"{PERMIT_KEY} AS source_key", "total_receipts")


def match_outcome_reasons(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
) -> DataFrame:
    """Report why each company is or is not linked to a permit."""
    store = TableStore(spark, data_dir, store_dir)
    companies = store.read(COMPANIES)
    candidates = find_company_candidates(companies, store.read(PERMITS))
    counts = candidates.summary(candidates=Decimal(0), acceptable=min_confidence)
    outcome = (
        when(~col(IN_SCOPE), "out_of_scope")
        .when(~is_non_empty("company_name"), "no_name")
        .when(~upper("company_name").rlike(WORD_PATTERN), "no_trigrams")
        .when(isnull("best_confidence"), "no_candidate")
        .when(col("best_confidence") < min_confidence, "below_threshold")
        .otherwise("linked")
    )
    return companies.join(counts, col("id") == col("target_key"), "left").select(
        col("id").alias("company_id"),
        outcome.alias("outcome"),
        expr("coalesce(candidates, 0) AS candidate_count"),
        expr("coalesce(acceptable, 0) AS acceptable_count"),
        "best_confidence",
    )


def match_review_queue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, shown: int = 3
) -> DataFrame:
    """List the top ``shown`` candidates for each company whose link has medium confidence or needed a tie-break."""
    store = TableStore(spark, data_dir, store_dir)
    candidates = find_company_candidates(store.read(COMPANIES), store.read(PERMITS))
    counts = candidates.counts(candidate_count=Decimal(0))
    top_candidates = candidates.leaders(max(shown, 2)).selectExpr(
        "*",
        "max(confidence) OVER (PARTITION BY target_key) AS best",
        "max(if(rank = 2, confidence, NULL)) OVER (PARTITION BY target_key) AS second",
    )
    best = col("best")
    needs_review = (best >= MIN_CONFIDENCE) & (
        (best < HIGH_CONFIDENCE) | (best == col("second"))
    )
    return (
        top_candidates.filter(needs_review & (col("rank") <= shown))
        .join(counts, "target_key")
        .selectExpr(
            "target_key AS company_id",
            "rank AS candidate_rank",
            "source_key AS permit_number",
            "confidence",
            f"CAST(best - confidence AS {CONFIDENCE}) AS behind_best",
            "candidate_count",
        )
    )


def match_threshold_sweep(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute link counts and revenue for each confidence threshold from 0.00 to 1.00."""
    store = TableStore(spark, data_dir, store_dir)
    permits = store.read(PERMITS)
    matches = find_best_company_matches(store.read(COMPANIES), permits)
    match_counts = (
        matches.groupBy("source_key", "confidence")
        .count()
        .join(_select_receipts(permits), "source_key")
    )
    # Count each permit once, at its highest confidence. A permit has one row per confidence here, not per company.
    is_best = col("confidence") == F.max("confidence").over(
        Window.partitionBy("source_key")
    )
    totals = totals_by_threshold(
        match_counts.withColumn("is_best", is_best),
        linked_companies=col("count"),
        distinct_permits=expr("if(is_best, 1, 0)"),
        attributed_revenue=expr("total_receipts * count"),
        distinct_revenue=expr("if(is_best, total_receipts, NULL)"),
    )
    return totals.withColumns(
        {
            name: col(name).cast(MONEY_TOTAL)
            for name in ("attributed_revenue", "distinct_revenue")
        }
    )


def _affected_by_city_rule(companies: DataFrame, permits: DataFrame) -> DataFrame:
    """Return a superset of the companies with a candidate that the two city rules score differently.

    All other companies get the same best match under both rules. The rules can disagree only within one
    ``city_key``, and only when a city is missing or differs from its normalized key.
    """
    name_rule, city_rule, _ = PERMIT_SPEC.rules

    def block_by_city(records: DataFrame, field: str, text: Column) -> DataFrame:
        return records.withColumns(
            {"block": city_key(field), "threshold": lit(PERMIT_SPEC.gate), "text": text}
        )

    targets = block_by_city(
        companies, city_rule.target_field, PERMIT_SPEC.target_value(name_rule)
    )
    sources = block_by_city(
        permits, city_rule.source_field, PERMIT_SPEC.source_value(name_rule)
    )
    unnormalized_targets = targets.filter(
        PERMIT_SPEC.target_value(city_rule) != upper("block")
    )
    unnormalized_sources = sources.filter(
        (PERMIT_SPEC.source_value(city_rule) != col("block")) | ~is_non_empty("block")
    )
    similar_pairs = top_similar_texts(
        targets, unnormalized_sources, TopKLimit(count=1, margin=0)
    ).rows
    names, metrics = scratch.store_alone(
        similar_pairs.selectExpr("block", "left_text AS text")
    )
    affected = bloom_prefilter(
        targets, names, ["block", "text"], metrics["rows"]
    ).union(unnormalized_targets)
    ids, count = scratch.materialize_with_count(affected.select("id"))
    return scratch.checkpoint(bloom_prefilter(companies, ids, ["id"], count))


def match_city_rule_impact(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Show which best matches change if city comparison ignores case and padding, and missing cities score zero."""
    store = TableStore(spark, data_dir, store_dir)
    name_rule, city_rule, address_rule = PERMIT_SPEC.rules
    companies, permits, spec = with_derived_rule(
        store.read(COMPANIES),
        store.read(PERMITS),
        PERMIT_SPEC,
        city_rule,
        "same_city",
        city_key,
    )
    revised_spec = replace(
        spec,
        rules=(
            name_rule,
            replace(spec.rules[-1], weight=city_rule.weight),
            address_rule,
        ),
    )
    affected = _affected_by_city_rule(companies.filter(is_matchable()), permits)
    standard_matches, revised_matches = find_best_matches_per_spec(
        affected, permits, PERMIT_SPEC, revised_spec
    )

    def prefix_match_columns(matches: DataFrame, prefix: str) -> DataFrame:
        return matches.selectExpr(
            "target_key AS company_id",
            f"source_key AS {prefix}_permit",
            f"confidence AS {prefix}_confidence",
        )

    acceptance_changes = f"(standard_confidence >= {MIN_CONFIDENCE}) != (revised_confidence >= {MIN_CONFIDENCE})"
    return (
        prefix_match_columns(standard_matches, "standard")
        .join(prefix_match_columns(revised_matches, "revised"), "company_id")
        .filter(
            "standard_permit != revised_permit OR standard_confidence != revised_confidence"
        )
        .selectExpr("*", f"{acceptance_changes} AS acceptance_changes")
    )


def shared_permit_revenue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
) -> DataFrame:
    """Find permits matched to multiple companies and the revenue overcounted as a result."""
    store = TableStore(spark, data_dir, store_dir)
    permits = store.read(PERMITS)
    matches = find_best_company_matches(store.read(COMPANIES), permits, min_confidence)
    permit_stats = matches.groupBy("source_key").agg(
        F.count("*").alias("company_count"),
        first_by([-col("confidence"), "target_key"], "target_key")["target_key"].alias(
            "best_company_id"
        ),
        F.max("confidence").alias("best_confidence"),
        F.min("confidence").alias("lowest_confidence"),
    )
    overcounted = f"CAST(total_receipts * (company_count - 1) AS {MONEY_TOTAL}) AS overcounted_revenue"
    shared_permits = permit_stats.filter("company_count > 1").join(
        _select_receipts(permits), "source_key"
    )
    return shared_permits.withColumnRenamed("source_key", "permit_number").selectExpr(
        "*", overcounted
    )


def unclaimed_permits(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
) -> DataFrame:
    """List permits not linked to any company, each with its closest company and the reason it is unlinked."""
    store = TableStore(spark, data_dir, store_dir)
    permits = store.read(PERMITS)
    companies = store.read(COMPANIES).filter(is_matchable())
    first_search: list[Candidates] = []
    matches = find_best_company_matches(
        companies, permits, min_confidence, first_search=first_search
    )
    claimed = (
        matches.select("source_key").distinct().withColumn("is_claimed", lit(True))
    )

    def find_closest_companies(candidates: Candidates, _is_last: bool) -> DataFrame:
        best_per_permit = candidates.mirrored().winners()
        return best_per_permit.selectExpr(
            "target_key AS source_key", "source_key AS closest_company_id", "confidence"
        )

    # Pairs pruned by the first search score strictly lower than those it found, so permits that already have a
    # candidate need no second search.
    first_pass, _ = scratch.materialize_with_count(
        find_closest_companies(first_search[0], False).join(
            claimed, "source_key", "full"
        )
    )
    annotated_permits = permits.select(
        PERMIT_KEY, *PERMIT_FIELDS, "total_receipts"
    ).join(first_pass.withColumnRenamed("source_key", PERMIT_KEY), PERMIT_KEY, "left")
    unclaimed = scratch.checkpoint(annotated_permits.filter(isnull("is_claimed")))
    resolved = unclaimed.filter(isnotnull("confidence"))
    unresolved = unclaimed.filter(isnull("confidence")).drop(
        "closest_company_id", "confidence"
    )
    closest = match_best_first(
        companies,
        unresolved,
        PERMIT_SPEC,
        None,
        find_closest_companies,
        retires=("source",),
    )
    reason = (
        when(isnull("confidence"), "no_candidate")
        .when(col("confidence") < min_confidence, "below_threshold")
        .otherwise("outranked")
    )
    return (
        unresolved.join(
            closest.withColumnRenamed("source_key", PERMIT_KEY), PERMIT_KEY, "left"
        )
        .unionByName(resolved)
        .select(
            col(PERMIT_KEY).alias("permit_number"),
            "taxpayer_name",
            "total_receipts",
            "closest_company_id",
            "confidence",
            reason.alias("reason"),
        )
    )


def city_enrichment_coverage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
) -> DataFrame:
    """Rematch in-scope companies and report link coverage, revenue and the top company by revenue for each city."""
    store = TableStore(spark, data_dir, store_dir)
    companies = store.read(COMPANIES).filter(IN_SCOPE)
    matches = best_matches(companies, store.read(PERMITS), min_confidence).selectExpr(
        "target_key AS id", "confidence", "evidence.total_receipts AS receipts"
    )
    return (
        companies.select("id", city_key("city").alias("city_key"))
        .join(matches, "id", "left")
        .groupBy("city_key")
        .agg(
            F.count("*").alias("company_count"),
            F.count("confidence").alias("linked_count"),
            count_if(col("confidence") >= HIGH_CONFIDENCE).alias("high_count"),
            expr("count(confidence) / count(*) AS coverage"),
            F.sum("receipts").alias("revenue"),
            expr(
                "min_by(id, struct(-receipts, id)) FILTER (WHERE receipts IS NOT NULL) AS top_company_id"
            ),
        )
    )
