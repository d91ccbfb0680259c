"""Jobs over the trigrams of company and permit names: an inverted index, frequencies and rarity weights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    row_number,
    xxhash64,
)

from linkmill.functions.evaluation import prevent_pushdown
from linkmill.functions.text import trigrams
from linkmill.operators.candidates import Candidates
from linkmill.operators.changes import latest_permit_changes
from linkmill.operators.links import find_company_candidates
from linkmill.operators.pair_overlaps import with_overlap
from linkmill.operators.rules import PERMIT_NAME_SPEC
from linkmill.operators.skew import (
    MAX_BROADCAST_BYTES,
    join_aggregates,
    with_join_hint,
    salted_lookup,
    repartition_small_scan,
    task_count,
)
from linkmill.sources import scratch
from linkmill.sources.schemas import (
    COMPANIES,
    IN_SCOPE,
    PERMIT_CHANGES,
    PERMIT_KEY,
    PERMITS,
)
from linkmill.sources.store import TableStore

POSTINGS = "trigram_postings"
PERMIT_POSTINGS = "permit_trigram_postings"
WEIGHTS = "trigram_weights"

POSTINGS_PER_TASK = 2_000_000
WEIGHT_BYTES = 64


def _union_names(companies: DataFrame, permits: DataFrame) -> DataFrame:
    """Union companies and permits as ``side``, ``record_key`` and ``name``, in the form used for matching."""
    return companies.selectExpr(
        "'company' AS side", "id AS record_key", "upper(company_name) AS name"
    ).union(permits.selectExpr("'permit'", PERMIT_KEY, "taxpayer_name"))


def _explode_trigrams(names: DataFrame) -> DataFrame:
    trigram_sets = names.withColumn("trigrams", prevent_pushdown(trigrams("name")))
    return trigram_sets.selectExpr(
        "side",
        "record_key",
        "size(trigrams) AS set_size",
        "explode(trigrams) AS trigram",
    )


def trigram_postings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish an inverted index of company and permit name trigrams, ranked rarest first within each record."""
    store = TableStore(spark, data_dir, store_dir)
    names = _union_names(store.read(COMPANIES), store.read(PERMITS))
    counts, metrics = scratch.measure(
        _explode_trigrams(repartition_small_scan(names))
        .groupBy("trigram")
        .agg(count("*").alias("record_count")),
        bytes=F.sum(octet_length("trigram") + 48),
        postings=F.sum("record_count"),
    )
    # Repartition by record before exploding, so the ranking window does not have to shuffle all the postings.
    records = names.repartition(
        task_count(spark, metrics["postings"] or 0, POSTINGS_PER_TASK), "record_key"
    )
    rarity_window = Window.partitionBy("record_key", "side").orderBy(
        "record_count", "trigram"
    )
    postings = (
        join_aggregates(
            _explode_trigrams(records),
            with_join_hint(counts, metrics["bytes"]),
            "trigram",
        )
        .select("side", "record_key", "trigram", "set_size", "record_count")
        .withColumn("rarity_rank", row_number().over(rarity_window))
    )
    # Sorted files let a lookup by trigram skip most pages.
    return store.publish(POSTINGS, postings.sortWithinPartitions("trigram"))


def build_permit_postings(permits: DataFrame) -> DataFrame:
    """Return one row per ``permit_number`` and ``trigram`` of its taxpayer name."""
    return permits.select(PERMIT_KEY, explode(trigrams("taxpayer_name"))).toDF(
        "permit_number", "trigram"
    )


def trigram_postings_update(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply permit changes to the stored permit name postings and return the added and removed postings."""
    store = TableStore(spark, data_dir, store_dir)
    if not store.exists(PERMIT_POSTINGS):
        store.publish(PERMIT_POSTINGS, build_permit_postings(store.read(PERMITS)))
    latest_changes = scratch.checkpoint(
        latest_permit_changes(store.read(PERMIT_CHANGES))
    )
    changed_keys = latest_changes.selectExpr(f"{PERMIT_KEY} AS permit_number")
    old_postings = store.read(PERMIT_POSTINGS).join(
        changed_keys, "permit_number", "left_semi"
    )
    new_postings = build_permit_postings(latest_changes.filter("NOT is_deleted"))
    postings_diff = scratch.checkpoint(
        old_postings.withColumn("is_added", lit(False))
        .union(new_postings.withColumn("is_added", lit(True)))
        .groupBy("permit_number", "trigram")
        .agg(F.max("is_added").alias("is_added"), count("*").alias("sides"))
        .filter("sides = 1")
        .drop("sides")
    )
    with store.release() as release:
        release.upsert(
            PERMIT_POSTINGS,
            postings_diff.filter("is_added"),
            postings_diff.drop("is_added"),
        )
    return postings_diff


def trigram_frequencies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count in-scope companies and permits per trigram, and compute each trigram's share of the total pair count."""
    store = TableStore(spark, data_dir, store_dir)
    occurrences = _explode_trigrams(
        repartition_small_scan(
            _union_names(store.read(COMPANIES).filter(IN_SCOPE), store.read(PERMITS))
        )
    )
    counts, metrics = scratch.measure(
        occurrences.groupBy("trigram")
        .agg(
            expr("count_if(side = 'company') AS company_count"),
            expr("count_if(side = 'permit') AS permit_count"),
        )
        .selectExpr("*", "company_count * permit_count AS pair_count"),
        pairs=expr("double(sum(CAST(pair_count AS decimal(28, 0))))"),
    )
    return counts.withColumn(
        "pair_share", col("pair_count") / (metrics["pairs"] or 1.0)
    )


def rarity_weighted_similarity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rescore all candidate pairs with IDF weights that favour rare trigrams, and publish the weights."""
    store = TableStore(spark, data_dir, store_dir)
    companies = store.read(COMPANIES)
    permits = store.read(PERMITS)
    names = _union_names(companies, permits)
    idf = log1p(names.count() / count("*")).alias("weight")
    weights = store.publish(
        WEIGHTS,
        _explode_trigrams(repartition_small_scan(names)).groupBy("trigram").agg(idf),
    )

    candidates = find_company_candidates(companies, permits, spec=PERMIT_NAME_SPEC)
    score_pairs = (
        _score_with_broadcast_weights
        if weights.count() * WEIGHT_BYTES <= MAX_BROADCAST_BYTES
        else _score_with_shuffled_weights
    )
    return candidates.record_pairs(score_pairs(candidates, weights)).selectExpr(
        "target_key AS company_id",
        "source_key AS permit_number",
        "name_similarity",
        "weighted_similarity",
    )


def _score_with_broadcast_weights(
    candidates: Candidates, weights: DataFrame
) -> DataFrame:
    """Compute ``weighted_similarity`` per profile pair, broadcasting the weights to avoid shuffling the pairs."""
    pair_cols = [
        "target_key",
        "source_key",
        "target_copies",
        "source_copies",
        "name_similarity",
    ]
    pairs = with_overlap(
        candidates.profile_pairs, "target_text", "source_text", weights
    )
    if any(map(_may_have_duplicate_keys, candidates.search.records.values())):
        return pairs.groupBy(pair_cols).agg(
            expr("sum(overlap.in_both) / sum(overlap.in_either) AS weighted_similarity")
        )
    return pairs.selectExpr(
        *pair_cols, "overlap.in_both / overlap.in_either AS weighted_similarity"
    )


def _may_have_duplicate_keys(records: DataFrame) -> bool:
    """Check the records for possible duplicate keys, which is far cheaper than always shuffling all their pairs."""
    return not records.groupBy(xxhash64("key")).count().filter("count > 1").isEmpty()


def _score_with_shuffled_weights(
    candidates: Candidates, weights: DataFrame
) -> DataFrame:
    """Score pairs like :func:`_score_with_broadcast_weights` when the weights are too large to broadcast."""
    name_cols = ["target_text", "source_text"]
    # Build a trigram-to-weight map once per name, so each pair only has to look up its shared trigrams.
    distinct_names = candidates.name_pairs.select(
        explode(array(*name_cols)).alias("text")
    ).distinct()
    names_with_ids = scratch.checkpoint(
        distinct_names.withColumn("name_id", monotonically_increasing_id())
    )
    occurrences = names_with_ids.select(
        "name_id", explode(trigrams("text")).alias("trigram")
    )
    name_weights = scratch.checkpoint(
        salted_lookup(occurrences, weights, "trigram", "name_id")
        .groupBy("name_id")
        .agg(
            expr(
                "struct(map_from_entries(collect_list((trigram, weight))) AS each, sum(weight) AS total) AS name"
            )
        )
        .join(names_with_ids, "name_id")
        .select("text", "name")
    )
    shared_weight = "aggregate(array_intersect(map_keys(a.each), map_keys(b.each)), 0D, (sum, it) -> sum + a.each[it])"
    scored_pairs = (
        candidates.name_pairs.join(name_weights.toDF("target_text", "a"), "target_text")
        .join(name_weights.toDF("source_text", "b"), "source_text")
        .selectExpr(
            *name_cols, f"{shared_weight} AS shared", "a.total + b.total AS both"
        )
        .selectExpr(
            *name_cols, "least(shared / (both - shared), 1) AS weighted_similarity"
        )
    )
    return join_aggregates(candidates.profile_pairs, scored_pairs, name_cols)
