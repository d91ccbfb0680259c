"""Jobs that match companies to source records and return the matches without storing them."""

from dataclasses import replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from linkmill.functions.confidence import HIGH_CONFIDENCE, MIN_CONFIDENCE
from linkmill.functions.text import remove_legal_forms
from linkmill.operators import changes
from linkmill.operators.assignment import SIDES, assign_one_to_one
from linkmill.operators.links import (
    best_matches,
    find_company_candidates,
    find_best_company_matches,
    is_matchable,
)
from linkmill.operators.matcher import (
    LEVELS,
    find_winners,
    find_best_and_resolved_matches,
)
from linkmill.operators.name_index import NameIndex
from linkmill.operators.ranking import top_per_group
from linkmill.operators.rules import (
    MIN_NAME_SIMILARITY,
    PERMIT_NAME_SPEC,
    PERMIT_SPEC,
    MatchSpec,
    standard_rules,
)
from linkmill.operators.similarity_join import TextSimilarityJoin, similar_texts
from linkmill.operators.skew import join_aggregates
from linkmill.sources import scratch
from linkmill.sources.schemas import (
    CHAIN_SITES,
    COMPANIES,
    COMPANY_CHANGES,
    MONEY_TOTAL,
    OUTLET_FIELDS,
    OUTLET_TABLE,
    OUTLETS,
    PERMIT_CHANGES,
    PERMIT_FIELDS,
    PERMIT_KEY,
    PERMITS,
)
from linkmill.sources.store import TableStore

PAIR_KEYS = ("target_key AS company_id", "source_key AS permit_number")


def match_best_permit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find each in-scope company's most likely permit, with its confidence and evidence.

    No threshold applies, and one permit may be the best match for several companies.
    """
    store = TableStore(spark, data_dir, store_dir)
    matches = best_matches(store.read(COMPANIES), store.read(PERMITS))
    return matches.selectExpr(*PAIR_KEYS, "confidence", "evidence.*")


def chain_site_match(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the most likely permit for each chain site. Sites of a chain differ mainly by city and address.

    No threshold applies, store numbers are treated as part of the name, and one permit may match several sites.
    """
    store = TableStore(spark, data_dir, store_dir)
    permits = store.read(PERMITS)
    matches = find_winners(
        store.read(CHAIN_SITES), permits, replace(PERMIT_SPEC, target_key="site_id")
    )
    return matches.join(
        permits.withColumnRenamed(PERMIT_KEY, "source_key"), "source_key"
    ).selectExpr(
        "target_key AS site_id",
        "source_key AS permit_number",
        "confidence",
        *PERMIT_SPEC.scores,
        "total_receipts",
    )


def match_against_index(
    store: TableStore, companies: DataFrame, min_confidence: Decimal = MIN_CONFIDENCE
) -> DataFrame:
    """Run :func:`best_matches` for ``companies`` using the stored permit name index, building it on first use."""
    index = NameIndex(PERMITS, min_confidence)
    with store.release() as release:
        index.sync(release)
    return best_matches(
        companies, store.read(PERMITS), min_confidence, join=index.join(store)
    )


def match_from_stored_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
) -> DataFrame:
    """Match two batches of companies against one persistent permit name index.

    Run 1 matches the stored companies. The permit changes are then applied to the permits and their index in one
    release. Run 2 reopens the store and matches the companies upserted by the company changes.
    """
    store = TableStore(spark, data_dir, store_dir)
    runs = [match_against_index(store, store.read(COMPANIES), min_confidence)]
    with store.release() as release:
        latest_changes = changes.latest_permit_changes(store.read(PERMIT_CHANGES))
        NameIndex(PERMITS, min_confidence).apply_changes(release, latest_changes)
    reopened_store = TableStore(spark, data_dir, store.store_dir)
    upserts = scratch.checkpoint(
        changes.latest_company_changes(reopened_store.read(COMPANY_CHANGES)).filter(
            "NOT is_deleted"
        )
    )
    runs.append(match_against_index(reopened_store, upserts, min_confidence))
    columns = (
        *PAIR_KEYS,
        "confidence",
        "evidence.source_name",
        "evidence.total_receipts",
    )
    return reduce(
        DataFrame.union,
        (
            run.selectExpr(f"{n} AS run_number", *columns)
            for n, run in enumerate(runs, 1)
        ),
    )


def name_similarity_join(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_similarity: float = MIN_NAME_SIMILARITY,
) -> DataFrame:
    """List every pair of an in-scope company and a permit whose names are similar."""
    store = TableStore(spark, data_dir, store_dir)
    name_spec = replace(PERMIT_NAME_SPEC, gate=min_similarity)
    pairs = find_company_candidates(
        store.read(COMPANIES), store.read(PERMITS), spec=name_spec
    ).record_pairs()
    return pairs.selectExpr(
        *PAIR_KEYS, "shared_trigrams", "union_trigrams", "name_similarity"
    )


def match_without_legal_suffixes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
) -> DataFrame:
    """Strip legal suffixes such as LLC and Inc before matching, so they do not affect name similarity."""
    store = TableStore(spark, data_dir, store_dir)
    companies = store.read(COMPANIES).withColumn(
        "company_name", remove_legal_forms("company_name")
    )
    permits = store.read(PERMITS).withColumn(
        "taxpayer_name", remove_legal_forms("taxpayer_name")
    )
    matches = find_best_company_matches(companies, permits, min_confidence)
    return matches.join(
        companies.selectExpr("id AS target_key", "company_name"), "target_key"
    ).selectExpr(
        "target_key AS company_id",
        "company_name AS clean_name",
        "source_key AS permit_number",
        "name_similarity",
        "confidence",
    )


def one_to_one_assignment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
) -> DataFrame:
    """Link companies and permits one-to-one, highest confidence first, to avoid double-counting receipts."""
    store = TableStore(spark, data_dir, store_dir)
    inputs = store.read(COMPANIES).filter(is_matchable()), store.read(PERMITS)
    top_matches, assignments = find_best_and_resolved_matches(
        *inputs,
        PERMIT_SPEC,
        min_confidence,
        lambda candidates, _: assign_one_to_one(candidates),
        retires=SIDES,
    )
    assignments = assignments.join(
        top_matches.selectExpr("target_key", "source_key AS first_choice"), "target_key"
    )
    return assignments.selectExpr(
        *PAIR_KEYS, "confidence", "source_key = first_choice AS is_first_choice"
    )


def permit_outlet_crosswalk(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = HIGH_CONFIDENCE,
) -> DataFrame:
    """Match each permit to the outlet for the same business and compare their reported receipts.

    If a business appears in both sources, summing their receipts would double-count it.
    """
    store = TableStore(spark, data_dir, store_dir)
    permits = store.read(PERMITS)
    outlets = store.read(OUTLETS)
    rules = standard_rules(OUTLET_FIELDS, target_fields=PERMIT_FIELDS)
    spec = MatchSpec(rules, OUTLET_TABLE.key, target_key=PERMIT_KEY, upper_source=True)
    return (
        find_winners(permits, outlets, spec, min_confidence)
        .join(
            permits.selectExpr(
                f"{PERMIT_KEY} AS target_key", "total_receipts AS permit_receipts"
            ),
            "target_key",
        )
        .join(
            outlets.selectExpr(
                "outlet_number AS source_key", "total_receipts AS outlet_receipts"
            ),
            "source_key",
        )
        .selectExpr(
            "target_key AS permit_number",
            "source_key AS outlet_number",
            "confidence",
            "permit_receipts",
            "outlet_receipts",
            f"CAST(permit_receipts - outlet_receipts AS {MONEY_TOTAL}) AS receipts_gap",
        )
    )


def company_name_search(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, hits: int = 5
) -> DataFrame:
    """Search all companies for each outlet name and return the top ``hits`` matches per name."""
    store = TableStore(spark, data_dir, store_dir)
    return search_names(
        store.read(OUTLETS).select("outlet_name"), store.read(COMPANIES), hits
    )


def search_names(
    terms: DataFrame,
    companies: DataFrame,
    hits: int,
    min_similarity: float = MIN_NAME_SIMILARITY,
) -> DataFrame:
    """Return the top ``hits`` companies by name similarity for each distinct term in a single-column DataFrame.

    If the similarity join is dense, search at decreasing thresholds until each term has enough hits.
    """
    terms = terms.toDF("search_name").filter("search_name IS NOT NULL")
    company_names = companies.filter("company_name IS NOT NULL").selectExpr(
        "id AS company_id", "company_name", "upper(company_name) AS text"
    )
    # Ties between companies with the same name are broken by lowest id, so prune the rest before the join.
    candidates = top_per_group(company_names, ["text"], ["company_id"], hits, "copy")

    def find_similar_names(queries: DataFrame, threshold: float) -> TextSimilarityJoin:
        exprs = ("0 AS block", f"{threshold}D AS threshold")
        return similar_texts(
            queries.selectExpr("search_name AS text", *exprs),
            company_names.selectExpr("text", *exprs),
        )

    def rank_hits(pairs: TextSimilarityJoin) -> DataFrame:
        names = pairs.rows.selectExpr(
            "left_text AS search_name",
            "right_text AS text",
            "similarity AS name_similarity",
        )
        order = [desc("name_similarity"), "company_id"]
        top_hits = top_per_group(
            join_aggregates(names, candidates, "text"),
            ["search_name"],
            order,
            hits,
            "hit_rank",
        )
        return top_hits.select(
            "search_name", "hit_rank", "company_id", "company_name", "name_similarity"
        )

    all_pairs = find_similar_names(terms, min_similarity)
    if not all_pairs.is_dense():
        return rank_hits(all_pairs)
    results = []
    for threshold in (level for level in LEVELS if level > min_similarity):
        top_hits, _ = scratch.materialize_with_count(
            rank_hits(find_similar_names(terms, threshold))
        )
        completed_terms = top_hits.filter(col("hit_rank") == hits).select("search_name")
        results.append(top_hits.join(completed_terms, "search_name"))
        terms, _ = scratch.materialize_with_count(
            terms.join(completed_terms, "search_name", "left_anti")
        )
    return reduce(
        DataFrame.union, results, rank_hits(find_similar_names(terms, min_similarity))
    )
