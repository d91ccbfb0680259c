"""Build links from matches: each company's best source record, with its evidence."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit

from linkmill.functions.identifiers import stable_uuid
from linkmill.functions.json import json_object
from linkmill.functions.text import is_non_empty
from linkmill.operators.candidates import Candidates
from linkmill.operators.matcher import find_candidates, find_winners
from linkmill.operators.rules import PERMIT_SPEC, MatchSpec
from linkmill.operators.similarity_join import SimilarityJoin, similar_texts
from linkmill.operators.skew import MAX_BROADCAST_BYTES, with_join_hint, bloom_prefilter
from linkmill.sources import scratch
from linkmill.sources.schemas import (
    IN_SCOPE,
    PERMIT_SOURCE_ID,
    PERMIT_TABLE,
    SourceTable,
)


def is_matchable() -> Column:
    """Return a predicate for companies eligible for matching: in scope and with a non-empty name."""
    return col(IN_SCOPE) & is_non_empty("company_name")


def filter_by_source(links: DataFrame, source_id: str = PERMIT_SOURCE_ID) -> DataFrame:
    """Return the links for the given source."""
    return links.filter(col("source_id") == source_id)


def join_companies(links: DataFrame, companies: DataFrame, *columns: str) -> DataFrame:
    """Inner join the links to ``companies``, adding the given company columns."""
    return links.join(
        companies.selectExpr("id AS company_id", *columns), "company_id"
    ).select(*links.columns, *columns)


def find_company_candidates(
    companies: DataFrame,
    sources: DataFrame,
    min_confidence: Decimal | None = None,
    spec: MatchSpec = PERMIT_SPEC,
    join: SimilarityJoin = similar_texts,
) -> Candidates:
    """Find candidate pairs between matchable companies and source records (permits by default)."""
    return find_candidates(
        companies.filter(is_matchable()), sources, spec, min_confidence, join
    )


def find_best_company_matches(
    companies: DataFrame,
    sources: DataFrame,
    min_confidence: Decimal | None = None,
    spec: MatchSpec = PERMIT_SPEC,
    join: SimilarityJoin = similar_texts,
    first_search: list[Candidates] | None = None,
) -> DataFrame:
    """Like :func:`find_company_candidates`, but return only each company's best match, using :func:`find_winners`."""
    return find_winners(
        companies.filter(is_matchable()),
        sources,
        spec,
        min_confidence,
        join,
        first_search,
    )


def best_matches(
    companies: DataFrame,
    sources: DataFrame,
    min_confidence: Decimal | None = None,
    spec: MatchSpec = PERMIT_SPEC,
    table: SourceTable = PERMIT_TABLE,
    join: SimilarityJoin = similar_texts,
) -> DataFrame:
    """Find each matchable company's best source record (a permit by default) at or above ``min_confidence``.

    Returns ``target_key``, ``source_key``, ``confidence`` and the struct ``evidence``: the first rule's
    similarity, the outcome of each exact rule, and the record's raw name, city and receipts.
    """
    return with_evidence(
        find_best_company_matches(companies, sources, min_confidence, spec, join),
        sources,
        spec,
        table,
    )


def with_evidence(
    matches: DataFrame, sources: DataFrame, spec: MatchSpec, table: SourceTable
) -> DataFrame:
    """Join matches to their source records and return them in the output schema of :func:`best_matches`.

    Small match sets are broadcast to avoid shuffling the source records. For large ones, a Bloom filter
    prunes unmatched source records before the shuffle.
    """
    estimated_bytes = expr(
        "sum(96 + octet_length(concat(string(target_key), string(source_key))))"
    )
    matches, stats = scratch.measure(matches, bytes=estimated_bytes)
    name_col, city_col, _ = table.fields
    records = sources.selectExpr(
        f"{table.key} AS source_key",
        f"{name_col} AS source_name",
        f"{city_col} AS source_city",
        *table.receipts,
    )
    if (stats["bytes"] or 0) > MAX_BROADCAST_BYTES:
        records = bloom_prefilter(records, matches, ["source_key"], stats["rows"])
    score_cols = [
        spec.scores[0],
        *(rule.score for rule in spec.rules if not rule.fuzzy),
    ]
    evidence_fields = ", ".join(
        [*score_cols, "source_name", "source_city", *table.receipts]
    )
    return (
        with_join_hint(matches, stats["bytes"])
        .join(records, "source_key")
        .selectExpr(
            "target_key",
            "source_key",
            "confidence",
            f"struct({evidence_fields}) AS evidence",
        )
    )


def build_links(
    matches: DataFrame, source_id: str = PERMIT_SOURCE_ID, company: str = "target_key"
) -> DataFrame:
    """Build unverified link table rows with a deterministic id, JSON evidence and the current timestamp."""
    return matches.select(
        stable_uuid("target_key", lit(source_id), "source_key").alias("id"),
        col(company).alias("company_id"),
        lit(source_id).alias("source_id"),
        col("source_key").alias("source_record_id"),
        col("confidence").alias("match_confidence"),
        json_object("evidence.*").alias("match_details"),
        lit(False).alias("is_verified"),
        current_timestamp().alias("matched_at"),
    )
