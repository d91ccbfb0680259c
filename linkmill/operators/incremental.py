"""Incremental updates to permit links, at a cost that scales with the number of changes."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linkmill.functions.evidence import read_evidence
from linkmill.operators.links import (
    find_company_candidates,
    find_best_company_matches,
    build_links,
    with_evidence,
)
from linkmill.operators.name_index import NameIndex
from linkmill.operators.rules import PERMIT_SPEC
from linkmill.sources import scratch
from linkmill.sources.schemas import (
    COMPANIES,
    LINKS,
    PERMIT_KEY,
    PERMIT_SOURCE_ID,
    PERMIT_TABLE,
    PERMITS,
)
from linkmill.sources.store import Release

_SCORE_COLUMNS = ("name_similarity", "city_match")


def update_links(
    release: Release, companies: DataFrame, permits: DataFrame, min_confidence: Decimal
) -> None:
    """Update the permit links for the changed ``companies`` (``id``) and ``permits`` (with their ``effect``).

    The release must contain the post-change tables, and links equivalent to a full refresh before the changes.

    - A company that changed, or whose permit was renamed, moved or deleted, is rematched against the permit index.
    - All other companies have already been matched against the unchanged permits, so new and renamed permits are
      looked up in the company index and replace any existing links they outrank.
    - If only a permit's receipts changed, its links get updated evidence without being rescored.
    """
    existing_links = release.read_parts(LINKS, [PERMIT_SOURCE_ID]).selectExpr(
        "company_id AS target_key",
        "source_record_id AS source_key",
        "match_confidence AS confidence",
        "match_details",
    )
    affected_links = scratch.checkpoint(
        existing_links.join(
            permits.selectExpr(f"{PERMIT_KEY} AS source_key", "effect"), "source_key"
        )
    )
    rematch_keys, rematch_count = scratch.materialize_with_count(
        affected_links.filter("effect != 'receipts'")
        .select("target_key")
        .union(companies.select("id"))
        .distinct()
    )
    match_dfs = []
    if rematch_count:
        match_dfs.append(_rematch_companies(release, rematch_keys, min_confidence))
    permits_to_match = permits.filter("effect IN ('new', 'rematch')")
    if not permits_to_match.isEmpty():
        match_dfs.append(
            _find_better_matches(
                release, permits_to_match, existing_links, min_confidence
            ).join(rematch_keys, "target_key", "left_anti")
        )

    evidence_updates = affected_links.filter("effect = 'receipts'")
    match_dfs = [scratch.checkpoint(df) for df in match_dfs]
    for rematched in (rematch_keys, *match_dfs):
        evidence_updates = evidence_updates.join(rematched, "target_key", "left_anti")
    evidence_updates = evidence_updates.withColumn(
        "scores", read_evidence("match_details", *_SCORE_COLUMNS)
    ).select("*", "scores.*")
    columns = ("target_key", "source_key", "confidence", *_SCORE_COLUMNS)
    matches, _ = scratch.materialize_with_count(
        reduce(
            DataFrame.union,
            (df.select(*columns) for df in (evidence_updates, *match_dfs)),
        )
    )
    stale_keys = rematch_keys.union(matches.select("target_key")).select(
        "target_key", lit(PERMIT_SOURCE_ID)
    )
    new_links = build_links(
        with_evidence(matches, release.read(PERMITS), PERMIT_SPEC, PERMIT_TABLE)
    )
    release.upsert(LINKS, new_links, stale_keys.toDF("company_id", "source_id"))


def _rematch_companies(
    release: Release, company_keys: DataFrame, min_confidence: Decimal
) -> DataFrame:
    index = NameIndex(PERMITS, min_confidence)
    index.sync(release)
    companies = scratch.checkpoint(
        release.read(COMPANIES).join(company_keys.toDF("id"), "id", "left_semi")
    )
    return find_best_company_matches(
        companies, release.read(PERMITS), min_confidence, join=index.join(release)
    )


def _find_better_matches(
    release: Release,
    permits: DataFrame,
    existing_links: DataFrame,
    min_confidence: Decimal,
) -> DataFrame:
    """Return each company's best match in ``permits`` if it is unlinked or the match outranks its existing link."""
    index = NameIndex(COMPANIES, min_confidence)
    index.sync(release)
    candidates = find_company_candidates(
        release.read(COMPANIES), permits, min_confidence, join=index.join(release)
    )
    matches, _ = scratch.materialize_with_count(candidates.winners())
    existing_links = existing_links.join(matches, "target_key", "left_semi")
    existing_matches = existing_links.selectExpr(
        "target_key", "source_key AS held_permit", "confidence AS held_confidence"
    )
    return matches.join(existing_matches, "target_key", "left").filter(
        "held_permit IS NULL OR confidence > held_confidence "
        "OR (confidence = held_confidence AND source_key < held_permit)"
    )
