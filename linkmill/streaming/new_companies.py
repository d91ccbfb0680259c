"""Streaming jobs that match newly registered companies to permits."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from linkmill.functions.confidence import MIN_CONFIDENCE
from linkmill.functions.time import MICROS_PER_DAY, utc_day
from linkmill.operators.changes import INSERT, company_inserts
from linkmill.operators.links import best_matches, is_matchable, build_links
from linkmill.operators.matcher import find_candidates
from linkmill.operators.name_index import NameIndex
from linkmill.operators.rules import PERMIT_SPEC, MatchSpec, standard_rules
from linkmill.sources import scratch
from linkmill.sources.schemas import (
    COMPANY_CHANGES,
    COMPANY_FIELDS,
    CONFIDENCE,
    MONEY,
    PERMIT_CHANGES,
    PERMIT_FIELDS,
    PERMIT_KEY,
    PERMITS,
)
from linkmill.sources.store import Release, TableStore
from linkmill.streaming.runner import read_stream, run_stream

NEW_COMPANY_LINKS = "new_company_links"
NEW_COMPANY_OUTCOMES = "new_company_outcomes"
SEEN_INSERTS = "seen_inserts"
NEW_BUSINESS_PAIRS = "new_business_pairs"

_OUTCOME = f"change_id bigint, company_id string, permit_number string, confidence {CONFIDENCE}, total_receipts {MONEY}"
_PAIR = (
    f"company_change_id bigint, permit_change_id bigint, company_id string, permit_number string, "
    f"confidence {CONFIDENCE}, company_changed_at timestamp, permit_changed_at timestamp"
)


def stream_new_company_match(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
    interval: str | None = None,
) -> DataFrame:
    """Match each company registration against the permits once, as it arrives, and store the accepted links."""
    store = TableStore(spark, data_dir, store_dir)
    permits = store.read(PERMITS)
    index = NameIndex(PERMITS, min_confidence)
    registration_spec = replace(PERMIT_SPEC, target_key="change_id")

    def match_batch(release: Release, inserts: DataFrame) -> None:
        index.sync(release)
        matches = best_matches(
            inserts,
            permits,
            min_confidence,
            registration_spec,
            join=index.join(release),
        )
        registrations = inserts.selectExpr("change_id AS target_key", "company_id")
        outcomes = scratch.checkpoint(registrations.join(matches, "target_key", "left"))
        release.append(
            NEW_COMPANY_LINKS,
            build_links(
                outcomes.filter("source_key IS NOT NULL"), company="company_id"
            ),
        )
        key_exprs = (
            "target_key AS change_id",
            "company_id",
            "source_key AS permit_number",
        )
        release.append(
            NEW_COMPANY_OUTCOMES,
            outcomes.selectExpr(*key_exprs, "confidence", "evidence.total_receipts"),
        )

    inserts = company_inserts(read_stream(store, COMPANY_CHANGES)).dropDuplicates(
        ["change_id"]
    )
    run_stream(store, NEW_COMPANY_OUTCOMES, inserts, match_batch, interval)
    return store.read_or_empty(NEW_COMPANY_OUTCOMES, _OUTCOME)


def stream_new_company_permit_pairs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_confidence: Decimal = MIN_CONFIDENCE,
    max_days_apart: int = 7,
    interval: str | None = None,
) -> DataFrame:
    """Detect new businesses by pairing new companies with similar permits registered within ``max_days_apart``.

    A stream-stream join cannot match by similarity and would need a watermark to bound its state. Instead, the
    streams are unioned into a history table, and each micro-batch is matched against the surrounding date range.
    """
    if max_days_apart < 1:
        raise ValueError(f"max_days_apart must be at least 1, not {max_days_apart}")
    store = TableStore(spark, data_dir, store_dir)
    companies = company_inserts(read_stream(store, COMPANY_CHANGES)).filter(
        is_matchable()
    )
    permits = read_stream(store, PERMIT_CHANGES).filter(col("change_kind") == INSERT)
    inserts = companies.selectExpr(
        "true AS is_company",
        "change_id",
        "changed_at",
        "company_id AS record_key",
        *COMPANY_FIELDS,
    ).union(
        permits.selectExpr(
            "false", "change_id", "changed_at", PERMIT_KEY, *PERMIT_FIELDS
        )
    )

    def match_batch(release: Release, batch_df: DataFrame) -> None:
        batch_df = batch_df.withColumn("day", utc_day("changed_at"))
        bounds = batch_df.selectExpr(
            f"min(day) - {max_days_apart}", f"max(day) + {max_days_apart}"
        ).first()
        history_df = release.read_or_empty(
            SEEN_INSERTS, batch_df.schema.toDDL()
        ).filter(col("day").between(*bounds))
        release.append(
            NEW_BUSINESS_PAIRS,
            _find_new_pairs(batch_df, history_df, min_confidence, max_days_apart),
        )
        release.append(SEEN_INSERTS, batch_df.sortWithinPartitions("day"))

    run_stream(
        store,
        NEW_BUSINESS_PAIRS,
        inserts.dropDuplicates(["is_company", "change_id"]),
        match_batch,
        interval,
    )
    return store.read_or_empty(NEW_BUSINESS_PAIRS, _PAIR)


def _find_new_pairs(
    batch_df: DataFrame, history_df: DataFrame, min_confidence: Decimal, days: int
) -> DataFrame:
    """Return company-permit matches at most ``days`` apart with at least one side in the current batch."""
    window_micros = f"{days * MICROS_PER_DAY}L"
    bucket = f"floor(unix_micros(changed_at) / {window_micros})"
    neighbor_buckets = f"explode(sequence({bucket} - 1, {bucket} + 1)) AS period"
    inserts = batch_df.withColumn("is_new", lit(True)).unionByName(
        history_df.withColumn("is_new", lit(False))
    )
    inserts = inserts.withColumn(
        "insert", struct("change_id", "record_key", "changed_at")
    )

    # Each permit has one blocking key: (time bucket, is_new). Each company probes its own and the adjacent
    # buckets for new permits and, if the company itself is new, for historical permits as well.
    permits = inserts.filter("NOT is_company").selectExpr(
        "*", f"struct({bucket}, is_new) AS slot"
    )
    companies = (
        inserts.filter("is_company")
        .selectExpr("*", neighbor_buckets)
        .selectExpr(
            "*", "explode(if(is_new, array(true, false), array(true))) AS wants_new"
        )
        .selectExpr(
            "*",
            "struct(period, wants_new) AS slot",
            "struct(insert, period, wants_new) AS visit",
        )
    )
    spec = MatchSpec(
        standard_rules(COMPANY_FIELDS),
        source_key="insert",
        target_key="visit",
        partition="slot",
    )
    pairs = find_candidates(companies, permits, spec, min_confidence).record_pairs()
    return pairs.selectExpr(
        "target_key.insert.change_id AS company_change_id",
        "source_key.change_id AS permit_change_id",
        "target_key.insert.record_key AS company_id",
        "source_key.record_key AS permit_number",
        "confidence",
        "target_key.insert.changed_at AS company_changed_at",
        "source_key.changed_at AS permit_changed_at",
    ).filter(
        f"abs(unix_micros(company_changed_at) - unix_micros(permit_changed_at)) <= {window_micros}"
    )
