"""Derive employers from staged filings and generate synthetic permits from companies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    lit,
    regexp_replace,
    upper,
)

from linkmill.functions.identifiers import sequence_key, stable_uuid
from linkmill.functions.ordering import first_by, nulls_last
from linkmill.functions.text import is_non_empty
from linkmill.operators.ranking import with_position
from linkmill.operators.summaries import add_summary_columns
from linkmill.sources.schemas import IN_SCOPE, MONEY, PERMIT_KEY

PARENT = "Parent"

# Synthetic permit settings: key format, name perturbation, and receipts as (base, step per rank).
SYNTHETIC_KEY_PREFIX = "SYNTH-"
SYNTHETIC_KEY_DIGITS = 4
SYNTHETIC_NAME_STRIP_PATTERN = "[^A-Z0-9 ]"
SYNTHETIC_NAME_SUFFIX = " HOLDINGS"
SYNTHETIC_RECEIPTS = {
    "total_receipts": (100_000, 5_000),
    "liquor_receipts": (25_000, 1_000),
    "wine_receipts": (25_000, 1_000),
    "beer_receipts": (50_000, 3_000),
}


def employers(filings: DataFrame) -> DataFrame:
    """Deduplicate rows with a company name to one employer per ``filing_id``, counting them in ``rows_seen``.

    Prefer rows with a null record type, then the parent row, then the rest in lexicographic order.
    Also works as a streaming aggregation.
    """
    sort_keys = [
        col("record_type") != PARENT,
        "record_type",
        "company_name",
        *nulls_last("address_1", "city"),
    ]
    preferred_row = first_by(
        sort_keys, "record_type", "company_name", "address_1", "city"
    )
    return (
        filings.filter(is_non_empty("company_name"))
        .groupBy("filing_id")
        .agg(preferred_row.alias("preferred"), count("*").alias("rows_seen"))
        .select("filing_id", "preferred.*", "rows_seen")
    )


def employers_as_companies(filings: DataFrame) -> DataFrame:
    """Build one in-scope company per filing, with its ``filing_id``, a deterministic ``id`` and default summaries."""
    companies = employers(filings).select(
        "filing_id",
        stable_uuid("filing_id", "company_name", "city", "address_1").alias("id"),
        "company_name",
        "city",
        col("address_1").alias("address_line_1"),
        lit(True).alias(IN_SCOPE),
    )
    return add_summary_columns(companies)


def generate_synthetic_permits(
    companies: DataFrame, tie_break: str = "id", limit: int | None = None
) -> DataFrame:
    """Generate one permit per named company, with a perturbed name, identifiable receipts and ``company_id``.

    The permits provide ground truth for evaluating the matcher before real permits are available.
    Companies are ranked by name; if ``limit`` is set, only the first ``limit`` companies get a permit.
    """
    named_companies = companies.filter(is_non_empty("company_name")).select(
        *dict.fromkeys(["id", "company_name", "city", "address_line_1", tie_break])
    )
    ranked = with_position(
        named_companies, ["company_name", asc_nulls_last(tie_break)], "rank"
    )
    rank = col("rank")
    taxpayer_name = concat(
        regexp_replace(upper("company_name"), SYNTHETIC_NAME_STRIP_PATTERN, ""),
        lit(SYNTHETIC_NAME_SUFFIX),
    )
    return (ranked if limit is None else ranked.filter(rank <= limit)).select(
        sequence_key(SYNTHETIC_KEY_PREFIX, rank, SYNTHETIC_KEY_DIGITS).alias(
            PERMIT_KEY
        ),
        taxpayer_name.alias("taxpayer_name"),
        upper("city").alias("taxpayer_city"),
        upper("address_line_1").alias("taxpayer_address"),
        *(
            (base + step * rank).cast(MONEY).alias(column)
            for column, (base, step) in SYNTHETIC_RECEIPTS.items()
        ),
        col("id").alias("company_id"),
    )
