"""Labelled pairs built from manual reviews, for model training and evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct, substring

from linkmill.sources.schemas import PERMIT_KEY

# Companies whose id starts with one of these prefixes (25% of random UUIDs) are held out from training.
HELD_OUT_PREFIXES = ("0", "1", "2", "3")


def is_held_out(company_id_col: str) -> Column:
    """Return whether the company's labels belong to the holdout set used for evaluation."""
    return substring(company_id_col, 1, 1).isin(*HELD_OUT_PREFIXES)


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_match`` label for each ``company_id`` and permit number."""
    latest_label = max_by("is_match", struct("reviewed_at", "review_id")).alias(
        "is_match"
    )
    return (
        reviews.filter("is_match IS NOT NULL")
        .groupBy("company_id", PERMIT_KEY)
        .agg(latest_label)
    )


def labelled_pairs(
    reviews: DataFrame, companies: DataFrame, permits: DataFrame
) -> DataFrame:
    """Join the latest ``is_match`` labels to their companies and permits, dropping pairs where either is missing."""
    labels = get_latest_labels(reviews).withColumnRenamed("company_id", "id")
    return labels.join(companies, "id").join(permits, PERMIT_KEY)
