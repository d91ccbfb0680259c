"""Rounding, default thresholds and bands for match confidence."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

# Matches at or above MIN_CONFIDENCE become links; those at or above HIGH_CONFIDENCE need no review.
MIN_CONFIDENCE = Decimal("0.60")
HIGH_CONFIDENCE = Decimal("0.85")


def to_confidence(score: Column) -> Column:
    """Round a weighted score half up to two decimal places.

    Casting to 15 decimal places first removes floating-point error, so 0.6249999999999999 is treated as 0.625.
    """
    return score.cast("decimal(16,15)").cast("decimal(3,2)")


def band(confidence_col: str) -> Column:
    """Classify a confidence score as 'high', 'medium' or 'low'."""
    confidence = col(confidence_col)
    return (
        when(confidence >= HIGH_CONFIDENCE, "high")
        .when(confidence >= MIN_CONFIDENCE, "medium")
        .otherwise("low")
    )


def confidence_band_counts(confidence_col: str) -> list[Column]:
    """Return aggregate expressions for ``high_confidence``, ``medium_confidence`` and ``total_matches``."""
    return [
        count_if(band(confidence_col) == "high").alias("high_confidence"),
        count_if(band(confidence_col) == "medium").alias("medium_confidence"),
        count(confidence_col).alias("total_matches"),
    ]
