"""Cumulative totals for every confidence threshold, computed in a single pass."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from linkmill.sources.schemas import CONFIDENCE


def totals_by_threshold(rows: DataFrame, **metrics: Column) -> DataFrame:
    """Sum each metric over rows with ``confidence >= min_confidence``, for every threshold from 0.00 to 1.00.

    Rows are pre-aggregated by confidence, so the window processes only 101 rows regardless of input size.
    """
    subtotals = rows.groupBy(col("confidence").alias("min_confidence")).agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    thresholds = rows.sparkSession.range(101, numPartitions=1).selectExpr(
        f"CAST(id * 0.01 AS {CONFIDENCE}) AS min_confidence"
    )
    window = Window.orderBy(desc("min_confidence"))
    return thresholds.join(subtotals, "min_confidence", "left").select(
        "min_confidence",
        *(coalesce(F.sum(name).over(window), lit(0)).alias(name) for name in metrics),
    )
