"""Row numbering and top-k operators that avoid sorting an entire table or skewed group in a single task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from linkmill.sources import scratch

# For limits up to this size, each partition's top rows are merged in one task. For larger limits, a cut-off is
# taken from a sample of one row in CUT_OFF_STRIDE, and only the rows up to the cut-off are sorted.
MAX_MERGED_ROWS = 100
CUT_OFF_STRIDE = 100

# Running totals are computed within buckets of this many consecutive sequence numbers.
STRETCH = 65_536


def with_position(rows: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order``, as the bigint column ``name``.

    Rows are range-partitioned, sorted and numbered within each partition; only per-partition statistics are
    collected to the driver.
    """
    sorted_rows = scratch.checkpoint(
        rows.orderBy(*order).withColumns(
            {
                "_partition": spark_partition_id(),
                "_ordinal": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_rows.groupBy("_partition").agg(F.count("*"), F.min("_ordinal")).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=1)
    offset_rows = [
        (partition, start - min_id)
        for (partition, _, min_id), start in zip(partition_stats, starts)
    ]
    offsets = scratch.literal_table(
        rows.sparkSession, offset_rows, "_partition int, _shift bigint"
    )
    return sorted_rows.join(broadcast(offsets), "_partition").select(
        *rows.columns, (col("_ordinal") + col("_shift")).alias(name)
    )


def top_n_rows(
    rows: DataFrame, order: list[Column | str], count: int, name: str
) -> DataFrame:
    """Return the first ``count`` rows in ascending ``order``, nulls first, with a 1-based bigint rank in ``name``."""
    if count < 1:
        raise ValueError(f"the number of rows must be at least 1, not {count}")
    if count <= MAX_MERGED_ROWS:
        position = row_number().over(Window.orderBy(*order)).cast("bigint")
        return rows.orderBy(*order).limit(count).withColumn(name, position)
    # The key at rank ``count`` in any sample is an upper bound for the key at that rank in the full dataset.
    sort_key = struct(*order)
    sample = rows.filter(
        pmod(xxhash64(*rows.columns), lit(CUT_OFF_STRIDE)) == 0
    ).select(sort_key.alias("key"))
    cut_off, metrics = scratch.measure(
        with_position(sample, ["key"], name).filter(col(name) == count).select("key")
    )
    candidates = rows.filter(sort_key <= cut_off.scalar()) if metrics["rows"] else rows
    return with_position(candidates, order, name).filter(col(name) <= count)


def top_per_group(
    rows: DataFrame,
    group_cols: list[str],
    order: list[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return each group's first ``count`` rows by ``order``, with a 1-based int rank in ``name``.

    Spark applies the limit in each task before the shuffle, so skewed groups are reduced map-side.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(name, position).filter(col(name) <= count)


def with_running_total(
    rows: DataFrame, group_cols: list[str], order_col: str, value_col: str, name: str
) -> DataFrame:
    """Add the running total of ``value_col``, ordered by ``order_col``, an integer that is unique within its group.

    Each window partition holds one bucket of a group's rows, or one row per bucket, rather than the whole group.
    """
    bucket_cols = [*group_cols, "_stretch"]
    bucketed = rows.withColumn("_stretch", floor(col(order_col) / STRETCH)).repartition(
        *bucket_cols
    )
    bucket_totals = bucketed.groupBy(bucket_cols).agg(F.sum(value_col).alias("_total"))
    preceding_total = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_stretch")
    ) - col("_total")
    bucket_running_total = F.sum(value_col).over(
        Window.partitionBy(*bucket_cols).orderBy(order_col)
    )
    return bucketed.join(
        bucket_totals.withColumn("_earlier", preceding_total), bucket_cols
    ).select(*rows.columns, (col("_earlier") + bucket_running_total).alias(name))
