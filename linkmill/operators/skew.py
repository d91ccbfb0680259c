"""Skew-aware joins that stay parallel when one key holds a large share of the rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from linkmill.sources import scratch

MAX_BROADCAST_BYTES = 32 << 20
JOINED_ROWS_PER_TASK = 2_000_000
GRID_BYTES = 32

# If more than this many rows are unmatched, a tiled join filters them out before the shuffle.
MAX_IDLE_ROWS = 100_000

# The target size of a salt bucket is SALTED_ROWS rows or 1/SALTED_PARTS of all rows, whichever is larger.
SALTED_ROWS = 256
SALTED_PARTS = 1_000_000

# The Bloom filter uses one 64-bit word per KEYS_PER_WORD keys, capped at a size that is safe to broadcast.
KEYS_PER_WORD = 4
MAX_SIEVE_WORDS = 1 << 20


def task_count(spark: SparkSession, rows: float, rows_per_task: int) -> int:
    """Return the task count for a stage that costs far more than its input size suggests.

    The count is rounded up to a multiple of the core count, unless the input is too small to justify that many tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    max_useful_tasks = math.ceil(100 * rows / rows_per_task)
    return max(
        1, min(max_useful_tasks, cores * math.ceil(rows / rows_per_task / cores))
    )


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores to parallelise expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() <= cores else rows


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a DataFrame that was aggregated by the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which an
    aggregate already partitioned by the key does not. Rebalancing the aggregates re-enables skew handling.
    """
    return rows.join(aggregates.hint("rebalance"), on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table with few rows per key, salting hot keys to spread them across tasks.

    ``lookup`` is materialised eagerly. Its ``key_rows`` column holds each key's row count in ``rows``, and
    ``row_id`` is a column of ``rows`` that varies within a key. Only the hot keys are broadcast. There are fewer
    than SALTED_PARTS of them, since each holds more than 1/SALTED_PARTS of the rows.
    """
    lookup, stats = scratch.store(
        lookup, total=F.sum("key_rows"), largest=F.max("key_rows")
    )
    rows_per_bucket = max(SALTED_ROWS, math.ceil((stats["total"] or 0) / SALTED_PARTS))
    if (stats["largest"] or 0) <= rows_per_bucket:
        return rows.join(lookup, key, how)
    num_buckets = ceil(col("key_rows") / rows_per_bucket)
    hot_keys = (
        lookup.filter(col("key_rows") > rows_per_bucket)
        .select(key, num_buckets.alias("_parts"))
        .distinct()
    )
    salt = pmod(xxhash64(row_id), coalesce("_parts", lit(1)))
    salted_rows = rows.join(broadcast(hot_keys), key, "left").withColumn("_salt", salt)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop(
        "_parts", "_salt"
    )


def salted_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Run :func:`salted_join` on a lookup table without ``key_rows``. Reads ``rows`` twice, first to count by key."""
    key_counts = rows.groupBy(key).agg(F.count("*").alias("key_rows"))
    return salted_join(rows, key_counts.join(lookup, key), key, row_id).drop("key_rows")


def with_join_hint(rows: DataFrame, size_bytes: float | None) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit, or a sort-merge join hint otherwise."""
    return rows.hint(
        "broadcast" if (size_bytes or 0) <= MAX_BROADCAST_BYTES else "merge"
    )


def bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, on: list[str], count: float
) -> DataFrame:
    """Prefilter ``rows`` with a broadcast Bloom filter of the join keys in ``build_side``, without shuffling ``rows``.

    ``count`` is the approximate number of keys. The filter size is capped, so a very large key set only lets more
    false positives through to the subsequent join. The join keys must have the same types on both sides.
    """
    key = f"xxhash64({', '.join(on)})"
    num_words = min(int(count // KEYS_PER_WORD) + 1, MAX_SIEVE_WORDS)
    word_index = f"pmod(shiftright({key}, 18), {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = build_side.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"_word = {word_index} AND (({mask}) & ~_bits) = 0"),
        "left_semi",
    )


def count_rows_by_key(
    left: DataFrame, right: DataFrame, on: list[str], weight: int = 1
) -> DataFrame:
    """Return the ``left_rows`` and ``right_rows`` counts for each hashed join ``key``, scaled by ``weight``."""
    key = f"xxhash64({', '.join(on)}) AS key"
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false AS is_left")
    )
    return tagged_keys.groupBy("key").agg(
        expr(f"count_if(is_left) * {weight} AS left_rows"),
        expr(f"count_if(NOT is_left) * {weight} AS right_rows"),
    )


class Tiling:
    """Fragment-and-replicate partitioning that spreads the hot keys of a many-to-many join across tasks.

    A key with more than ``tile_rows`` rows on either side is split into a grid of tiles. Each left row is hashed to
    one grid row and replicated across it, and each right row to one grid column, so every left-right pair shares
    exactly one tile. Join the two sides on :attr:`keys`. ``key_counts`` is the output of :func:`count_rows_by_key`,
    or None if no key can be hot. It may be an estimate, since it affects only load balancing.
    """

    def __init__(
        self,
        on: list[str],
        num_tasks: int,
        key_counts: DataFrame | None,
        tile_rows: int,
    ):
        self.keys = on
        self._on = on
        self._tasks = num_tasks
        self._grids = None
        if key_counts is not None:
            grids, stats = scratch.measure(
                key_counts.filter(
                    greatest("left_rows", "right_rows") > tile_rows
                ).selectExpr(
                    "key AS grid_key",
                    f"greatest(ceil(left_rows / {tile_rows}), 1) AS grid_rows",
                    f"greatest(ceil(right_rows / {tile_rows}), 1) AS grid_columns",
                )
            )
            if stats["rows"]:
                self._grids = with_join_hint(grids, stats["rows"] * GRID_BYTES)
                self.keys = [*on, "tile"]

    def left(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Tile and repartition the left side for the join. ``row_id`` is a column that varies within a key."""
        return (
            self.left_tiles(rows, row_id)
            .repartition(self._tasks, *self.keys)
            .hint("merge")
        )

    def right(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Tile and repartition the right side for the join. ``row_id`` is a column that varies within a key."""
        return (
            self.right_tiles(rows, row_id)
            .repartition(self._tasks, *self.keys)
            .hint("merge")
        )

    def left_tiles(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Replicate each left row to every tile in its grid row."""
        return self._tiled(rows, _row_tile_ids_sql(row_id))

    def right_tiles(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Replicate each right row to every tile in its grid column."""
        return self._tiled(rows, _column_tile_ids_sql(row_id))

    def both_tiles(self, rows: DataFrame, is_left: str, row_id: str) -> DataFrame:
        """Replicate the rows of both sides to their tiles. ``tile`` is 0 for keys that are not hot."""
        if self._grids is None:
            return rows.withColumn("tile", lit(0))
        return self._tiled(
            rows,
            f"if({is_left}, {_row_tile_ids_sql(row_id)}, {_column_tile_ids_sql(row_id)})",
        )

    def _tiled(self, rows: DataFrame, tile_ids_sql: str) -> DataFrame:
        if self._grids is None:
            return rows
        with_grid = rows.join(
            self._grids, xxhash64(*self._on) == col("grid_key"), "left"
        )
        return with_grid.selectExpr(
            *rows.columns, f"explode(coalesce({tile_ids_sql}, array(0L))) AS tile"
        )


def _row_tile_ids_sql(row_id: str) -> str:
    first_tile = f"pmod(xxhash64({row_id}), grid_rows) * grid_columns"
    return f"sequence({first_tile}, {first_tile} + grid_columns - 1)"


def _column_tile_ids_sql(row_id: str) -> str:
    return f"sequence(pmod(xxhash64({row_id}), grid_columns), grid_rows * grid_columns - 1, grid_columns)"


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    left_id: str,
    right_id: str,
    tile_rows: int,
) -> DataFrame:
    """Run an inner join, counting rows per key first to tile hot keys and size tasks by the expected output.

    The join keys must have the same types on both sides.
    """
    is_shared = expr("left_rows > 0 AND right_rows > 0")
    key_counts, stats = scratch.measure(
        count_rows_by_key(left, right, on),
        work=expr(
            "coalesce(sum(double(left_rows) * right_rows + left_rows + right_rows), 0)"
        ),
        largest=expr("coalesce(max(greatest(left_rows, right_rows)), 0)"),
        shared=count_if(is_shared),
        idle=F.sum(when(~is_shared, expr("left_rows + right_rows"))),
    )
    if (stats["idle"] or 0) > MAX_IDLE_ROWS and stats[
        "shared"
    ] * GRID_BYTES <= MAX_BROADCAST_BYTES:
        keys = broadcast(key_counts.filter(is_shared).selectExpr("key AS shared_key"))
        left, right = (
            side.join(keys, xxhash64(*on) == col("shared_key"), "left_semi")
            for side in (left, right)
        )
    num_tasks = task_count(left.sparkSession, stats["work"], JOINED_ROWS_PER_TASK)
    tiling = Tiling(
        on, num_tasks, key_counts if stats["largest"] > tile_rows else None, tile_rows
    )
    return (
        tiling.left(left, left_id)
        .join(tiling.right(right, right_id), tiling.keys)
        .drop("tile")
    )
