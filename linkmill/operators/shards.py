"""Exact similarity join for large inputs: Spark shuffles untokenized texts, and tasks emit only verified pairs.

A large block is hash-partitioned into ``span`` partitions by its texts' anchors (their rarest trigrams). A text is
replicated once per partition in which it has an anchor, so shuffle size is bounded by text length, regardless of the
number of matches or near misses. Skewed partitions are split further into tiles, and partitions and tiles are assigned
to *shards* that fit in task memory. Within a shard, :mod:`linkmill.operators.overlaps` compares texts sharing an anchor.

A long text has many anchors, so its replicated size is quadratic in its length. Pairs involving a long text are
therefore handled in a separate block, which is partitioned only if tiling alone would shuffle more data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    size,
    when,
    xxhash64,
)

from linkmill.functions.text import trigrams, words
from linkmill.operators.overlaps import (
    TopKLimit,
    TrigramSets,
    prune_to_top_k,
    find_similar_pairs,
    trigram_code,
)
from linkmill.operators.skew import Tiling, task_count
from linkmill.sources import scratch
from linkmill.sources.package import ship_package

# Subtracted from thresholds so that floating-point error cannot drop a pair exactly at the threshold.
TOLERANCE = 1e-12

# Target number of characters per shard, and the maximum for each side of a tile.
SHARD_CHARACTERS = 2_000_000

# A block is unbalanced if the size ratio between its two sides exceeds this value.
UNEVEN_SIDES = 2

# A block below this fraction of all text needs no partitioning for parallelism, as other blocks keep the cores busy.
MINOR_SHARE = 0.25

# A top-k search does far more comparisons per text, so the left side of its tiles is smaller by this factor.
LEAD_WEIGHT = 20

# Approximate trigram count at which a text is considered long. Few ordinary names are long enough to match one.
LONG_TRIGRAMS = 200

# Number of trigrams ranked by frequency; the rest are treated as rarer. The ordering does not affect the result.
ORDERED_TRIGRAMS = 1 << 16


def trigram_frequencies(sample: DataFrame) -> DataFrame:
    """Return the most frequent trigrams in a sample, as ``trigram`` and the number of ``texts`` containing it."""
    counts = (
        sample.select(explode(trigrams("text")).alias("trigram"))
        .groupBy("trigram")
        .count()
    )
    return (
        counts.toDF("trigram", "texts")
        .orderBy(desc("texts"), "trigram")
        .limit(ORDERED_TRIGRAMS)
    )


def trigram_order(frequencies: DataFrame) -> np.ndarray:
    """Return trigram codes by ascending frequency. All texts in a join must use the same ordering."""
    sorted_counts = sorted(
        (text_count, trigram_code(trigram))
        for trigram, text_count in frequencies.collect()
    )
    return np.array([code for _, code in sorted_counts], np.int64)


def with_anchors(texts: DataFrame, order: np.ndarray) -> DataFrame:
    """Add ``anchors``: trigram hashes, at least one of which is shared with any match at the ``asked`` threshold."""

    @arrow_udf("array<int>")
    def compute_anchors(strings: pa.Array, thresholds: pa.Array) -> pa.Array:
        counts, _, hashes = TrigramSets.of(strings, order).anchors(
            thresholds.to_numpy() - TOLERANCE
        )
        return pa.ListArray.from_arrays(
            np.cumulative_sum(counts, dtype=np.int32, include_initial=True), hashes
        )

    ship_package(texts.sparkSession)
    # Mark the UDF nondeterministic, or Spark would duplicate it into the filters it infers from a later explode.
    return texts.withColumn(
        "anchors",
        compute_anchors.asNondeterministic()(
            coalesce(_non_ascii_words(), "text"), "asked"
        ),
    )


def anchor_buckets(postings: DataFrame) -> DataFrame:
    """Explode anchors into one row per ``bucket``. Similar texts are guaranteed to share a bucket."""
    return postings.withColumn(
        "bucket", expr("explode(transform(anchors, anchor -> xxhash64(block, anchor)))")
    )


@dataclass(frozen=True)
class Shards:
    """Partitioning plan for a join, based on a 1-in-``stride`` ``sample`` of texts. Affects only load balancing.

    With a top-k limit (``lead``), blocks are tiled but not partitioned by anchor: the more matches a task sees,
    the more it can prune.
    """

    sample: DataFrame
    stride: int
    order: np.ndarray
    lead: TopKLimit | None = None

    def pairs(self, postings: DataFrame, stride: int = 1) -> DataFrame:
        """Find similar pairs among texts with anchors, given as a 1-in-``stride`` sample of the planned input."""
        tiling, total_chars = self._tiles
        num_tasks = task_count(
            postings.sparkSession, total_chars / stride, SHARD_CHARACTERS
        )
        partitioned = self._in_parts(
            postings.withColumn("respelled", _non_ascii_words())
        )
        shard_sql = f"int(pmod(pmod(block_hash, {num_tasks}) + part + tile, {num_tasks})) AS shard"
        payload_columns = (
            "is_left",
            "block",
            "asked",
            "text",
            "respelled",
            "copies",
            "span",
            "part",
            "is_guest",
        )
        sharded = (
            tiling.both_tiles(partitioned, "is_left", "text")
            .selectExpr(*payload_columns, "among_long", "tile", shard_sql)
            .repartitionById(num_tasks, "shard")
            .selectExpr(
                *payload_columns, "xxhash64(block, among_long, part, tile) AS lane"
            )
        )
        schema = postings.selectExpr(
            "block",
            "asked AS threshold",
            *(f"text AS {side}_text" for side in ("left", "right")),
            *(f"copies AS {side}_rows" for side in ("left", "right")),
            "0 AS shared_trigrams",
            "0 AS union_trigrams",
        ).schema
        ship_package(postings.sparkSession)
        pairs = sharded.mapInArrow(
            partial(_find_shard_pairs, self.order, self.lead), schema
        )
        return pairs.withColumn(
            "similarity", expr("float(shared_trigrams / union_trigrams)")
        )

    @cached_property
    def _spans(self) -> DataFrame:
        """Blocks that need multiple partitions, with their partition count (``span``).

        If one side is small, tiling alone shuffles less because the other side is not replicated. The same holds for
        a block of a few shards, such as a large city, whose texts would otherwise be replicated once per anchor.
        """
        chars_sql = f"{self.stride}D * (length(text) + 1)"
        total_shards = self.sample.selectExpr(
            f"coalesce(sum({chars_sql}), 0) / {SHARD_CHARACTERS}"
        ).first()[0]
        block_sizes = (
            _split_blocks_by_length(self.sample)
            .groupBy("block_hash", "among_long")
            .agg(
                expr(f"sum(if(is_left, {chars_sql}, 0)) / {SHARD_CHARACTERS} AS l"),
                expr(f"sum(if(is_left, 0, {chars_sql})) / {SHARD_CHARACTERS} AS r"),
                expr(
                    f"int(ceil(sum({chars_sql} * size(anchors)) / {SHARD_CHARACTERS})) AS span"
                ),
            )
        )
        is_unbalanced = f"greatest(l, r) > {UNEVEN_SIDES} * least(l, r)"
        is_small_block = f"l + r < {MINOR_SHARE * total_shards}D"
        prefer_tiling = f"(among_long OR {is_unbalanced} OR {is_small_block}) AND l * ceil(r) + r * ceil(l) < span"
        partitioned_blocks = block_sizes.filter(
            f"least(l, r) > 0.5 AND span > 1 AND NOT ({prefer_tiling})"
        )
        return scratch.checkpoint(partitioned_blocks.select("block_hash", "span"))

    def _in_parts(self, postings: DataFrame) -> DataFrame:
        if self.lead:
            with_span = _split_blocks_by_length(postings).withColumn("span", lit(1))
        else:
            with_span = (
                _split_blocks_by_length(postings)
                .join(broadcast(self._spans), "block_hash", "left")
                .fillna({"span": 1})
            )
        partition_sql = "explode(array_distinct(transform(anchors, anchor -> anchor % span))) AS part"
        return with_span.selectExpr("* EXCEPT (anchors)", partition_sql)

    @cached_property
    def _tiles(self) -> tuple[Tiling, float]:
        """The tiling for skewed partitions, and the estimated total characters across all partitions and tiles."""
        left_weight = self.stride * (LEAD_WEIGHT if self.lead else 1)
        sizes = (
            self._in_parts(self.sample)
            .groupBy(expr("xxhash64(block_hash, part) AS key"))
            .agg(
                expr(
                    f"sum(if(is_left, length(text) + 1, 0)) * {left_weight} AS left_rows"
                ),
                expr(
                    f"sum(if(is_left, 0, length(text) + 1)) * {self.stride} AS right_rows"
                ),
            )
        )
        replicated_sizes = (
            f"double({side}_rows) * greatest(ceil({other_side}_rows / {SHARD_CHARACTERS}), 1)"
            for side, other_side in (("left", "right"), ("right", "left"))
        )
        sizes, metrics = scratch.measure(
            sizes,
            characters=expr(f"coalesce(sum({' + '.join(replicated_sizes)}), 0)"),
            largest=expr("coalesce(max(greatest(left_rows, right_rows)), 0)"),
        )
        skewed_sizes = sizes if metrics["largest"] > SHARD_CHARACTERS else None
        return (
            Tiling(["block_hash", "part"], 1, skewed_sizes, SHARD_CHARACTERS),
            metrics["characters"],
        )


def _split_blocks_by_length(postings: DataFrame) -> DataFrame:
    """Add a ``block_hash`` that separates long texts (``among_long``) from the rest of their block.

    A shorter text that could match a long one goes into both sub-blocks. Its copy in the long sub-block is flagged
    ``is_guest``, and two flagged texts are never paired.
    """
    min_similarity = col("asked") - TOLERANCE
    is_long = size("anchors") - 1 > LONG_TRIGRAMS * (1 - min_similarity)
    may_match_long = (
        length(coalesce(_non_ascii_words(), "text")) + 1
        >= LONG_TRIGRAMS * min_similarity
    )
    long_flags = (
        when(is_long, lit([True]))
        .when(may_match_long, lit([False, True]))
        .otherwise(lit([False]))
    )
    return postings.withColumn("among_long", explode(long_flags)).withColumns(
        {
            "is_guest": col("among_long") & ~is_long,
            "block_hash": xxhash64("block", "among_long"),
        }
    )


def _non_ascii_words() -> Column:
    """Return the words of a non-ASCII text, or null for ASCII, so only Spark's letter and case rules apply."""
    return when(col("text").rlike(r"[^\x00-\x7F]"), array_join(words("text"), " "))


def _find_shard_pairs(
    order: np.ndarray, lead: TopKLimit | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    shard = pa.concat_batches(batches)
    batches.clear()
    trigram_sets = TrigramSets.of(pc.coalesce(shard["respelled"], shard["text"]), order)
    thresholds = shard["asked"].to_numpy() - TOLERANCE
    counts, anchors, hashes = trigram_sets.anchors(thresholds)
    anchors = anchors[
        hashes % shard["span"].to_numpy().repeat(counts)
        == shard["part"].to_numpy().repeat(counts)
    ]
    group_ids = shard["lane"].dictionary_encode().indices.to_numpy()
    is_left, is_short_copy = (
        shard[name].to_numpy(zero_copy_only=False) for name in ("is_left", "is_guest")
    )
    pair_batches = find_similar_pairs(
        trigram_sets, anchors, group_ids, is_left, thresholds
    )
    for pairs in (
        prune_to_top_k(pair_batches, thresholds, lead) if lead else pair_batches
    ):
        left, right, shared, union = np.compress(
            ~(is_short_copy[pairs[0]] & is_short_copy[pairs[1]]), pairs, axis=1
        )
        if len(left):
            yield pa.record_batch(
                {
                    "block": shard["block"].take(left),
                    "threshold": shard["asked"].take(left),
                    "left_text": shard["text"].take(left),
                    "right_text": shard["text"].take(right),
                    "left_rows": shard["copies"].take(left),
                    "right_rows": shard["copies"].take(right),
                    "shared_trigrams": shared.astype(np.int32),
                    "union_trigrams": union.astype(np.int32),
                }
            )
