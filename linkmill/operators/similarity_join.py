"""Trigram similarity join over distinct texts, using signature equi-joins or, for large inputs, a sharded join."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    transform,
    xxhash64,
)

from linkmill.functions.evaluation import prevent_pushdown
from linkmill.functions.text import trigrams
from linkmill.operators import signatures as schemes
from linkmill.operators.overlaps import TopKLimit
from linkmill.operators.shards import (
    TOLERANCE,
    Shards,
    trigram_frequencies,
    trigram_order,
    with_anchors,
)
from linkmill.operators.signatures import (
    FINE_SKETCH,
    SKETCH,
    Signatures,
    explode_buckets,
)
from linkmill.operators.skew import MAX_BROADCAST_BYTES, Tiling, task_count
from linkmill.sources import scratch

LEAST_SIMILARITY = f"(asked - {TOLERANCE}D)"

TEXTS_PER_TASK = 30_000

# Signatures are about 100 times the size of their text, and near misses grow quadratically with the number of texts.
# Inputs above this limit use the sharded join, which shuffles neither.
MAX_SIGNED_TEXTS = 50_000

# Target rows per join task, sized to sort in memory. COMPARISONS_PER_ROW comparisons cost as much as one extra row.
BUCKET_ROWS_PER_TASK = 1_000_000
COMPARISONS_PER_ROW = 1_000

# A block is spread across enough tasks that it takes up at most this fraction of each.
BLOCK_SHARE = 0.5

# Buckets are split into tiles of this many texts per side, capping comparisons per tile at its square. Buckets with
# the same anchor are tiled together, and a tile holds at most as many rows as BUCKETS_PER_TILE full buckets.
BUCKET_TILE_ROWS = 5_000
BUCKETS_PER_TILE = 100

# Token frequencies are estimated from about SAMPLE_TEXTS texts, and bucket sizes with a sampling stride of at least
# MIN_SIZING_STRIDE. Both strides are capped at MAX_SAMPLE_STRIDE so that skewed buckets are not missed.
SAMPLE_TEXTS = 30_000
MIN_SIZING_STRIDE = 16
MAX_SAMPLE_STRIDE = 256

# A join is dense if it has more than DENSE_PAIRS pairs per text. A matching pair collides in several buckets.
DENSE_PAIRS = 50
MEETINGS_PER_PAIR = 4

_HIDDEN = {"hidden": SKETCH, "finely_hidden": FINE_SKETCH}
_TEXT_BYTES = "coalesce(sum(96L + octet_length(concat(string(block), text)) + 8L * length(text)), 0)"
_SWAPPED = {
    "left_text": "right_text",
    "right_text": "left_text",
    "left_rows": "right_rows",
    "right_rows": "left_rows",
}


@dataclass(frozen=True)
class Texts:
    """Deduplicated texts from both join sides, checkpointed with an ``id`` and an occurrence count (``copies``).

    Tokens are several times larger than their text, so ``tokens`` is null unless loaded from an index and is computed
    on demand after the shuffle. ``byte_count`` includes the tokens.
    """

    rows: DataFrame
    count: int
    byte_count: int

    @classmethod
    def of(cls, sides: DataFrame) -> "Texts":
        """Deduplicate and checkpoint rows produced by :func:`prepare_join_side`."""
        deduplicated = sides.groupBy(sides.columns).agg(expr("count(*) AS copies"))
        null_tokens = lit(None).cast("array<bigint>")
        return cls.measured(
            deduplicated.withColumns(
                {"id": monotonically_increasing_id(), "tokens": null_tokens}
            )
        )

    @classmethod
    def measured(cls, texts: DataFrame) -> "Texts":
        """Build from texts that already have all required columns, recording their row count and size."""
        rows, metrics = scratch.measure(texts, bytes=expr(_TEXT_BYTES))
        return cls(rows, metrics["rows"], metrics["bytes"])

    def including(self, stored_texts: DataFrame) -> "Texts":
        """Union these texts with a stored table without copying the table."""
        count, byte_count = stored_texts.selectExpr("count(*)", _TEXT_BYTES).first()
        return Texts(
            self.rows.unionByName(stored_texts),
            self.count + count,
            self.byte_count + byte_count,
        )

    @property
    def tasks(self) -> int:
        """The number of tasks to use for these texts' postings."""
        return task_count(self.rows.sparkSession, self.count, TEXTS_PER_TASK)

    def stride(self, min_stride: int = 1) -> int:
        """Return the sampling stride N, where one in N texts is sampled."""
        return min(
            max(min_stride, math.ceil(self.count / SAMPLE_TEXTS)), MAX_SAMPLE_STRIDE
        )

    def sample(self, stride: int) -> DataFrame:
        """Return a deterministic 1-in-``stride`` sample of the texts."""
        return sample_texts(self.rows, stride)

    def frequencies(self) -> DataFrame:
        """Estimate the token frequencies used to index these texts and any texts joined against them."""
        return schemes.token_frequencies(
            with_tokens(self.sample(self.stride())), self.stride()
        )

    def dealt(self, stride: int = 1) -> DataFrame:
        """Repartition and tokenize a 1-in-``stride`` sample of the texts for building postings."""
        return with_tokens(
            (self.rows if stride == 1 else self.sample(stride)).repartition(
                self.tasks, "id"
            )
        )


def sample_texts(texts: DataFrame, stride: int) -> DataFrame:
    """Return a hash-based 1-in-``stride`` sample of :class:`Texts` rows."""
    return texts.filter(f"pmod(xxhash64(is_left, block, text), {stride}) = 0")


def hash_trigrams(text: str) -> Column:
    """Return the text's trigrams as 64-bit hashes."""
    return transform(trigrams(text), lambda trigram: xxhash64(trigram))


def with_tokens(texts: DataFrame, prefix: str = "") -> DataFrame:
    """Fill null ``<prefix>tokens`` values by tokenizing ``<prefix>text``."""
    tokens_column = f"{prefix}tokens"
    return texts.withColumn(
        tokens_column,
        prevent_pushdown(coalesce(tokens_column, hash_trigrams(f"{prefix}text"))),
    )


def needed_buckets(postings: DataFrame) -> DataFrame:
    """Return one row per bucket required to find matches at the requested threshold (``asked``)."""
    return explode_buckets(postings).filter(f"reach >= {LEAST_SIMILARITY} * size")


def prepare_join_side(texts: DataFrame, is_left: bool) -> DataFrame:
    """Tag (``block``, ``threshold``, ``text``) rows with their join side, keeping the original threshold as ``asked``."""
    side = texts.selectExpr(
        f"{is_left} AS is_left", "block", "threshold AS asked", "text"
    )
    return side.withColumn("threshold", expr(LEAST_SIMILARITY))


class TextSimilarityJoin(ABC):
    """A similarity join over ``count`` texts, sized from a 1-in-``stride`` sample before ``rows`` is computed."""

    count: int
    stride: int
    rows: DataFrame

    def is_dense(self) -> bool:
        """Return whether there are many matches per text, as with the numbered store names of a retail chain."""
        max_pairs = DENSE_PAIRS * max(self.count, self.stride**2)
        return (self.count / 2) ** 2 > max_pairs and self._has_more_pairs(max_pairs)

    @abstractmethod
    def _has_more_pairs(self, max_pairs: int) -> bool:
        """Return whether the pair count estimated from the sample exceeds ``max_pairs``."""


@dataclass(frozen=True)
class SignatureJoin(TextSimilarityJoin):
    """A signature-based similarity join whose cost can be estimated before its rows are computed.

    ``sampled`` returns postings for a 1-in-``stride`` sample. ``is_swapped`` swaps the left and right output columns.
    """

    texts: Texts
    postings: DataFrame
    sampled: Callable[[], DataFrame]
    stride: int
    is_swapped: bool = False

    @cached_property
    def rows(self) -> DataFrame:
        """The matching pairs: ``block``, ``threshold``, ``left_text``, ``right_text``, their occurrence counts
        (``left_rows``, ``right_rows``), ``shared_trigrams``, ``union_trigrams`` and ``similarity``.
        """
        pairs = self._joined(self.postings)
        return (
            pairs.toDF(*(_SWAPPED.get(name, name) for name in pairs.columns))
            if self.is_swapped
            else pairs
        )

    @property
    def comparisons(self) -> float:
        """The estimated number of pairwise comparisons across all buckets."""
        return self._anchors[1]["comparisons"]

    @property
    def count(self) -> int:
        """The number of texts."""
        return self.texts.count

    def _has_more_pairs(self, max_pairs: int) -> bool:
        if self.comparisons <= MEETINGS_PER_PAIR * max_pairs:
            return False
        return self._joined(self.sampled()).count() * self.stride**2 > max_pairs

    @cached_property
    def _anchors(self) -> tuple[DataFrame, dict[str, float]]:
        """Per-anchor estimates of cost in rows (``work``) and of the sizes used for tiling, plus summary metrics."""
        sampled = needed_buckets(self.sampled().repartition("anchor"))
        bucket_sizes = sampled.groupBy("block_hash", "anchor", "bucket").agg(
            expr(f"count_if(is_left) * {self.stride} AS l"),
            expr(f"count_if(NOT is_left) * {self.stride} AS r"),
        )
        anchor_stats = bucket_sizes.groupBy("block_hash", "anchor").agg(
            expr(f"greatest(max(l), sum(l) DIV {BUCKETS_PER_TILE}) AS left_rows"),
            expr(f"greatest(max(r), sum(r) DIV {BUCKETS_PER_TILE}) AS right_rows"),
            expr("sum(double(l) * r) AS comparisons"),
            expr(f"sum(l + r + double(l) * r / {COMPARISONS_PER_ROW}) AS work"),
        )
        return scratch.measure(
            anchor_stats.selectExpr("* EXCEPT (anchor)", "xxhash64(anchor) AS key"),
            comparisons=expr("coalesce(sum(comparisons), 0)"),
            work=expr("coalesce(sum(work), 0)"),
            largest=expr("coalesce(max(greatest(left_rows, right_rows)), 0)"),
        )

    @property
    def _is_large(self) -> bool:
        # The total text count is an upper bound on bucket size.
        return self.texts.count > BUCKET_TILE_ROWS

    @cached_property
    def _tasks(self) -> int:
        estimated_cost = self._anchors[1]["work"] if self._is_large else 0
        return max(
            self.texts.tasks,
            task_count(
                self.postings.sparkSession, estimated_cost, BUCKET_ROWS_PER_TASK
            ),
        )

    @cached_property
    def _tiling(self) -> Tiling:
        is_skewed = self._is_large and self._anchors[1]["largest"] > BUCKET_TILE_ROWS
        return Tiling(
            ["anchor"],
            self._tasks,
            self._anchors[0] if is_skewed else None,
            BUCKET_TILE_ROWS,
        )

    def _with_spans(self, postings: DataFrame) -> DataFrame:
        """Add ``span``, the number of tasks that the block is spread across.

        A smaller span co-locates more of a text's postings, so their sketches compress better in the shuffle.
        """
        if not self._is_large:
            return postings.withColumn("span", lit(self._tasks))
        anchor_stats, totals = self._anchors
        fractions = (
            f"sum({name}) / {totals[name] or 1}D" for name in ("work", "comparisons")
        )
        span_sql = f"least(ceil(greatest({', '.join(fractions)}) * {self._tasks / BLOCK_SHARE}D), {self._tasks}) AS span"
        partitioned_blocks = (
            anchor_stats.groupBy("block_hash").agg(expr(span_sql)).filter("span > 1")
        )
        return postings.join(
            broadcast(partitioned_blocks), "block_hash", "left"
        ).fillna({"span": 1})

    def _in_tasks(self, postings: DataFrame) -> DataFrame:
        """Repartition one side's postings by ``task``, exploding them into buckets only after the shuffle."""
        partition_sql = " + ".join(
            [
                f"pmod(block_hash, {self._tasks})",
                "pmod(anchor, span)",
                *self._tiling.keys[1:],
            ]
        )
        partitioned = postings.withColumn(
            "task", expr(f"int(pmod({partition_sql}, {self._tasks}))")
        )
        # Pre-sorting the postings makes the join's sort of the far more numerous bucket rows cheap.
        partitioned = partitioned.repartitionById(
            self._tasks, "task"
        ).sortWithinPartitions("anchor")
        # A match needs an overlap of ``share`` times the summed sizes. ``hidden`` counts tokens lost to sketch collisions.
        collision_exprs = (
            f"size - ({_bit_count_sql(words)}) AS {name}"
            for name, words in _HIDDEN.items()
        )
        overlap_ratio_sql = (
            f"coalesce({LEAST_SIMILARITY} / (1 + {LEAST_SIMILARITY}), 0) AS share"
        )
        return needed_buckets(
            partitioned.selectExpr("*", overlap_ratio_sql, *collision_exprs)
        ).hint("merge")

    def _joined(self, postings: DataFrame) -> DataFrame:
        postings = self._with_spans(postings)
        left = self._in_tasks(self._tiling.left_tiles(postings.filter("is_left"), "id"))
        right = self._in_tasks(
            self._tiling.right_tiles(postings.filter("NOT is_left"), "id")
        )
        return _verify_candidates(
            _generate_candidates(
                left, right, ["bucket", "task", *self._tiling.keys[1:]]
            ),
            self.texts,
        )


@dataclass(frozen=True)
class ShardedJoin(TextSimilarityJoin):
    """A join that produces the same results as :class:`SignatureJoin` using :mod:`linkmill.operators.shards`.

    ``postings`` holds ``count`` texts with anchors based on ``order``; ``sampled`` is a 1-in-``stride`` sample of them.
    """

    count: int
    postings: DataFrame
    sampled: DataFrame
    stride: int
    order: np.ndarray
    is_swapped: bool = False
    lead: TopKLimit | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """The matching pairs, with the same columns as :attr:`SignatureJoin.rows`."""
        pairs = self._shards.pairs(self.postings)
        return (
            pairs.toDF(*(_SWAPPED.get(name, name) for name in pairs.columns))
            if self.is_swapped
            else pairs
        )

    def _has_more_pairs(self, max_pairs: int) -> bool:
        return (
            self._shards.pairs(self._shards.sample, self.stride).count()
            * self.stride**2
            > max_pairs
        )

    @cached_property
    def _shards(self) -> Shards:
        return Shards(
            scratch.checkpoint(self.sampled), self.stride, self.order, self.lead
        )


SimilarityJoin = Callable[[DataFrame, DataFrame], TextSimilarityJoin]


def similar_texts(
    left: DataFrame,
    right: DataFrame,
    signatures: Signatures = schemes.paired_signatures,
) -> TextSimilarityJoin:
    """Join left and right texts in the same block whose similarity meets the block's threshold.

    Both inputs need non-null ``block``, ``threshold`` (above 0) and ``text``, and are deduplicated before
    comparison. With prefix signatures, each left text may have its own threshold, provided no right text in its block
    has a higher one. Large inputs use the sharded join, which ignores ``signatures`` and returns the same pairs.
    """
    texts = _union_texts(left, right)
    return (
        _build_signature_join(texts, signatures)
        if texts.count <= MAX_SIGNED_TEXTS
        else _build_sharded_join(texts)
    )


def top_similar_texts(
    left: DataFrame, right: DataFrame, lead: TopKLimit
) -> TextSimilarityJoin:
    """Return a subset of :func:`similar_texts` with all top-k pairs for ``lead``. Tasks prune most other pairs."""
    return replace(_build_sharded_join(_union_texts(left, right)), lead=lead)


def hashed_similar_texts(left: DataFrame, right: DataFrame) -> TextSimilarityJoin:
    """Approximate :func:`similar_texts` with fewer comparisons, about 99% recall or better and no false positives."""
    return _build_signature_join(_union_texts(left, right), schemes.minhash_signatures)


def _union_texts(left: DataFrame, right: DataFrame) -> Texts:
    return Texts.of(
        prepare_join_side(left, is_left=True).union(
            prepare_join_side(right, is_left=False)
        )
    )


def _build_signature_join(texts: Texts, signatures: Signatures) -> SignatureJoin:
    frequencies = scratch.checkpoint(texts.frequencies())
    stride = texts.stride(MIN_SIZING_STRIDE)
    postings = signatures(texts.dealt(), frequencies)
    return SignatureJoin(
        texts, postings, lambda: signatures(texts.dealt(stride), frequencies), stride
    )


def _build_sharded_join(texts: Texts) -> ShardedJoin:
    stride = texts.stride(MIN_SIZING_STRIDE)
    parallelism = texts.rows.sparkSession.sparkContext.defaultParallelism
    order = trigram_order(trigram_frequencies(texts.sample(texts.stride())))
    postings = with_anchors(texts.rows, order)
    return ShardedJoin(
        texts.count,
        postings,
        with_anchors(texts.sample(stride).coalesce(parallelism), order),
        stride,
        order,
    )


def _bit_count_sql(words: Iterable[str]) -> str:
    return " + ".join(f"bit_count({word})" for word in words)


def _generate_candidates(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return candidate (``left_id``, ``right_id``) pairs that share enough buckets and pass the sketch filter.

    The sketch filter is part of the join condition, so sharing a bucket alone does not produce a row.
    """
    conditions = [f"l.{key} = r.{key}" for key in join_keys]
    for collisions, words in _HIDDEN.items():
        max_overlap = f"{_bit_count_sql(f'l.{word} & r.{word}' for word in words)} + least(l.{collisions}, r.{collisions})"
        conditions.append(
            f"least({max_overlap}, l.reach, r.reach) >= l.share * (l.size + r.size)"
        )
    return (
        left.alias("l")
        .join(right.alias("r"), expr(" AND ".join(conditions)))
        .selectExpr(
            "l.id AS left_id", "r.id AS right_id", "least(l.spare, r.spare) AS spare"
        )
        .groupBy("left_id", "right_id", "spare")
        .count()
        .filter("count > spare")
    )


def _verify_candidates(candidates: DataFrame, texts: Texts) -> DataFrame:
    """Return the candidates whose exact similarity meets their threshold, with their texts and trigram counts."""

    def alias_columns(side: str) -> list[str]:
        return [
            f"id AS {side}_id",
            f"text AS {side}_text",
            f"copies AS {side}_rows",
            f"tokens AS {side}_tokens",
        ]

    left = texts.rows.filter("is_left").selectExpr(
        "block", "asked", *alias_columns("left")
    )
    right = texts.rows.filter("NOT is_left").selectExpr(*alias_columns("right"))
    if texts.byte_count <= MAX_BROADCAST_BYTES:
        left = broadcast(with_tokens(left, "left_"))
        right = broadcast(with_tokens(right, "right_"))
        pairs = candidates.join(left, "left_id").join(right, "right_id")
    else:
        pairs = candidates.join(left.hint("merge"), "left_id").join(
            right.hint("merge"), "right_id"
        )
        pairs = with_tokens(with_tokens(pairs, "left_"), "right_")
    return (
        pairs.selectExpr(
            "*",
            "size(array_intersect(left_tokens, right_tokens)) AS shared_trigrams",
            "size(left_tokens) + size(right_tokens) AS both_sizes",
        )
        .filter(
            f"shared_trigrams >= {LEAST_SIMILARITY} * (both_sizes - shared_trigrams)"
        )
        .selectExpr(
            "block",
            "asked AS threshold",
            "left_text",
            "right_text",
            "left_rows",
            "right_rows",
            "shared_trigrams",
            "both_sizes - shared_trigrams AS union_trigrams",
            "float(shared_trigrams / (both_sizes - shared_trigrams)) AS similarity",
        )
    )
