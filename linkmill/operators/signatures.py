"""Signature schemes that assign texts to buckets for candidate generation in a similarity join.

A signature scheme turns texts (``id``, ``is_left``, ``block``, ``asked``, ``threshold``, ``tokens``) into postings:

``block_hash``    hash of the text's block
``anchor``        partition key for a group of buckets joined by one task; a text is shuffled once for the whole group
``entries``       tokens from which :func:`explode_buckets` derives those buckets; the last is the anchor token
``is_paired``     whether the anchor is paired with the other entries or forms a bucket by itself
``size``          number of tokens in the text
``bits0..3``      256-bit token sketch, used to bound the overlap without reading the texts
``fine0..7``      additional 512-bit sketch, or zeros for the whole block
``spare``         number of additional buckets that a true match is guaranteed to share

Prefix filtering follows Bayardo, Ma and Srikant (WWW 2007), with the positional bound of Xiao et al. (WWW 2008)
and the longer prefixes of Wang, Li and Feng (SIGMOD 2012). Pairs of tokens within groups follow Wang et al.
(SIGMOD 2016), and MinHash follows Broder (1997).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from linkmill.functions.evaluation import with_materialized_columns

# Maps texts and their token frequencies to postings.
Signatures = Callable[[DataFrame, DataFrame], DataFrame]

SKETCH = tuple(f"bits{word}" for word in range(4))
FINE_SKETCH = tuple(f"fine{word}" for word in range(8))

# Below this threshold, near misses by a token or two are common enough to justify the size of a second sketch.
FINE_SKETCH_BELOW = 0.5

# An entry packs a partial token hash into an int, with the rank in the low bits. The maximum rank is a wildcard.
RANK_BITS = 12
ANY_RANK = (1 << RANK_BITS) - 1

# Number of hash slots for global token counts, and again for per-block counts, which bounds the broadcast size.
# Slots with fewer than MIN_SAMPLED sampled texts are all treated as rare.
FREQUENCY_SLOTS = 1 << 19
MIN_SAMPLED = 4

# Above LONG_TEXT_TOKENS a text saturates the sketch, so its candidates must share multiple buckets instead.
# SPARE_SHARE (below 1) is the fraction of the additional required overlap that is enforced this way.
LONG_TEXT_TOKENS = 64
SPARE_SHARE = 0.4

# A token is heavy in a block if it occurs in more than HEAVY_TEXTS / threshold^2 of its texts. Heavy tokens are hashed
# into roughly one group per three prefix tokens; more groups mean fewer pairs, but longer prefixes.
HEAVY_TEXTS = 6
GROUPS_PER_TOKEN = 0.3

# Group counts at or above this value are rounded down to a power of two. A long text's groups then nest, so each
# posting only needs the tokens in its coarsest group.
NESTED_GROUPS = 8

MINHASHES = 108
MINHASH_RECALL = 0.99

_CARRIED = (
    "id",
    "is_left",
    "asked",
    "xxhash64(block) AS block_hash",
    "threshold",
    "size(tokens) AS size",
)
_POSTING = ("id", "is_left", "asked", "threshold", "size", "block_hash")
_TOKEN_ANCHOR = "hash(block_hash, token) AS anchor"
_OVERLAP_PER_TOKEN = "threshold / (1 + threshold)"
_LOWEST_CLASS = "int(ln(greatest(threshold * size, 1)))"
_CLASSES = f"sequence({_LOWEST_CLASS}, int(ln(size / threshold)))"
_NO_FINE_SKETCH = tuple(f"0L AS {name}" for name in FINE_SKETCH)
_SLOTS = {
    "in_block": f"int(xxhash64(block_hash, token) & {FREQUENCY_SLOTS - 1}) + {FREQUENCY_SLOTS}",
    "overall": f"int(token & {FREQUENCY_SLOTS - 1})",
}


def token_frequencies(sample: DataFrame, stride: int) -> DataFrame:
    """Estimate the number of ``texts`` per hash ``slot`` from a 1-in-``stride`` sample.

    The estimates do not affect the join result, provided all texts are indexed with the same frequencies.
    """
    tokens = sample.selectExpr(*_CARRIED, "explode(tokens) AS token")
    counts = (
        tokens.selectExpr(f"explode(array({', '.join(_SLOTS.values())})) AS slot")
        .groupBy("slot")
        .count()
    )
    return counts.filter(f"count >= {MIN_SAMPLED}").selectExpr(
        "slot", f"count * {stride} AS texts"
    )


def prefix_signatures(texts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Build exact prefix-filter postings: texts that meet the threshold always share one of their rarest tokens."""
    return (
        _rank_tokens(texts, frequencies)
        .selectExpr("*", "posexplode(ranked) AS (position, token)")
        .selectExpr("*", "position + 1 AS rank")
        .filter("rank + spare >= threshold * size")
        .selectExpr(
            *_POSTING,
            _TOKEN_ANCHOR,
            *_unpaired_entries_sql("rank"),
            "spare",
            *SKETCH,
            *_NO_FINE_SKETCH,
        )
    )


def paired_signatures(texts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Build exact postings with much smaller buckets for frequent tokens. Requires a single threshold per block.

    Rare tokens form buckets as in :func:`prefix_signatures`. Matches that share none of them must share many heavy
    tokens, including two from the same group; these token pairs form the remaining buckets. Pair buckets are split by
    both texts' size classes, since a match of known size requires more overlap than the smallest possible match.
    Each pair is anchored on its rarer token, so a text has at most one posting per token regardless of the pair count.
    """
    first_rank_sql = (
        f"{_min_overlap_sql('other_class')} - spare - {_group_count_sql('other_class')}"
    )
    group_sql = f"CASE WHEN n + 1 < first_rank THEN -1 WHEN groups < {NESTED_GROUPS} THEN 0 ELSE pmod(hash(it), groups) END"
    token_struct_sql = f"struct({group_sql} AS nest, n + 1 AS rank, it AS token, {_entry_sql('it', 'n + 1')} AS entry)"
    ranked = with_materialized_columns(
        _rank_tokens(texts, frequencies),
        f"greatest(array_min(transform({_CLASSES}, other_class -> {first_rank_sql})), 1) AS first_rank",
        f"{_group_count_sql(_LOWEST_CLASS)} AS groups",
    )
    # Sort by group and rank so that each token directly follows the tokens it can pair with.
    grouped = ranked.selectExpr(
        "*", f"sort_array(transform(ranked, (it, n) -> {token_struct_sql})) AS nested"
    )
    entries_sql = "if(is_paired, slice(listed, start, position + 2 - start), array(entry)) AS entries"
    return (
        with_materialized_columns(
            grouped, "nested.nest AS nests", "nested.entry AS listed"
        )
        .selectExpr("*", "posexplode(nested) AS (position, own)")
        .selectExpr(
            "*",
            "own.*",
            "own.rank <= heavy AS is_paired",
            "int(array_position(nests, own.nest)) AS start",
        )
        .filter(
            "if(is_paired, nest >= 0 AND position + int(groups = 0) >= start, rank + spare >= threshold * size)"
        )
        .selectExpr(
            *_POSTING,
            _TOKEN_ANCHOR,
            entries_sql,
            "is_paired",
            "spare",
            *SKETCH,
            *FINE_SKETCH,
        )
    )


def explode_buckets(postings: DataFrame) -> DataFrame:
    """Explode postings into one row per ``bucket``. Only texts that share a bucket are compared.

    ``reach`` is the largest overlap for which the text needs that bucket to find a match. The high bits of a bucket
    are its anchor, so buckets sort in anchor order.
    """
    class_pair_sql = (
        "if(is_left, 100 * own_class + other_class, 100 * other_class + own_class)"
    )
    rank_sql = f"if((entry & {ANY_RANK}) = {ANY_RANK}, size, entry & {ANY_RANK})"
    by_class = with_materialized_columns(
        postings, "int(ln(size)) AS own_class", "size(entries) - 1 AS own_place"
    )
    by_class = by_class.selectExpr(
        "*", f"explode(if(is_paired, {_CLASSES}, array(NULL))) AS other_class"
    )
    groups_sql = f"if(is_paired, {_group_count_sql('other_class')}, 0)"
    overlap_sql = _min_overlap_sql("other_class")
    anchor_group_sql = f"pmod(entries[own_place] >> {RANK_BITS}, groups)"
    return (
        with_materialized_columns(
            by_class,
            f"{groups_sql} AS groups",
            f"{overlap_sql} AS overlap",
            f"{class_pair_sql} AS lane",
        )
        .selectExpr("*", "posexplode(entries) AS (place, entry)")
        .selectExpr(
            "*",
            f"{rank_sql} + spare + groups AS reach",
            f"entry >> {RANK_BITS} AS partner",
        )
        .filter("reach >= overlap")
        .filter(
            f"if(groups > 0, place < own_place AND pmod(partner, groups) = {anchor_group_sql}, place = own_place)"
        )
        .selectExpr(
            "*",
            "(bigint(anchor) << 32) | (xxhash64(block_hash, lane, partner) >>> 32) AS bucket",
        )
    )


def _group_count_sql(other_class: str) -> str:
    """Return SQL for the number of heavy-token groups used to match size class ``own_class`` with ``other_class``."""
    min_size_sum = f"(exp(own_class) + exp({other_class}))"
    # The group count plus the spare bucket count must be at least one less than the overlap.
    max_groups = f"{1 - SPARE_SHARE}D * {_OVERLAP_PER_TOKEN} * {min_size_sum}"
    target_groups = f"1 + {GROUPS_PER_TOKEN}D * (1 - threshold) * {min_size_sum} / 2"
    num_groups = f"int(least({max_groups}, {target_groups}))"
    return f"if({num_groups} < {NESTED_GROUPS}, {num_groups}, 1 << int(log2({num_groups} + 0.5D)))"


def _min_overlap_sql(other_class: str) -> str:
    """Return SQL for the minimum token overlap with a match in the given size class, or with any match if null."""
    return f"int(ceil({_OVERLAP_PER_TOKEN} * (size + greatest(exp({other_class}), threshold * size))))"


def _entry_sql(token: str, rank: str) -> str:
    return f"(hash({token}) << {RANK_BITS}) | least({rank}, {ANY_RANK})"


def _unpaired_entries_sql(rank: str) -> tuple[str, str]:
    return f"array({_entry_sql('token', rank)}) AS entries", "false AS is_paired"


def _rank_tokens(texts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Sort each text's tokens by descending frequency into ``ranked``; ``heavy`` counts the leading heavy tokens."""
    tokens = texts.selectExpr(*_CARRIED, "explode(tokens) AS token")
    text_columns = tokens.columns[:-1]
    for name, slot_sql in _SLOTS.items():
        counts = broadcast(frequencies.withColumnRenamed("texts", name))
        tokens = tokens.withColumn("slot", expr(slot_sql)).join(counts, "slot", "left")
    bit_exprs = {
        name: f"(token >> 6) & 3 = {word}, 1L << int(token & 63)"
        for word, name in enumerate(SKETCH)
    }
    for word, name in enumerate(FINE_SKETCH):
        bit_exprs[name] = (
            f"threshold < {FINE_SKETCH_BELOW}D AND (token >> 38) & 7 = {word}, 1L << int(token >> 32 & 63)"
        )
    sketch = [
        expr(f"coalesce(bit_or(if({bit}, 0L)), 0L) AS {name}")
        for name, bit in bit_exprs.items()
    ]
    return (
        tokens.groupBy(text_columns)
        .agg(
            expr(
                "sort_array(collect_list(struct(in_block, overall, token)), false).token AS ranked"
            ),
            expr(
                f"int(count_if(in_block * threshold * threshold > {HEAVY_TEXTS})) AS heavy"
            ),
            *sketch,
        )
        .selectExpr(
            "*",
            f"int({SPARE_SHARE}D * threshold * greatest(size - {LONG_TEXT_TOKENS}, 0)) AS spare",
        )
        .selectExpr("*", "int(ln(size)) AS own_class")
    )


def _lowest_threshold(band_width: int) -> float:
    """Return the minimum similarity at which LSH bands of ``band_width`` hashes achieve the target recall."""
    band_miss_probability = (1 - MINHASH_RECALL) ** (1 / (MINHASHES // band_width))
    return (1 - band_miss_probability) ** (1 / band_width)


def _sketch_and_minhash(tokens: str) -> Column:
    """Compute the sketch words followed by the MinHash values for each token array. Arrays must be non-empty.

    NumPy is several times faster here than running about a hundred aggregates in the JVM.
    """
    multipliers = (
        np.random.RandomState(0).randint(1 << 62, size=MINHASHES, dtype=np.int64) * 2
        + 1
    )

    @arrow_udf("array<bigint>")
    def compute_signatures(token_arrays: pa.Array) -> pa.Array:
        hashes = token_arrays.flatten().to_numpy()
        offsets = token_arrays.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        bits = np.int64(1) << (hashes & 63)
        words = (hashes >> 6) & 3
        sketch = [
            np.bitwise_or.reduceat(np.where(words == word, bits, 0), starts)
            for word in range(len(SKETCH))
        ]
        matrix = np.column_stack(
            sketch
            + [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers]
        )
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return compute_signatures(tokens)


def minhash_signatures(texts: DataFrame, _frequencies: DataFrame) -> DataFrame:
    """Build approximate MinHash LSH postings, with 99% recall at the threshold and 100% for identical token sets.

    Unrelated texts collide far less often than with prefix filtering. Requires a single threshold per block, and
    uses the widest bands that preserve recall at that threshold. The hashes are fixed, so results are deterministic.
    """
    width_cases = " ".join(
        f"WHEN threshold >= {_lowest_threshold(width)}D THEN {width}"
        for width in range(9, 1, -1)
    )
    num_words = len(SKETCH)
    return (
        texts.filter("size(tokens) > 0")
        .withColumn("summary", _sketch_and_minhash("tokens"))
        .selectExpr(*_CARRIED, "summary", f"CASE {width_cases} ELSE 1 END AS width")
        .selectExpr(
            "*",
            f"explode(sequence({num_words} + 1, {num_words + MINHASHES} - width + 1, width)) AS band",
        )
        .selectExpr("*", "xxhash64(band, slice(summary, band, width)) AS token")
        .selectExpr(
            *_POSTING,
            _TOKEN_ANCHOR,
            *_unpaired_entries_sql("size"),
            "0 AS spare",
            *(
                f"coalesce(summary[{word}], 0L) AS {name}"
                for word, name in enumerate(SKETCH)
            ),
            *_NO_FINE_SKETCH,
        )
    )
