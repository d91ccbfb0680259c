"""Deduplicate blocks of lines that a document shares with an earlier document.

Shared lines generate candidate document pairs, a patience diff aligns each pair, and the matching blocks are removed
from the later document. Documents containing a line are paired only with the earliest of them, so the number of pairs
is linear in the line count rather than quadratic in the number of copies. The earliest document with a short line may
not contain the rest of its block, so short lines are also indexed together with their neighbours. Only outlines
(per-document arrays of line hashes) are shuffled until the final join.

The shorter outline of each pair (the probe side) is sent to the longer one (the build side), which is indexed once for
many probes. The cost of a pair therefore depends on its shorter side, even when a very large document quotes, or is
quoted by, as many documents as it has lines.
"""

from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linkmill.llm.alignment import (
    MatchingBlock,
    IndexedSequence,
    find_moved_blocks,
    find_patience_blocks,
)
from linkmill.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, owners
from linkmill.llm.batches import map_batches, map_groups
from linkmill.llm.documents import TEXT_KEY, select_versioned_texts, left_join_findings
from linkmill.operators.skew import salted_join, salted_lookup
from linkmill.sources import scratch

# Target number of probe-side lines per comparison group. The build side's line count is used instead if larger.
MEETING_LINES = 10_000

_PADDING = " \t\r\v\f"
_RUNS = "doc_id bigint, version bigint, line bigint"
_BLOCKS = "doc_id bigint, version bigint, start int, length int, source_id bigint, source_start int"


def find_common_blocks(docs: DataFrame, *, min_block_bytes: int = 50) -> DataFrame:
    """Find duplicate blocks, each ``length`` lines from zero-based ``start`` in the text (``doc_id``, ``version``).

    The same lines appear at ``source_start`` in the earlier document ``source_id``. Texts are split on line feeds,
    and lines are compared by a 64-bit hash after trimming surrounding whitespace.

    Each text is aligned with the earliest document that matches each of its lines, each minimal run of lines that
    reaches ``min_block_bytes``, and its full content. There is no document frequency cutoff, so the same lines are
    removed from the millionth copy of a passage as from the second.

    Blocks that are reordered or repeated in the later document are also detected. Blocks smaller than
    ``min_block_bytes`` are treated as coincidental matches and ignored.
    """
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(_PADDING)))
    outlines, _ = scratch.materialize_with_count(
        select_versioned_texts(docs)
        .filter("text IS NOT NULL")
        .withColumn("lines", lines)
        .select(
            *TEXT_KEY,
            transform("lines", lambda line: xxhash64(line)).alias("hashes"),
            transform("lines", lambda line: octet_length(line)).alias("sizes"),
        )
        .distinct()
    )
    min_block_bytes = max(1, min_block_bytes)
    pairs = _find_candidate_pairs(_postings(outlines, min_block_bytes))
    return map_groups(
        _build_comparison_groups(pairs, outlines),
        "meeting",
        partial(_align_groups, min_block_bytes=min_block_bytes),
        _BLOCKS,
    )


def delete_blocks(
    docs: DataFrame,
    blocks: DataFrame,
    *,
    report_column: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the ``blocks`` returned by :func:`find_common_blocks` from the documents, preserving all columns.

    If ``report_column`` is set, that column is added or replaced with a struct of ``n_lines``, ``n_removed`` and
    ``blocks``. If ``drop_emptied`` is true, documents left blank by the removal are dropped.

    Null and blank texts are unchanged. Documents with a null id are also unchanged and never cause deletions.
    Rows with the same id are not deduplicated against each other. A line is always kept in its earliest document.
    """
    block = struct("start", "length", "source_id", "source_start")
    blocks_by_text = blocks.groupBy(TEXT_KEY).agg(
        array_sort(collect_set(block)).alias("blocks")
    )
    lines = split("doc.text", "\n")
    removed_idx = array_distinct(
        flatten(
            transform(
                "found.blocks", lambda b: sequence(b.start, b.start + b.length - 1)
            )
        )
    )
    is_changed = col("found.blocks").isNotNull()
    text = when(is_changed, _remove_lines(lines, removed_idx)).otherwise(
        col("doc.text")
    )
    columns = {
        name: col("doc.`{}`".format(name.replace("`", "``"))) for name in docs.columns
    } | {"text": text}
    if report_column:
        columns[report_column] = struct(
            coalesce(array_size(lines), lit(0)).cast("bigint").alias("n_lines"),
            coalesce(array_size(removed_idx), lit(0)).cast("bigint").alias("n_removed"),
            coalesce("found.blocks", array()).alias("blocks"),
        )
    joined = left_join_findings(docs, blocks_by_text)
    if drop_emptied:
        joined = joined.filter(~is_changed | text.rlike(r"\S"))
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _postings(outlines: DataFrame, min_block_bytes: int) -> DataFrame:
    """Return the distinct hashes (``line``) of each text's non-blank lines, short-line runs and full content."""
    with_short_lines = outlines.filter(
        f"exists(sizes, size -> size < {min_block_bytes})"
    )
    runs, _ = scratch.materialize_with_count(
        map_batches(
            with_short_lines,
            partial(_hash_short_line_runs, run_bytes=min_block_bytes),
            _RUNS,
        )
    )
    hashes_expr = "array_append(filter(hashes, (line, number) -> sizes[number] > 0), xxhash64(hashes))"
    return (
        outlines.filter(
            f"aggregate(sizes, 0L, (total, size) -> total + size) >= {min_block_bytes}"
        )
        .selectExpr(*TEXT_KEY, f"explode({hashes_expr}) AS line")
        .unionByName(runs)
        .distinct()
    )


def _hash_short_line_runs(outlines: pa.RecordBatch, run_bytes: int) -> list:
    """Hash the shortest runs of at least ``run_bytes`` that start or end at each line shorter than ``run_bytes``.

    Any block of at least that size is covered by its long lines and the runs it contains.
    """
    hashes, sizes = (
        outlines[name].flatten().to_numpy() for name in ("hashes", "sizes")
    )
    bounds = lengths_to_offsets(outlines["sizes"].value_lengths().to_numpy())
    offsets = lengths_to_offsets(sizes)
    short_idx = np.flatnonzero(sizes < run_bytes)
    starts = np.append(
        short_idx,
        np.searchsorted(offsets, offsets[short_idx + 1] - run_bytes, side="right") - 1,
    )
    ends = np.append(
        np.searchsorted(offsets, offsets[short_idx] + run_bytes), short_idx + 1
    )
    doc_idx = np.tile(owners(bounds)[short_idx], 2)
    valid_idx = np.flatnonzero(
        (starts >= bounds[doc_idx]) & (ends <= bounds[doc_idx + 1])
    )
    text_keys = outlines.select(TEXT_KEY).take(doc_idx[valid_idx])
    return [*text_keys.columns, _hash_runs(hashes, starts[valid_idx], ends[valid_idx])]


def _hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes from prefix sums, so each run costs O(1) even if it spans many blank lines."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base)) for base in (GOLDEN_GAMMA, inverse)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes.view(np.uint64) * powers))
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _find_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each text with the earlier documents (``source_id``) in which any of its hashes first occurs."""
    line_stats = postings.groupBy("line").agg(
        F.min("doc_id").alias("source_id"), count("*").alias("key_rows")
    )
    return (
        salted_join(postings, line_stats.filter("key_rows > 1"), "line", "doc_id")
        .filter("source_id < doc_id")
        .select(*TEXT_KEY, "source_id")
        .distinct()
    )


def _build_comparison_groups(pairs: DataFrame, outlines: DataFrame) -> DataFrame:
    """Assign outlines to comparison groups, keyed by ``meeting``.

    Each group has one build-side outline (``is_host``) and a hash bucket of the shorter outlines paired with it.
    """
    outlines = outlines.withColumn(
        "outline", struct(size("hashes").alias("n_lines"), *TEXT_KEY)
    )
    later, _ = scratch.materialize_with_count(
        pairs.join(outlines, TEXT_KEY).selectExpr("source_id", "outline AS later")
    )
    earlier = outlines.selectExpr("doc_id AS source_id", "outline AS earlier")
    comparisons = salted_lookup(later, earlier, "source_id", "later").selectExpr(
        "greatest(later, earlier) AS host", "least(later, earlier) AS guest"
    )
    build_side_stats = comparisons.groupBy("host").agg(
        expr(
            f"ceil(sum(guest.n_lines) / greatest(host.n_lines, {MEETING_LINES})) AS meetings"
        ),
        count("*").alias("key_rows"),
    )
    group_assignments, _ = scratch.materialize_with_count(
        salted_join(comparisons, build_side_stats, "host", "guest")
        .selectExpr(
            "xxhash64(host, pmod(xxhash64(guest), meetings)) AS meeting",
            "inline(array(struct(host AS outline, true AS is_host), struct(guest AS outline, false AS is_host)))",
        )
        .distinct()
    )
    return salted_lookup(group_assignments, outlines, "outline", "meeting").drop(
        "outline"
    )


def _align_groups(meetings: pa.RecordBatch, min_block_bytes: int) -> list:
    rows = []
    outlines = (
        outline | {"hashes": IndexedSequence(outline["hashes"])}
        for outline in meetings.to_pylist()
    )
    for _, group in groupby(outlines, itemgetter("meeting")):
        *probe_outlines, build_outline = sorted(group, key=itemgetter("is_host"))
        for probe_outline in probe_outlines:
            source, target = sorted(
                (build_outline, probe_outline), key=itemgetter("doc_id")
            )
            for start, source_start, length in _find_matching_blocks(
                target, source, min_block_bytes
            ):
                rows.append(
                    (
                        target["doc_id"],
                        target["version"],
                        start,
                        length,
                        source["doc_id"],
                        source_start,
                    )
                )
    return list(zip(*rows))


def _find_matching_blocks(
    target: dict, source: dict, min_block_bytes: int
) -> list[MatchingBlock]:
    def filter_by_size(blocks: list[MatchingBlock]) -> list[MatchingBlock]:
        return [
            b
            for b in blocks
            if sum(target["sizes"][b.start : b.start + b.length]) >= min_block_bytes
        ]

    ordered_blocks = filter_by_size(
        find_patience_blocks(target["hashes"], source["hashes"])
    )
    return ordered_blocks + filter_by_size(
        find_moved_blocks(target["hashes"], source["hashes"], ordered_blocks)
    )


def _remove_lines(lines: Column, removed_idx: Column) -> Column:
    def join_remaining_lines(line_array: Column) -> Column:
        keep_idx = array_except(sequence(lit(0), size(line_array) - 1), removed_idx)
        return array_join(transform(keep_idx, lambda i: line_array[i]), "\n")

    # Wrap the lines in a single-element array so the text is split once rather than once per remaining line.
    return transform(array(lines), join_remaining_lines)[0]
