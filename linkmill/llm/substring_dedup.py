"""Deduplicate long passages across documents using super-k-mer partitioning (Li et al., VLDB 2013).

A window is a fixed number of consecutive words, and its minimiser is the smallest hash of its shorter word n-grams.
Identical windows share a minimiser, and adjacent windows usually do too. Each run of windows with the same minimiser
is therefore shuffled to that minimiser's bucket as a single string, a super-k-mer, instead of one row per window.
Each bucket sorts its windows by their words, so counts are exact: hashes decide partitioning, never equality.

Minimisers are counted first. Those found in only one document cannot yield duplicates, so their words are not
shuffled. A bucket too large for one task is salted into parts, and a second shuffle compares each part's earliest
copies window by window.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    expr,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from linkmill.llm.arrays import (
    owners,
    positions_in_lists,
    ranks,
    rolling_hashes,
    find_run_offsets,
    window_starts,
)
from linkmill.llm.batches import map_batches, map_groups
from linkmill.llm.documents import (
    TEXT_KEY,
    inner_join_findings,
    select_texts,
    select_versioned_texts,
    left_join_findings,
)
from linkmill.llm.words import Words
from linkmill.operators.skew import salted_join
from linkmill.sources import scratch

# Target number of super-k-mers per salted part. A bucket of n rows is split into at most about sqrt(n) parts.
BUCKET_ROWS = 500

_RUNS = "doc_id bigint, version bigint, start int, windows int"
_CLEANED = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start int, end int>>"


def remove_repeated_passages(
    docs: DataFrame, *, window_words: int = 50, minimiser_words: int = 12
) -> DataFrame:
    """Remove every word covered by a window whose word sequence also occurs in an earlier document.

    Words are split on ASCII whitespace and not normalised. Windows are compared on the original input, so the
    earliest copy is always kept, as are repeats within one document. For each row of ``docs``, returns ``doc_id``,
    the remaining ``text``, ``n_words``, ``n_removed`` and the removed ``spans`` (0-based word offsets, end exclusive).

    A null text stays null and has no words. A document with a null id is left unchanged and causes no removals.
    Rows with the same id are not deduplicated against each other.
    """
    resolve = partial(_resolve_repeated_windows, length=window_words)
    ddl = f"{_RUNS}, words string"
    first_pass = map_groups(
        _build_super_kmers(docs, window_words, minimiser_words), "bucket", resolve, ddl
    )
    # Runs already confirmed as duplicates have null words and pass through the second shuffle unchanged.
    shuffle_key = when(col("words").isNull(), xxhash64("doc_id", "start")).otherwise(
        xxhash64("words")
    )
    duplicates = map_groups(
        first_pass.withColumns({"bucket": shuffle_key, "is_part": lit(False)}),
        "bucket",
        resolve,
        ddl,
    )
    runs_by_doc = duplicates.groupBy(TEXT_KEY).agg(
        sort_array(collect_set(struct("start", "windows"))).alias("runs")
    )
    docs_with_runs = left_join_findings(select_texts(docs), runs_by_doc).select(
        "doc.*", "runs"
    )
    return map_batches(
        docs_with_runs, partial(_remove_covered_words, length=window_words), _CLEANED
    )


def find_shared_windows(
    docs: DataFrame, *, window_words: int = 50, minimiser_words: int = 12
) -> DataFrame:
    """Return each ``window`` found in multiple documents, with its ``occurrences`` count and ``first_doc_id``.

    A window's words are joined by single spaces. Documents with a null id are ignored; duplicate rows are counted.
    """
    ddl = "window string, occurrences bigint, first_doc_id bigint, last_doc_id bigint"
    super_kmers = _build_super_kmers(docs, window_words, minimiser_words)
    return (
        map_groups(
            super_kmers, "bucket", partial(_count_windows, length=window_words), ddl
        )
        .groupBy("window")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("first_doc_id").alias("first_doc_id"),
            F.max("last_doc_id").alias("last_doc_id"),
        )
        .filter("first_doc_id < last_doc_id")
        .drop("last_doc_id")
    )


def _build_super_kmers(docs: DataFrame, length: int, minimiser_words: int) -> DataFrame:
    """Return the candidate duplicate runs (``start``, ``windows``) with their ``words`` and ``bucket``."""
    if length < 1 or minimiser_words < 1:
        raise ValueError("windows and minimisers need at least one word")
    find_runs = partial(
        _find_minimiser_runs,
        length=length,
        minimiser_words=min(minimiser_words, length),
    )
    runs, _ = scratch.materialize_with_count(
        map_batches(
            select_versioned_texts(docs), find_runs, f"{_RUNS}, minimiser bigint"
        )
    )
    shared_minimisers = (
        runs.groupBy("minimiser")
        .agg(
            count("*").alias("key_rows"), expr("min(doc_id) < max(doc_id) AS is_shared")
        )
        .filter("is_shared")
    )
    num_parts = ceil(least(col("key_rows") / BUCKET_ROWS, sqrt("key_rows")))
    bucket = xxhash64("minimiser", pmod(xxhash64("doc_id"), num_parts))
    run = struct(
        "start", "windows", bucket.alias("bucket"), (num_parts > 1).alias("is_part")
    )
    runs_by_doc = (
        salted_join(runs, shared_minimisers, "minimiser", "doc_id")
        .groupBy(TEXT_KEY)
        .agg(collect_set(run).alias("runs"))
    )
    texts = inner_join_findings(select_texts(docs), runs_by_doc).select(
        "doc.*", "version", "runs"
    )
    return map_batches(
        texts,
        partial(_pack_super_kmers, length=length),
        f"{_RUNS}, bucket bigint, is_part boolean, words string",
    )


def _find_minimiser_runs(
    docs: pa.RecordBatch, length: int, minimiser_words: int
) -> list:
    words = Words.split(docs["text"])
    min_hashes = rolling_hashes(words.hashes(), minimiser_words).view(np.int64)
    width = minimiser_words
    while width < length:
        step = min(width - minimiser_words + 1, length - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    starts, bounds = window_starts(words.bounds, length)
    minimisers = min_hashes[starts]
    doc_idx = owners(bounds)
    run_offsets = find_run_offsets(doc_idx, minimisers)
    run_starts = run_offsets[:-1]
    doc_idx = doc_idx[run_offsets[:-1]]
    return [
        *docs.select(TEXT_KEY).take(doc_idx).columns,
        run_starts - bounds[doc_idx],
        np.diff(run_offsets),
        minimisers[run_starts],
    ]


def _pack_super_kmers(docs: pa.RecordBatch, length: int) -> list:
    words = Words.split(docs["text"])
    doc_idx = np.repeat(np.arange(len(docs)), docs["runs"].value_lengths())
    starts, window_counts, *bucket_columns = docs["runs"].flatten().flatten()
    run_texts = words.joined(
        words.bounds[doc_idx] + starts.to_numpy(), window_counts.to_numpy() + length - 1
    )
    return [
        *docs.select(TEXT_KEY).take(doc_idx).columns,
        starts,
        window_counts,
        *bucket_columns,
        run_texts,
    ]


@dataclass(frozen=True)
class _SortedWindows:
    """The windows in a batch of super-k-mers, ranked by content.

    Each array has one entry per window: its start index in ``words``, its batch ``row``, its ``offset`` in that row,
    its ``doc_id``, whether its bucket is a salted part, and its ``kind``. The ``kind`` is a group id that two windows
    share if and only if they are identical and in the same bucket.
    """

    words: Words
    starts: np.ndarray
    row: np.ndarray
    offset: np.ndarray
    doc_id: np.ndarray
    is_part: np.ndarray
    kind: np.ndarray

    @classmethod
    def of(cls, super_kmers: pa.RecordBatch, length: int) -> "_SortedWindows":
        words = Words.split(super_kmers["words"])
        # Prefix doubling: rank each longer word span by sorting on the ranks of the two spans that cover it.
        rank, width = words.codes(), 1
        while width < length:
            step = min(width, length - width)
            rank = ranks((rank[:-step] << 32) | rank[step:])
            width = width + step
        starts, bounds = window_starts(words.bounds, length)
        row = owners(bounds)
        bucket = owners(find_run_offsets(super_kmers["bucket"].to_numpy()))[row]
        doc_id, is_part = (
            super_kmers[name].to_numpy(zero_copy_only=False)[row]
            for name in ("doc_id", "is_part")
        )
        return cls(
            words,
            starts,
            row,
            positions_in_lists(bounds),
            doc_id,
            is_part,
            ranks((bucket << 32) | rank[starts]),
        )

    def among_equals(self, reducer: np.ufunc) -> np.ndarray:
        """Return, for each window, the minimum or maximum document id in its group of identical windows."""
        group_doc_ids = np.empty_like(self.doc_id)
        group_doc_ids[self.kind] = self.doc_id
        reducer.at(group_doc_ids, self.kind, self.doc_id)
        return group_doc_ids[self.kind]


def _resolve_repeated_windows(super_kmers: pa.RecordBatch, length: int) -> list:
    """Return runs of duplicate windows with null words, and unresolved windows with their words.

    A window is unresolved if it is the earliest copy in a salted part, since another part may have an earlier one.
    """
    windows = _SortedWindows.of(super_kmers, length)
    is_duplicate = windows.among_equals(np.minimum) < windows.doc_id
    run_offsets = find_run_offsets(windows.row, is_duplicate)
    duplicate_starts = run_offsets[:-1][is_duplicate[run_offsets[:-1]]]
    run_lengths = np.diff(run_offsets)[is_duplicate[run_offsets[:-1]]]
    unresolved_idx = np.flatnonzero(windows.is_part & ~is_duplicate)
    output_idx = np.concatenate([duplicate_starts, unresolved_idx])
    rows = super_kmers.select([*TEXT_KEY, "start"]).take(windows.row[output_idx])
    output_columns = [
        *rows.select(TEXT_KEY).columns,
        pa.array(rows["start"].to_numpy() + windows.offset[output_idx], pa.int32()),
        pa.array(
            np.concatenate([run_lengths, np.ones_like(unresolved_idx)]), pa.int32()
        ),
        pa.array(
            [None] * len(duplicate_starts)
            + windows.words.joined(windows.starts[unresolved_idx], length),
            pa.string(),
        ),
    ]
    passthrough = super_kmers.filter(super_kmers["words"].is_null()).select(
        [*TEXT_KEY, "start", "windows", "words"]
    )
    return [
        pa.concat_arrays([new, old.cast(new.type)])
        for new, old in zip(output_columns, passthrough.columns)
    ]


def _count_windows(super_kmers: pa.RecordBatch, length: int) -> list:
    windows = _SortedWindows.of(super_kmers, length)
    first_doc_ids = windows.among_equals(np.minimum)
    last_doc_ids = windows.among_equals(np.maximum)
    _, unique_idx, counts = np.unique(
        windows.kind, return_index=True, return_counts=True
    )
    may_be_shared = (windows.is_part | (first_doc_ids < last_doc_ids))[unique_idx]
    unique_idx = unique_idx[may_be_shared]
    counts = counts[may_be_shared]
    return [
        windows.words.joined(windows.starts[unique_idx], length),
        counts,
        first_doc_ids[unique_idx],
        last_doc_ids[unique_idx],
    ]


def _remove_covered_words(docs: pa.RecordBatch, length: int) -> list:
    words = Words.split(docs["text"])
    texts = docs["text"].cast(pa.binary()).to_pylist()
    spans = [_covered_spans(runs or [], length) for runs in docs["runs"].to_pylist()]
    for doc_idx in (doc_idx for doc_idx, doc_spans in enumerate(spans) if doc_spans):
        # Remove each span together with its trailing whitespace.
        starts = (
            words.starts[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            - words.offsets[doc_idx]
        )
        boundaries = [
            0,
            *np.append(starts, len(texts[doc_idx]))[np.ravel(spans[doc_idx])],
            len(texts[doc_idx]),
        ]
        texts[doc_idx] = b"".join(
            texts[doc_idx][start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    removed_counts = [
        sum(end - start for start, end in doc_spans) for doc_spans in spans
    ]
    return [
        docs["doc_id"],
        pa.array(texts, pa.binary()).view(pa.string()),
        words.counts,
        removed_counts,
        spans,
    ]


def _covered_spans(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """Convert sorted runs of windows to word spans, merging overlapping and adjacent spans."""
    spans = []
    for run in runs:
        start = run["start"]
        end = run["start"] + run["windows"] + length - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans
