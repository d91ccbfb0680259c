"""Document scoring with a stupid-backoff language model (Brants et al., EMNLP 2007), implemented as a join.

The model is fully distributed, with one hash-partitioned table of n-gram counts per order:

1. Documents are partitioned into blocks, and each block extracts and counts its n-grams of every order.
2. The counts are aggregated into the tables and joined back to each block's n-grams (:mod:`count_tables`).
3. Within each block, every word backs off to its longest observed n-gram, and scores are summed per document.

A block shuffles each distinct n-gram only once, regardless of its frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
)

from linkmill.llm.arrays import (
    owners,
    positions_in_lists,
    rolling_hashes,
    find_run_offsets,
    count_by_key,
    window_starts,
)
from linkmill.llm.batches import apply_to_groups, apply_to_paired_groups
from linkmill.llm.count_tables import (
    COUNTS_SCHEMA,
    split_by_shard,
    leave_one_out_totals,
)
from linkmill.llm.documents import select_texts
from linkmill.llm.words import Words

# Target bytes of text per block. Each document adds a fixed overhead of DOCUMENT_BYTES.
BLOCK_BYTES = 8 << 20
DOCUMENT_BYTES = 16

_SCORES = "doc_id bigint, n_words bigint, log10_score double, matched array<bigint>"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``matched`` and ``perplexity`` for each row of ``docs``.

    A word's score is count(n-gram) / count(context) for the longest observed n-gram of at most ``order`` words
    ending in that word, multiplied by ``backoff`` for each longer, unseen n-gram. An out-of-vocabulary word backs off
    once more, to a count of one. ``matched[n]`` is the number of words scored at order n, and ``matched[0]`` is the
    number of out-of-vocabulary words. Text is split on ASCII whitespace, without normalization.

    Counts come from all texts in ``corpus``. By default they are leave-one-out counts over the *other* rows of
    ``docs``, since a document would otherwise match all of its own n-grams and never back off.

    Null or blank text gets a score of 0 and a null perplexity. Every row is a separate document regardless of its
    ID, so duplicate rows contribute to each other's counts.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff factor above 0 and at most 1"
        )
    blocks, num_blocks = _group_by_block(select_texts(docs))
    corpus_blocks, num_corpus_blocks = (
        (None, 0) if corpus is None else _group_by_block(select_texts(corpus))
    )
    model = _BackoffModel(
        order,
        backoff,
        leaves_own_out=corpus is None,
        shards=num_blocks + num_corpus_blocks,
    )
    counts_df = apply_to_groups(blocks, model.counts, COUNTS_SCHEMA)
    if corpus is not None:
        # The documents supply only lookup keys; all counts come from the corpus.
        corpus_counts_df = apply_to_groups(
            corpus_blocks, model.counts, COUNTS_SCHEMA
        ).withColumn("block", lit(None))
        counts_df = counts_df.withColumn(
            "counts", expr("array_repeat(0, size(keys))")
        ).union(corpus_counts_df)
    # Distinct unigrams are few and each higher order has up to one key per word, so a pass shuffles about one per word.
    totals_df = leave_one_out_totals(
        counts_df, model.shards, passes=max(order - 1, 1)
    ).repartitionById(num_blocks, "block")
    scores_df = apply_to_paired_groups(
        blocks, totals_df.groupBy("block"), model.scores, _SCORES
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, try_divide(-col("log10_score"), "n_words"))
    )


@dataclass(frozen=True)
class _BackoffModel:
    order: int
    backoff: float
    leaves_own_out: bool
    shards: int

    def ngrams(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hash keys of the n-grams of each order, starting at order 0.

        The single order-0 n-gram occurs once per word, so its count is the corpus size.
        """
        hashes = words.hashes()
        yield np.arange(len(hashes)), np.zeros(len(hashes), np.int64)
        for order in range(1, self.order + 1):
            starts, _ = window_starts(words.bounds, order)
            yield starts + order - 1, rolling_hashes(hashes, order)[starts].view(
                np.int64
            )

    def counts(self, block: pa.Table) -> list:
        """Count the occurrences of each distinct n-gram in the block, for every order."""
        columns_by_order = []
        for order, (_, keys) in enumerate(
            self.ngrams(Words.split(block["text"].combine_chunks()))
        ):
            shard_cols = split_by_shard(*count_by_key(keys), self.shards)
            id_cols = (
                pa.array(np.full(len(shard_cols[0]), value))
                for value in (block["block"][0].as_py(), order)
            )
            columns_by_order.append([*id_cols, *shard_cols])
        return [pa.concat_arrays(chunks) for chunks in zip(*columns_by_order)]

    def scores(self, block: pa.Table, totals: pa.Table) -> list:
        """Score the block's documents, given the counts of its n-grams in the rest of the corpus."""
        words = Words.split(block["text"].combine_chunks())
        doc_indices = owners(words.bounds)
        matched_order = np.zeros(len(doc_indices), np.int64)
        relative_freqs = None
        context_counts = None
        for order, (ends, keys) in enumerate(self.ngrams(words)):
            _, ngram_ids, block_counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            order_totals = totals.filter(totals["order"].to_numpy() == order).sort_by(
                "shard"
            )
            corpus_counts = (
                block_counts * self.leaves_own_out
                + order_totals["totals"].combine_chunks().flatten().to_numpy()
            )
            counts = np.zeros(len(doc_indices), np.int64)
            counts[ends] = corpus_counts[ngram_ids]
            if self.leaves_own_out:
                counts[ends] -= _count_in_document(ngram_ids, doc_indices[ends])
            if order == 0:
                relative_freqs = 1 / np.maximum(counts, 1)
                context_counts = counts
            else:
                is_observed = (counts > 0) & (matched_order == order - 1)
                np.divide(
                    counts,
                    np.maximum(context_counts, counts),
                    out=relative_freqs,
                    where=is_observed,
                )
                matched_order += is_observed
                context_counts = np.roll(counts, 1)
        backoff_steps = (
            np.minimum(positions_in_lists(words.bounds) + 1, self.order) - matched_order
        )
        log_scores = np.bincount(
            doc_indices,
            np.log10(relative_freqs) + backoff_steps * math.log10(self.backoff),
            len(block),
        )
        match_counts = np.bincount(
            doc_indices * (self.order + 1) + matched_order,
            minlength=len(block) * (self.order + 1),
        )
        match_counts = pa.FixedSizeListArray.from_arrays(match_counts, self.order + 1)
        return [
            block["doc_id"].combine_chunks(),
            words.counts,
            log_scores,
            match_counts,
        ]


def _group_by_block(texts_df: DataFrame) -> tuple[GroupedData, int]:
    """Return the texts grouped by ``block``, and the number of blocks. Each block gets its own partition."""
    [total_bytes] = texts_df.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + DOCUMENT_BYTES)
    ).first()
    num_blocks = (total_bytes or 0) // BLOCK_BYTES + 1
    block = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
    return (
        texts_df.withColumn("block", block)
        .repartitionById(num_blocks, "block")
        .groupBy("block"),
        num_blocks,
    )


def _count_in_document(ngram_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """For each n-gram occurrence, return the count of that n-gram within the same document."""
    sorted_keys = np.sort((ngram_ids << 32) | np.arange(len(ngram_ids)))
    sort_indices = sorted_keys & 0xFFFFFFFF
    run_lengths = np.diff(
        find_run_offsets(sorted_keys >> 32, doc_indices[sort_indices])
    )
    counts = np.empty(len(ngram_ids), np.int64)
    counts[sort_indices] = np.repeat(run_lengths, run_lengths)
    return counts
