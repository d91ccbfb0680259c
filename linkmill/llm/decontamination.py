"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

Seeds are short word n-grams extracted from the benchmark items. Where an item's rare seeds cluster in a document, the
surrounding passage is aligned with the item at the word level (Smith and Waterman, 1981), which tolerates
substitutions, insertions and deletions. Matching ignores case, punctuation and whitespace.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    least,
    lit,
    min_by,
    percent_rank,
    struct,
    xxhash64,
)

from linkmill.llm.alignment import MATCH, smith_waterman
from linkmill.llm.arrays import mix64, owners, rolling_hashes, window_starts
from linkmill.llm.batches import map_batches
from linkmill.llm.bitmaps import collect_bitmaps, is_set
from linkmill.llm.documents import (
    TEXT_KEY,
    inner_join_findings,
    select_texts,
    left_join_findings,
)
from linkmill.llm.words import Words
from linkmill.operators.skew import salted_join, salted_lookup
from linkmill.sources import scratch

# A broadcast bitmap filters out non-seed n-grams before the shuffle. These constants cap its size per seed and in
# total. A benchmark that exceeds the cap only sends more false positives to the exact join.
FILTER_BITS_PER_SEED = 4096
MAX_FILTER_BITS = 1 << 28

_HITS_SCHEMA = "doc_id bigint, version bigint, seed bigint, word int, character int, context bigint"
_ALIGNMENTS_SCHEMA = "doc_id bigint, version bigint, item bigint, score int, similarity double, start bigint, end bigint"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a benchmark item as leaked.

    A seed is an n-gram of ``seed_words`` words. It is rare if its number of distinct contexts is at most the larger
    of ``rare_contexts`` and ``rare_share`` times the document count. A context is either a benchmark item or the
    pair of words surrounding the seed in the corpus, so a common phrase has many contexts while a passage leaked a
    million times has one. The rarer half of an item's seeds is always treated as rare. An alignment is triggered by
    ``min_seeds`` rare seed hits.

    An alignment scores +2 per matching word and -1 per edit. It is a leak if its score reaches ``min_similarity``
    times the item's maximum score, or the score of ``min_words`` matching words.
    """

    seed_words: int = 3
    rare_contexts: int = 20
    rare_share: float = 1e-4
    min_seeds: int = 2
    min_similarity: float = 0.5
    min_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The output has ``doc_id``, ``item_id`` and the best alignment's ``score``, ``similarity`` (fraction of the
    maximum score), ``start`` and ``end`` (zero-based code point offsets into the text, end exclusive).

    Texts and items that are null or shorter than a seed never match. Null ids are treated like any other id, and
    duplicate rows in either input are reported once. Ties are broken by the earliest alignment.
    """
    item_ids = benchmark.select(
        "item_id", xxhash64(col("text").cast("string")).alias("item")
    ).distinct()
    leaks, _ = scratch.materialize_with_count(
        _find_alignments(docs, benchmark, criteria)
    )
    best = min_by(
        struct("score", "similarity", "start", "end"),
        struct(-col("score"), "start", "item"),
    )
    return (
        salted_lookup(leaks, item_ids, "item", "doc_id")
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` detects a leak, preserving all columns."""
    contaminated = (
        _find_alignments(docs, benchmark, criteria).select(TEXT_KEY).distinct()
    )
    return (
        left_join_findings(docs, contaminated)
        .filter("found.version IS NULL")
        .select("doc.*")
    )


def _find_alignments(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return the alignments that meet the leak criteria. ``item`` is the hash of the benchmark item's text."""
    items, _ = scratch.materialize_with_count(
        benchmark.select(col("text").cast("string").alias("item_text"))
        .distinct()
        .select(xxhash64("item_text").alias("item"), "item_text")
    )
    seed_schema = "item bigint, item_words int, item_chars int, seed bigint"
    seeds, seed_count = scratch.materialize_with_count(
        map_batches(
            items, partial(_extract_item_seeds, length=criteria.seed_words), seed_schema
        ).distinct()
    )
    bits = min(
        MAX_FILTER_BITS, FILTER_BITS_PER_SEED << max(seed_count.bit_length() - 1, 0)
    )
    [bitmap] = collect_bitmaps(
        seeds.selectExpr("0 AS bitmap", f"seed & {bits - 1} AS bit"), 1, bits
    )
    find_hits = partial(
        _find_seed_hits,
        bitmap=docs.sparkSession.sparkContext.broadcast(bitmap),
        bits=bits,
        length=criteria.seed_words,
    )
    texts = select_texts(docs)
    hits, _ = scratch.materialize_with_count(
        map_batches(
            texts.withColumn("version", xxhash64("text")), find_hits, _HITS_SCHEMA
        )
    )

    max_contexts = max(criteria.rare_contexts, criteria.rare_share * texts.count())
    rare_hits = salted_join(
        hits.drop("context"),
        _select_rare_seeds(seeds, hits, max_contexts),
        "seed",
        "doc_id",
    )
    spans, _ = scratch.materialize_with_count(
        _find_candidate_spans(rare_hits, criteria.min_seeds)
    )
    passages = inner_join_findings(
        texts, salted_lookup(spans, items, "item", "doc_id")
    ).selectExpr(
        "doc.doc_id",
        "version",
        "item",
        "item_text",
        "start",
        "substring(text, start + 1, end - start) AS passage",
    )
    return map_batches(
        passages, partial(_align_passages, criteria=criteria), _ALIGNMENTS_SCHEMA
    )


def _extract_item_seeds(items: pa.RecordBatch, length: int) -> list:
    words = Words.normalised(items["item_text"])
    starts, bounds = window_starts(words.bounds, length)
    item_idx = owners(bounds)
    seeds = rolling_hashes(words.hashes(), length)[starts].view(np.int64)
    return [
        items["item"].take(item_idx),
        words.counts[item_idx],
        np.diff(words.offsets)[item_idx],
        seeds,
    ]


def _find_seed_hits(
    docs: pa.RecordBatch, bitmap: Broadcast, bits: int, length: int
) -> list:
    """Return the n-grams that pass the seed bitmap filter, with their ``word`` and ``character`` start offsets."""
    words = Words.normalised(docs["text"])
    hashes = words.hashes()
    ngrams = rolling_hashes(hashes, length).view(np.int64)
    starts = np.flatnonzero(is_set(bitmap.value, ngrams & (bits - 1)))
    doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    in_bounds = starts + length <= words.bounds[doc_idx + 1]
    starts = starts[in_bounds]
    doc_idx = doc_idx[in_bounds]
    prev_hashes = np.where(starts > words.bounds[doc_idx], hashes[starts - 1], 0)
    next_hashes = np.where(
        starts + length < words.bounds[doc_idx + 1],
        hashes.take(starts + length, mode="clip"),
        0,
    )
    return [
        *docs.select(TEXT_KEY).take(doc_idx).columns,
        ngrams[starts],
        starts - words.bounds[doc_idx],
        words.starts[starts] - words.offsets[doc_idx],
        (mix64(prev_hashes) + next_hashes).view(np.int64),
    ]


def _select_rare_seeds(
    seeds: DataFrame, hits: DataFrame, max_contexts: float
) -> DataFrame:
    """Return each item's rare seeds that occur in the corpus.

    ``key_rows`` is the seed's hit count in the corpus, and ``item_seeds`` is the item's total number of rare seeds.
    """
    occurrences = hits.selectExpr("seed", "context", "false AS in_item").union(
        seeds.selectExpr("seed", "item", "true")
    )
    seed_stats = occurrences.groupBy("seed").agg(
        count_distinct("context").alias("contexts"),
        count_if(~col("in_item")).alias("hits"),
        count_if("in_item").alias("key_rows"),
    )
    item_window = Window.partitionBy("item")
    return (
        salted_join(seeds, seed_stats.filter("key_rows > 0"), "seed", "item")
        .withColumn("rarer_share", percent_rank().over(item_window.orderBy("contexts")))
        .filter((col("contexts") <= max_contexts) | (col("rarer_share") <= 0.5))
        .withColumn("item_seeds", count("*").over(item_window))
        .filter("hits > 0")
        .selectExpr(
            "seed", "item", "item_words", "item_chars", "item_seeds", "hits AS key_rows"
        )
    )


def _find_candidate_spans(rare_hits: DataFrame, min_seeds: int) -> DataFrame:
    """Return the ``start`` and ``end`` of each cluster of an item's seed hits, padded to fit the whole item."""
    pair_key = [*TEXT_KEY, "item"]
    pair_window = Window.partitionBy(pair_key).orderBy("word")
    exceeds_max_gap = col("word") - lag("word").over(pair_window) > 2 * col(
        "item_words"
    )
    margin = 2 * F.max("item_chars")
    return (
        rare_hits.withColumn("is_far", exceeds_max_gap)
        .withColumn("run", count_if("is_far").over(pair_window))
        .groupBy(*pair_key, "run")
        .agg(
            greatest(F.min("character") - margin, lit(0)).alias("start"),
            (F.max("character") + margin).alias("end"),
            (count("*") >= least(lit(min_seeds), F.max("item_seeds"))).alias(
                "is_seeded"
            ),
        )
        .filter("is_seeded")
        .select(*pair_key, "start", "end")
    )


def _align_passages(passages: pa.RecordBatch, criteria: LeakCriteria) -> list:
    items = Words.normalised(passages["item_text"])
    words = Words.normalised(passages["passage"])
    item_hashes = items.hashes()
    passage_hashes = words.hashes()
    leaks = []
    for i, candidate in enumerate(
        passages.select([*TEXT_KEY, "item", "start"]).to_pylist()
    ):
        item = item_hashes[items.bounds[i] : items.bounds[i + 1]]
        word_offset = words.bounds[i]
        score, start, end = smith_waterman(
            item, passage_hashes[word_offset : words.bounds[i + 1]]
        )
        similarity = score / (MATCH * len(item))
        if score and (
            similarity >= criteria.min_similarity or score >= MATCH * criteria.min_words
        ):
            char_offset = candidate.pop("start") - words.offsets[i]
            span = (
                words.starts[word_offset + start] + char_offset,
                words.ends[word_offset + end - 1] + char_offset,
            )
            leaks.append((*candidate.values(), score, similarity, *span))
    return list(zip(*leaks))
