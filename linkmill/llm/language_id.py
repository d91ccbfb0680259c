"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are interleaved with one bit per
language in each slot, so ANDing an n-gram's slots gives a bitmask of the languages that contain it. A text is assigned
the language with the highest hit rate after correcting for that filter's false positive rate.

N-grams consist of lowercased letters and marks. Each run of other characters is collapsed to a single space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, explode, shiftright

from linkmill.llm.arrays import owners, rolling_hashes, count_by_key, window_starts
from linkmill.llm.batches import split_batches, map_batches, ship_package
from linkmill.llm.bitmaps import collect_bitmaps
from linkmill.llm.words import code_points, normalise_code_points
from linkmill.sources import scratch

UNDETERMINED = "und"

# Each n-gram maps to SLOT_HASHES slots, each indexed by SLOT_BITS bits of its hash.
SLOT_BITS = 21
SLOT_HASHES = 2
SLOTS = 1 << SLOT_BITS

# The filters take 256 KiB per language, so this caps the broadcast size at 128 MiB.
MAX_LANGUAGES = 512

# Batch sizes, in bytes of text, for hashing n-grams and for pre-aggregating their counts before the shuffle.
HASHING_BYTES = 256 << 10
COUNTING_BYTES = 32 << 20

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters, with language ``n`` stored in bit ``n % 8`` of ``masks[n // 8, slot]``."""

    languages: tuple[str, ...]
    lengths: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        hits = np.zeros((len(texts), 8 * len(self.masks)))
        totals = np.zeros(len(texts))
        for ngrams, bounds in _hash_ngrams(texts, self.lengths):
            slots = [
                (ngrams >> (SLOT_BITS * i)) & (SLOTS - 1) for i in range(SLOT_HASHES)
            ]
            bin_offsets = 256 * owners(bounds)
            for plane, masks in enumerate(self.masks):
                language_masks = np.bitwise_and.reduce([masks[slot] for slot in slots])
                mask_counts = np.bincount(
                    bin_offsets + language_masks, minlength=256 * len(texts)
                )
                hits[:, 8 * plane : 8 * plane + 8] += (
                    mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
                )
            totals += np.diff(bounds)
        hit_rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)[:, None]
        return (
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)
        ).clip(0, 1)


def train(
    labelled: DataFrame,
    *,
    lengths: tuple[int, ...] = (2, 4),
    min_rate: float = 2e-6,
    min_ratio: float = 0.2,
) -> LanguageModel:
    """Train the Bloom filters on all rows of ``labelled`` with non-null ``text`` and ``lang``.

    An n-gram of one of the given ``lengths`` is added to a language's filter if its relative frequency is at least
    ``min_rate`` and at least ``min_ratio`` times that in any other language. The first threshold bounds the filter's
    load; the second excludes foreign-language quotations and boilerplate. With no usable rows, the model is empty.
    """
    examples = labelled.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    partial_counts = map_batches(
        examples,
        partial(_count_ngrams, lengths=lengths),
        "lang string, gram bigint, count bigint",
        COUNTING_BYTES,
    )
    counts, _ = scratch.materialize_with_count(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = sorted(
        counts.groupBy("lang").agg(F.sum("count")).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    language_rows = [
        (lang, total, lang_idx) for lang_idx, (lang, total) in enumerate(totals)
    ]
    languages = scratch.literal_table(
        labelled.sparkSession, language_rows, "lang string, total bigint, bitmap int"
    )

    slots = [
        shiftright("gram", SLOT_BITS * i).bitwiseAND(SLOTS - 1)
        for i in range(SLOT_HASHES)
    ]
    filter_bits = (
        counts.join(broadcast(languages), "lang")
        .withColumn("rate", col("count") / col("total"))
        .filter(col("rate") >= min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") >= min_ratio * col("top_rate"))
        .select("bitmap", explode(array(*slots)).alias("bit"))
    )
    filters = collect_bitmaps(filter_bits, len(totals), SLOTS)
    masks = np.zeros((-(-len(filters) // 8), SLOTS), np.uint8)
    for lang_idx, bitmap in enumerate(filters):
        masks[lang_idx // 8] |= np.unpackbits(bitmap, bitorder="little") << (
            lang_idx % 8
        )
    fill_ratios = np.bitwise_count(filters).sum(axis=1) / SLOTS
    return LanguageModel(
        tuple(lang for lang, _ in totals),
        tuple(lengths),
        masks,
        fill_ratios**SLOT_HASHES,
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to each row, replacing any existing columns with those names.

    The prediction uses the full ``text`` and no other column. Ties are broken by language name. The result is 'und'
    with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    prediction = _prediction_column(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Keep the rows for which :func:`identify` predicts a language with at least ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").cast("string").rlike(r"\p{L}"))
    prediction = _prediction_column(docs, model)
    return docs.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch([texts], ["text"])], HASHING_BYTES)
        return pa.concat_arrays(
            [_predict(batch["text"], broadcast_model.value) for batch in batches]
        )

    return predict(col("text").cast("string"))


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    has_letter = np.array(
        [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
    )
    # 'und' is appended last with score 0, so argmax only selects it when the model has no languages.
    scores = np.column_stack([model.scores(texts), np.zeros(len(texts))])
    best_idx = np.where(has_letter, scores.argmax(axis=1), len(model.languages))
    labels = pa.array([*model.languages, UNDETERMINED]).take(best_idx)
    return pa.StructArray.from_arrays(
        [labels, scores[np.arange(len(texts)), best_idx]], ["lang_pred", "score"]
    )


def _hash_ngrams(
    texts: pa.Array, lengths: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the n-gram hashes and the offsets that delimit each text's hashes."""
    points, offsets = code_points(texts)
    letters = normalise_code_points(points, "LM")
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[offsets[:-1]] = True
    keep_idx = np.flatnonzero(keep_mask)
    characters = letters[keep_idx].astype(np.uint64)
    bounds = np.searchsorted(keep_idx, offsets)
    for length in lengths:
        starts, ngram_bounds = window_starts(bounds, length)
        yield rolling_hashes(characters, length).view(np.int64)[starts], ngram_bounds


def _count_ngrams(examples: pa.RecordBatch, lengths: tuple[int, ...]) -> list:
    language_tables = []
    for lang in examples["lang"].unique():
        batches = split_batches(
            [examples.filter(pc.equal(examples["lang"], lang))], HASHING_BYTES
        )
        batch_counts = (
            count_by_key(ngrams)
            for batch in batches
            for ngrams, _ in _hash_ngrams(batch["text"], lengths)
        )
        counts = pa.concat_tables(
            pa.table(list(columns), ["gram", "count"]) for columns in batch_counts
        )
        sums = (
            counts.group_by("gram", use_threads=False)
            .aggregate([("count", "sum")])
            .select(["gram", "count_sum"])
        )
        language_tables.append(sums.add_column(0, "lang", pa.repeat(lang, len(sums))))
    return [
        column.combine_chunks() for column in pa.concat_tables(language_tables).columns
    ]
