"""Trigram overlap computation for the texts in one task of a sharded similarity join.

Each text's trigrams are sorted rarest first. Its *anchors* are the prefix-filter tokens: those whose suffix is long
enough to reach the required overlap, so the first trigram that two similar texts share is an anchor of both (Bayardo,
Ma and Srikant, WWW 2007). Candidate pairs with a common anchor are pruned by bitmap filters (Sandes, Teodoro and Melo,
2020): the Hamming distance between two bitmaps never exceeds the size of the symmetric difference of their trigram
sets. The remaining candidates are verified exactly.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Batch sizes for candidate filtering (in pairs) and verification (in trigrams), independent of bucket size.
STEP_PAIRS = 1 << 16
STEP_TRIGRAMS = 1 << 19

# A tile uses all anchors of its texts, not just one or two, so they are bucketed in batches of about this size.
STEP_ANCHORS = 1 << 18

# Maximum number of pairs kept buffered after top-k pruning, in case better matches eliminate them later.
HELD_PAIRS = 1 << 20

# Buckets with more pairs than this are filtered as a matrix; smaller ones are batched into a flat list of pairs.
MATRIX_PAIRS = 3_000

# The first bitmap filter covers the *tail*, the trigrams after the anchor. The sum of two of its popcounts fits in
# a byte. It is followed by a narrow and a wide bitmap filter over the whole text.
TAIL_BITS = 127
NARROW_WORDS = 4
WIDE_WORDS = 32

_ASCII = bytes(
    ord(chr(code).lower()) * chr(code).isalnum() if code < 128 else code
    for code in range(256)
)


class TrigramSets(NamedTuple):
    """Trigram sets in a flat layout: each text is an ascending slice of ``ranks``, which index ``vocabulary``."""

    vocabulary: np.ndarray
    ranks: np.ndarray
    owners: np.ndarray
    ends: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, frequent_codes: np.ndarray) -> "TrigramSets":
        """Build trigram sets from texts that are either ASCII or already normalised to lower-case words.

        ``frequent_codes`` lists frequent trigram codes, with the most frequent last.
        """
        normalised = (
            ("  " + " ".join([*texts.to_numpy(zero_copy_only=False), ""]))
            .encode()
            .translate(_ASCII)
            .decode()
        )
        code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
        first = code_points[:-2]
        second = code_points[1:-1]
        third = code_points[2:]
        is_trigram = (second | third) > 0
        codes = ((first * (second > 0)).astype(np.int64) << 21 | second) << 21 | third
        encoded = pa.array(codes[is_trigram]).dictionary_encode()
        frequency_ranks = (
            pc.index_in(encoded.dictionary, pa.array(frequent_codes))
            .fill_null(-1)
            .to_numpy()
        )
        vocabulary = encoded.dictionary.to_numpy()
        order = np.lexsort((vocabulary, frequency_ranks))
        codes = np.repeat(
            np.arange(len(texts)) << 32, pc.utf8_length(texts).to_numpy() + 1
        )[is_trigram]
        codes |= np.argsort(order).take(encoded.indices.to_numpy())
        codes.sort()
        codes = codes[np.diff(codes, prepend=-1) > 0]
        ends = np.searchsorted(codes, np.arange(1, len(texts) + 1) << 32)
        text_ids = (codes >> 32).astype(np.int32)
        return cls(
            vocabulary[order],
            codes.astype(np.int32),
            text_ids,
            ends,
            np.diff(ends, prepend=0),
        )

    def anchors(
        self, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's anchor count, the anchors' positions in ``ranks``, and hashes stable across tasks."""
        counts = np.clip(
            self.sizes - np.ceil(thresholds * self.sizes).astype(np.int64) + 1,
            0,
            self.sizes,
        )
        positions = _concat_ranges(self.ends - self.sizes, counts)
        hashes = self.vocabulary.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ hashes >> 32) * np.uint64(0x9E3779B97F4A7C15) >> 33
        return (
            counts,
            positions,
            hashes.astype(np.int32).take(self.ranks.take(positions)),
        )


class TopKLimit(NamedTuple):
    """Limits results to each left text's top ``count`` matches, plus those within ``margin`` of the last one."""

    count: int
    margin: float


def trigram_code(trigram: str) -> int:
    """Pack a trigram's three code points into one integer, encoding a space as 0."""
    first, second, third = map(ord, trigram.replace(" ", "\0"))
    return first << 42 | second << 21 | third


def find_similar_pairs(
    sets: TrigramSets,
    anchors: np.ndarray,
    lanes: np.ndarray,
    is_left: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield left/right pairs in the same lane that meet the left text's threshold, with intersection and union sizes.

    A pair is emitted only if its first shared trigram is in ``anchors``, so only one task emits it.
    The caller may raise ``thresholds`` in place between batches.
    """
    wide_bitmaps = np.zeros((len(sets.sizes), WIDE_WORDS), np.uint64)
    word_idx = sets.owners.astype(np.int64) * WIDE_WORDS + (sets.ranks & WIDE_WORDS - 1)
    np.bitwise_or.at(
        wide_bitmaps.reshape(-1),
        word_idx,
        _bit_mask(np.arange(len(sets.vocabulary)) // WIDE_WORDS).take(sets.ranks),
    )
    del word_idx
    narrow_bitmaps = np.bitwise_or.reduce(
        wide_bitmaps.reshape(len(wide_bitmaps), -1, NARROW_WORDS), axis=1
    )
    for positions in _coalesce_batches(
        _iter_anchor_pairs(sets, anchors, lanes, is_left, thresholds / (1 + thresholds))
    ):
        text_ids = sets.owners.take(positions)
        pair_thresholds = thresholds.take(text_ids[0])
        max_dist = (
            (1 - pair_thresholds)
            / (1 + pair_thresholds)
            * sets.sizes.take(text_ids).sum(axis=0)
        )
        for bitmaps in (narrow_bitmaps, wide_bitmaps):
            popcounts = np.bitwise_count(
                bitmaps.take(text_ids[0], axis=0) ^ bitmaps.take(text_ids[1], axis=0)
            )
            keep_idx = np.flatnonzero(
                np.einsum("ij->i", popcounts, dtype=np.uint16) <= max_dist
            )
            positions = positions.take(keep_idx, axis=1)
            text_ids = text_ids.take(keep_idx, axis=1)
            max_dist = max_dist.take(keep_idx)
        # Most duplicate candidates are cheap to detect: both texts have the same trigram just before the anchor.
        prev_ranks = sets.ranks[positions - 1]
        is_duplicate = (prev_ranks[0] == prev_ranks[1]) & (
            positions > sets.ends[text_ids] - sets.sizes[text_ids]
        ).all(axis=0)
        yield from _counted(
            sets,
            *text_ids[:, ~is_duplicate],
            sets.ranks[positions[0, ~is_duplicate]],
            thresholds,
        )


def prune_to_top_k(
    batches: Iterator[tuple[np.ndarray, ...]], thresholds: np.ndarray, lead: TopKLimit
) -> Iterator[np.ndarray]:
    """Prune the output of :func:`find_similar_pairs`, raising its ``thresholds`` in place as better matches arrive."""

    def prune(chunks: list[np.ndarray]) -> np.ndarray:
        pairs = np.hstack(chunks)
        pairs = pairs[:, np.lexsort((-pairs[2] / pairs[3], pairs[0]))]
        left, similarity = pairs[0], pairs[2] / pairs[3]
        is_kth = np.arange(len(left)) - np.searchsorted(left, left) == lead.count - 1
        np.maximum.at(thresholds, left[is_kth], similarity[is_kth] - lead.margin)
        return pairs[:, similarity >= thresholds[left]]

    buffer = [np.empty((4, 0), np.int64)]
    new_pair_count = 0
    for batch in batches:
        buffer.append(np.array(batch))
        new_pair_count += len(batch[0])
        if new_pair_count > max(STEP_PAIRS, buffer[0].shape[1]):
            top_pairs = prune(buffer)
            yield top_pairs[:, HELD_PAIRS:]
            buffer = [top_pairs[:, :HELD_PAIRS]]
            new_pair_count = 0
    yield prune(buffer)


def compute_weighted_overlaps(
    left_texts: pa.Array,
    right_texts: pa.Array,
    weight_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the total weights of the trigram intersection and union for each pair of texts.

    ``weight_fn`` maps trigram codes to weights. The summation order is fixed, so equal sets give equal sums.
    """
    sums = np.zeros((2, len(left_texts)))
    for batch in _split_by_weight(
        pc.utf8_length(left_texts).to_numpy() + pc.utf8_length(right_texts).to_numpy(),
        STEP_TRIGRAMS,
    ):
        texts = pa.concat_arrays(
            [left_texts.take(batch), right_texts.take(batch)]
        ).dictionary_encode()
        sets = TrigramSets.of(texts.dictionary, np.empty(0, np.int64))
        text_ids = texts.indices.to_numpy()
        sizes = sets.sizes[text_ids]
        keys = np.repeat(
            np.tile(np.arange(len(batch)) * len(sets.vocabulary), 2), sizes
        )
        keys = np.sort(
            keys + sets.ranks[_concat_ranges(sets.ends[text_ids] - sizes, sizes)],
            kind="stable",
        )
        pair_ids, ranks = np.divmod(keys, len(sets.vocabulary))
        weights, is_duplicate = (
            weight_fn(sets.vocabulary)[ranks],
            np.diff(keys, prepend=-1) == 0,
        )
        sums[:, batch] = [
            np.bincount(pair_ids, weights * mask, len(batch))
            for mask in (is_duplicate, ~is_duplicate)
        ]
    return sums


def _iter_anchor_pairs(
    sets: TrigramSets,
    anchors: np.ndarray,
    lanes: np.ndarray,
    is_left: np.ndarray,
    shares: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield positions of matching left and right anchors whose suffixes may still reach the required overlap."""
    bit_idx = np.arange(len(sets.vocabulary)) % TAIL_BITS
    ranks = sets.ranks[anchors]
    parities = [
        (_bit_mask(bit_idx) * (bit_idx // 64 == word)).take(sets.ranks)
        for word in range(2)
    ]
    for word in parities:
        np.bitwise_xor.accumulate(word, out=word)
    for batch in filter(len, _split_by_weight(np.bincount(ranks), STEP_ANCHORS)):
        yield from _bucket_meetings(
            sets,
            anchors[(ranks >= batch[0]) & (ranks <= batch[-1])],
            parities,
            lanes,
            is_left,
            shares,
        )


def _bucket_meetings(
    sets: TrigramSets,
    anchors: np.ndarray,
    parities: list[np.ndarray],
    lanes: np.ndarray,
    is_left: np.ndarray,
    shares: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the candidates of :func:`_iter_anchor_pairs` for one batch of complete buckets.

    ``parities`` holds cumulative XOR bitmaps; XORing two entries gives a tail bitmap.
    """
    text_ids = sets.owners[anchors]
    sizes, suffix_lengths, shares = (
        sets.sizes[text_ids],
        sets.ends[text_ids] - anchors,
        shares[text_ids],
    )
    tail_bitmaps = [word[sets.ends[text_ids] - 1] ^ word[anchors] for word in parities]
    # Two tails may differ by at most the sum of their slacks. The length filter caps the other text's trigram count.
    slacks = (
        np.floor(suffix_lengths - 2 * shares * sizes + 0.5)
        .clip(0, TAIL_BITS)
        .astype(np.uint8)
    )
    max_match_sizes = (
        (suffix_lengths / shares.clip(1e-9) - sizes).clip(0, 255).astype(np.uint8)
    )
    sizes = sizes.clip(0, 255).astype(np.uint8)
    buckets = (
        lanes[text_ids].astype(np.int64) * len(sets.vocabulary) + sets.ranks[anchors]
    ) << 8

    def select_side(mask: np.ndarray, secondary_key: np.ndarray) -> list[np.ndarray]:
        indices = np.flatnonzero(mask)
        indices = indices[np.argsort(buckets[indices] | secondary_key[indices])]
        return [
            values[indices]
            for values in (
                buckets,
                anchors,
                *tail_bitmaps,
                slacks,
                sizes,
                max_match_sizes,
            )
        ]

    l_bucket, l_pos, l_low, l_high, l_slack, l_size, l_max_size = select_side(
        is_left[text_ids], max_match_sizes
    )
    r_bucket, r_pos, r_low, r_high, r_slack, r_size, r_max_size = select_side(
        ~is_left[text_ids], sizes
    )

    def filter_candidates(left, right) -> np.ndarray:
        distance = np.bitwise_count(l_low[left] ^ r_low[right]) + np.bitwise_count(
            l_high[left] ^ r_high[right]
        )
        return np.flatnonzero(
            (distance <= l_slack[left] + r_slack[right])
            & (l_size[left] <= r_max_size[right])
        )

    starts = np.searchsorted(r_bucket, l_bucket)
    counts = (
        np.searchsorted(r_bucket | r_size, l_bucket | l_max_size, side="right") - starts
    )
    bucket_bounds = np.flatnonzero(np.diff(l_bucket, prepend=-1, append=-1))
    is_large = (
        np.diff(np.cumulative_sum(counts, include_initial=True)[bucket_bounds])
        > MATRIX_PAIRS
    )
    for bucket_start, row_end in zip(
        bucket_bounds[:-1][is_large].tolist(), bucket_bounds[1:][is_large].tolist()
    ):
        while row_end > bucket_start and (width := int(counts[row_end - 1])):
            row_start = max(bucket_start, row_end - max(1, STEP_PAIRS // width))
            col_start = int(starts[bucket_start])
            keep_idx = filter_candidates(
                np.s_[row_start:row_end, None], np.s_[col_start : col_start + width]
            )
            rows = keep_idx // width
            yield np.array(
                [
                    l_pos[row_start:].take(rows),
                    r_pos[col_start:].take(keep_idx - rows * width),
                ]
            )
            counts[row_start:row_end], row_end = 0, row_start
    for batch in _split_by_weight(counts, STEP_PAIRS):
        left, right = np.repeat(batch, counts[batch]), _concat_ranges(
            starts[batch], counts[batch]
        )
        keep_idx = filter_candidates(left, right)
        yield np.array([l_pos[left[keep_idx]], r_pos[right[keep_idx]]])


def _counted(
    sets: TrigramSets,
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    anchor_ranks: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in _split_by_weight(
        sets.sizes[left_ids] + sets.sizes[right_ids], STEP_TRIGRAMS
    ):
        left, right = left_ids[batch], right_ids[batch]
        text_ids = np.concatenate([left, right])
        sizes = sets.sizes[text_ids]
        keys = np.repeat(np.tile(np.arange(len(batch)) << 32, 2), sizes)
        keys |= sets.ranks[_concat_ranges(sets.ends[text_ids] - sizes, sizes)]
        keys.sort(kind="stable")
        shared_keys = keys[1:][keys[1:] == keys[:-1]]
        pair_ids = shared_keys >> 32
        intersection = np.bincount(pair_ids, minlength=len(batch))
        union = sets.sizes[left] + sets.sizes[right] - intersection
        keep_mask = intersection >= thresholds[left] * union
        keep_mask[
            pair_ids[shared_keys.astype(np.int32) < anchor_ranks[batch][pair_ids]]
        ] = False
        yield left[keep_mask], right[keep_mask], intersection[keep_mask], union[
            keep_mask
        ]


def _bit_mask(bit_indices: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (bit_indices & 63).astype(np.uint64)


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def _split_by_weight(weights: np.ndarray, total: int) -> list[np.ndarray]:
    """Split the indices of non-zero weights into consecutive batches whose weights sum to about ``total``."""
    indices = np.flatnonzero(weights)
    return np.split(
        indices, np.flatnonzero(np.diff(np.cumsum(weights[indices]) // total)) + 1
    )


def _coalesce_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine small batches until they hold at least half of ``STEP_PAIRS`` pairs. The last may be smaller."""
    buffer, pair_count = [], 0
    for batch in batches:
        buffer.append(batch)
        pair_count += batch.shape[1]
        if pair_count >= STEP_PAIRS // 2:
            yield np.hstack(buffer)
            buffer, pair_count = [], 0
    if pair_count:
        yield np.hstack(buffer)
