"""MinHash LSH banding and odd sketches (Mitzenmacher, Pagh and Pham, WWW 2014).

An odd sketch flips one bit for each MinHash sample of a set. Samples shared by two sets cancel out when their
sketches are XORed, so the remaining bits reflect only the samples that differ. This concentrates the precision
of a few hundred bits on high similarities, where near-duplicate detection needs it.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import bit_count

from linkmill.llm.arrays import GOLDEN_GAMMA, mix64, rolling_hashes, count_by_key
from linkmill.llm.words import Words

# Number of shingles hashed at a time, chosen so that the intermediate products fit in the CPU cache.
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SignatureScheme:
    """Similarity criteria and signature parameters for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. The number of bands and the maximum sketch distance are each chosen so that a pair exactly at the
    threshold has a false negative rate of at most ``miss_rate``. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    sketch_bits: int = 512
    band_samples: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.shingle_words < 1 or self.sketch_bits % 64:
            raise ValueError(
                "a shingle needs a word, and a sketch a multiple of 64 bits"
            )
        if self.bands * self.band_samples > self.samples:
            raise ValueError(
                f"{self.bands} bands need more samples; raise samples or lower band_samples"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a simple fraction."""
        return Fraction(self.threshold).limit_denominator()

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands needed to stay within ``miss_rate``."""
        miss_per_band = 1 - self.threshold**self.band_samples
        return (
            math.ceil(math.log(self.miss_rate, miss_per_band)) if miss_per_band else 1
        )

    @cached_property
    def max_distance(self) -> int:
        """The sketch Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``."""
        set_bit_fraction = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def flip_one_bit(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * (1 - set_bit_fraction), 1) + np.roll(
                probs * set_bit_fraction, -1
            )

        probs = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            probs = self.threshold * probs + (1 - self.threshold) * flip_one_bit(
                flip_one_bit(probs)
            )
        return int(np.searchsorted(np.cumsum(probs), 1 - self.miss_rate))

    def reaches(self, intersection_size, size_sum):
        """Check the Jaccard threshold using exact integer arithmetic. Accepts scalars, arrays or columns."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return intersection_size * (numerator + denominator) >= size_sum * numerator

    def distance(self, sketch: Column, other: Column) -> Column:
        """Return the Hamming distance between two sketches."""
        word_indices = range(self.sketch_bits // 64)
        return reduce(
            add, (bit_count(sketch[i].bitwiseXOR(other[i])) for i in word_indices)
        )

    def similarity(self, distance: int) -> float:
        """Estimate Jaccard similarity from a sketch distance, or return 0 if the distance is too large to do so."""
        parity_bias = 1 - 2 * distance / self.sketch_bits
        return (
            max(0.0, 1 + self.sketch_bits / (4 * self.samples) * math.log(parity_bias))
            if parity_bias > 0
            else 0.0
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text with too few words is one shingle."""
        words = Words.split(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = rolling_hashes(hashes, self.shingle_words)

        def get_text_shingles(start: int, end: int) -> np.ndarray:
            if end - start >= self.shingle_words:
                return count_by_key(shingles[start : end - self.shingle_words + 1])[0]
            return rolling_hashes(hashes[start:end], max(end - start, 1))

        return [
            get_text_shingles(start, end)
            for start, end in pairwise(words.bounds.tolist())
        ]

    def minhashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set: the minimum under each hash function, rehashed to 64 bits."""
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        multipliers = seeds.astype(np.uint32) | 1
        min_values = np.full(
            (len(shingle_sets), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_values, shingle_sets):
            values = shingles.astype(np.uint32) | 1
            for start in range(0, len(values), SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (
                        values[start : start + SHINGLE_BATCH_SIZE, None] * multipliers
                    ).min(axis=0),
                    out=row,
                )
        return mix64(min_values + seeds)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return a row of LSH bucket keys for each set, one key per band."""
        banded = minhashes[:, : self.bands * self.band_samples].reshape(
            -1, self.bands, self.band_samples
        )
        return banded.sum(axis=2).view(np.int64)

    def sketches(self, minhashes: np.ndarray) -> np.ndarray:
        """Return each set's odd sketch as a row of 64-bit words, where each bit is the parity of its sample count."""
        row_offsets = self.sketch_bits * np.arange(len(minhashes))[:, None]
        bit_indices = row_offsets + (minhashes % self.sketch_bits).astype(np.int64)
        parity = (
            np.bincount(
                bit_indices.ravel(), minlength=len(minhashes) * self.sketch_bits
            )
            & 1
        )
        return (
            np.packbits(parity.astype(np.uint8))
            .view(np.int64)
            .reshape(len(minhashes), self.sketch_bits // 64)
        )
