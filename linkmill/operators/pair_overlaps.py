"""Trigram overlap between two text columns in a DataFrame of record pairs.

The number of pairs grows faster than the number of records, and native Spark expressions would tokenise both texts
again for every pair. This module tokenises each text once per batch and never explodes a pair into multiple rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, expr, when

from linkmill.functions.text import null_to_empty, words
from linkmill.operators.overlaps import trigram_code, compute_weighted_overlaps
from linkmill.sources.package import ship_package


def with_overlap(
    pairs: DataFrame, left_col: str, right_col: str, weights: DataFrame | None = None
) -> DataFrame:
    """Add an ``overlap`` struct with the weights of the trigram intersection (``in_both``) and union (``in_either``).

    Nulls are treated as ''. ``weights`` must have a ``weight`` for every ``trigram`` that occurs and be small enough
    to broadcast. If it is omitted, every trigram has weight 1.
    """
    weight_fn = np.ones_like if weights is None else _build_weight_lookup(weights)

    @arrow_udf("struct<in_both: double, in_either: double>")
    def overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(compute_weighted_overlaps(left_texts, right_texts, weight_fn)),
            ["in_both", "in_either"],
        )

    ship_package(pairs.sparkSession)
    return pairs.withColumn(
        "overlap",
        overlap(_normalise_non_ascii(left_col), _normalise_non_ascii(right_col)),
    )


def with_similarity(
    pairs: DataFrame, output_col: str, left_col: str, right_col: str
) -> DataFrame:
    """Add the trigram similarity as ``output_col``, matching :func:`linkmill.functions.text.jaccard_similarity`."""
    similarity = expr("float(overlap.in_both / greatest(overlap.in_either, 1))")
    return (
        with_overlap(pairs, left_col, right_col)
        .withColumn(output_col, similarity)
        .drop("overlap")
    )


def _build_weight_lookup(weights: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    table = weights.toArrow()
    codes = np.array(
        [trigram_code(trigram) for trigram in table["trigram"].to_pylist()], np.int64
    )
    codes, values = np.sort(codes), table["weight"].to_numpy()[np.argsort(codes)]
    return lambda query_codes: values[np.searchsorted(codes, query_codes)]


def _normalise_non_ascii(text_col: str) -> Column:
    """Normalise non-ASCII text to its words, so only Spark decides what is a letter and how it is lower-cased."""
    text = null_to_empty(text_col)
    return when(text.rlike(r"[^\x00-\x7F]"), array_join(words(text), " ")).otherwise(
        text
    )
