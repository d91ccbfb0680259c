"""Build training sequences using dataset decomposition (Pouransari et al., NeurIPS 2024).

Documents are split by the binary decomposition of their length: 2,700 tokens become 1,024 + 1,024 + 512 + 128 + 8 + 4.
Each chunk is one sequence, and sequences of equal length form a bucket from which batches are drawn. As a result,
no padding is needed and no sequence crosses a document boundary.
"""

import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from linkmill.llm import tokens
from linkmill.llm.arrays import lengths_to_offsets, owners
from linkmill.llm.batches import map_batches
from linkmill.llm.documents import select_texts
from linkmill.operators.ranking import with_running_total
from linkmill.sources import scratch

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKENIZING_BYTES = 16 << 20

# Approximate maximum number of sequences per shard when assigning row numbers within a bucket.
SHARD_ROWS = 1_000

_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def decompose(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    max_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into chunks of power-of-two length.

    Returns ``doc_id``, the chunk's token offset ``start``, its ``length`` (at most ``max_length``),
    ``doc_tokens`` and the ``ids`` as little-endian unsigned 32-bit integers. Longer chunks come first. The
    tokenizer defaults to ``byte_bpe_50k.json`` in the directory set by the TOKENIZER_DIR environment variable.

    Every row is treated as a document, even if its id is null or duplicated. Null or empty text yields only ``end_id``.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(
            f"the longest sequence must be a power of two, not {max_length}"
        )
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    split_batch = partial(
        _split_documents,
        tokenizer_file=tokenizer_file,
        max_length=max_length,
        end_id=end_id,
    )
    return map_batches(select_texts(docs), split_batch, _PIECES, TOKENIZING_BYTES)


def bucket(chunks: DataFrame, *, batch_tokens: int = 1 << 19) -> DataFrame:
    """Assign a sequence id and batch to each chunk from :func:`decompose`, preserving its other columns.

    Adds ``sequence_id``, numbered from 0 across buckets in descending length and shuffled within each bucket;
    the chunk's ``offset`` in its sequence, always 0; and ``batch``, numbered from 0 within the bucket. Every batch
    except a bucket's last holds ``batch_tokens`` tokens. The numbering is independent of the input partitioning.
    """
    chunks, chunk_count = scratch.materialize_with_count(
        chunks.drop("sequence_id", "offset", "batch")
    )
    shard_count = chunk_count // SHARD_ROWS + 1
    shuffle_key = xxhash64("doc_id", "start")
    sharded = chunks.select(
        "length",
        pmod(shuffle_key, lit(shard_count)).alias("shard"),
        shuffle_key.alias("lot"),
        struct("*").alias("piece"),
    )
    shard_sizes, _ = scratch.materialize_with_count(
        sharded.groupBy("length", "shard").agg(count("*").alias("size"))
    )
    bucket_offset = lit(0).cast("bigint")
    for length, bucket_size in (
        shard_sizes.groupBy("length").agg(F.sum("size")).collect()
    ):
        bucket_offset += when(col("length") < length, bucket_size).otherwise(0)

    index_in_shard = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("lot", "piece"))
        - 1
    )
    return (
        sharded.join(
            with_running_total(
                shard_sizes, ["length"], "shard", "size", "through_shard"
            ),
            ["length", "shard"],
        )
        .withColumn("in_bucket", col("through_shard") - col("size") + index_in_shard)
        .select(
            "piece.*",
            (bucket_offset + col("in_bucket")).alias("sequence_id"),
            lit(0).cast("bigint").alias("offset"),
            expr(f"in_bucket div greatest({batch_tokens} div length, 1)").alias(
                "batch"
            ),
        )
    )


def _split_documents(
    docs: pa.RecordBatch, tokenizer_file: str, max_length: int, end_id: int
) -> list:
    ids, doc_offsets = tokens.encode(docs["text"], tokenizer_file)
    ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
    doc_tokens = np.diff(doc_offsets) + 1
    powers = max_length >> np.arange(max_length.bit_length())
    chunk_counts = doc_tokens[:, None] // powers
    chunk_counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(powers, len(docs)), chunk_counts.ravel())
    doc_indices = owners(lengths_to_offsets(chunk_counts.sum(axis=1)))
    chunk_offsets = lengths_to_offsets(lengths)
    buffers = [None, pa.py_buffer(ids.itemsize * chunk_offsets), pa.py_buffer(ids)]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return [
        docs["doc_id"].take(doc_indices),
        chunk_offsets[:-1] - lengths_to_offsets(doc_tokens)[doc_indices],
        lengths,
        doc_tokens[doc_indices],
        packed_ids,
    ]
