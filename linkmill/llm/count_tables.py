"""Hash-partitioned n-gram count tables and the join used to look up counts.

An n-gram is identified by its ``order`` and a 64-bit hash key, and each ``shard`` covers a range of keys. One row per
n-gram would be many times larger than the text, so a single row stores all distinct ``keys`` and their ``counts`` for
one ``block`` of documents in one shard. The ``totals`` are returned in the same order, without the keys.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkmill.llm.arrays import find_run_offsets
from linkmill.llm.batches import apply_to_groups
from linkmill.sources import scratch

COUNTS_SCHEMA = "block int, order int, shard int, keys array<bigint>, counts array<int>"
_TOTALS_SCHEMA = "block int, order int, shard int, totals array<bigint>"


def split_by_shard(
    keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> list[pa.Array]:
    """Range-partition distinct, ascending keys and return the ``shard``, ``keys`` and ``counts`` columns."""
    shard = ((keys >> 32) + (1 << 31)) * num_shards >> 32
    offsets = find_run_offsets(shard)
    return [
        pa.array(shard[offsets[:-1]]),
        *(pa.ListArray.from_arrays(offsets, values) for values in (keys, counts)),
    ]


def leave_one_out_totals(
    counts_df: DataFrame, num_shards: int, passes: int
) -> DataFrame:
    """For each row with a non-null block, sum its keys' counts over all other rows into ``totals``.

    Shards are aggregated in multiple passes, so only a fraction of the shuffle data is on disk at any time.
    """
    pass_results = []
    for pass_idx in range(min(passes, num_shards)):
        pass_df = counts_df.filter(f"shard % {passes} = {pass_idx}").withColumn(
            "task", expr(f"int(shard DIV {passes})")
        )
        shard_groups = pass_df.repartitionById(
            len(range(pass_idx, num_shards, passes)), "task"
        ).groupBy("task", "order")
        with scratch.shuffles_released(counts_df.sparkSession):
            totals_df, _ = scratch.materialize_with_count(
                apply_to_groups(
                    shard_groups, _compute_shard_totals, _TOTALS_SCHEMA
                ).filter("block IS NOT NULL")
            )
        pass_results.append(totals_df)
    return reduce(DataFrame.union, pass_results)


def _compute_shard_totals(shard: pa.Table) -> list:
    key_lists = shard["keys"].combine_chunks()
    keys = key_lists.flatten().to_numpy()
    counts = shard["counts"].combine_chunks().flatten().to_numpy()
    sort_indices = np.argsort(keys)
    run_offsets = find_run_offsets(keys[sort_indices])
    totals = np.empty(len(keys), np.int64)
    totals[sort_indices] = np.repeat(
        np.add.reduceat(counts[sort_indices], run_offsets[:-1], dtype=np.int64),
        np.diff(run_offsets),
    )
    id_cols = (shard[name].combine_chunks() for name in ("block", "order", "shard"))
    return [*id_cols, pa.ListArray.from_arrays(key_lists.offsets, totals - counts)]
