"""Approximate nearest neighbour search using multiprobe cross-polytope LSH, with exact distance reranking.

The hash tables are partitioned into cells of adjacent buckets. A query's probes mostly differ only in their last
hash, so the query is shuffled once per probed cell, with one byte per probed bucket in that cell. The number of
probes required depends on the data, so it is tuned against a brute-force search on a sample.

Learned embeddings often lie in a narrow cone, which would fill only a few buckets. Vectors are therefore centred
before hashing, which does not affect distances.

Vectors that are null or zero, contain a null or non-finite component, or have a null id are ignored. Shorter vectors
are zero-padded. Rows with the same id are deduplicated if equal, and otherwise treated as alternatives for that id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    exists,
    explode,
    forall,
    lit,
    pmod,
    xxhash64,
)

from linkmill.llm.arrays import (
    lengths_to_offsets,
    owners,
    positions_in_lists,
    find_run_offsets,
)
from linkmill.llm.batches import map_batches, map_groups
from linkmill.llm.cross_polytope import CrossPolytopeHash
from linkmill.operators.ranking import top_per_group
from linkmill.operators.skew import Tiling, count_rows_by_key
from linkmill.sources import scratch

# A cell holds up to 2 ** CELL_BITS buckets that share their first hash. It is split into tiles if it has more than
# TILE_ROWS queries or vectors per TILE_BUCKETS buckets.
CELL_BITS = 6
TILE_ROWS = 512
TILE_BUCKETS = 3
RERANK_BATCH_BYTES = 16 << 20

# Approximate number of probes or component differences that a task holds in memory at a time.
VALUES_AT_ONCE = 1 << 20

_PAIRS = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Index:
    """LSH index of all valid vectors, stored as ``rows`` of ``vec_id``, ``embedding`` and ``buckets`` (one per table).

    ``recall`` is the recall measured on the sample when probing ``probes`` buckets per table.
    """

    rows: DataFrame
    hasher: CrossPolytopeHash
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    *,
    neighbours: int = 10,
    recall: float = 0.97,
    tables: int = 8,
    bucket_rows: int = 64,
    sample_rows: int = 256,
    seed: int = 0,
) -> Index:
    """Index every valid row of ``vectors`` (``vec_id``, ``embedding``) in buckets of about ``bucket_rows`` rows.

    The probe count is the smallest that achieves the target ``recall`` on a hash-based sample of at most
    ``sample_rows`` vectors, measured against their exact ``neighbours`` nearest among all rows. The same sample
    is used to compute the centre. Only the sample and its neighbours are collected to the driver.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    count, max_length = valid_vectors.agg(
        count_distinct("vec_id"), coalesce(F.max(F.size("embedding")), lit(1))
    ).first()
    dimension = 1 << (max_length - 1).bit_length()
    bits = max(dimension.bit_length(), int(math.log2(max(count / bucket_rows, 1))))
    sample_hash = xxhash64(lit(seed), "vec_id")
    sample_pool = valid_vectors.filter(
        pmod(sample_hash, lit(max(1, count // (2 * sample_rows)))) == 0
    ).distinct()
    sample = sample_pool.orderBy(sample_hash).limit(sample_rows).toArrow()

    hasher = CrossPolytopeHash(
        dimension, tables, bits, seed, _compute_median_vector(sample, dimension)
    )
    rows, _ = scratch.materialize_with_count(
        _with_buckets(valid_vectors.distinct(), hasher, 1)
    )
    ground_truth = exact_neighbours(rows, sample, neighbours)
    true_neighbours = (
        rows.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "buckets")
        .collect()
    )
    return Index(
        rows, hasher, *_fit_probes(hasher, sample, true_neighbours, min(recall, 1))
    )


def search(index: Index, queries: DataFrame, count: int = 10) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each valid row of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision Euclidean distance.
    Ties are broken by the smaller id, and a query never matches its own id. Queries with too few results are
    retried with more probes, so fewer than ``count`` rows are returned only if the index is exhausted.
    """
    # Identical vectors tie for every query, so only the first count + 1 can ever appear in a result.
    entries, _ = scratch.materialize_with_count(
        top_per_group(index.rows, ["embedding"], ["vec_id"], count + 1, "copy")
    )
    pending = _filter_valid_vectors(queries)
    probes = index.probes
    completed_results = []
    while True:
        probing, _ = scratch.materialize_with_count(
            _with_buckets(pending, index.hasher, probes)
        )
        results, _ = scratch.materialize_with_count(
            _rank_neighbours(
                _score_candidates(probing, entries, index.hasher, count), count
            )
        )
        completed_ids = results.filter(col("rank") == count).select("query_id")
        pending = probing.join(
            completed_ids.toDF("vec_id"), "vec_id", "left_anti"
        ).drop("buckets")
        if probes >= 1 << index.hasher.bits or pending.isEmpty():
            return reduce(DataFrame.unionByName, completed_results, results)
        completed_results.append(results.join(completed_ids, "query_id", "left_semi"))
        probes *= 8


def exact_neighbours(
    vectors: DataFrame, queries: pa.Table, count: int = 10
) -> DataFrame:
    """Run a brute-force equivalent of :func:`search` over all vectors, for a small local table of valid queries."""
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries)

    def search_batch(batch: pa.RecordBatch) -> tuple:
        query_embeddings = broadcast_queries.value["embedding"].combine_chunks()
        width = max(
            _max_list_length(query_embeddings), _max_list_length(batch["embedding"])
        )
        matrices = _to_matrix(query_embeddings, width), _to_matrix(
            batch["embedding"], width
        )
        return _find_nearest(
            broadcast_queries.value["vec_id"].to_numpy(),
            batch["vec_id"].to_numpy(),
            *matrices,
            count,
        )

    return _rank_neighbours(
        map_batches(_filter_valid_vectors(vectors), search_batch, _PAIRS), count
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("bigint"), "embedding")


def _max_list_length(list_array: pa.Array) -> int:
    return int(list_array.value_lengths().to_numpy().max(initial=1))


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding or truncating each row to ``width``."""
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width).astype(float)
    offsets = lengths_to_offsets(lengths)
    matrix = np.zeros((len(embeddings), max(width, lengths.max())))
    matrix[owners(offsets), positions_in_lists(offsets)] = values
    return matrix[:, :width]


def _compute_median_vector(
    sample: pa.Table, dimension: int
) -> tuple[float, ...] | float:
    """Return the component-wise median of the distinct vectors, which is robust to outliers and duplicates."""
    if not len(sample):
        return 0.0
    vectors = np.unique(
        _to_matrix(sample["embedding"].combine_chunks(), dimension), axis=0
    )
    return tuple(np.median(vectors, axis=0).tolist())


def _with_buckets(
    vectors: DataFrame, hasher: CrossPolytopeHash, probes: int
) -> DataFrame:
    """Add a ``buckets`` column with each vector's first ``probes`` buckets in every table."""

    def assign_buckets(batch: pa.RecordBatch) -> list:
        buckets = hasher.probes(
            _to_matrix(batch["embedding"], hasher.dimension), probes
        )
        return [
            *batch.columns,
            pa.FixedSizeListArray.from_arrays(buckets.ravel(), buckets[0].size),
        ]

    ddl = f"vec_id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}, buckets array<bigint>"
    rows_per_batch = VALUES_AT_ONCE // max(hasher.tables * probes, 2 * hasher.dimension)
    return map_batches(
        vectors, assign_buckets, ddl, max_bytes=4 * hasher.dimension * rows_per_batch
    )


def _fit_probes(
    hasher: CrossPolytopeHash, sample: pa.Table, true_neighbours: list, recall: float
) -> tuple[int, float]:
    """Return the probes per table needed to reach ``recall`` on ``true_neighbours``, and the recall achieved."""
    if not true_neighbours:
        return 1, 1.0
    row_by_id = {vec_id: row for row, vec_id in enumerate(sample["vec_id"].to_pylist())}
    vectors = _to_matrix(sample["embedding"].combine_chunks(), hasher.dimension)
    query_rows = np.array([row_by_id[row.query_id] for row in true_neighbours])
    buckets = np.array([row.buckets for row in true_neighbours])
    probes_needed = np.full(len(true_neighbours), np.inf)
    probe_limit = 16
    min_hits = max(1, math.ceil(recall * len(true_neighbours)))
    while np.isfinite(probes_needed).sum() < min_hits:
        probe_limit *= 4
        pending_rows = np.unique(query_rows[np.isinf(probes_needed)])
        chunk_size = max(1, VALUES_AT_ONCE // (probe_limit * hasher.tables))
        for rows in (
            pending_rows[start : start + chunk_size]
            for start in range(0, len(pending_rows), chunk_size)
        ):
            for row, probed_buckets in zip(
                rows, hasher.probes(vectors[rows], probe_limit)
            ):
                hits = (probed_buckets == buckets[query_rows == row, :, None]).any(
                    axis=1
                )
                probes_needed[query_rows == row] = np.where(
                    hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
                )
    probes = int(np.sort(probes_needed)[min_hits - 1])
    return probes, float((probes_needed <= probes).mean())


def _score_candidates(
    probing: DataFrame, entries: DataFrame, hasher: CrossPolytopeHash, count: int
) -> DataFrame:
    """Return scored candidate pairs that include each query's nearest neighbours within its probed buckets."""
    cell_size = 1 << min(CELL_BITS, hasher.bits - hasher.dimension.bit_length())
    embedding_type = probing.schema["embedding"].dataType.simpleString()
    ddl = (
        f"vec_id bigint, embedding {embedding_type}, cell bigint, slots array<tinyint>"
    )
    probes = map_batches(
        probing,
        partial(_group_probes_by_cell, size=cell_size),
        ddl,
        8 * VALUES_AT_ONCE // hasher.dimension,
    )
    postings = entries.withColumn("bucket", explode("buckets")).selectExpr(
        "vec_id",
        "embedding",
        f"bucket div {cell_size} AS cell",
        f"array(tinyint(bucket % {cell_size})) AS slots",
    )
    tiling = Tiling(
        ["cell"],
        1,
        count_rows_by_key(probes, postings, ["cell"]),
        TILE_ROWS * math.ceil(cell_size / TILE_BUCKETS),
    )
    query_tiles = tiling.left_tiles(probes, "vec_id").withColumn("is_query", lit(True))
    vector_tiles = tiling.right_tiles(postings, "vec_id").withColumn(
        "is_query", lit(False)
    )
    tiles = (
        query_tiles.union(vector_tiles)
        .withColumn("tile", xxhash64(*tiling.keys))
        .drop("cell")
    )
    return map_groups(
        tiles, "tile", partial(_rerank, count=count), _PAIRS, RERANK_BATCH_BYTES
    )


def _group_probes_by_cell(probing: pa.RecordBatch, size: int) -> list:
    """Return one row per query and probed cell of ``size`` buckets, with the probed bucket positions as ``slots``."""
    buckets = np.sort(probing["buckets"].flatten().to_numpy().reshape(len(probing), -1))
    rows = np.repeat(np.arange(len(buckets)), buckets.shape[1])
    cells, slots = np.divmod(buckets.ravel(), size)
    offsets = find_run_offsets(rows, cells)
    slot_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), slots.astype(np.int8)
    )
    return [
        *probing.select(["vec_id", "embedding"]).take(rows[offsets[:-1]]).columns,
        cells[offsets[:-1]],
        slot_lists,
    ]


def _rerank(tiles: pa.RecordBatch, count: int) -> tuple:
    ids = tiles["vec_id"].to_numpy()
    vectors = _to_matrix(tiles["embedding"], _max_list_length(tiles["embedding"]))
    results, buffered_count = [(ids[:0], ids[:0], np.empty(0))], 0

    def merge_top_k() -> tuple:
        return _top_k_per_query(*map(np.concatenate, zip(*results)), count)

    for query_rows, vector_rows in _iter_bucket_batches(tiles):
        results.append(
            _find_nearest(
                ids[query_rows],
                ids[vector_rows],
                vectors[query_rows],
                vectors[vector_rows],
                count,
            )
        )
        buffered_count += len(query_rows) * count
        if buffered_count > VALUES_AT_ONCE:
            results, buffered_count = [merge_top_k()], 0
    return merge_top_k()


def _iter_bucket_batches(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and vector row indices for each bucket of each tile, in chunks of up to ~VALUES_AT_ONCE pairs."""
    rows = owners(lengths_to_offsets(tiles["slots"].value_lengths().to_numpy()))
    buckets = (
        owners(find_run_offsets(tiles["tile"].to_numpy()))[rows] << CELL_BITS
    ) | tiles["slots"].flatten().to_numpy()
    order = np.argsort(buckets)
    is_query = tiles["is_query"].to_numpy(zero_copy_only=False)
    for members in np.split(rows[order], find_run_offsets(buckets[order])[1:-1]):
        query_rows, vector_rows = (
            members[is_query[members]],
            members[~is_query[members]],
        )
        if len(vector_rows):
            chunk_size = max(1, VALUES_AT_ONCE // len(vector_rows))
            yield from (
                (query_rows[start : start + chunk_size], vector_rows)
                for start in range(0, len(query_rows), chunk_size)
            )


def _find_nearest(
    query_ids: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> tuple:
    """Return each query's nearest vectors. A matrix product selects candidates, with a tolerance for rounding error."""
    squared_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
    approx_sq_distances = squared_norms - 2 * queries @ vectors.T
    tolerance = 1e-12 * squared_norms
    is_candidate = query_ids[:, None] != ids
    shortlist_size = count + len(ids) - len(set(ids.tolist()))
    if shortlist_size < len(ids):
        cutoff = np.partition(
            np.where(is_candidate, approx_sq_distances + tolerance, np.inf),
            shortlist_size - 1,
            axis=1,
        )[:, [shortlist_size - 1]]
        is_candidate &= ~(approx_sq_distances - tolerance > cutoff)
    rows, columns = np.nonzero(is_candidate)
    scores = np.empty(len(rows))
    chunk_size = max(1, VALUES_AT_ONCE // queries.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ):
        scores[chunk] = np.sqrt(
            ((queries[rows[chunk]] - vectors[columns[chunk]]) ** 2).sum(axis=1)
        )
    return _top_k_per_query(query_ids[rows], ids[columns], scores, count)


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple:
    """Deduplicate (query, vector) pairs and keep the ``count`` lowest-scoring vectors for each query."""
    order = np.lexsort((scores, ids, query_ids))
    order = order[find_run_offsets(query_ids[order], ids[order])[:-1]]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    order = order[positions_in_lists(find_run_offsets(query_ids[order])) < count]
    return query_ids[order], ids[order], scores[order]


def _rank_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    deduplicated = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_per_group(
        deduplicated, ["query_id"], ["score", "vec_id"], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
