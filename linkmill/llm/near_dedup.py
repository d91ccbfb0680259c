"""Near-duplicate document clustering using MinHash LSH and odd sketches.

1. Documents with identical shingle sets are collapsed into a single node.
2. LSH banding hashes similar sets into the same buckets. Each member is compared with its bucket's centre.
3. If a bucket's members still span several components, they are compared pairwise, in tiles. Members with too
   many unique shingles to reach the similarity threshold are pruned before this step.

Candidate pairs are filtered by sketch distance, and every edge is verified on the full shingle sets. The cost of a
cluster of edited copies is therefore linear in its size, while similar members of a bucket still end up in the same
component. Only members just below the threshold with almost no unique shingles are compared with the whole cluster.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from linkmill.llm.arrays import ranks, find_run_offsets
from linkmill.llm.batches import map_batches, map_groups
from linkmill.llm.documents import select_texts
from linkmill.llm.odd_sketch import SignatureScheme
from linkmill.operators.components import connected_components
from linkmill.operators.ranking import top_per_group
from linkmill.operators.skew import salted_join, salted_lookup
from linkmill.sources import scratch

# Target weight of one side of a tile. A document's weight is its shingle count plus DOCUMENT_WEIGHT.
TILE_WEIGHT = 250_000
DOCUMENT_WEIGHT = 1_000

# Number of 64-bit words per chunk when intersecting shingle bitmaps.
WORDS_AT_ONCE = 1 << 20

_SIGNATURES = "doc_id bigint, n_shingles bigint, set_id binary, buckets array<bigint>, sketch array<bigint>"


def near_duplicate_groups(
    docs: DataFrame, scheme: SignatureScheme = SignatureScheme()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's connected component of the similarity graph, and the
    document with that id is kept. Text is split on ASCII whitespace with A-Z lowercased; shingles are compared
    by their 64-bit hashes.

    Null or blank text has no shingles and is never matched. Documents with a null id are never matched either;
    they get a null component and are kept. Rows with the same id and text get the same result.
    """
    signatures, _ = scratch.materialize_with_count(
        map_batches(
            select_texts(docs), partial(_compute_signatures, scheme=scheme), _SIGNATURES
        )
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    eligible = signatures.filter(is_eligible)
    # Materialize the nodes so that their generated ids stay stable.
    nodes, _ = scratch.materialize_with_count(
        eligible.groupBy("set_id")
        .agg(
            F.min(struct("doc_id", "buckets", "sketch")).alias("first"),
            count("*").alias("copies"),
        )
        .select(
            monotonically_increasing_id().alias("node"), "set_id", "copies", "first.*"
        )
    )
    members, profiles = _bucket_members(docs, nodes, scheme)
    centre_edges, remaining_members = _link_to_centres(members, profiles, scheme)
    components, _ = scratch.materialize_with_count(connected_components(centre_edges))
    extra_edges, extra_edge_count = scratch.materialize_with_count(
        _link_groups(remaining_members, components, profiles, scheme)
    )
    if extra_edge_count:
        components = connected_components(components.union(extra_edges))

    linked_nodes, _ = scratch.materialize_with_count(
        components.join(nodes.select("node", "doc_id"), "node")
    )
    min_doc_ids = linked_nodes.groupBy("component").agg(
        F.min("doc_id").alias("earliest"), count("*").alias("key_rows")
    )
    min_id_by_node = salted_join(linked_nodes, min_doc_ids, "component", "node").select(
        "node", "earliest"
    )
    min_id_by_set = (
        nodes.join(min_id_by_node, "node", "left")
        .filter("copies > 1 OR earliest IS NOT NULL")
        .selectExpr(
            "set_id", "coalesce(earliest, doc_id) AS earliest", "copies AS key_rows"
        )
    )
    return (
        salted_join(
            eligible.select("doc_id", "n_shingles", "set_id"),
            min_id_by_set,
            "set_id",
            "doc_id",
            "left",
        )
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(earliest, doc_id) AS component_id"
        )
        .union(
            signatures.filter(~is_eligible).selectExpr(
                "doc_id", "n_shingles", "doc_id AS component_id"
            )
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: SignatureScheme = SignatureScheme()
) -> DataFrame:
    """Return the documents kept by :func:`near_duplicate_groups`, with all columns and one row per id.

    All rows with a null id are retained.
    """
    kept_ids = near_duplicate_groups(docs, scheme).filter("kept").select("doc_id")
    kept_rows = docs.select("doc_id", struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    deduplicated = top_per_group(
        kept_rows, ["doc_id"], [xxhash64("row.text")], 1, "place"
    ).select("row.*")
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _compute_signatures(docs: pa.RecordBatch, scheme: SignatureScheme) -> list:
    shingle_sets = scheme.shingle_sets(docs["text"])
    minhashes = scheme.minhashes(shingle_sets)
    matrices = scheme.band_keys(minhashes), scheme.sketches(minhashes)
    list_arrays = [
        pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
        for matrix in matrices
    ]
    return [
        docs["doc_id"],
        list(map(len, shingle_sets)),
        list(map(xxhash.xxh3_128_digest, shingle_sets)),
        *list_arrays,
    ]


def _extract_node_shingles(docs: pa.RecordBatch, scheme: SignatureScheme) -> list:
    """Return the ``shingles`` of each ``node``. Document ids may repeat, so only rows matching ``set_id`` are used."""
    rows = zip(
        docs["node"].to_pylist(),
        docs["set_id"].to_pylist(),
        scheme.shingle_sets(docs["text"]),
    )
    shingles_by_node = {
        node: shingles
        for node, set_id, shingles in rows
        if xxhash.xxh3_128_digest(shingles) == set_id
    }
    return [
        list(shingles_by_node),
        [shingles.view(np.int64) for shingles in shingles_by_node.values()],
    ]


def _bucket_members(
    docs: DataFrame, nodes: DataFrame, scheme: SignatureScheme
) -> tuple[DataFrame, DataFrame]:
    """Return the (``bucket``, ``node``) rows of buckets with multiple nodes, and a profile for each such node.

    A profile holds the node's ``sketch``, ``shingles`` and ``company`` (the total size of its shared buckets).
    """
    postings = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(count("*").alias("key_rows"))
        .filter("key_rows > 1")
    )
    members, _ = scratch.materialize_with_count(
        salted_join(postings, shared_buckets, "bucket", "node")
    )
    candidate_nodes = (
        members.groupBy("node")
        .agg(F.sum("key_rows").alias("company"))
        .join(nodes, "node")
    )
    texts = (
        select_texts(docs)
        .join(candidate_nodes.select("doc_id", "node", "set_id"), "doc_id")
        .distinct()
    )
    shingle_sets = map_batches(
        texts,
        partial(_extract_node_shingles, scheme=scheme),
        "node bigint, shingles array<bigint>",
    )
    profiles, _ = scratch.materialize_with_count(
        shingle_sets.join(candidate_nodes, "node").selectExpr(
            "node",
            "company",
            "sketch",
            "shingles",
            "bigint(size(shingles)) AS n_shingles",
        )
    )
    return members.select("bucket", "node"), profiles


def _link_to_centres(
    members: DataFrame, profiles: DataFrame, scheme: SignatureScheme
) -> tuple[DataFrame, DataFrame]:
    """Return the verified edges from members to their bucket's centre, and the members left to compare pairwise.

    The centre is the member with the highest ``company``, which in a cluster of edited copies is the original text.
    """
    member_sketches = members.join(profiles.select("node", "company", "sketch"), "node")
    centres = member_sketches.groupBy("bucket").agg(
        F.max(struct("company", "node", "sketch")).alias("centre"),
        count("*").alias("key_rows"),
    )
    is_close = (
        scheme.distance(col("sketch"), col("centre.sketch")) <= scheme.max_distance
    )
    centre_pairs, _ = scratch.materialize_with_count(
        salted_join(member_sketches, centres, "bucket", "node")
        .filter("node != centre.node")
        .select(
            "bucket",
            "node",
            "key_rows",
            col("centre.node").alias("other"),
            is_close.alias("is_close"),
        )
    )
    pairs = centre_pairs.filter("is_close").select("node", "other").distinct()
    pairs = salted_lookup(
        pairs,
        profiles.selectExpr("node AS other", "shingles AS other_shingles"),
        "other",
        "node",
    )
    intersection_size = size(array_intersect("shingles", "other_shingles")).cast(
        "bigint"
    )
    edges = (
        pairs.join(profiles, "node")
        .filter(
            scheme.reaches(
                intersection_size, col("n_shingles") + size("other_shingles")
            )
        )
        .select("node", "other")
    )
    return edges, centre_pairs.filter("key_rows > 2").select("bucket", "node")


def _link_groups(
    members: DataFrame,
    components: DataFrame,
    profiles: DataFrame,
    scheme: SignatureScheme,
) -> DataFrame:
    """Return enough edges between ``component`` ids to connect all similar members of each bucket."""
    labelled = members.join(components, "node", "left").join(
        profiles.select("node", "n_shingles"), "node"
    )
    labelled = labelled.selectExpr(
        "bucket", "node", "n_shingles", "coalesce(component, node) AS component"
    )
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(
            expr("min(component) != max(component) AS is_mixed"),
            F.min("n_shingles").alias("smallest"),
            count("*").alias("key_rows"),
        )
        .filter("is_mixed")
    )
    mixed_members, _ = scratch.materialize_with_count(
        salted_join(labelled, mixed_buckets, "bucket", "node")
    )

    unique_shingle_counts = (
        profiles.join(mixed_members.select("node").distinct(), "node")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    # Similarity upper bound: unique shingles cannot overlap, and the other set is at least the bucket's minimum size.
    max_overlap = col("n_shingles") - coalesce("private", lit(0))
    candidates, candidate_count = scratch.materialize_with_count(
        mixed_members.join(unique_shingle_counts, "node", "left")
        .filter(
            scheme.reaches(
                max_overlap, col("n_shingles") + greatest("smallest", max_overlap)
            )
        )
        .select(
            "bucket", "node", "component", "n_shingles", max_overlap.alias("sharable")
        )
    )
    if not candidate_count:
        return candidates.select("node", "component")
    tiled = _tiled(candidates).join(
        profiles.select("node", "sketch", "shingles"), "node"
    )
    compare = partial(_compare_tiles, scheme=scheme)
    return map_groups(
        tiled.selectExpr("* EXCEPT (tiles)", "inline(tiles)"),
        "tile",
        compare,
        "a bigint, b bigint",
    )


def _tiled(members: DataFrame) -> DataFrame:
    """Assign ``tiles`` so that members outside a bucket's largest component are paired with all of its members."""
    weights = members.groupBy("bucket", "component").agg(
        F.sum(col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
        count("*").alias("nodes"),
    )
    grids = weights.groupBy("bucket").agg(
        expr("max(struct(weight, component)).component AS largest"),
        expr(f"ceil((sum(weight) - max(weight)) / {TILE_WEIGHT}) AS grid_rows"),
        expr(f"ceil(sum(weight) / {TILE_WEIGHT}) AS grid_columns"),
        F.sum("nodes").alias("key_rows"),
    )
    row_tiles_sql = """transform(sequence(0, grid_columns - 1), c ->
        struct(xxhash64(bucket, pmod(xxhash64(node), grid_rows), c) AS tile, true AS is_probe))"""
    column_tiles_sql = """transform(sequence(0, grid_rows - 1), r ->
        struct(xxhash64(bucket, r, pmod(xxhash64(node), grid_columns)) AS tile, false AS is_probe))"""
    return salted_join(
        members, grids.filter("grid_rows > 0"), "bucket", "node"
    ).selectExpr(
        "node",
        "component",
        "n_shingles",
        "sharable",
        f"if(component = largest, {column_tiles_sql}, concat({column_tiles_sql}, {row_tiles_sql})) AS tiles",
    )


def _compare_tiles(members: pa.RecordBatch, scheme: SignatureScheme) -> list:
    """Return a union-find forest over the verified component pairs, skipping pairs that are already connected."""
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component, component)) != component:
            parents[component] = parents.get(parent, parent)
            component = parents[component]
        return component

    for start, end in pairwise(find_run_offsets(members["tile"].to_numpy())):
        for pair in _find_similar_groups(members[start:end], scheme):
            low, high = sorted(map(find_root, pair))
            if low != high:
                parents[high] = low
    return [list(parents), list(parents.values())]


def _find_similar_groups(
    tile: pa.RecordBatch, scheme: SignatureScheme
) -> Iterator[tuple[int, int]]:
    """Yield pairs of different components where a probe and another member pass the sketch and Jaccard checks."""
    components, sizes, max_overlap = (
        tile[name].to_numpy() for name in ("component", "n_shingles", "sharable")
    )
    is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
    probes = np.flatnonzero(is_probe)[:, None]
    targets = np.flatnonzero(~is_probe)
    sketches = (
        tile["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
    )
    rows, columns = np.nonzero(
        (components[probes] != components[targets])
        & (
            np.bitwise_count(sketches[probes] ^ sketches[targets]).sum(axis=2)
            <= scheme.max_distance
        )
        & scheme.reaches(
            np.minimum(max_overlap[probes], max_overlap[targets]),
            sizes[probes] + sizes[targets],
        )
    )
    if not len(rows):
        return
    bitmaps = _to_bitmaps(tile["shingles"])
    chunk_size = max(1, WORDS_AT_ONCE // bitmaps.shape[1])
    for start in range(0, len(rows), chunk_size):
        a = probes[rows[start : start + chunk_size], 0]
        b = targets[columns[start : start + chunk_size]]
        intersection_sizes = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = scheme.reaches(intersection_sizes, sizes[a] + sizes[b])
        yield from set(
            zip(components[a[is_similar]].tolist(), components[b[is_similar]].tolist())
        )


def _to_bitmaps(shingle_sets: pa.Array) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per distinct shingle across all sets."""
    bit_indices = ranks(shingle_sets.flatten().to_numpy())
    bitmaps = np.zeros((len(shingle_sets), bit_indices.max() // 64 + 1), np.uint64)
    word_indices = (
        np.repeat(
            np.arange(len(shingle_sets)) * bitmaps.shape[1],
            shingle_sets.value_lengths(),
        )
        + bit_indices // 64
    )
    np.add.at(
        bitmaps.ravel(),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps
