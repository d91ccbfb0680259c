import math
from dataclasses import replace

import numpy as np
import pytest

from linkmill.llm import neighbours
from linkmill.llm.cross_polytope import CrossPolytopeHash, hadamard
from tests.llm.corpora import table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (-1, None),
    (-2, []),
    (-3, [0.0, -0.0]),
    (-4, [1.0, None]),
    (-5, [math.nan]),
    (-6, [1.0, -math.inf]),
]


def brute_force_neighbours(vectors, query_ids, count=10):
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:count], 1)
        ]
    return rows


def test_hadamard_transform_matches_orthonormal_sylvester_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / math.sqrt(8)
    )


def test_probes_start_at_query_bucket_ignore_scale_and_cover_all_buckets():
    hasher = CrossPolytopeHash(dimension=8, tables=3, bits=6)
    vectors = np.random.default_rng(0).normal(size=(20, 8))
    all_probes = hasher.probes(vectors, 1_000)
    assert (np.sort(all_probes.reshape(20, -1)) == np.arange(3 * 64)).all()
    assert (hasher.probes(7 * vectors, 1) == all_probes[:, :, :1]).all()
    assert (hasher.probes(vectors, 9) == all_probes[:, :, :9]).all()


def test_search_meets_recall_target_with_few_probes_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 40)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 24))[rng.integers(60, size=3_000)] + 0.5 * rng.normal(
        size=(3_000, 24)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, [*vectors.items(), *INVALID_VECTORS], VECTOR_SCHEMA)
    index = neighbours.build_index(vectors_df, bucket_rows=8)
    actual = sorted(
        neighbours.search(
            index, vectors_df.filter("vec_id % 20 = 0 OR vec_id < 0")
        ).collect()
    )

    expected = brute_force_neighbours(vectors, range(0, 3_000, 20))
    assert (
        index.rows.count() == 3_000
        and index.recall >= 0.97
        and index.probes < 0.05 * 2**index.hasher.bits
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {(q, n) for q, _, n, _ in actual} & {(q, n) for q, _, n, _ in expected}
    ) >= 0.9 * len(expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert [row.score for row in actual] == pytest.approx(
        [math.dist(vectors[q], vectors[n]) for q, _, n, _ in actual]
    )
    assert [row for row in actual if row.query_id % 3 == 0] == [
        row for row in expected if row[0] % 3 == 0
    ]


def test_centring_avoids_bucket_skew_for_narrow_cone_with_outlier(spark):
    points = 50 + np.random.default_rng(3).normal(size=(2_000, 16))
    points[1] = -1e9
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, list(vectors.items()), VECTOR_SCHEMA)
    index = neighbours.build_index(vectors_df, bucket_rows=8, sample_rows=2_000)
    actual = neighbours.search(index, vectors_df.filter("vec_id % 20 = 0")).collect()

    def get_max_bucket_fraction(hasher):
        return np.unique(hasher.probes(points, 1), return_counts=True)[1].max() / len(
            points
        )

    expected = brute_force_neighbours(vectors, range(0, 2_000, 20))
    assert (
        get_max_bucket_fraction(index.hasher) < 0.03
        and get_max_bucket_fraction(replace(index.hasher, centre=0.0)) > 0.9
    )
    assert len(
        {(q, n) for q, _, n, _ in actual} & {(q, n) for q, _, n, _ in expected}
    ) >= 0.9 * len(expected)


def test_search_matches_brute_force_over_probed_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 2)
    points = np.random.default_rng(2).normal(size=(2_100, 8))
    vectors_df = table(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    index = replace(
        neighbours.build_index(vectors_df, tables=2, bucket_rows=1), probes=12
    )
    actual = sorted(
        neighbours.search(
            index, vectors_df.filter("vec_id % 50 = 0"), count=5
        ).collect()
    )

    assigned_buckets = index.hasher.probes(points, 1)
    probed_buckets = index.hasher.probes(points, index.probes)
    expected = []
    for query_id in range(0, len(points), 50):
        candidate_ids = np.flatnonzero(
            np.isin(assigned_buckets, probed_buckets[query_id]).any(axis=(1, 2))
        )
        expected += brute_force_neighbours(
            dict(zip(candidate_ids.tolist(), points[candidate_ids])),
            [query_id],
            count=5,
        )
    assert actual == [pytest.approx(row) for row in expected]


def test_search_expands_probes_when_candidates_are_insufficient(spark):
    vectors = {
        0: [1.0, 0.0, 0.0],
        1: [-1.0, 0.0, 0.0],
        2: [0.0, 50.0, 0.0],
        3: [0.0, 0.0, -1e-3],
    }
    vectors_df = table(
        spark,
        [(0, [1.0]), *list(vectors.items())[1:] * 2, (None, [1.0]), *INVALID_VECTORS],
        VECTOR_SCHEMA,
    )
    result_df = neighbours.search(
        replace(neighbours.build_index(vectors_df), probes=1), vectors_df
    )
    assert sorted(result_df.collect()) == [
        pytest.approx(row) for row in brute_force_neighbours(vectors, vectors)
    ]


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = table(spark, [], VECTOR_SCHEMA)
    assert (
        neighbours.search(neighbours.build_index(vectors_df), vectors_df).collect()
        == []
    )
