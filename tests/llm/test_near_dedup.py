import random
from itertools import combinations

import numpy as np
import pytest

from linkmill.llm import near_dedup
from linkmill.llm.odd_sketch import SignatureScheme
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    as_multiset,
    replace_words,
    make_edge_case_rows,
    generate_words,
    table,
    words_of,
)


def brute_force_clusters(rows, size, threshold_pct):
    def get_shingles(text):
        words = [word.encode().lower() for word in words_of(text)]
        return frozenset(
            tuple(words[n : n + size])
            for n in range(max(len(words) - size + 1, 1))
            if words
        )

    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    cluster_ids = {}
    for doc_id, shingles in doc_shingles:
        if shingles and doc_id is not None:
            cluster_ids[shingles] = min(doc_id, cluster_ids.get(shingles, doc_id))
    for a, b in combinations(list(cluster_ids), 2):
        if cluster_ids[a] != cluster_ids[b] and 100 * len(a & b) >= threshold_pct * len(
            a | b
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                key: low if label == high else label
                for key, label in cluster_ids.items()
            }
    labelled = [
        (
            doc_id,
            len(shingles),
            doc_id if doc_id is None else cluster_ids.get(shingles, doc_id),
        )
        for doc_id, shingles in doc_shingles
    ]
    return [
        (doc_id, count, label, doc_id == label) for doc_id, count, label in labelled
    ]


def make_corpus():
    rng = random.Random(0)
    base = generate_words("base", 120)
    chain = generate_words("chain", 300)
    shared_prefix = generate_words("shared", 70)
    long_doc = generate_words("long", 30_000)
    word_lists = [
        *(
            replace_words(base, *rng.sample(range(120), rng.randint(1, 4)))
            for _ in range(330)
        ),
        *([word for word in base if rng.random() > 0.05] for _ in range(120)),
        *(chain[start : start + 100] for start in range(0, 200, 7)),
        *(shared_prefix + generate_words(n, 25) for n in range(60)),
        *[generate_words("copy", 30)] * 300,
        *(generate_words("edge", count) for count in (19, 22)),
        *(generate_words("below", count) for count in (18, 21)),
        long_doc,
        replace_words(long_doc, 5, 20_000),
        ["SAME", "but", "Case", "É"],
        ["same", "\tBUT\n", "case", "É"],
        ["same", "but", "case", "é"],
    ]
    rng.shuffle(word_lists)
    rows = [(3 * index - 50, " ".join(words)) for index, words in enumerate(word_lists)]
    return [*rows, *make_edge_case_rows(10_000), *rows[:5], (None, rows[0][1])]


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_WEIGHT", 60_000)
    rows = make_corpus()
    clusters_df = near_dedup.near_duplicate_groups(
        table(spark, rows), SignatureScheme(shingle_words=3, threshold=0.85)
    )
    assert as_multiset(clusters_df) == as_multiset(brute_force_clusters(rows, 3, 85))


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = make_corpus()
    expected = {
        row
        for row, (*_, is_kept) in zip(rows, brute_force_clusters(rows, 5, 80))
        if is_kept
    }
    assert as_multiset(
        near_dedup.drop_near_duplicates(table(spark, rows))
    ) == as_multiset((*row, *CONFLICTING_COLUMNS) for row in expected)


def test_empty_input_returns_no_clusters(spark):
    assert near_dedup.near_duplicate_groups(table(spark, [])).collect() == []


@pytest.mark.parametrize(("shared", "error"), [(200, 0), (190, 0.02), (170, 0.03)])
def test_similar_pairs_have_accurate_sketch_estimates_and_pass_candidate_filters(
    shared, error
):
    scheme = SignatureScheme(threshold=0.85)
    rng = np.random.default_rng(0)
    unions = rng.integers(1 << 63, size=(500, 200), dtype=np.uint64)
    unique_per_side = (200 - shared) // 2
    left, right = (
        scheme.minhashes(list(sets))
        for sets in (unions[:, unique_per_side:], unions[:, : 200 - unique_per_side])
    )
    distances = np.bitwise_count(
        (scheme.sketches(left) ^ scheme.sketches(right)).view(np.uint64)
    ).sum(axis=1)
    errors = (
        np.array([scheme.similarity(distance) for distance in distances]) - shared / 200
    )
    assert abs(errors.mean()) <= error / 5 and errors.std() <= error
    assert distances.max() <= scheme.max_distance
    assert (scheme.band_keys(left) == scheme.band_keys(right)).any(axis=1).all()


def test_rejects_threshold_too_low_for_sample_count():
    with pytest.raises(ValueError, match="samples"):
        SignatureScheme(threshold=0.4)
