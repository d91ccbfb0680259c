import math
import random
from collections import Counter

import pytest

from linkmill.llm import backoff
from tests.llm.corpora import make_edge_case_rows, generate_words, table, words_of


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts.update(
            tuple(words[n : n + size])
            for size in range(1, order + 1)
            for n in range(len(words) - size + 1)
        )
        counts[()] += len(words)
    return counts


def brute_force_log_score(text, corpus_counts, order):
    doc_counts = count_ngrams([text], order)

    def score(ngram):
        if not ngram:
            return 1 / max(corpus_counts[()] - doc_counts[()], 1)
        if corpus_counts[ngram] > doc_counts[ngram]:
            return (corpus_counts[ngram] - doc_counts[ngram]) / (
                corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            )
        return 0.4 * score(ngram[1:])

    words = words_of(text)
    return sum(
        math.log10(score(tuple(words[max(0, end - order) : end])))
        for end in range(1, len(words) + 1)
    )


def test_score_matches_hand_computed_example(spark):
    corpus = table(spark, [(1, "a b c"), (2, "a b d"), (3, "c d")])
    [row] = backoff.score_documents(
        table(spark, [(9, "a b c d a new")]), corpus
    ).collect()
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 2 / 8, 0.4**3 * 1 / 8]
    assert (row.doc_id, row.n_words, row.matched) == (9, 6, [1, 2, 2, 1])
    assert row.log10_score == pytest.approx(math.log10(math.prod(word_scores)))
    assert row.perplexity == pytest.approx(math.prod(word_scores) ** (-1 / 6))


@pytest.mark.parametrize("order", [1, 5, 3])
def test_leave_one_out_scores_match_brute_force_across_blocks(
    spark, monkeypatch, order
):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 20_000)
    rng = random.Random(0)
    vocabulary = generate_words(0, 300)
    weights = [1 / rank**1.5 for rank in range(1, 301)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=size))
        for size in (*range(100), 20_000)
    ]
    rows = [
        *enumerate(texts),
        *[(50, texts[50])] * 40,
        (None, texts[7]),
        *make_edge_case_rows(1_000),
    ]
    counts = count_ngrams([text for _, text in rows], order)
    expected = [
        (doc_id, len(words_of(text)), brute_force_log_score(text, counts, order))
        for doc_id, text in rows
    ]
    actual = [
        row[:3]
        for row in backoff.score_documents(table(spark, rows), order=order).collect()
    ]
    assert sorted(actual, key=str) == [
        pytest.approx(row) for row in sorted(expected, key=str)
    ]


def test_ngrams_with_partial_hash_collision_are_counted_separately(spark):
    # These two bigrams were chosen because their hashes collide in the lowest 46 bits.
    docs = table(spark, [(1, "w3750 w966")])
    corpus = table(spark, [(1, "w4665 w3728"), (2, "w966 w3750")])
    assert backoff.score_documents(docs, corpus, order=2).first().matched == [0, 2, 0]


def test_counts_are_shuffled_as_one_row_per_block_order_and_shard(spark, monkeypatch):
    captured_dfs = []
    original_apply = backoff.apply_to_groups
    monkeypatch.setattr(
        backoff,
        "apply_to_groups",
        lambda *args: captured_dfs.append(original_apply(*args)) or captured_dfs[-1],
    )
    docs = table(spark, [(n, " ".join(generate_words(n, 500))) for n in range(20)])
    assert backoff.score_documents(docs).count() == 20
    assert [counts_df.count() for counts_df in captured_dfs] == [4]


def test_scores_are_independent_of_block_size(spark, monkeypatch):
    docs, corpus = (
        table(spark, [(n, " ".join(generate_words(n, 200))) for n in ids])
        for ids in (range(6), range(3, 12))
    )
    single_block_scores = sorted(backoff.score_documents(docs, corpus).collect())
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 2_000)
    assert (
        sorted(backoff.score_documents(docs, corpus).collect()) == single_block_scores
    )


def test_handles_empty_tables_and_null_text(spark):
    assert backoff.score_documents(table(spark, [])).collect() == []
    scores_df = backoff.score_documents(
        table(spark, [(1, None), (2, "word")]), corpus=table(spark, [])
    )
    assert sorted(scores_df.select("doc_id", "perplexity").collect()) == [
        (1, None),
        (2, pytest.approx(1 / 0.4)),
    ]
