import random
from collections import defaultdict

import pytest

from linkmill.llm import substring_dedup
from tests.llm.corpora import (
    as_multiset,
    replace_words,
    make_edge_case_rows,
    generate_words,
    table,
    words_of,
)


def index_windows(rows, length):
    doc_ids_by_window = defaultdict(list)
    for doc_id, words in (
        (doc_id, words_of(text)) for doc_id, text in rows if doc_id is not None
    ):
        for start in range(len(words) - length + 1):
            doc_ids_by_window[" ".join(words[start : start + length])].append(doc_id)
    return doc_ids_by_window


def brute_force_dedup(rows, length):
    min_doc_ids = {
        window: min(ids) for window, ids in index_windows(rows, length).items()
    }
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for start in range(len(words) - length + 1 if doc_id is not None else 0):
            if min_doc_ids[" ".join(words[start : start + length])] < doc_id:
                removed.update(range(start, start + length))
        yield doc_id, len(words), len(removed), tuple(
            word for n, word in enumerate(words) if n not in removed
        )


def make_corpus():
    rng = random.Random(0)
    frequent = generate_words("hot", 60)
    long = generate_words("long", 20_000)
    at_threshold = generate_words("exact", 50)
    below_threshold = generate_words("short", 49)
    texts = [
        *(
            generate_words(n, n % 55)
            + frequent[n % 7 :]
            + generate_words(n // 2 + 500, 20)
            for n in range(300)
        ),
        *(
            generate_words(n + 1_000, 9) + passage + generate_words(n + 2_000, 9)
            for n, passage in enumerate([at_threshold, below_threshold] * 2)
        ),
        *(rng.choices("ab", [30, 1], k=rng.randint(40, 200)) for _ in range(30)),
        generate_words("within", 60) * 3,
        long,
        replace_words(long, 30, 7_000, 7_049, 7_100),
    ]
    rng.shuffle(texts)
    rows = [
        (n - 9, "".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
        for n, words in enumerate(texts)
    ]
    return [
        *rows,
        *rows[:3],
        (-8, " ".join(frequent)),
        (None, " ".join(frequent)),
        *make_edge_case_rows(1_000),
    ]


@pytest.mark.parametrize(("length", "bucket_rows"), [(50, 500), (50, 4), (3, 4)])
def test_dedup_matches_brute_force(spark, monkeypatch, length, bucket_rows):
    monkeypatch.setattr(substring_dedup, "BUCKET_ROWS", bucket_rows)
    rows = make_corpus()
    deduplicated = substring_dedup.remove_repeated_passages(
        table(spark, rows), window_words=length
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, tuple(words_of(row.text)))
        for row in deduplicated
    )
    assert as_multiset(actual) == as_multiset(brute_force_dedup(rows, length))


def test_window_counts_are_exact_when_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_ROWS", 4)
    rows = make_corpus()
    doc_ids_by_window = index_windows(rows, 50)
    expected = (
        (window, len(ids), min(ids))
        for window, ids in doc_ids_by_window.items()
        if len(set(ids)) > 1
    )
    assert as_multiset(
        substring_dedup.find_shared_windows(table(spark, rows))
    ) == as_multiset(expected)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = table(spark, [(1, "b c é"), (2, " a\n\nb  c\té d\ne b c é "), (3, None)])
    assert sorted(
        substring_dedup.remove_repeated_passages(docs, window_words=3).collect()
    ) == [
        (1, "b c é", 3, 0, []),
        (2, " a\n\nd\ne ", 9, 6, [(1, 4), (6, 9)]),
        (3, None, 0, 0, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert substring_dedup.remove_repeated_passages(table(spark, [])).collect() == []
