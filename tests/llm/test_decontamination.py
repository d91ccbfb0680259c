import pytest

from linkmill.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    as_multiset,
    replace_words,
    make_edge_case_rows,
    generate_words,
    table,
)

ITEM = generate_words("item", 40)
POPULAR = generate_words("popular", 20)
LONG = generate_words("long", 600)
COMMON_PHRASE = ["which", "of", "the", "following"]
BENCHMARK = [
    (1, " ".join(ITEM)),
    (1, " ".join(ITEM)),
    (2, " ".join(POPULAR)),
    (3, " ".join(LONG)),
    (4, " ".join(COMMON_PHRASE + generate_words("question", 20))),
    (None, "three small words"),
    (6, "two words"),
    (7, None),
    (8, ""),
]


def pad_with_words(seed, words, padding=30):
    return " ".join(
        [
            *generate_words(f"before{seed}", padding),
            *words,
            *generate_words(f"after{seed}", padding),
        ]
    )


# (doc_id, text, item_id, expected score). Each matching word scores +2 and each edit -1.
CONTAMINATED = [
    (1, pad_with_words(1, ITEM), 1, 80),
    (2, pad_with_words(2, [f"“{word.upper()}”,\n" for word in ITEM]), 1, 80),
    (3, pad_with_words(3, replace_words(ITEM, *range(3, 36, 4))), 1, 31 * 2 - 9),
    (
        4,
        pad_with_words(4, [*ITEM[:10], "quite", "so", *ITEM[10:25], *ITEM[28:]]),
        1,
        37 * 2 - 5,
    ),
    (5, pad_with_words(5, LONG[300:315]), 3, 30),
    (6, pad_with_words(6, ITEM, padding=40_000), 1, 80),
    (7, "Three. Small. Words.", None, 6),
    (None, pad_with_words(8, ITEM), 1, 80),
    *(
        (
            n,
            pad_with_words(n, replace_words(POPULAR, 3, 7, 11, 15), padding=5),
            2,
            16 * 2 - 4,
        )
        for n in range(100, 400)
    ),
]
CLEAN = [
    (10, pad_with_words(10, ITEM[:8])),
    (11, pad_with_words(11, ITEM[::-1])),
    (12, "two words"),
    (None, pad_with_words(13, [])),
    *((n, pad_with_words(n, COMMON_PHRASE, padding=5)) for n in range(400, 700)),
    *make_edge_case_rows(1_000),
]


@pytest.fixture(scope="module")
def tables(spark):
    doc_rows = [leak[:2] for leak in (*CONTAMINATED, CONTAMINATED[0])] + CLEAN
    return table(spark, doc_rows), table(
        spark, BENCHMARK, "item_id bigint, text string"
    )


def test_detects_verbatim_edited_and_partial_copies_without_false_positives(tables):
    leaks = find_leaks(*tables).collect()
    assert as_multiset(leak[:3] for leak in leaks) == as_multiset(
        (doc_id, item_id, score) for doc_id, _, item_id, score in CONTAMINATED
    )
    text_by_id = {doc_id: text for doc_id, text, *_ in CONTAMINATED}
    for leak in (leak for leak in leaks if leak.doc_id in (1, 6)):
        assert (text_by_id[leak.doc_id][leak.start : leak.end], leak.similarity) == (
            " ".join(ITEM),
            1.0,
        )


def test_keeps_clean_documents_with_all_columns(tables):
    assert as_multiset(drop_contaminated(*tables)) == as_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in CLEAN
    )


def test_returns_no_leaks_when_either_input_is_empty(tables):
    docs, benchmark = tables
    assert (
        find_leaks(docs, benchmark.limit(0)).collect()
        == find_leaks(docs.limit(0), benchmark).collect()
        == []
    )
