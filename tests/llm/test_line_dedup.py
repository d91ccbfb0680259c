import pytest

from linkmill.llm import line_dedup
from linkmill.llm.batches import map_groups
from linkmill.llm.line_dedup import find_common_blocks, delete_blocks
from linkmill.sources import scratch
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    as_multiset,
    make_edge_case_rows,
    generate_words,
    table,
)


def lines(seeds):
    """Build a text with one long line per space-separated seed; '-' gives a short line and '_' a blank one."""
    return "\n".join(
        {"-": "---", "_": ""}.get(seed, " ".join(generate_words(seed, 12)))
        for seed in seeds.split()
    )


LONG_LINE = " ".join(f"long{n}" for n in range(3_000))
VERSE = ["over the low hill", "down to the mill", "", "the water is still", "and chill"]

# (doc_id, input text, expected text after deduplication)
CASES = [
    (1, lines("a b - c d"), lines("a b - c d")),
    (2, lines("x b - c y"), lines("x y")),
    (3, lines("a b - c d"), ""),
    (4, lines("x z d"), lines("z")),
    (5, f"  {lines('a')}\t\r\n{lines('v')}\r\n", f"{lines('v')}\r\n"),
    (6, lines("p - q"), lines("p - q")),
    (7, lines("r r _ r"), lines("r r _ r")),
    (8, lines("r r _ r"), ""),
    (9, lines("a w"), lines("w")),
    (9, lines("a w"), lines("w")),
    (9, lines("w a"), lines("w")),
    (None, lines("a b n"), lines("a b n")),
    (10, lines("n"), lines("n")),
    (11, lines(LONG_LINE), lines(LONG_LINE)),
    (12, lines(LONG_LINE.replace("long1500 ", "changed ")), lines("changed")),
    (13, lines("e f - g h i"), lines("e f - g h i")),
    (14, lines("g h i between e f -"), lines("between")),
    (15, lines("e f again e f"), lines("again")),
    (16, lines(" ".join(reversed(LONG_LINE.split()))), ""),
    *(
        (20 + n, f"{line}\n{lines(f'own{n}')}", f"{line}\n{lines(f'own{n}')}")
        for n, line in enumerate(VERSE)
    ),
    (30, "\n".join([lines("first"), *VERSE]), "\n".join([lines("first"), *VERSE])),
    (31, "\n".join([*VERSE, lines("second")]), lines("second")),
    (32, "\n".join(VERSE[:2]), "\n".join(VERSE[:2])),
    (100, lines("boilerplate own100"), lines("boilerplate own100")),
    *((n, lines(f"boilerplate own{n}"), lines(f"own{n}")) for n in range(101, 400)),
    (400, lines("k l m"), lines("k l m")),
    *((n, lines(f"own{n} k l m"), lines(f"own{n}")) for n in range(401, 700)),
    (700, lines("alone"), lines("alone")),
    *((n, lines("alone"), "") for n in range(701, 750)),
    *((doc_id, text, text) for doc_id, text in make_edge_case_rows(1_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [case[:2] for case in CASES])


@pytest.fixture(scope="module")
def blocks(docs):
    return scratch.checkpoint(find_common_blocks(docs))


def test_removes_only_duplicate_blocks_from_later_documents(docs, blocks):
    cleaned_df = delete_blocks(docs, blocks)
    assert cleaned_df.columns == docs.columns
    assert as_multiset(cleaned_df) == as_multiset(
        (doc_id, after, *CONFLICTING_COLUMNS) for doc_id, _, after in CASES
    )


def test_report_includes_source_of_each_block(docs, blocks):
    reports = dict(
        delete_blocks(docs, blocks, report_column="blocks")
        .select("doc_id", "blocks")
        .collect()
    )
    assert reports[2] == (5, 3, [(1, 3, 1, 1)])
    assert reports[4] == (3, 2, [(0, 1, 2, 0), (2, 1, 1, 4)])
    assert reports[1_000] == (0, 0, [])


def test_drops_only_documents_emptied_by_deduplication(docs, blocks):
    remaining_df = delete_blocks(docs, blocks, drop_emptied=True).select("doc_id")
    assert as_multiset(remaining_df) == as_multiset(
        (doc_id,) for doc_id, before, after in CASES if after or before == after
    )


def assert_cleaned(spark, cases):
    """Assert that each (before, after) pair deduplicates as expected. Document IDs follow the input order."""
    docs = table(spark, [(doc_id, before) for doc_id, (before, _) in enumerate(cases)])
    cleaned_df = delete_blocks(docs, find_common_blocks(docs)).select("doc_id", "text")
    assert as_multiset(cleaned_df) == as_multiset(
        (doc_id, after) for doc_id, (_, after) in enumerate(cases)
    )


@pytest.mark.parametrize("copies", [20, 21, 1_000])
def test_removes_same_lines_regardless_of_duplicate_count(spark, copies):
    older_text = lines("boilerplate older")
    duplicate_text = lines("a boilerplate")
    verse_texts = ["\n".join([*VERSE, lines(f"own{n}")]) for n in range(copies)]
    original_cases = [
        (older_text, older_text),
        (duplicate_text, lines("a")),
        (verse_texts[0], verse_texts[0]),
    ]
    duplicate_cases = [
        pair
        for n in range(1, copies)
        for pair in ((duplicate_text, ""), (verse_texts[n], lines(f"own{n}")))
    ]
    assert_cleaned(spark, original_cases + duplicate_cases)


def test_removes_whole_block_when_its_lines_first_occur_in_different_documents(spark):
    original_cases = [(seeds, seeds) for seeds in ("a", "b", "x - y")]
    block_cases = [
        ("a - b", "-"),
        ("v a - b w", "v w"),
        ("s a _ b t", "s _ t"),
        ("m a _ b n", "m n"),
    ]
    assert_cleaned(
        spark,
        [
            (lines(before), lines(after))
            for before, after in original_cases + block_cases
        ],
    )


def test_long_documents_are_not_shuffled_once_per_matching_document(spark, monkeypatch):
    count, shuffled_hash_counts = 6_000, []
    first_doc_lines, last_doc_lines = (
        [lines(f"{prefix}{n}") for n in range(count)]
        for prefix in ("quoted", "collected")
    )
    short_rows = [
        (n + 1, f"{first_doc_lines[n]}\n{last_doc_lines[n]}") for n in range(count)
    ]
    docs = table(
        spark,
        [
            (0, "\n".join(first_doc_lines)),
            *short_rows,
            (count + 1, "\n".join(last_doc_lines)),
        ],
    )

    def map_groups_spy(df, *args):
        shuffled_hash_counts.append(df.selectExpr("sum(size(hashes))").first()[0])
        return map_groups(df, *args)

    monkeypatch.setattr(line_dedup, "map_groups", map_groups_spy)
    expected = [
        block
        for n in range(count)
        for block in ((n + 1, 0, 1, 0, n), (count + 1, n, 1, n + 1, 1))
    ]
    assert as_multiset(find_common_blocks(docs).drop("version")) == as_multiset(
        expected
    )
    assert shuffled_hash_counts[0] <= 2 * (4 * count)


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [])
    assert delete_blocks(docs, find_common_blocks(docs)).collect() == []
