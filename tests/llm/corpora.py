"""Helpers for building small synthetic test corpora."""

import os
import random
import re
from collections import Counter

from linkmill.sources.scratch import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "version start length blocks lines runs row place node bucket block score item key_rows _salt found doc kept "
    "payload digest buckets rank"
).split()

# Null, blank and minimal texts, plus unusual whitespace and characters.
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "X",
    "x y",
    "a b c \x00 é😀 İ",
    "?!",
    "z" * 5_000,
]

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR")


def generate_words(seed, count):
    """Generate random words that rarely collide within or across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuvéü", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def replace_words(words, *positions):
    """Return the words with a suffix unique to this edit appended at the given positions."""
    suffix = "x".join(map(str, positions))
    return [
        f"{word}{suffix}" if index in positions else word
        for index, word in enumerate(words)
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(first_id):
    return list(enumerate(EDGE_CASE_TEXTS, first_id))


def table(spark, rows, ddl="doc_id bigint, text string", partitions=3):
    """Create a repartitioned DataFrame with extra columns that conflict with the operators' internal names."""
    extra_ddl = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    return literal_table(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], f"{ddl}, {extra_ddl}"
    ).repartition(partitions)


def as_multiset(rows):
    """Convert rows or a DataFrame to a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
