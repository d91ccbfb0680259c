"""Tests for the corpus queries against the generated sample dataset."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from linkmill.llm import queries, queries_sql
from tests.llm.corpora import TOKENIZER_DIR

QUERIES_WITH_SQL = [
    (queries.archive_round_trip, queries_sql.ARCHIVE_ROUND_TRIP),
    (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    (queries.backoff_scores, queries_sql.BACKOFF_SCORES),
    (queries.repeated_passage_removal, queries_sql.REPEATED_PASSAGE_REMOVAL),
]


def column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return column_by_id(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        sql_result = connection.sql(sql)
        columns = sql_result.columns
        expected = sorted(sql_result.fetchall())
    result_df = query(spark, sample_dir)
    assert result_df.columns == columns
    approx_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]
    assert sorted(map(tuple, result_df.collect())) == approx_rows


def test_line_removal_empties_duplicate_documents_and_keeps_first_occurrences(
    spark, sample_dir, texts
):
    cleaned = dict(
        queries.common_line_removal(spark, sample_dir)
        .select("doc_id", "text")
        .collect()
    )
    seen_texts, seen_lines = set(), set()
    for doc_id, text in sorted(texts.items()):
        input_lines, output_lines = (
            {line.strip() for line in doc_text.split("\n")}
            for doc_text in (text, cleaned[doc_id])
        )
        assert input_lines - seen_lines <= output_lines <= input_lines | {""}
        assert cleaned[doc_id] == "" or text not in seen_texts or len(text) < 100
        seen_texts.add(text)
        seen_lines |= input_lines


def test_nearest_neighbours_meet_recall_target(spark, sample_dir):
    vectors = column_by_id(sample_dir, "embeddings", "embedding")
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    expected = {
        (query_id, neighbour_id)
        for query_id in ids[ids % 100 == 0]
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(points - vectors[query_id], axis=1))[1:11]
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_detects_injected_benchmark_items(spark, sample_dir, texts):
    items = column_by_id(sample_dir, "benchmark", "text")
    injected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, passage in items.items()
        if passage in text
    }
    detected = {
        (row.doc_id, row.item_id)
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
    }
    assert injected and injected <= detected and len(detected) <= 1.2 * len(injected)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = column_by_id(sample_dir, "documents", "lang")
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert {(row.doc_id, row.held_out) for row in rows} == {
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_chunk_checksums_cover_every_token_exactly_once(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(f"{TOKENIZER_DIR}/byte_bpe_50k.json")
    remaining_tokens = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    for chunk in sorted(queries.packed_sequences(spark, sample_dir).collect()):
        assert chunk.doc_tokens - chunk.start == len(remaining_tokens[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(remaining_tokens[chunk.doc_id][: chunk.length], "<u4")
        )
        del remaining_tokens[chunk.doc_id][: chunk.length]
    assert not any(remaining_tokens.values())


def test_secret_spans_have_expected_offsets_counts_and_hash(spark, sample_dir, texts):
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        hex_spans = [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]{24,}", texts[row.doc_id])
        ]
        assert [
            span for span in row.spans.split(",") if span.startswith("hex")
        ] == hex_spans
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(row.spans.count, ("assign", "access", "hex"))
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
