import corpus_pipeline
from linkmill.sources import scratch
from tests.llm.corpora import replace_words, generate_words, table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def line(seed):
    return " ".join(generate_words(seed, 120))


def land(spark, data_dir, texts):
    rows = [
        (doc_id, text, "xx" if doc_id != 2 else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(1, line("item"))], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = [
        (0, None),
        (1, "12345 !"),
        (2, "αβγδ εζηθ ικλμ"),
        (3, f"{line('a')}\n{line('b')}"),
        (4, f"{line('a')}\n{line('b')}"),
        (5, f"{line('b')}\n{line('c')}"),
        (6, line("d")),
        (7, " ".join(replace_words(generate_words("d", 120), 60))),
        (8, f"{line('e')} {line('item')}"),
    ]
    land(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        if name == "packing":
            assert docs.filter("doc_id = 5").select("text", "n_chars").first() == (
                line("c"),
                len(line("c")),
            )
        docs, _ = scratch.materialize_with_count(stage(spark, docs, str(tmp_path)))
        doc_ids_by_stage[name] = {row.doc_id for row in docs.collect()}
    assert doc_ids_by_stage == {
        "language_id": {3, 4, 5, 6, 7, 8},
        "line_dedup": {3, 5, 6, 7, 8},
        "near_dedup": {3, 5, 6, 8},
        "decontamination": {3, 5, 6},
        "packing": {3, 5, 6},
    }


def test_empty_input_returns_no_sequences(spark, tmp_path):
    land(spark, tmp_path, [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("sequence_id", "ids").collect()
        == []
    )
