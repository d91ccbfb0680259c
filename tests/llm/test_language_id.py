import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from linkmill.llm import language_id
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    as_multiset,
    make_edge_case_rows,
    table,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Ten synthetic languages, too many for a one-byte bitmask. Each has its own syllables over a shared alphabet.
SYLLABLES = {
    f"l{index}": [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäéж", k=3)) for _ in range(15)
    ]
    for index, rng in enumerate(map(random.Random, range(10)))
}


def generate_text(lang, seed, words=40):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(lang, n)} {generate_text('l0', n, words=1)}", lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    invalid_rows = [(None, generate_text("l1", 0), None), (0, None, "nothing")]
    return language_id.train(table(spark, rows + invalid_rows, LABELLED_SCHEMA))


def test_identifies_unseen_texts_regardless_of_length_case_and_label(spark, model):
    rows = [
        (n, generate_text(lang, n, words=6).upper(), lang)
        for lang in SYLLABLES
        for n in range(100, 120)
    ]
    rows.append(
        (
            None,
            generate_text("l2", 0, words=2_000) + generate_text("l9", 0, words=60_000),
            "l9",
        )
    )
    predictions = language_id.identify(
        table(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert len(predictions) == len(rows) and all(
        row.lang_pred == row.lang and 0.6 < row.score <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    for row in language_id.identify(
        table(spark, [*make_edge_case_rows(0), (99, "12 ́ ²")]), model
    ).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_scores_correct_for_false_positives_in_saturated_bloom_filter(model):
    masks = model.masks.copy()
    rates = model.false_positive_rates.copy()
    masks[0] |= np.random.default_rng(0).random(language_id.SLOTS) < 0.85
    rates[0] = np.mean(masks[0] & 1) ** language_id.SLOT_HASHES
    noise = "".join(random.Random(0).choices("αβγδεζηθικλμνξοπρστυφχψω", k=6_000))
    texts = pa.array([generate_text("l5", 0, words=900) + noise])
    assert replace(model, masks=masks).scores(texts).argmax() == 0
    assert (
        replace(model, masks=masks, false_positive_rates=rates).scores(texts).argmax()
        == 5
    )


def test_drops_texts_in_unknown_languages(spark, model):
    known_language_rows = [
        (1, generate_text("l3", 0)),
        (1, generate_text("l3", 0)),
        (None, generate_text("l8", 0)),
    ]
    docs = table(
        spark, [*known_language_rows, (2, "αβγ δεζη θικ"), (3, "123"), (4, None)]
    )
    assert as_multiset(language_id.keep_identified(docs, model)) == as_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in known_language_rows
    )


def test_model_without_labels_drops_only_texts_without_letters(spark):
    rows_with_letters = [(1, generate_text("l3", 0), None), (None, "αβγ 12", None)]
    docs = table(
        spark,
        [*rows_with_letters, (3, "123 ²", None), (4, None, None), (5, "", None)],
        LABELLED_SCHEMA,
    )
    assert as_multiset(
        language_id.keep_identified(docs, language_id.train(docs))
    ) == as_multiset((*row, *CONFLICTING_COLUMNS) for row in rows_with_letters)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = language_id.train(table(spark, [], LABELLED_SCHEMA))
    assert language_id.identify(table(spark, []), model).collect() == []
    assert as_multiset(
        language_id.identify(table(spark, [(1, "word")]), model).select(
            "lang_pred", "score"
        )
    ) == {("und", 0): 1}
