"""Tests for column expressions against known values."""

import uuid
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from linkmill import create_functions
from linkmill.functions.evidence import evidence_receipts, read_evidence
from linkmill.functions.identifiers import sequence_key, stable_uuid
from linkmill.functions.json import is_json
from linkmill.functions.text import (
    parse_date_prefix,
    jaccard_similarity,
    trigrams,
    remove_legal_forms,
)
from linkmill.operators.rules import PERMIT_SPEC, MatchSpec, Rule


def text(value):
    return lit(value).cast("string")


@pytest.fixture
def value_of(spark):
    return lambda column: spark.sql("SELECT 1").select(column).first()[0]


def test_trigrams_pad_each_word(value_of):
    assert value_of(trigrams(text("Cat, a"))) == [
        "  c",
        " ca",
        "cat",
        "at ",
        "  a",
        " a ",
    ]
    assert value_of(trigrams(text(None))) == value_of(trigrams(text(" -\n- "))) == []


@pytest.mark.parametrize(
    ("left", "right", "ratio"),
    [
        ("word", "two words", 4 / 11),
        ("mesa blue", "BLUE MESA", 1),
        ("aaaa", "aaa", 1),
        ("a_b", "a b", 1),
        ("O'Brien", "OBRIEN", 1 / 2),
        ("!!!", "!!!", 0),
        ("abcde", "abcxyz", 3 / 10),
        ("café", "café", 3 / 7),
        ("𐐀𐐁", "𐐨𐐩", 1),
    ],
)
def test_similarity_in_column_api_and_sql(spark, value_of, left, right, ratio):
    create_functions(spark)
    assert value_of(
        jaccard_similarity(trigrams(text(left)), trigrams(text(right)))
    ) == np.float32(ratio)
    assert spark.sql("SELECT similarity(?, ?)", [left, right]).first()[0] == np.float32(
        ratio
    )


@pytest.mark.parametrize(
    ("name", "address", "confidence"),
    [
        (9 / 20, 1 / 2, "0.59"),
        (9 / 16, 1 / 4, "0.63"),
        (23 / 30, 1, "0.86"),
        (42 / 49, 1, "0.91"),
        (44 / 53, 1, "0.90"),
    ],
)
def test_confidence_rounds_float32_similarities_half_up(
    spark, name, address, confidence
):
    scores_df = spark.sql(f"SELECT float({name}), true, float({address})").toDF(
        *PERMIT_SPEC.scores
    )
    assert scores_df.select(PERMIT_SPEC.confidence).first()[0] == Decimal(confidence)


@pytest.mark.parametrize(
    ("rules", "message"),
    [
        ([], "at least one rule"),
        ([("a_b", False, 0.5)], "must be fuzzy"),
        ([("key", True, 0.5)], "must be named like"),
        ([("a_b", True, 0.5), ("a_b", False, 0.5)], "of its own"),
        ([("a_b", True, 0.5), ("c_d", False, -0.1)], "negative"),
        ([("a_b", True, 0.7), ("c_d", False, 0.31)], "at most 1"),
    ],
)
def test_match_spec_rejects_invalid_rules(rules, message):
    with pytest.raises(ValueError, match=message):
        MatchSpec(
            tuple(
                Rule(score_name, "x", "y", is_fuzzy, weight)
                for score_name, is_fuzzy, weight in rules
            ),
            "key",
        )


def test_removes_legal_forms_at_any_position(value_of):
    assert (
        value_of(remove_legal_forms(text("The Co-op, Inc. of Coal L.L.C.")))
        == "the op of coal"
    )


@pytest.mark.parametrize(
    ("amount", "expected"),
    [
        ("170000", "170000.00"),
        ("12500000.10", "12500000.10"),
        ('"9999999999999.99"', "9999999999999.99"),
        ("-1.5e3", "-1500.00"),
        ("10000000000000", None),
        ("true", None),
        ('"n/a"', None),
        ("[1]", None),
    ],
)
def test_receipts_parse_to_exact_decimal_or_null(value_of, amount, expected):
    assert (
        value_of(
            evidence_receipts(text(f'{{"total_receipts": {amount}}}')).cast("string")
        )
        == expected
    )


def test_invalid_evidence_fields_do_not_affect_valid_fields(value_of):
    evidence_json = text(
        '{"name_similarity": "NaN", "city_match": "yes", "source_name": "A"}'
    )
    assert value_of(
        read_evidence(evidence_json, "name_similarity", "city_match", "source_name")
    ) == (None, None, "A")


@pytest.mark.parametrize(
    "candidate",
    ["", "1,2", "[]]", "[],null]", "[] x", "{'a': 1}", "NaN", '"a\nb"', None],
)
def test_is_json_rejects_malformed_input(value_of, candidate):
    assert value_of(is_json(text(candidate))) is False


def test_stable_uuid_returns_distinct_valid_uuids_for_similar_keys(value_of):
    keys = [("ab", "c"), ("a", "bc"), (None, "x"), ("", "x"), ("null", "x")]
    ids = value_of(array(*(stable_uuid(*map(text, key)) for key in keys)))
    assert len(set(ids)) == len(keys)
    assert all(
        str(uuid.UUID(value)) == value and uuid.UUID(value).version == 3
        for value in ids
    )


def test_sequence_key_pads_without_truncating(value_of):
    assert [value_of(sequence_key("S-", lit(n), 4)) for n in (14, 123456)] == [
        "S-0014",
        "S-123456",
    ]


def test_parse_date_prefix_accepts_only_valid_dates(value_of):
    date_strings = ["2024-02-29T10:00", "2023-02-29", "2024-3-5", "0000-01-01", "2024"]
    assert value_of(
        array(*(parse_date_prefix(text(value)) for value in date_strings))
    ) == [date(2024, 2, 29), *[None] * 4]
