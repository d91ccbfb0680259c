"""Helpers for selecting the input columns of text operators and joining their findings back to the documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

# Join key that identifies the text a finding refers to.
TEXT_KEY = ["doc_id", "version"]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's own columns."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select texts with a non-null id and add a ``version`` hash to distinguish different texts with the same id."""
    return (
        select_texts(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("version", xxhash64("text"))
    )


def left_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``docs`` (aliased ``doc``) to ``findings`` (aliased ``found``) on ``doc_id`` and ``version``."""
    return _joined(docs, findings, "left")


def inner_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Like :func:`left_join_findings`, but drop documents that have no findings."""
    return _joined(docs, findings, "inner")


def _joined(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    # Null-safe equality adds no inferred filter on the documents, so left and inner joins reuse the same shuffle.
    join_condition = expr(
        "doc.doc_id <=> found.doc_id AND xxhash64(string(doc.text)) = found.version"
    )
    return docs.alias("doc").join(findings.alias("found"), join_condition, how)
