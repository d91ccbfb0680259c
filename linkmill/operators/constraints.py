"""Validate table constraints with queries, since Parquet does not enforce them.

Each check returns the violating ``key`` as JSON and its row count (``violations``).
Rows are aggregated per key before any join, so even a heavily duplicated key contributes only one row.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from linkmill.functions.json import json_object

LINK_UNIQUE_KEY = ("company_id", "source_id", "source_record_id")


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a constraint."""


def _format_violations(key_counts: DataFrame, *key_columns: str) -> DataFrame:
    return key_counts.select(
        json_object(*key_columns).alias("key"), col("count").alias("violations")
    )


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Report null or duplicate primary keys."""
    return _format_violations(
        df.groupBy(key).count().filter(f"count > 1 OR {key} IS NULL"), key
    )


def unique_violations(df: DataFrame, *columns: str) -> DataFrame:
    """Report duplicate combinations of values in ``columns``."""
    return _format_violations(
        df.groupBy(*columns).count().filter("count > 1"), *columns
    )


def check_violations(
    df: DataFrame, key: str, violation_condition: Column | str
) -> DataFrame:
    """Report rows that match ``violation_condition``."""
    return _format_violations(
        df.filter(violation_condition).selectExpr(key, "1L AS count"), key
    )


def not_null_violations(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Report rows with a null in any of ``columns``."""
    return check_violations(df, key, " OR ".join(f"{name} IS NULL" for name in columns))


def foreign_key_violations(
    df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Report values of ``column`` with no matching ``id`` in ``parent_df``."""
    key_counts = df.groupBy(column).count()
    return _format_violations(
        key_counts.join(parent_df.selectExpr(f"id AS {column}"), column, "left_anti"),
        column,
    )


def link_checks(links: DataFrame) -> dict[str, DataFrame]:
    """Return the checks that involve only the links table, keyed by constraint name."""
    return {
        "links_key": primary_key_violations(links, "id"),
        "links_required": not_null_violations(
            links, "id", *LINK_UNIQUE_KEY, "match_confidence"
        ),
        "links_unique": unique_violations(links, *LINK_UNIQUE_KEY),
        "links_confidence": check_violations(
            links, "id", "match_confidence NOT BETWEEN 0 AND 1"
        ),
    }


def union_violations(checks: dict[str, DataFrame]) -> DataFrame:
    """Union the violations from multiple checks, tagging each with its ``constraint_name``."""
    tagged_violations = (
        violations.selectExpr(f"'{name}' AS constraint_name", "*")
        for name, violations in checks.items()
    )
    return reduce(DataFrame.union, tagged_violations)


def enforce(checks: dict[str, DataFrame]) -> None:
    """Raise ConstraintError if any check fails, reporting one violation."""
    violation = (
        union_violations(checks)
        .select(F.min(struct("constraint_name", "key")))
        .first()[0]
    )
    if violation is not None:
        raise ConstraintError(
            f"{violation.constraint_name} is broken by {violation.key}"
        )
