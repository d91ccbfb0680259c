"""Aggregates that select one row per group. They combine map-side, so a hot key shuffles only one row per task."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, min_by, struct


def nulls_last(*col_names: str) -> list[Column]:
    """Build sort keys for :func:`first_by` that order by the given columns, nulls last."""
    return [key for name in col_names for key in (isnull(name), col(name))]


def first_by(sort_keys: list[Column | str], *fields: Column | str) -> Column:
    """Return a struct of ``fields`` from each group's first row, ordered by ``sort_keys`` ascending, nulls first.

    Negate a numeric key to sort it in descending order.
    """
    return min_by(struct(*fields), struct(*sort_keys))
