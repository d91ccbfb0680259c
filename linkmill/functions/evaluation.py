"""Optimizer barriers that stop Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def prevent_pushdown(column: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of recomputing it.

    The optimizer inlines a column's expression into every predicate it pushes down, but it cannot push these
    predicates through a generator. Use this as the top-level expression of a ``withColumn`` call.
    """
    return explode(array(column))


def with_materialized_columns(df: DataFrame, *expressions: str) -> DataFrame:
    """Add columns evaluated once per row. Codegen would otherwise recompute them per element of a later explode."""
    return df.selectExpr("*", f"inline(array(struct({', '.join(expressions)})))")
