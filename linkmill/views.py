"""Expose tables and similarity functions to Spark SQL."""

from pyspark.sql import SparkSession

from linkmill.functions.text import SEPARATOR_PATTERN, TRIGRAM_PATTERN
from linkmill.sources.store import Tables


def create_views(tables: Tables) -> None:
    """Register each input and published table in the snapshot as a temporary view of the same name."""
    for name in tables.names():
        tables.read(name).createOrReplaceTempView(name)


def create_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs ``trigrams(text)`` and ``similarity(text, text)``. Both return null for null input."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION trigrams(text STRING) RETURNS ARRAY<STRING>
        RETURN array_distinct(regexp_extract_all(
            '  ' || regexp_replace(lower(text), r'{SEPARATOR_PATTERN}', '  ') || ' ', r'{TRIGRAM_PATTERN}', 1))
        """)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION similarity(a STRING, b STRING) RETURNS FLOAT
        RETURN array_size(array_intersect(trigrams(a), trigrams(b)))
            / greatest(array_size(array_union(trigrams(a), trigrams(b))), 1)
        """)
