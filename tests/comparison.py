"""Helpers for comparing a job's output with its reference SQL run in DuckDB."""

import importlib.util
from pathlib import Path

import duckdb
import pytest

from linkmill.sources.schemas import SCHEMAS

SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def get_reference_sql(job):
    """Return the job's reference SQL, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(sql, data_dir):
    """Run the SQL in DuckDB and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(data_type).lower(), str(data_type).lower())
            for data_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def count_shuffled_rows(df):
    """Execute the DataFrame and count the shuffle records written by its own physical plan."""

    def sum_shuffle_records(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(plan.plan())
        written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return written + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df, sql, data_dir):
    """Assert that the schema and rows match the SQL result. Doubles use a tolerance, as summation order varies."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    approx_rows = [
        tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in row
        )
        for row in _sort_rows(expected_rows)
    ]
    assert collect_sorted_rows(df) == approx_rows
