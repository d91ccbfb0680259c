"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkmill.sources import files

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths to clean up when the innermost :func:`temporary` block exits.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="linkmill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Track the checkpoints and scratch tables written inside the block and delete them on exit."""
    temp_paths: list[str] = []
    token = _WRITTEN.set(temp_paths)
    try:
        yield
    finally:
        _WRITTEN.reset(token)
        for path in temp_paths:
            files.remove(spark, path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count (as ``rows``) and ``metrics`` during the next action."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, count("*").alias("rows"), *metric_columns),
        observation,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so it can be reused without recomputation."""
    checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (temp_paths := _WRITTEN.get()) is not None:
        temp_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def measure(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame, collecting the row count (as ``rows``) and ``metrics`` in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return checkpoint(observed_df), observation.get


def store(
    rows: DataFrame, spark: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`measure`, but write compressed Parquet and read it back, using ``spark`` if given.

    Iterative jobs use this instead of a checkpoint: a Parquet table has accurate size statistics, whereas a
    checkpoint inherits the optimizer's estimate, which is multiplied by every join in every iteration.
    """
    spark = spark or rows.sparkSession
    path = new_folder(spark, "table")
    observed_df, observation = observe_metrics(rows, **metrics)
    observed_df.write.parquet(path, compression="zstd")
    if (temp_paths := _WRITTEN.get()) is not None:
        temp_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get


def store_alone(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a shuffle-heavy DataFrame with :func:`store` and clean up its shuffle files."""
    with shuffles_released(rows.sparkSession):
        return store(rows, **metrics)


def materialize_with_count(
    rows: DataFrame, spark: SparkSession | None = None
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame with :func:`store` and return it with its row count."""
    materialized_df, metrics = store(rows, spark)
    return materialized_df, metrics["rows"]


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or fitted parameters, via Arrow to avoid Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
