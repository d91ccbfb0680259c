"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkmill.sources.package import ship_package

BATCH_BYTES = 1 << 20

# Maps one input batch to its output columns, in output schema order.
BatchTransform = Callable[[pa.RecordBatch], Sequence]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays. Passing no columns yields an empty batch."""
    columns = list(columns) or [[]] * len(schema)
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes``. A row that exceeds the limit gets its own slice."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from split_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def map_batches(
    df: DataFrame, step: BatchTransform, ddl: str, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``step`` to each batch of rows, without a shuffle."""
    return _map_in_arrow(
        df, step, ddl, lambda batches: split_batches(batches, max_bytes)
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    step: BatchTransform,
    ddl: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``step`` to batches of complete groups, sorted by the bigint ``key_col``. Callers must bound group size.

    Unlike ``applyInArrow``, this incurs Python overhead per batch rather than per group.
    """
    partitioned_df = df.repartition(key_col).sortWithinPartitions(key_col)
    return _map_in_arrow(
        partitioned_df,
        step,
        ddl,
        lambda batches: _rebatch_by_group(split_batches(batches, max_bytes), key_col),
    )


def apply_to_groups(
    groups: GroupedData, step: Callable[[pa.Table], Sequence], ddl: str
) -> DataFrame:
    """Apply ``step`` to each group separately. Intended for groups that are large but bounded in size."""
    ship_package(groups.session)
    schema = arrow_schema(ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(step(group), schema))

    return groups.applyInArrow(process_group, ddl)


def apply_to_paired_groups(
    left: GroupedData,
    right: GroupedData,
    step: Callable[[pa.Table, pa.Table], Sequence],
    ddl: str,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` by key and apply ``step`` to each pair of groups. See :func:`apply_to_groups`."""
    ship_package(left.session)
    schema = arrow_schema(ddl)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(step(left_group, right_group), schema))

    return left.cogroup(right).applyInArrow(process_cogroup, ddl)


def _map_in_arrow(
    df: DataFrame, step: BatchTransform, ddl: str, rebatch: Callable
) -> DataFrame:
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(step(batch), schema) for batch in rebatch(batches))

    return df.mapInArrow(process_partition, ddl)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Align batches to group boundaries by buffering each batch's last group, which may continue in the next batch."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch.slice(0, last_group_start)
        buffered = [batch.slice(last_group_start)]
    yield from buffered
