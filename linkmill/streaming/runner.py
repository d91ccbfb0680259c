"""Read tables as streams and apply each micro-batch to the store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linkmill.sources import files, scratch
from linkmill.sources.store import Release, TableStore

# Maximum number of files per micro-batch, which limits batch size when processing a backlog.
FILES_PER_BATCH = 10_000


def read_stream(store: TableStore, table: str) -> DataFrame:
    """Read a table as a stream of its input files and the directories published by jobs."""
    input_path = store.input_path(table)
    table_dir = f"{store.store_dir}/{table}/"

    def read_paths(schema: StructType, paths: list[str]) -> DataFrame:
        reader = store.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        # The file source accepts one directory or a glob, so use a glob for a single file or multiple directories.
        if paths != [input_path]:
            return reader.parquet(
                f"{table_dir}{{{','.join(path.removeprefix(table_dir) for path in paths) or '-'}}}"
            )
        is_directory = files.is_folder(store.spark, input_path)
        return reader.parquet(
            input_path if is_directory else f"{input_path[:-1]}[{input_path[-1]}]"
        )

    return store.read(table, read_paths)


def run_stream(
    store: TableStore,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Release, DataFrame], None],
    interval: str | None = None,
) -> None:
    """Call ``process_batch`` on the new or updated rows of each micro-batch and commit its writes.

    The batch ID is committed in the same release as the tables, so an already applied batch is skipped if Spark
    replays it after a crash. Intermediate results are cleaned up after each batch.
    """
    last_batch_key = f"{name}_batch"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing executes the batch once, which the state store requires even on a replay. It also moves
        # the work from the streaming session, where adaptive query execution is disabled, to the table store's.
        with scratch.temporary(store.spark):
            materialized_df, row_count = scratch.materialize_with_count(
                batch_df, store.spark
            )
            if row_count and batch_id > store.note(last_batch_key, -1):
                with store.release() as release:
                    process_batch(release, materialized_df)
                    release.set_note(last_batch_key, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", f"{store.store_dir}/_streams/{name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_aggregate(
    store: TableStore,
    source: str,
    aggregate: Callable[[DataFrame], DataFrame],
    table: str,
    key: list[str],
    interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain an aggregate of ``source`` in ``table``, upserting only the groups that change.

    Appended source rows update the running aggregate. Retractions are not supported, so if a job has replaced
    or deleted any rows since the last run, the stream recomputes from the current source with a new checkpoint.
    """
    progress_key = f"{table}_source"
    layer_paths = store.folders(source)
    last_run = store.note(progress_key, {"start": 0, "folders": layer_paths})
    is_append_only = len(last_run["folders"]) == len(layer_paths) and all(
        set(previous) <= set(current)
        for previous, current in zip(last_run["folders"], layer_paths)
    )
    generation = last_run["start"] if is_append_only else last_run["start"] + 1
    with store.release() as release:
        release.set_note(progress_key, {"start": generation, "folders": layer_paths})
        if not is_append_only:
            release.withdraw(table)

    def upsert_groups(release: Release, batch_df: DataFrame) -> None:
        release.upsert(table, batch_df, batch_df.select(key))

    aggregated_df = aggregate(read_stream(store, source))
    run_stream(
        store,
        f"{table}_{generation}" if generation else table,
        aggregated_df,
        upsert_groups,
        interval,
    )
    return store.read_or_empty(table, aggregated_df.schema.toDDL())
