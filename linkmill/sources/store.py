"""A Parquet table store layered over the input tables, with atomic multi-table commits.

Parquet has no transactions, and overwriting a directory that the same job reads destroys its data. Every write
therefore goes to a new directory, and a numbered manifest, written last, lists the directories of each table.
If a job fails before that commit, readers still see the previous manifest. Files are never deleted.
"""

import copy
import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2
from pyspark.sql.types import StructType

from linkmill.session import enable_skew_join_optimization
from linkmill.sources import files, scratch
from linkmill.sources.schemas import COMPANIES, LINKS, SCHEMAS

# Compaction thresholds: merge the upsert layers at MAX_UPSERTS, and rewrite the whole table at MAX_FOLDERS.
MAX_UPSERTS = 8
MAX_FOLDERS = 256

# Partition column by table. Each partition has its own directory, so it can be read or overwritten independently.
SPLIT_BY = {LINKS: "source_id"}
_PART = "part"

# Reads a list of table directories into a DataFrame with the given schema.
FolderReader = Callable[[StructType, list[str]], DataFrame]


class ConcurrentPublishError(RuntimeError):
    """Another job published to the store after this one opened it."""


def _partition_digest(path: str) -> str | None:
    """Return the partition value's digest from a path, or None if it is not a partition directory."""
    prefix, _, digest = path.rpartition("/")[2].partition("=")
    return digest if prefix == _PART else None


def _parts(values: Sequence[str]) -> set[str]:
    return {hashlib.sha256(value.encode()).hexdigest() for value in values}


def _partition_filter(name: str, values: Sequence[str]) -> Column:
    return col(SPLIT_BY[name]).isNotNull() & col(SPLIT_BY[name]).isin(list(values))


class Tables:
    """A consistent snapshot of the tables in one manifest, plus the input tables it does not override."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        store_dir: str,
        manifest: dict[str, Any],
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.store_dir = store_dir
        self._manifest = manifest

    def input_path(self, name: str) -> str:
        """Return the input table's path, which may be a single Parquet file or a directory."""
        return f"{self.data_dir}/{name}.parquet"

    def exists(self, name: str) -> bool:
        """Return whether the table has been published or exists as an input."""
        if name in self._manifest["tables"]:
            return True
        return self.data_dir is not None and files.exists(
            self.spark, self.input_path(name)
        )

    def names(self) -> list[str]:
        """Return the sorted names of all available tables."""
        return sorted(
            name for name in {*SCHEMAS, *self._manifest["tables"]} if self.exists(name)
        )

    def read(self, name: str, reader: FolderReader | None = None) -> DataFrame:
        """Read the table's current rows, using ``reader`` to load its directories if given."""
        table = self._describe(name)
        return self._read_layers(
            StructType.fromJson(table["schema"]), table["layers"], reader
        )

    def read_parts(self, name: str, values: Sequence[str]) -> DataFrame:
        """Read the rows with the given partition values, pruning all other partitions."""
        table = self._describe(name)
        selected_digests = {None, *_parts(values)}
        layers = [
            layer
            | {
                "paths": [
                    path
                    for path in layer["paths"]
                    if _partition_digest(path) in selected_digests
                ]
            }
            for layer in table["layers"]
        ]
        return self._read_layers(StructType.fromJson(table["schema"]), layers).filter(
            _partition_filter(name, values)
        )

    def folders(self, name: str) -> list[list[str]]:
        """Return each layer's delete-key and data directories. Appends only extend the last layer."""
        layers = (
            self._manifest["tables"]
            .get(name, {})
            .get("layers", [{"paths": [self.input_path(name)]}])
        )
        return [
            [*layer.get("replaces", {}).values(), *layer["paths"]] for layer in layers
        ]

    def read_or_empty(self, name: str, ddl: str | None = None) -> DataFrame:
        """Read the table. If it is missing, return an empty DataFrame with ``ddl`` or the declared schema."""
        if self.exists(name):
            return self.read(name)
        return scratch.literal_table(self.spark, [], ddl or SCHEMAS[name])

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value published with the tables, such as a count or job progress."""
        return self._manifest["notes"].get(name, default)

    @property
    def notes(self) -> dict[str, Any]:
        """All published metadata values."""
        return dict(self._manifest["notes"])

    def version(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any of the given tables changes."""
        states = []
        for name in names:
            layer_paths = self.folders(name)
            path = self.input_path(name)
            states.append(
                [
                    layer_paths,
                    (
                        files.fingerprint(self.spark, path)
                        if path in layer_paths[0]
                        else None
                    ),
                ]
            )
        return hashlib.sha256(json.dumps(states).encode()).hexdigest()

    def _read_layers(
        self,
        schema: StructType,
        layers: list[dict[str, Any]],
        reader: FolderReader | None = None,
    ) -> DataFrame:
        """Merge layers on read: apply each layer's delete keys to the earlier rows, then union its own rows."""
        reader = reader or self._read_folders
        df = reader(schema, layers[0]["paths"])
        for layer in layers[1:]:
            for key, path in layer["replaces"].items():
                keys = self._read_keys(schema, key, path)
                join_cond = [
                    col(f"stored.{name}").eqNullSafe(col(f"replaced.{name}"))
                    for name in keys.columns
                ]
                df = df.alias("stored").join(
                    keys.alias("replaced"), join_cond, "left_anti"
                )
            df = df.unionByName(reader(schema, layer["paths"]))
        return df

    def _read_folders(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return scratch.literal_table(self.spark, [], schema.toNullable().toDDL())
        return self.spark.read.schema(schema).parquet(*paths)

    def _read_keys(self, schema: StructType, key: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(
            StructType([schema[name] for name in key.split(",")])
        ).parquet(*paths)

    def _describe(self, name: str) -> dict[str, Any]:
        if name in self._manifest["tables"]:
            return self._manifest["tables"][name]
        return {
            "schema": self._input_schema(name).jsonValue(),
            "layers": [{"paths": [self.input_path(name)]}],
        }

    def _input_schema(self, name: str) -> StructType:
        declared = StructType.fromDDL(SCHEMAS[name])
        if name != COMPANIES:
            return declared
        # The company table is externally owned: it may have extra columns, which rewrites must preserve,
        # and it lacks the summary columns until enrichment is installed.
        actual = self.spark.read.parquet(self.input_path(name)).schema
        return StructType(
            [
                declared[field.name] if field.name in declared.names else field
                for field in actual
            ]
        )


class Release(Tables):
    """A transaction whose writes are published atomically. Reads see its uncommitted writes."""

    def new_folder(self, name: str) -> str:
        """Return a unique directory path in the store for the named output."""
        return f"{self.store_dir}/{name}/{uuid.uuid4().hex}"

    def overwrite(self, name: str, df: DataFrame) -> int:
        """Overwrite the table and return the number of rows written."""
        paths, count = self._write_rows(name, df)
        self._manifest["tables"][name] = {
            "schema": df.schema.jsonValue(),
            "layers": [{"paths": paths}],
        }
        return count

    def append(self, name: str, df: DataFrame) -> int:
        """Append to the table, creating it if needed, and return the number of rows written."""
        if not self.exists(name):
            return self.overwrite(name, df)
        table = self._describe(name)
        paths, count = self._write_rows(
            name, df.to(StructType.fromJson(table["schema"]).toNullable())
        )
        if name not in self._manifest["tables"]:
            # Start a new layer: a partitioned input cannot be read together with other paths.
            table["layers"].append({"replaces": {}, "paths": []})
        table["layers"][-1]["paths"] += paths
        self._manifest["tables"][name] = table
        self._compact(name, table)
        return count

    def upsert(self, name: str, df: DataFrame, *delete_keys: DataFrame) -> int:
        """Delete stored rows that match any ``delete_keys`` DataFrame on its columns, then append ``df``.

        Only the keys and new rows are written, so the cost scales with the change rather than the table size.
        """
        if not self.exists(name):
            return self.overwrite(name, df)
        self._hide(name, delete_keys)
        return self.append(name, df)

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete rows that match ``keys`` on its columns, writing only the keys (an equality delete)."""
        if self.exists(name):
            self._compact(name, self._hide(name, [keys]))

    def split(self, name: str) -> None:
        """Rewrite the table into partitions unless it is already partitioned."""
        if not self._is_split(name):
            self.overwrite(name, self.read(name))

    def replace_parts(self, name: str, values: Sequence[str], df: DataFrame) -> int:
        """Overwrite the partitions for ``values`` with ``df`` and return the number of rows written.

        Other partitions are not read or written, except for a one-time rewrite to partition an input table.
        """
        if not self._is_split(name):
            self.overwrite(
                name, self.read(name).filter(~_partition_filter(name, values))
            )
        elif self.exists(name):
            for layer in self._describe(name)["layers"]:
                layer["paths"] = [
                    path
                    for path in layer["paths"]
                    if _partition_digest(path) not in _parts(values)
                ]
        return self.append(name, df)

    def withdraw(self, name: str) -> None:
        """Drop the table from the manifest, retaining its files for readers of earlier releases."""
        self._manifest["tables"].pop(name, None)

    def set_note(self, name: str, value: Any) -> None:
        """Set a JSON-serializable metadata value to publish with the tables."""
        self._manifest["notes"][name] = value

    def _is_split(self, name: str) -> bool:
        layers = self._describe(name)["layers"] if self.exists(name) else []
        return all(
            _partition_digest(path) for layer in layers for path in layer["paths"]
        )

    def _hide(self, name: str, delete_keys: Sequence[DataFrame]) -> dict[str, Any]:
        table = self._manifest["tables"][name] = self._describe(name)
        delete_paths = {
            ",".join(keys.columns): self._write(name, keys)[0] for keys in delete_keys
        }
        table["layers"].append({"replaces": delete_paths, "paths": []})
        return table

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> tuple[str, int]:
        path = self.new_folder(name)
        observed_df, observation = scratch.observe_metrics(df)
        observed_df.write.partitionBy(*partition_by).parquet(path)
        return path, observation.get["rows"]

    def _write_rows(self, name: str, df: DataFrame) -> tuple[list[str], int]:
        if name not in SPLIT_BY:
            path, count = self._write(name, df)
            return [path], count
        path, count = self._write(
            name, df.withColumn(_PART, sha2(SPLIT_BY[name], 256)), _PART
        )
        return files.list_subfolders(self.spark, path), count

    def _compact(self, name: str, table: dict[str, Any]) -> None:
        """Merge upsert layers, or rewrite the table once the cumulative merge cost reaches that of a rewrite."""
        base, *upserts = table["layers"]
        data_dirs = {
            path.partition(f"/{_PART}=")[0]
            for layer in table["layers"]
            for path in layer["paths"]
        }
        if len(data_dirs) >= MAX_FOLDERS:
            self.overwrite(name, self.read(name))
        elif len(upserts) >= MAX_UPSERTS:
            schema = StructType.fromJson(table["schema"])
            delete_paths = {}
            merge_cost = table.get("merged_rows", 0)
            if merge_cost >= self._read_layers(schema, [base]).count():
                self.overwrite(name, self.read(name))
                return
            for key in {key for layer in upserts for key in layer["replaces"]}:
                paths = [
                    layer["replaces"][key]
                    for layer in upserts
                    if key in layer["replaces"]
                ]
                delete_paths[key], count = self._write(
                    name, self._read_keys(schema, key, *paths).distinct()
                )
                merge_cost += count
            paths, count = self._write_rows(name, self._read_layers(schema, upserts))
            table.update(
                layers=[base, {"replaces": delete_paths, "paths": paths}],
                merged_rows=merge_cost + count,
            )


class TableStore(Tables):
    """A snapshot of the latest release at the time the store was opened, with methods to publish new releases.

    A store supports a single writer and any number of concurrent readers.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, store_dir: str | None = None
    ):
        enable_skew_join_optimization(spark)
        store_root = (
            files.absolute_path(spark, str(store_dir))
            if store_dir
            else scratch.new_folder(spark, "store")
        )
        input_root = files.absolute_path(spark, str(data_dir)) if data_dir else None
        super().__init__(spark, input_root, store_root, {"tables": {}, "notes": {}})
        self.release_number = self._last_release_number() if store_dir else 0
        if self.release_number:
            self._manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.release_number))
            )

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Stage writes and commit them atomically when the block exits without an error."""
        staged_manifest = copy.deepcopy(self._manifest)
        yield Release(self.spark, self.data_dir, self.store_dir, staged_manifest)
        if staged_manifest == self._manifest:
            return
        try:
            files.create_text(
                self.spark,
                self._manifest_path(self.release_number + 1),
                json.dumps(staged_manifest),
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.store_dir} changed while this job ran"
            ) from error
        self._manifest = staged_manifest
        self.release_number += 1

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table in its own release and read it back."""
        with self.release() as release:
            release.overwrite(name, df)
        return self.read(name)

    def publish_values(
        self, name: str, rows: Sequence[Sequence[Any]], ddl: str
    ) -> DataFrame:
        """Publish a small table of Python values, such as model parameters."""
        return self.publish(
            name, scratch.literal_table(self.spark, rows, ddl).coalesce(1)
        )

    def _manifest_path(self, release_number: int) -> str:
        return f"{self.store_dir}/_releases/{release_number:010}.json"

    def _last_release_number(self) -> int:
        # Use exponential search: release numbers are contiguous, and streams create too many manifests to list.
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
