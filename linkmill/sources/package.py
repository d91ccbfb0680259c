"""Distribute this package to the executors for tasks that run Python code."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from linkmill.sources import files, scratch

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}.zip"
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not _PACKAGE.is_dir() or any(
            name.endswith(f"/{_ARCHIVE}") for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = f"{scratch.new_folder(spark, 'code')}/{_ARCHIVE}"
        files.create(spark, path, buffer.getvalue())
        sc.addPyFile(path)
