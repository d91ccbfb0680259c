"""Helpers for small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, resolving a relative path against the working directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        path
        if hadoop_path.isAbsolute()
        else file_system.makeQualified(hadoop_path).toString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted paths of a folder's immediate subfolders."""
    file_system, hadoop_path = _resolve(spark, path)
    entries = file_system.listStatus(hadoop_path)
    return sorted(
        f"{path}/{entry.getPath().getName()}"
        for entry in entries
        if entry.isDirectory()
    )


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder of intermediate results written by this application."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return the size and modification time of a file or folder, used to detect whether it was replaced."""
    file_system, hadoop_path = _resolve(spark, path)
    size = file_system.getContentSummary(hadoop_path).getLength()
    return f"{size}@{file_system.getFileStatus(hadoop_path).getModificationTime()}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using :func:`create`."""
    create(spark, path, text.encode())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise FileExistsError if the path already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def change_suffixes(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename the Spark output files in a folder so that their suffix matches their actual format."""
    file_system, hadoop_path = _resolve(spark, folder)
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.endswith(old):
            new_path = spark._jvm.org.apache.hadoop.fs.Path(
                hadoop_path, name.removesuffix(old) + new
            )
            if not file_system.rename(status.getPath(), new_path):
                raise OSError(f"{name} in {folder} could not be renamed")
