"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark can read."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append path components to a local path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that equivalent paths compare equal."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join_path(directory, "_SUCCESS"))


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")
