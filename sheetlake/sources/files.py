"""Helpers for small control files on any Hadoop-compatible file system (HDFS, S3, local, etc.)."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Hexadecimal hashes make up much of a stored row, and Snappy, Spark's default, cannot compress them.
PARQUET_CODEC = "zstd"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Permission errors are raised rather than treated as missing state."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_content_summary(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a folder and their total size in bytes."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob, without transferring every match to Python."""
    file_system, hadoop_path = get_fs_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    create_file(spark, path, json.dumps(content, indent=1, default=str).encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a hidden temporary file. Never overwrites an existing file."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = get_fs_and_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    file_system, target = get_fs_and_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        get_fs_and_path(spark, path)[1], target
    ):
        raise FileExistsError(new_path)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` tells the optimizer it is empty, so joins against it can be pruned."""
    return spark.createDataFrame([], schema).limit(0)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at a path, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else no_rows(spark, schema)
    )
