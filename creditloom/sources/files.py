"""Path checks, marker files and manifests on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the entries a Spark write creates: part files, partition folders, metadata files and staging folders.
_SPARK_OUTPUT = re.compile(
    r"part-.*|\w+=.*|_SUCCESS|_temporary|_buckets\..*|\.spark-staging-.*|\..*\.crc",
    re.DOTALL,
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file or folder, or a glob pattern with at least one match."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path) or bool(file_system.globStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def require_path(spark: SparkSession, path: str | None) -> str:
    """Return the path as a string. Raises ValueError if none is given and FileNotFoundError if it does not exist."""
    if not path:
        raise ValueError("An input path is required.")
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing to read at {path}.")
    return str(path)


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises FileExistsError if ``path`` contains anything but Spark output."""
    unknown = [
        name
        for name in list_names(df.sparkSession, path)
        if not _SPARK_OUTPUT.fullmatch(name)
    ]
    if unknown:
        raise FileExistsError(
            f"{path} holds {unknown[0]}, which is no earlier output, and is left as it is."
        )
    return df.write.mode("overwrite")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder. The path must exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_file_stats(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return the size and modification time of each data file at ``path``, using a single listing."""
    files_df = spark.read.format("binaryFile").load(path)
    return dict(
        files_df.selectExpr(
            "path", "array(length, unix_millis(modificationTime))"
        ).collect()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` and delete it when the ``with`` block exits."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def create_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic because an empty file cannot be partially written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, such as the manifest of a fitted model."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, require_path(spark, path))
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def read_or_create_json(spark: SparkSession, path: str, make: Callable[[], Any]) -> Any:
    """Read the JSON document at ``path``, creating it atomically from ``make()`` if missing. The first write wins."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        write_json(spark, temp_path, make())
        file_system.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path)
    return read_json(spark, path)
