"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress

from pyspark.sql import SparkSession

from epitally.session import work_folder


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern. A missing folder gives ``[]``."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Atomically create a single-line file."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(line.encode())
    move(spark, f"{path}.draft", path)


def create_once(spark: SparkSession, path: str, line: str) -> str:
    """Create a single-line file if it does not exist, and return the first writer's line.

    This is atomic on local disks and wherever renaming to an existing target fails, as in HDFS.
    """
    file_system, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(line.encode())
    if file_system.getUri().getScheme() == "file":
        # A local rename would overwrite the first writer's file, whereas a hard link fails.
        with suppress(OSError):
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
    if not file_system.exists(target_path):
        file_system.rename(temp_path, target_path)
    file_system.delete(temp_path, False)
    return read_first_line(spark, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, creating parent folders as needed."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Cannot move {source} to {target}")


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it on exit."""
    folder = work_folder(spark, name)
    try:
        yield folder
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream_reader = spark._jvm.java.io.InputStreamReader(
        file_system.open(hadoop_path), "UTF-8"
    )
    with closing(spark._jvm.java.io.BufferedReader(stream_reader)) as reader:
        return reader.readLine() or ""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
