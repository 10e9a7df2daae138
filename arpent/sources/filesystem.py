"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file. The path must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, creating the parent folders of ``target`` if needed."""
    file_util = _java_class(spark, "org.apache.hadoop.fs.FileUtil")
    copy_args = *_get_filesystem_and_path(spark, source), *_get_filesystem_and_path(
        spark, target
    )
    file_util.copy(*copy_args, False, spark._jsc.hadoopConfiguration())


def write_json(spark: SparkSession, path: str, payload: dict | list) -> None:
    """Write a small JSON payload to ``path``, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(json.dumps(payload).encode()))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file. Return ``None`` if it is missing or invalid, e.g. truncated by a crash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/arpent-{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def new_child(self, label: str) -> str:
        """Return a new, unique path inside the folder."""
        return f"{self.path}/{label}-{uuid.uuid4().hex}"

    def remove_child(self, path: str) -> None:
        """Recursively delete a path returned by :meth:`new_child`."""
        self._system.delete(self._location.suffix(path.removeprefix(self.path)), True)

    def remove(self) -> None:
        """Delete the folder and all its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _hadoop_path(spark: SparkSession, path: str):
    return _java_class(spark, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
