"""Filesystem helpers for listing and opening files on any storage backend the cluster uses."""

import os
import re
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = locate(spark, directory)
    entries = fs.listStatus(path) if fs.exists(path) else []
    return [entry.getPath().getName() for entry in entries]


def list_complete_folders(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of subdirectories that contain a `_SUCCESS` marker."""
    fs, marker_glob = locate(spark, f"{directory}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_glob) or []
    ]


def get_next_version_path(spark: SparkSession, directory: str) -> str:
    """Return the next `version=N` path after all existing versions, including incomplete ones."""
    return f"{directory}/version={max(_parse_version_numbers(list_entry_names(spark, directory)), default=0) + 1}"


def get_latest_version_path(spark: SparkSession, directory: str) -> str | None:
    """Return the latest complete `version=N` path, or None if there is none."""
    versions = _parse_version_numbers(list_complete_folders(spark, directory))
    return f"{directory}/version={max(versions)}" if versions else None


def _parse_version_numbers(names: list[str]) -> list[int]:
    return [
        int(match[1])
        for name in names
        if (match := re.fullmatch(r"version=(\d+)", name))
    ]


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, path = locate(spark, file_path)
    fs.createNewFile(path)


def get_file_fingerprint(spark: SparkSession, file_path: str) -> str:
    """Return a fingerprint built from the file's size and modification time."""
    fs, path = locate(spark, file_path)
    status = fs.getFileStatus(path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def open_in_task(uri: str) -> pa.NativeFile:
    """Open a file listed by Spark, using pyarrow because Python workers have no Hadoop client."""
    fs, path = resolve_filesystem(uri)
    return fs.open_input_file(path)


def list_visible_files(path: str) -> list[str]:
    """List file URIs under `path` recursively, skipping hidden files and editor lock files.

    If `path` is a file, return only its URI.
    """
    uri, (fs, root) = _path_to_uri(path), resolve_filesystem(path)
    if fs.get_file_info(root).is_file:
        return [uri]
    entries = fs.get_file_info(FileSelector(root, recursive=True))
    names = sorted(entry.path.removeprefix(root) for entry in entries if entry.is_file)
    return [uri + quote(name) for name in names if not re.search(r"/([._]|~\$)", name)]


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a URI or local path to a pyarrow filesystem and the path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", _path_to_uri(path)))


def _path_to_uri(path: str) -> str:
    if not re.match(r"\w+:/", path):
        return f"file://{quote(os.path.abspath(path))}"
    # Spark leaves non-ASCII characters unescaped in URIs, which pyarrow rejects.
    return quote(path.rstrip("/"), safe=punctuation)
