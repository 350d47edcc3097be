"""Directory listings and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *(part.strip("/") for part in parts)])


def get_parent_path(path: str) -> str:
    return posixpath.dirname(path.rstrip("/")) or "."


def resolve_under_root(root: str, path: str) -> str:
    """Resolve a relative ``path`` against ``root``, raising ``ValueError`` unless it points below ``root``."""
    normalised_path = posixpath.normpath(path)
    if urlparse(path).scheme or normalised_path.split("/")[0] in ("", ".", ".."):
        raise ValueError(f"{path!r} is not a folder under {root!r}")
    return join_path(root, normalised_path)


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so that equivalent paths compare equal."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark hides, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move_contents(spark: SparkSession, source: str, destination: str) -> None:
    """Move Spark output from ``source`` to ``destination`` without overwriting. ``_SUCCESS`` is moved last."""
    fs, destination_dir = get_filesystem_and_path(spark, destination)
    fs.mkdirs(destination_dir)
    success_marker = (
        ["_SUCCESS"] if exists(spark, join_path(source, "_SUCCESS")) else []
    )
    for name in (*list_visible_names(spark, source), *success_marker):
        src, dst = (
            get_filesystem_and_path(spark, join_path(parent, name))[1]
            for parent in (source, destination)
        )
        if fs.exists(dst) or not fs.rename(src, dst):
            raise OSError(f"could not move {name} from {source} to {destination}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    _, temp_path = get_filesystem_and_path(
        spark, join_path(get_parent_path(path), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
