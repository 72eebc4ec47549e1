"""Directory listings and marker files on any file system Spark is configured for."""

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    name: str
    size: int
    modified: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def mark_committed(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker, which Spark may be configured to omit."""
    touch(spark, f"{path}/_SUCCESS")


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory or single file, sorted by name and excluding markers and hidden files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    entries = (
        FileEntry(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in file_system.listStatus(hadoop_path)
    )
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def compute_fingerprint(
    spark: SparkSession, paths: Iterable[str], settings: object = None
) -> str:
    """Hash the file listings of ``paths`` together with ``settings``, for change detection."""
    listings = [(path, list_entries(spark, path)) for path in paths]
    return hashlib.sha256(repr((listings, settings)).encode()).hexdigest()


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but Spark part files, to guard against mistyped paths."""
    unexpected = [
        entry.name
        for entry in list_entries(spark, path)
        if not entry.name.startswith("part-")
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not the output of a job: it holds {unexpected[0]}"
        )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
