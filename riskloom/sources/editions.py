"""Versioned output storage that never deletes previous versions.

Each table, file or model is written to a new subfolder ``v1``, ``v2``, ... of its path, and readers
use the latest version with a completion marker. A rerun therefore replaces the output atomically,
and an interrupted run leaves the previous version current.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE"


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the folder for the next version of ``path``, and mark it complete if the block succeeds."""
    version_path = (
        f"{path}/v{max(list_folder_numbers(spark, path, 'v'), default=0) + 1}"
    )
    yield version_path
    file_system, marker_path = _get_filesystem_and_path(
        spark, f"{version_path}/{COMPLETION_MARKER}"
    )
    file_system.create(marker_path, False).close()
    log.info("Stored %s", version_path)


def resolve_latest_version(spark: SparkSession, path: str) -> str:
    """Return the latest complete version of ``path``, or ``path`` itself for unversioned external files."""
    if versions := list_folder_numbers(spark, path, "v", COMPLETION_MARKER):
        return f"{path}/v{versions[-1]}"
    if list_folder_numbers(spark, path, "v"):
        raise FileNotFoundError(f"No run has finished writing {path}.")
    return path


def has_complete_version(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a complete version."""
    return bool(list_folder_numbers(spark, path, "v", COMPLETION_MARKER))


def list_folder_numbers(
    spark: SparkSession, folder: str, prefix: str, *subpath_parts: str
) -> list[int]:
    """Return the numbers of the ``<prefix><number>`` subfolders that contain the given subpath, in ascending order."""
    file_system, pattern = _get_filesystem_and_path(
        spark, "/".join([folder, f"{prefix}[0-9]*", *subpath_parts])
    )
    paths = (
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    )
    suffixes = {
        path.split("/")[-1 - len(subpath_parts)].removeprefix(prefix) for path in paths
    }
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, since PySpark has no file listing API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
