"""Hadoop file system utilities and scratch folder management for the running application."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

_RUN_FOLDER = f"triplemill-{uuid.uuid4().hex}"
# Maps each scratch folder allocated by this process to its cleanup callback.
_scratch_folders: dict[str, Callable[[], object]] = {}
_scope: ContextVar[set[str]] = ContextVar("scratch_scope")


class FileEntry(NamedTuple):
    """A file or folder; ``modified_ms`` is its modification time in epoch milliseconds."""

    name: str
    is_dir: bool
    modified_ms: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    (first_fs, first_path), (second_fs, second_path) = _get_filesystem_and_path(
        spark, first
    ), _get_filesystem_and_path(spark, second)
    return first_fs.makeQualified(first_path).equals(
        second_fs.makeQualified(second_path)
    )


def uri_of(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI (with scheme and authority), which resolves identically in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def children(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder non-recursively. Return an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return [
        FileEntry(
            status.getPath().getName(),
            status.isDirectory(),
            status.getModificationTime(),
        )
        for status in fs.listStatus(hadoop_path)
    ]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="triplemill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``. What is written there outlives any executor.

    It is deleted at the end of the enclosing :func:`scratch_scope`, or else when this process ends.
    """
    folder = (
        f"{_get_checkpoint_root(spark)}/{_RUN_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"
    )
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    _scratch_folders[folder] = lambda: fs.delete(hadoop_path, True)
    _scope.get(set()).add(folder)
    return folder


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder returned by :func:`allocate_scratch_folder` in this process; reject any other path."""
    if folder not in _scratch_folders:
        raise ValueError(f"{folder} is not a scratch folder of this run")
    _scratch_folders.pop(folder)()


@atexit.register
def _cleanup_scratch_folders() -> None:
    # Best effort: cleanup is not possible if the JVM has already shut down.
    with suppress(Py4JError, ConnectionError):
        while _scratch_folders:
            _scratch_folders.popitem()[1]()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[set[str]]:
    """On exit, delete the scratch folders that this thread allocated within the scope.

    Results read from these folders lazily, so write them out before leaving the scope.
    Folders added to the yielded set are retained, and the enclosing scope takes ownership of them.
    """
    allocated, retained = set(), set()
    token = _scope.set(allocated)
    try:
        yield retained
    finally:
        _scope.reset(token)
        _scope.get(set()).update(allocated & retained)
        for folder in (allocated - retained) & set(_scratch_folders):
            remove_scratch_folder(spark, folder)
