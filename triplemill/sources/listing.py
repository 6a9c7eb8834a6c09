"""List a file system folder tree as a DataFrame of ``(entry_path, is_dir, modified_at)``.

Spark's readers report files but not folders, and releases are distinguished by folder modification time. The tree is
therefore traversed breadth-first: each level's folders are distributed across tasks and listed with ``pyarrow.fs``.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill import folders, settings
from triplemill.operators.staging import Staged, stage, union_staged

_ENTRY_SCHEMA = "entry_path string, is_dir boolean, ms long"
_ENTRIES_AT_ONCE = 100_000
# Hadoop checksum files, which Hadoop excludes from its own listings.
_CHECKSUM_FILE_PATTERN = re.compile(r"\..*\.crc")


def _iter_child_entries(
    spark: SparkSession, parents: Iterable[str]
) -> Iterator[tuple[str, bool, int]]:
    for parent in parents:
        for entry in folders.children(spark, parent):
            yield f"{parent}/{entry.name}", entry.is_dir, entry.modified_ms


def _arrow_supports_folder_mtime(uri: str) -> bool:
    """Return whether Arrow can open the file system and read folder modification times."""
    try:
        file_system, path = FileSystem.from_uri(uri)
        info = file_system.get_file_info(path)
    except (OSError, pa.ArrowException):
        return False
    return info.type == FileType.Directory and info.mtime_ns is not None


def _list_on_executors(parents: DataFrame, count: int, root: str, uri: str) -> Staged:
    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        for parent in (
            path for batch in batches for path in batch["entry_path"].to_pylist()
        ):
            selector = FileSelector(
                base_path + parent.removeprefix(root), allow_not_found=True
            )
            entries = [
                (
                    f"{parent}/{info.base_name}",
                    info.type == FileType.Directory,
                    (info.mtime_ns or 0) // 1_000_000,
                )
                for info in file_system.get_file_info(selector)
                if not _CHECKSUM_FILE_PATTERN.fullmatch(info.base_name)
            ]
            if entries:
                yield pa.record_batch(
                    list(zip(*entries)), names=["entry_path", "is_dir", "ms"]
                )

    partitioned = parents.repartition(
        min(count, settings.shuffle_partitions(parents.sparkSession)), "entry_path"
    )
    return stage(partitioned.mapInArrow(list_partition, _ENTRY_SCHEMA), "listing")


def _list_paginated(parents: DataFrame) -> Staged:
    """List folders on the driver, staging one page at a time, for file systems that only Spark's JVM can list."""
    spark, pages = parents.sparkSession, []
    entries = _iter_child_entries(
        spark, (path for (path,) in parents.toLocalIterator())
    )
    while not pages or pages[-1].rows == _ENTRIES_AT_ONCE:
        pages.append(
            stage(
                spark.createDataFrame(
                    list(islice(entries, _ENTRIES_AT_ONCE)), _ENTRY_SCHEMA
                ),
                "listing",
            )
        )
    return union_staged(pages)


def _list_recursive(root_entries: DataFrame, root: str, depth: int) -> DataFrame:
    uri = folders.uri_of(root_entries.sparkSession, root)
    levels = [stage(root_entries, "listing")]
    use_executors = _arrow_supports_folder_mtime(uri)
    while len(levels) < depth and levels[-1].rows:
        parents = levels[-1].frame.where("is_dir").select("entry_path")
        levels.append(
            _list_on_executors(parents, levels[-1].rows, root, uri)
            if use_executors
            else _list_paginated(parents)
        )
    return union_staged(levels).frame


def list_folder(spark: SparkSession, folder: str, depth: int = 1) -> DataFrame:
    """List the entries up to ``depth`` levels below a folder. A depth of three reaches a store's releases.

    Paths start with ``folder`` as given. A missing folder returns no entries.
    """
    root = folder.rstrip("/")
    entries = spark.createDataFrame(
        list(_iter_child_entries(spark, [root])), _ENTRY_SCHEMA
    )
    if depth > 1:
        entries = _list_recursive(entries, root, depth)
    return entries.select(
        "entry_path", "is_dir", F.timestamp_millis("ms").alias("modified_at")
    )
