"""Jobs that list and compare the releases in the release store."""

from pyspark.sql import DataFrame, SparkSession

from triplemill import folders
from triplemill.analytics import release_history
from triplemill.operators.staging import stage
from triplemill.sources import releases
from triplemill.sources.listing import list_folder
from triplemill.sources.tables import read_table

NUMBERED_TURTLE_FILES = r".*/[a-z_]+_[0-9]+\.ttl"


def latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release of every database.

    If ``data_dir`` has no ``store_entries`` table, it is treated as the store root and listed from the file system.
    """
    if folders.exists(spark, f"{data_dir}/store_entries.parquet"):
        return releases.latest_releases(read_table(spark, data_dir, "store_entries"))
    if not folders.exists(spark, data_dir):
        raise FileNotFoundError(f"{data_dir} does not exist")
    root = data_dir.rstrip("/")
    return releases.latest_releases(list_folder(spark, root, depth=3), root)


def resolve_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a release folder, defaulting to the latest release if none is specified."""
    requests, entries = (
        read_table(spark, data_dir, name)
        for name in ("release_requests", "store_entries")
    )
    return releases.resolve_requests(requests, entries)


def list_release_files(
    spark: SparkSession, data_dir: str, pattern: str = NUMBERED_TURTLE_FILES
) -> DataFrame:
    """List the entries in each requested release whose entire path matches ``pattern``."""
    requests, entries = (
        read_table(spark, data_dir, name)
        for name in ("release_requests", "store_entries")
    )
    return releases.requested_files(requests, entries, pattern)


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triples added and removed between the two latest releases of each N-Triples database."""
    lines, entries = (
        read_table(spark, data_dir, name)
        for name in ("ntriples_lines", "store_entries")
    )
    return release_history.diff_latest_releases(lines, entries)


def merge_release_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record each triple's first and last release in ``output``: backfill earlier releases, then merge the latest."""
    lines, entries = (
        read_table(spark, data_dir, name)
        for name in ("ntriples_lines", "store_entries")
    )
    nonempty_releases = stage(
        release_history.find_nonempty_releases(lines, entries), "releases"
    ).frame
    latest_releases = release_history.newest_releases(nonempty_releases, 1).drop(
        "place"
    )
    history = release_history.ReleaseHistory(
        spark, output or folders.allocate_scratch_folder(spark, "history")
    )
    history.merge(lines, nonempty_releases.subtract(latest_releases))
    history.merge(lines, latest_releases)
    return history.read()
