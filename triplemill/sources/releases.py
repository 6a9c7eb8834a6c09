"""Resolve releases in a store laid out as ``ROOT/CATEGORY/DATABASE/RELEASE/FILE``.

The functions take a listing ``(entry_path, is_dir, modified_at)``, from either an inventory table or a filesystem
scan by :mod:`triplemill.sources.listing`. A database's latest release is its most recently modified subdirectory,
with ties broken by the greatest name. Dates and versions in names are not parsed.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill import folders
from triplemill.operators.joins import skew_join, tiled_join
from triplemill.operators.ranking import top_per_group
from triplemill.sources.listing import list_folder

STORE_ROOT = "/rdf"
FIRST_RELEASE = "current"
TEST_RELEASE = "test"


def _with_parent(entries: DataFrame) -> DataFrame:
    with_name = entries.withColumn("name", F.substring_index("entry_path", "/", -1))
    return with_name.withColumn(
        "parent", F.expr("left(entry_path, length(entry_path) - length(name) - 1)")
    )


def _latest_subfolders(entries: DataFrame) -> DataFrame:
    grouped = _with_parent(entries.where("is_dir")).groupBy(
        F.col("parent").alias("db_path")
    )
    latest = grouped.agg(
        F.max(F.struct("modified_at", "name")).alias("newest"),
        F.count("*").alias("release_count"),
    )
    return latest.selectExpr(
        "db_path", "newest.name AS release_name", "newest.modified_at", "release_count"
    )


def latest_releases(entries: DataFrame, root: str = STORE_ROOT) -> DataFrame:
    """Return each database under ``root`` with its latest release (null if none) and release count."""
    relative_path = F.substr("entry_path", F.lit(len(root) + 1))
    is_database_path = F.col("entry_path").startswith(root) & relative_path.rlike(
        r"\A(/[^/]+){2}\z"
    )
    databases = entries.where(F.col("is_dir") & is_database_path)
    latest = databases.selectExpr("entry_path AS db_path").join(
        _latest_subfolders(entries), "db_path", "left"
    )
    return latest.fillna({"release_count": 0})


def latest_release_names(
    entries: DataFrame, databases: Collection[str], count: int
) -> dict[str, list[str]]:
    """Return the latest ``count`` release names per database, newest first. Raise if a database has none."""
    releases = _with_parent(entries.where("is_dir")).where(
        F.col("parent").isin(*databases)
    )
    latest = top_per_group(
        releases, "parent", [F.desc("modified_at"), F.desc("name")], count
    )
    names_by_database = {database: [] for database in databases}
    for _, database, name in sorted(latest.select("place", "parent", "name").collect()):
        names_by_database[database].append(name)
    if empty_databases := sorted(
        database for database in names_by_database if not names_by_database[database]
    ):
        raise FileNotFoundError(
            f"there is no release in the database {', '.join(empty_databases)}"
        )
    return names_by_database


def resolve_requests(
    requests: DataFrame, entries: DataFrame, root: str = STORE_ROOT
) -> DataFrame:
    """Resolve each request to its named release, defaulting to the database's latest, and flag whether it exists."""
    with_db_path = requests.withColumn(
        "db_path", F.concat_ws("/", F.lit(root), "category", "db_name")
    )
    latest = _latest_subfolders(entries).selectExpr("db_path", "release_name AS latest")
    named_or_latest = F.coalesce("release_name", "latest")
    with_release = skew_join(with_db_path, latest, "db_path", "left").withColumn(
        "release_used", named_or_latest
    )
    with_release_path = with_release.withColumn(
        "release_path", F.concat("db_path", F.lit("/"), "release_used")
    )
    existing_dirs = entries.where("is_dir").selectExpr(
        "entry_path AS release_path", "true AS is_found"
    )
    resolved = skew_join(
        with_release_path, existing_dirs, "release_path", "left"
    ).fillna({"is_found": False})
    return resolved.select("request_id", "release_used", "release_path", "is_found")


def _filter_by_path(entries: DataFrame, pattern: str) -> DataFrame:
    return entries.where(F.col("entry_path").rlike(rf"(?d)\A(?:{pattern})\z"))


def requested_files(
    requests: DataFrame, entries: DataFrame, pattern: str, root: str = STORE_ROOT
) -> DataFrame:
    """For each request, return the direct children of its release whose full path matches ``pattern``."""
    resolved = resolve_requests(requests, entries, root).where(
        "release_path IS NOT NULL"
    )
    files = _with_parent(_filter_by_path(entries, pattern)).selectExpr(
        "parent AS release_path", "entry_path"
    )
    return tiled_join(
        resolved.select("request_id", "release_path"), files, "release_path"
    ).drop("release_path")


@dataclass(frozen=True)
class Release:
    """A release directory on the filesystem. Writers create the directory on first write."""

    root: str
    category: str
    database: str
    name: str

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        root: str,
        category: str,
        database: str,
        name: str | None = None,
    ) -> Release:
        """Return the release ``name``. Without a name, return the database's latest, or raise if it has none."""
        if name is None:
            db_path = f"{root.rstrip('/')}/{category}/{database}"
            latest = _latest_subfolders(list_folder(spark, db_path)).first()
            if latest is None:
                raise FileNotFoundError(f"the database {db_path} has no release")
            name = latest["release_name"]
        return cls(root, category, database, name)

    @classmethod
    def for_output(
        cls,
        spark: SparkSession,
        root: str | None,
        category: str,
        database: str,
        name: str | None = None,
    ) -> Release:
        """Resolve a job's output release via :meth:`find`. Without ``root``, use a test release in a new scratch store."""
        if root is None:
            return cls(
                folders.allocate_scratch_folder(spark, "store"),
                category,
                database,
                name or TEST_RELEASE,
            )
        return cls.find(spark, root, category, database, name)

    @classmethod
    def latest_or_first(
        cls,
        spark: SparkSession,
        root: str | None,
        category: str,
        database: str,
        name: str | None = None,
    ) -> Release:
        """Like :meth:`for_output`, but fall back to ``FIRST_RELEASE`` if the database has no releases."""
        try:
            return cls.for_output(spark, root, category, database, name)
        except FileNotFoundError:
            return cls(root, category, database, FIRST_RELEASE)

    def path(self, *parts: str) -> str:
        """Return the release directory path, with any ``parts`` appended."""
        return "/".join(
            [self.root.rstrip("/"), self.category, self.database, self.name, *parts]
        )

    def entries(self, spark: SparkSession, pattern: str = ".*") -> DataFrame:
        """List the direct children of the release directory whose full path matches ``pattern``."""
        return _filter_by_path(list_folder(spark, self.path()), pattern)
