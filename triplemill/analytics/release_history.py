"""Triple-level change tracking across releases of N-Triples databases.

Triples with blank nodes are excluded because blank-node labels are not stable across releases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions import terms
from triplemill.graph import TRIPLE
from triplemill.operators.joins import anti_join, lookup_join, skew_join
from triplemill.operators.ranking import top_per_group
from triplemill.operators.staging import stage, ensure_parallelism
from triplemill.sinks.tables import BatchTable, KeyedTable
from triplemill.sources.ntriples import parse_lines
from triplemill.sources.records import statements
from triplemill.sources.releases import STORE_ROOT

_RELEASE_KEY = ["db_path", "release_name"]
# Sort key for releases: modification time, then name.
_RELEASE_TYPE = "struct<modified_at: timestamp, release_name: string>"


def _add_release_columns(lines: DataFrame, root: str) -> DataFrame:
    relative_path = F.substr("file_path", F.lit(len(root) + 1))
    release_lines = lines.where(
        F.col("file_path").startswith(root) & relative_path.rlike(r"\A(/[^/]++){3}/")
    )
    depth = root.count("/") + 3
    return release_lines.withColumns(
        {
            "db_path": F.substring_index("file_path", "/", depth),
            "release_name": F.substring_index(
                F.substring_index("file_path", "/", depth + 1), "/", -1
            ),
        }
    )


def find_nonempty_releases(
    lines: DataFrame, entries: DataFrame, root: str = STORE_ROOT
) -> DataFrame:
    """Return ``(db_path, release_name, modified_at)`` for each listed release folder with at least one line."""
    releases = (
        _add_release_columns(lines.select("file_path").distinct(), root)
        .select(_RELEASE_KEY)
        .distinct()
    )
    release_paths = releases.withColumn("entry_path", F.concat_ws("/", *_RELEASE_KEY))
    return release_paths.join(entries.where("is_dir"), "entry_path").select(
        *_RELEASE_KEY, "modified_at"
    )


def newest_releases(releases: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` releases per database, ranked by ``place`` (1 is the latest)."""
    return top_per_group(
        releases, "db_path", [F.desc("modified_at"), F.desc("release_name")], count
    )


def _parse_release_triples(
    lines: DataFrame, releases: DataFrame, root: str
) -> DataFrame:
    """Parse the triples of ``releases``, keeping the release columns. Other lines are filtered out before parsing."""
    release_lines = lookup_join(
        _add_release_columns(ensure_parallelism(lines), root), releases, _RELEASE_KEY
    )
    return statements(parse_lines(release_lines, keep_labels=True)).where(
        ~terms.is_blank("s") & ~terms.is_blank("o")
    )


def diff_latest_releases(
    lines: DataFrame, entries: DataFrame, root: str = STORE_ROOT
) -> DataFrame:
    """Return the triples added or removed between the two latest releases of each database."""
    release_pairs = (
        newest_releases(find_nonempty_releases(lines, entries, root), 2)
        .groupBy("db_path")
        .agg(
            F.max_by("release_name", "place").alias("old_release"),
            F.min_by("release_name", "place").alias("new_release"),
        )
        .where("old_release != new_release")
        .selectExpr("*", "stack(2, old_release, new_release) AS release_name")
    )
    grouped = _parse_release_triples(lines, release_pairs, root).groupBy(
        "db_path", *TRIPLE, "old_release", "new_release"
    )
    presence_flags = grouped.agg(
        F.expr("bool_or(release_name = old_release) AS in_old"),
        F.expr("bool_or(release_name = new_release) AS in_new"),
    )
    return presence_flags.where("in_old != in_new").selectExpr(
        "db_path",
        *TRIPLE,
        "if(in_new, 'added', 'removed') AS change_kind",
        "old_release",
        "new_release",
    )


class ReleaseHistory:
    """A persistent table that tracks the first and last release in which each triple appeared."""

    def __init__(self, spark: SparkSession, path: str, root: str = STORE_ROOT):
        self._root = root
        self._merged = BatchTable(
            spark,
            f"{path}/releases",
            "db_path string, release_name string, modified_at timestamp",
        )
        self._triples = KeyedTable(
            spark,
            f"{path}/triples",
            "db_path string, s string, p string, o string, "
            f"first {_RELEASE_TYPE}, last {_RELEASE_TYPE}, release_count long",
            keys=("db_path", *TRIPLE),
        )

    def merge(self, lines: DataFrame, releases: DataFrame) -> None:
        """Upsert the triples of releases that are not yet in the history. Releases may arrive in any order.

        Recording the releases is the last step and commits the merge, so an interrupted merge is safe to retry.
        """
        batch = self._merged.next_batch()
        pending = stage(
            anti_join(releases, self._merged.read(batch), _RELEASE_KEY), "releases"
        )
        if not pending.rows:
            return
        triples = (
            _parse_release_triples(lines, pending.frame, self._root)
            .select(*_RELEASE_KEY, "modified_at", *TRIPLE)
            .distinct()
        )
        release_expr = "struct(modified_at, release_name)"
        changes = triples.selectExpr(
            "db_path",
            *TRIPLE,
            f"{release_expr} AS first",
            f"{release_expr} AS last",
            "1L AS release_count",
        )
        self._triples.upsert(
            batch,
            changes,
            first=F.min("first"),
            last=F.max("last"),
            release_count=F.sum("release_count"),
        )
        self._merged.write(batch, pending.frame)

    def read(self) -> DataFrame:
        """Return one row per database and triple; ``is_current`` flags triples in the database's latest release."""
        batch = self._merged.next_batch()
        latest = newest_releases(self._merged.read(batch), 1).select(_RELEASE_KEY)
        return skew_join(self._triples.current(batch), latest, "db_path").selectExpr(
            "db_path",
            *TRIPLE,
            "first.release_name AS first_release",
            "last.release_name AS last_release",
            "release_count",
            "last.release_name = release_name AS is_current",
        )
