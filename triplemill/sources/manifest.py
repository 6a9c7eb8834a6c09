"""Load the sources listed in a manifest into one graph.

A source's syntax comes from the manifest, never from a file's extension: dumps named ``.ttl`` are often N-Triples.
"""

import logging
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill import folders, settings
from triplemill.graph import TRIPLE, Graph
from triplemill.operators.joins import skew_join, union_all
from triplemill.operators.staging import cluster_by_predicate, stage, ensure_parallelism
from triplemill.sources import ntriples
from triplemill.sources.documents import parse_documents, read_documents
from triplemill.sources.listing import list_folder
from triplemill.sources.rdfxml import RDFXML
from triplemill.sources.records import RECORD_SCHEMA, quarantine, statements
from triplemill.sources.releases import STORE_ROOT, latest_release_names
from triplemill.sources.tables import SCHEMAS, read_table
from triplemill.sources.turtle import TURTLE

logger = logging.getLogger(__name__)

DUMP_TABLES = {
    "ntriples": "ntriples_lines",
    "turtle": "turtle_files",
    "rdfxml": "rdfxml_files",
}
MANIFEST_FILE = "manifest.csv"

# Maximum number of path prefixes in a scan filter. Above this, prefixes are truncated and deduplicated until they fit.
_MAX_SCAN_PREFIXES = 32

_RELEASE_PATH = re.compile(
    f"(?P<database>{STORE_ROOT}/[^/]+/[^/]+|.+)/[^/]+/(?P<stem>.*)"
)
_DOCUMENT_SYNTAXES = {"turtle": TURTLE, "rdfxml": RDFXML}


class Source(NamedTuple):
    """A manifest entry: the files matching ``path_prefix``, read as ``ntriples``, ``turtle`` or ``rdfxml``."""

    name: str
    path_prefix: str
    syntax: str

    def _located(self) -> re.Match:
        if not (match := _RELEASE_PATH.fullmatch(self.path_prefix)):
            raise ValueError(
                f"the path prefix of {self.name} is not of the form DATABASE/RELEASE/STEM"
            )
        return match

    @property
    def database(self) -> str:
        return self._located()["database"]

    def in_release(self, release: str) -> "Source":
        """Return a copy of this source that points to the given release of its database."""
        return self._replace(
            path_prefix=f"{self.database}/{release}/{self._located()['stem']}"
        )


def source_table(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """Create a manifest DataFrame with one row per source."""
    names = ("source_name", "path_prefix", "rdf_syntax")
    columns = {
        name: pa.array([source[i] for source in sources], pa.string())
        for i, name in enumerate(names)
    }
    return spark.createDataFrame(pa.table(columns))


def read_rdf(
    spark: SparkSession,
    path: str,
    syntax: str,
    keep_labels: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Read records from the RDF files at ``path``, which may be a file, folder or glob pattern.

    N-Triples records have a ``line_no`` only if ``numbered`` is set, since line numbering requires a second scan.
    """
    if syntax not in DUMP_TABLES:
        raise ValueError(
            f"unknown RDF syntax {syntax!r}; known are {', '.join(DUMP_TABLES)}"
        )
    if syntax == "ntriples":
        return ntriples.read_ntriples(spark, path, keep_labels, numbered)
    return read_documents(spark, path, _DOCUMENT_SYNTAXES[syntax], keep_labels)


def _parse_manifest(manifest: DataFrame) -> list[Source]:
    sources = [
        Source(*row)
        for row in manifest.select("source_name", "path_prefix", "rdf_syntax").collect()
    ]
    for source in sources:
        if None in source or source.syntax not in DUMP_TABLES:
            raise ValueError(
                f"{source} needs a name, a path prefix and one of the syntaxes {', '.join(DUMP_TABLES)}"
            )
    return sources


def _covering_prefixes(prefixes: Collection[str]) -> set[str]:
    """Return at most ``_MAX_SCAN_PREFIXES`` prefixes such that every input prefix starts with one of them."""
    scan_prefixes = set(prefixes)
    while len(scan_prefixes) > _MAX_SCAN_PREFIXES:
        max_length = max(map(len, scan_prefixes)) - 1
        scan_prefixes = {prefix[:max_length] for prefix in scan_prefixes}
    return scan_prefixes


@dataclass(frozen=True)
class DumpTables:
    """Dumps ingested as tables of lines or whole documents, alongside a ``source_manifest`` table."""

    spark: SparkSession
    root: str

    def sources(self) -> list[Source]:
        return _parse_manifest(read_table(self.spark, self.root, "source_manifest"))

    def newest_releases(
        self, databases: Collection[str], limit: int
    ) -> dict[str, list[str]]:
        """Return the latest releases of each database, newest first, from the ``store_entries`` table."""
        return latest_release_names(
            read_table(self.spark, self.root, "store_entries"), databases, limit
        )

    def parse(
        self,
        syntax: str,
        path_prefixes: Sequence[str] = ("",),
        keep_labels: bool = False,
    ) -> DataFrame:
        """Parse the files of one syntax into records. The path prefix filter is pushed down to the scan."""
        path_filter = F.lit(False)
        for prefix in sorted(_covering_prefixes(path_prefixes)):
            path_filter |= F.col("file_path").startswith(prefix)
        df = read_table(self.spark, self.root, DUMP_TABLES[syntax]).where(path_filter)
        if syntax == "ntriples":
            return ntriples.parse_lines(ensure_parallelism(df), keep_labels)
        return parse_documents(df, _DOCUMENT_SYNTAXES[syntax], keep_labels)

    def records(self, sources: Sequence[Source]) -> list[DataFrame]:
        """Return records with their source name in ``g``. Each table is scanned once, even if sources share it."""
        dfs = []
        for syntax in DUMP_TABLES:
            if syntax_sources := [
                source for source in sources if source.syntax == syntax
            ]:
                prefixes = [source.path_prefix for source in syntax_sources]
                prefix_exprs = (
                    f"left(file_path, {length})"
                    for length in sorted(set(map(len, prefixes)))
                )
                join_key = F.expr(
                    f"explode(array_distinct(array({', '.join(prefix_exprs)})))"
                )
                source_lookup = source_table(self.spark, syntax_sources).selectExpr(
                    "path_prefix", "source_name AS g"
                )
                records = self.parse(syntax, prefixes).withColumn(
                    "path_prefix", join_key
                )
                dfs.append(
                    skew_join(records, source_lookup, "path_prefix").drop("path_prefix")
                )
        return dfs


@dataclass(frozen=True)
class DumpFiles:
    """Dumps stored as files under ``root``, alongside a ``manifest.csv`` with path prefixes relative to ``root``."""

    spark: SparkSession
    root: str

    def sources(self) -> list[Source]:
        path = f"{self.root}/{MANIFEST_FILE}"
        return _parse_manifest(
            self.spark.read.csv(
                path, SCHEMAS["source_manifest"], header=True, enforceSchema=False
            )
        )

    def _inside(self, path: str) -> str:
        return f"{self.root}/{path.lstrip('/')}"

    def newest_releases(
        self, databases: Collection[str], limit: int
    ) -> dict[str, list[str]]:
        """Return the latest releases of each database, newest first, by folder modification time."""
        paths = {self._inside(database) for database in databases}
        releases = latest_release_names(
            union_all(*(list_folder(self.spark, path) for path in paths)), paths, limit
        )
        return {database: releases[self._inside(database)] for database in databases}

    def records(self, sources: Sequence[Source]) -> list[DataFrame]:
        """Return records with their source name in ``g``."""
        patterns = {
            source: f"{self._inside(source.path_prefix)}*" for source in sources
        }
        return [
            read_rdf(self.spark, pattern, source.syntax).withColumn(
                "g", F.lit(source.name)
            )
            for source, pattern in patterns.items()
            if folders.has_glob_match(self.spark, pattern)
        ]


def read_dumps(
    spark: SparkSession, path: str, syntax: str, keep_labels: bool = False
) -> DataFrame:
    """Read all records of one syntax from its dump table if ``path`` contains tables, otherwise from RDF files."""
    if folders.has_glob_match(spark, f"{path}/*.parquet"):
        return DumpTables(spark, path).parse(syntax, keep_labels=keep_labels)
    return read_rdf(spark, path, syntax, keep_labels, numbered=True)


def open_dumps(spark: SparkSession, root: str) -> DumpTables | DumpFiles:
    """Open the dumps under ``root`` as tables or files, depending on which manifest is present."""
    if folders.exists(spark, f"{root}/source_manifest.parquet"):
        return DumpTables(spark, root)
    if folders.exists(spark, f"{root}/{MANIFEST_FILE}"):
        return DumpFiles(spark, root)
    raise FileNotFoundError(
        f"{root} holds neither source_manifest.parquet nor {MANIFEST_FILE}"
    )


def resolve_releases(
    dumps: DumpTables | DumpFiles, pinned: Mapping[str, str], latest: bool
) -> dict[str, str]:
    """Map sources to their ``pinned`` release and, if ``latest`` is set, all other sources to their latest release."""
    sources = dumps.sources()
    if unknown := sorted(set(pinned) - {source.name for source in sources}):
        raise ValueError(f"the manifest has no source {', '.join(unknown)}")
    unpinned = [source for source in sources if latest and source.name not in pinned]
    latest_releases = (
        dumps.newest_releases({source.database for source in unpinned}, 1)
        if unpinned
        else {}
    )
    return {
        **pinned,
        **{source.name: latest_releases[source.database][0] for source in unpinned},
    }


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. ``graph`` is the union of the sources, keeping duplicates, with one named graph each.

    ``records`` covers every line and document read, with its source name in ``g``; ``rejected`` holds the invalid ones.
    """

    graph: Graph
    sources: list[Source]
    records: DataFrame
    rejected: DataFrame
    sources_without_files: list[str]


def load_sources(
    spark: SparkSession,
    root: str,
    only: Collection[str] | None = None,
    without: Collection[str] = (),
    quarantine_path: str | None = None,
    releases: Mapping[str, str] | None = None,
) -> LoadResult:
    """Load selected manifest sources with :func:`load`. ``releases`` overrides the manifest's release per source."""
    dumps, releases = open_dumps(spark, root), releases or {}
    sources = [
        s
        for s in dumps.sources()
        if s.name not in without and (only is None or s.name in only)
    ]
    if unknown := sorted(set(only or ()) - {source.name for source in sources}):
        logger.warning(
            "the manifest under %s lacks the sources %s", root, ", ".join(unknown)
        )
    return load(
        dumps,
        [s.in_release(releases[s.name]) if s.name in releases else s for s in sources],
        quarantine_path,
    )


def load(
    dumps: DumpTables | DumpFiles,
    sources: list[Source],
    quarantine_path: str | None = None,
) -> LoadResult:
    """Parse the sources once, quarantine invalid lines and files, and report sources that have no files."""
    spark = dumps.spark
    dfs = dumps.records(sources) or [
        spark.createDataFrame([], f"{RECORD_SCHEMA}, g string")
    ]
    records = stage(
        cluster_by_predicate(union_all(*dfs)),
        "records",
        found="collect_set(g)",
        rejected="count(reason)",
    )

    missing = sorted(
        {source.name for source in sources} - set(records.measures["found"])
    )
    if missing:
        logger.warning(
            "no files under %s for the sources %s", dumps.root, ", ".join(missing)
        )
    quarantine_path = quarantine_path or folders.allocate_scratch_folder(
        spark, "quarantine"
    )
    rejected = quarantine(records.frame, quarantine_path)
    logger.info(
        "%d invalid lines and files are set aside in %s",
        records.measures["rejected"],
        quarantine_path,
    )
    graph = Graph(
        statements(records.frame).select(*TRIPLE, "g"), settings.prefixes(spark)
    )
    return LoadResult(graph, sources, records.frame, rejected, missing)
