"""Jobs that read raw RDF dumps.

Jobs that write take an ``output`` folder, by default a new scratch folder, and overwrite the output of any previous
run. Invalid lines and files go to the ``quarantine`` table in that folder. Returned graphs are read back from the
written output, with blank node labels removed and ``n`` holding the number of triples aggregated into each row.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill import folders
from triplemill.analytics import class_counts, ontology, provenance
from triplemill.analytics.profile import (
    compute_graph_sizes,
    summarise_ignoring_blank_labels,
)
from triplemill.functions import terms
from triplemill.operators.joins import union_all
from triplemill.operators.staging import run_concurrently, stage
from triplemill.reasoning.profiles import OWL_HORST, PROFILES, Profile
from triplemill.reasoning.reasoner import Reasoner
from triplemill.sinks.tables import GraphTable
from triplemill.sinks.text import MAX_NTRIPLES_FILES, write_first_column, write_ntriples
from triplemill.sinks.turtle import write_turtle
from triplemill.sources import manifest
from triplemill.sources.manifest import (
    DUMP_TABLES,
    DumpTables,
    resolve_releases,
    load_sources,
    open_dumps,
    read_dumps,
)
from triplemill.sources.ntriples import read_ntriples
from triplemill.sources.records import quarantine, statements
from triplemill.sources.releases import Release
from triplemill.sources.tables import read_graph

CITATION_SOURCES = ("links", "citation_vocab", "biblio_vocab")
HIERARCHY_SOURCES = ("ontology", "compound_types")
SOURCES_EXCLUDED_FROM_REASONING = ("subject_terms",)
NO_NAMED_RELEASES: Mapping[str, str] = MappingProxyType({})


def _scan_dump(
    spark: SparkSession,
    data_dir: str,
    syntax: str,
    output: str | None,
    keep_labels: bool = False,
) -> DataFrame:
    """Parse a dump table or plain files once, quarantine invalid records and return the valid statements."""
    records = stage(read_dumps(spark, data_dir, syntax, keep_labels), "records").frame
    quarantine(
        records,
        f"{output or folders.allocate_scratch_folder(spark, 'scan')}/quarantine",
    )
    return statements(records)


def scan_ntriples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every statement in the N-Triples dumps in canonical form, with its file path and line number."""
    return _scan_dump(spark, data_dir, "ntriples", output, keep_labels=True)


def scan_turtle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the triples of each valid Turtle file."""
    return summarise_ignoring_blank_labels(
        _scan_dump(spark, data_dir, "turtle", output).distinct(), "file_path"
    )


def scan_rdfxml(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the triples of each valid RDF/XML file."""
    return summarise_ignoring_blank_labels(
        _scan_dump(spark, data_dir, "rdfxml", output).distinct(), "file_path"
    )


def ontology_restrictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the OWL restrictions from the ontology files as rows of class, property and filler."""
    return ontology.extract_restrictions_by_file(
        _scan_dump(spark, data_dir, "rdfxml", output)
    )


def validate_dumps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the lines and files that a load would reject, across all releases, and quarantine their text."""
    dumps = DumpTables(spark, data_dir)
    records = union_all(
        *(
            dumps.parse(syntax).withColumn("rdf_syntax", F.lit(syntax))
            for syntax in DUMP_TABLES
        )
    )
    rejected = quarantine(
        records,
        f"{output or folders.allocate_scratch_folder(spark, 'validation')}/quarantine",
    )
    return rejected.select("rdf_syntax", "file_path", "line_no", "reason")


def load_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each source as a named graph into ``output/triples.parquet``. Other jobs can use ``output`` as input."""
    output = output or folders.allocate_scratch_folder(spark, "load")
    table = GraphTable(spark, f"{output}/triples.parquet")
    table.write(
        load_sources(
            spark, data_dir, quarantine_path=f"{output}/quarantine"
        ).graph.triples
    )
    return summarise_ignoring_blank_labels(table.read(), "g")


def source_provenance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the loaded and rejected counts per source, and write them as RDF to ``output/provenance.ttl``."""
    output = output or folders.allocate_scratch_folder(spark, "provenance")
    load_result = load_sources(spark, data_dir, quarantine_path=f"{output}/quarantine")
    contributions = stage(
        provenance.source_contributions(load_result), "contributions"
    ).frame
    write_turtle(provenance.describe_sources(contributions), f"{output}/provenance.ttl")
    return contributions


def replace_named_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = "thesaurus",
    allow_empty: bool = False,
) -> DataFrame:
    """Copy the graph to ``output/triples.parquet``, reload one named graph from its dump and return the graph sizes.

    If ``output`` is the input folder, the table is updated in place and only that named graph is written.
    Raises an error if ``source`` is not in the manifest, or if it has no triples and ``allow_empty`` is not set.
    """
    if source not in (
        source_names := sorted(
            entry.name for entry in open_dumps(spark, data_dir).sources()
        )
    ):
        raise ValueError(
            f"the manifest has no source {source!r}; it has {', '.join(source_names) or 'none'}"
        )
    output = output or folders.allocate_scratch_folder(spark, "replace")
    table = GraphTable(spark, f"{output}/triples.parquet")
    if not folders.is_same_path(spark, output, data_dir):
        table.write(read_graph(spark, data_dir).triples)
    load_result = load_sources(
        spark, data_dir, only=[source], quarantine_path=f"{output}/quarantine"
    )
    table.replace_graph(source, load_result.graph.triples, allow_empty)
    return compute_graph_sizes(table.read())


def _save_closure(
    triples: DataFrame, output: str, profile: Profile, max_files: int | None
) -> DataFrame:
    path = f"{output}/graph.nt"
    write_ntriples(
        Reasoner(triples, profile).closure(), path, overwrite=True, max_files=max_files
    )
    saved_triples = statements(
        read_ntriples(triples.sparkSession, path, keep_labels=True, numbered=False)
    )
    return summarise_ignoring_blank_labels(
        saved_triples, rows=triples.sparkSession.read.text(path).count()
    )


def build_inferred_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: str = OWL_HORST.name,
    max_files: int | None = MAX_NTRIPLES_FILES,
    without: Sequence[str] = SOURCES_EXCLUDED_FROM_REASONING,
    source_releases: Mapping[str, str] = NO_NAMED_RELEASES,
    latest: bool = False,
) -> DataFrame:
    """Run the main job: union the sources, add their entailments and write N-Triples to ``output/graph.nt``.

    ``rules`` is ``owl-horst`` or ``rdfs``. Sources listed in ``without`` are not loaded. Each source uses its release
    in ``source_releases``, falling back to its database's latest if ``latest`` is set, or to the manifest's otherwise.
    """
    if rules not in PROFILES:
        raise ValueError(f"rules must be one of {', '.join(PROFILES)}, not {rules!r}")
    if max_files is not None and max_files < 1:
        raise ValueError(f"max_files must be at least 1, not {max_files}")
    output = output or folders.allocate_scratch_folder(spark, "inferred")
    releases = resolve_releases(open_dumps(spark, data_dir), source_releases, latest)
    load_result = load_sources(
        spark,
        data_dir,
        without=without,
        quarantine_path=f"{output}/quarantine",
        releases=releases,
    )
    return _save_closure(load_result.graph.triples, output, PROFILES[rules], max_files)


def publish_latest_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release: str | None = None,
    source_releases: Mapping[str, str] = NO_NAMED_RELEASES,
    category: str = "graphs",
    database: str = "inferred",
) -> DataFrame:
    """Build the inferred graph from the latest release of each source, and publish it with a provenance record.

    The graph goes to ``output/CATEGORY/DATABASE/RELEASE/graph.nt``. The record, which is also returned, goes to the
    matching folder under ``output/prov``. ``release`` and ``source_releases`` override the target and source releases.
    """
    started_at = datetime.now(UTC)
    target = Release.for_output(spark, output, category, database, release)
    releases = resolve_releases(
        open_dumps(spark, data_dir), source_releases, latest=True
    )
    load_result = load_sources(
        spark, data_dir, quarantine_path=target.path("quarantine"), releases=releases
    )
    releases_df = spark.createDataFrame(
        list(releases.items()), "source_name string, release_used string"
    )
    reasoner, contributions = run_concurrently(
        spark,
        lambda: Reasoner(load_result.graph.triples),
        lambda: stage(
            provenance.source_contributions(load_result).join(
                releases_df, "source_name"
            ),
            "contributions",
        ).frame,
    )
    write_ntriples(reasoner.closure(), target.path("graph.nt"), overwrite=True)

    triple_count = spark.read.text(target.path("graph.nt")).count()
    provenance_path = Release(
        f"{target.root}/prov", category, database, target.name
    ).path("provenance.ttl")
    write_turtle(
        provenance.describe_release(target, triple_count, started_at, contributions),
        provenance_path,
    )
    return provenance.build_release_report(
        statements(
            manifest.read_rdf(spark, provenance_path, "turtle", keep_labels=True)
        )
    )


def release_impact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    active_by_value: bool = True,
) -> DataFrame:
    """Count the accepted publications added and removed per chemical class between the two latest releases."""
    dumps = open_dumps(spark, data_dir)
    sources = dumps.sources()
    latest_releases = (
        dumps.newest_releases({source.database for source in sources}, 2)
        if sources
        else {}
    )
    release_indexes = {"old": -1, "new": 0}
    versioned_sources = [
        s.in_release(latest_releases[s.database][i])._replace(name=label)
        for s in sources
        for label, i in release_indexes.items()
    ]
    graph = manifest.load(
        dumps,
        versioned_sources,
        f"{output or folders.allocate_scratch_folder(spark, 'impact')}/quarantine",
    ).graph
    return class_counts.count_publication_changes(
        *map(graph.only, release_indexes), active_by_value
    )


def build_citation_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the closure of the links and the citation and bibliographic vocabularies to ``output/graph.nt``."""
    output = output or folders.allocate_scratch_folder(spark, "citations")
    if not overwrite and folders.exists(spark, output):
        raise FileExistsError(f"{output} exists; ask to overwrite it")
    load_result = load_sources(
        spark, data_dir, only=CITATION_SOURCES, quarantine_path=f"{output}/quarantine"
    )
    return _save_closure(
        load_result.graph.triples, output, OWL_HORST, MAX_NTRIPLES_FILES
    )


def dumps_to_class_levels(
    spark: SparkSession, data_dir: str, output: str | None = None, max_depth: int = 4
) -> DataFrame:
    """Return the named classes that have compounds at each level below the root, directly from the dumps."""
    output = output or folders.allocate_scratch_folder(spark, "class-levels")
    load_result = load_sources(
        spark, data_dir, only=HIERARCHY_SOURCES, quarantine_path=f"{output}/quarantine"
    )
    return ontology.find_populated_classes(
        load_result.graph, range(1, max_depth + 1)
    ).where(terms.is_iri("class_term"))


def dumps_to_class_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release: str | None = None,
    active_by_value: bool = False,
) -> DataFrame:
    """Count publications per class directly from the dumps, and publish them to the release store at ``output``.

    The counts are written to ``release`` if given, otherwise to the latest release of ``results/class_counts``.
    """
    target = Release.latest_or_first(spark, output, "results", "class_counts", release)
    load_result = load_sources(
        spark, data_dir, quarantine_path=target.path("quarantine")
    )
    counts = class_counts.count_class_publications(load_result.graph, active_by_value)
    write_first_column(
        counts.select(F.concat_ws("\t", *counts.columns)), target.path("counts.tsv")
    )
    return spark.read.text(target.path("counts.tsv")).select(
        F.substring_index("value", "\t", 1).alias("class_id"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("publication_count"),
    )
