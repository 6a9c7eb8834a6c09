"""Jobs that export the graph or a result, then read the export back and return it.

``output`` is the root of a release store, by default a new scratch folder. An export is written to ``release`` if
given, otherwise to the latest release of its database, and overwrites any existing export there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.analytics.extracts import extract_branch_triples
from triplemill.analytics.profile import summarise_ignoring_blank_labels
from triplemill.graph import TRIPLE
from triplemill.sinks import rdfxml, text, turtle
from triplemill.sources.manifest import read_rdf
from triplemill.sources.ntriples import read_ntriples
from triplemill.sources.records import statements
from triplemill.sources.releases import Release
from triplemill.sources.tables import read_graph


def _resolve_release(
    spark: SparkSession, root: str | None, database: str, name: str | None
) -> Release:
    return Release.latest_or_first(spark, root, "exports", database, name)


def write_ntriples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release: str | None = None,
    overwrite: bool = True,
) -> DataFrame:
    """Export the whole graph as at most 64 N-Triples files. Fails if an export exists and ``overwrite`` is false."""
    path = _resolve_release(spark, output, "graph", release).path("graph.nt")
    text.write_ntriples(read_graph(spark, data_dir).distinct_triples(), path, overwrite)
    return statements(
        read_ntriples(spark, path, keep_labels=True, numbered=False)
    ).select(TRIPLE)


def write_turtle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Export the whole graph as Turtle."""
    path = _resolve_release(spark, output, "graph", release).path("graph.ttl")
    turtle.write_turtle(read_graph(spark, data_dir), path)
    return statements(read_rdf(spark, path, "turtle", keep_labels=True)).select(TRIPLE)


def write_rdfxml(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release: str | None = None,
    source: str = "ontology",
) -> DataFrame:
    """Export one named graph as RDF/XML. Triples it cannot represent go to the release's ``left_out`` table."""
    target = _resolve_release(spark, output, source, release)
    path = target.path(f"{source}.owl")
    unsupported_triples = rdfxml.write_rdfxml(
        read_graph(spark, data_dir).only(source).triples, path
    )
    unsupported_triples.write.mode("overwrite").parquet(target.path("left_out"))
    return summarise_ignoring_blank_labels(statements(read_rdf(spark, path, "rdfxml")))


def extract_branch_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release: str | None = None,
    branch: str = "C",
) -> DataFrame:
    """Export a thesaurus branch's publications, their compounds and descriptions as self-contained N-Triples.

    The target database is ``extracts/branch_<branch>``. The default branch, C, covers diseases.
    """
    path = Release.for_output(
        spark, output, "extracts", f"branch_{branch}", release
    ).path("graph.nt")
    text.write_ntriples(
        extract_branch_triples(read_graph(spark, data_dir), branch),
        path,
        overwrite=True,
    )
    return statements(
        read_ntriples(spark, path, keep_labels=True, numbered=False)
    ).select(TRIPLE)


def write_result_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Write the publication of every link as a line of text, and return each distinct line with its count."""
    path = _resolve_release(spark, output, "links", release).path("publications.txt")
    solutions = read_graph(spark, data_dir).match(
        ("?compound", "cito:isDiscussedBy", "?publication")
    )
    text.write_first_column(solutions.select("publication", "compound"), path)
    return (
        spark.read.text(path)
        .groupBy(F.col("value").alias("line_text"))
        .agg(F.count("*").alias("n"))
    )
