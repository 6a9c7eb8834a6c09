"""Provenance of a loaded graph: per-source statistics, as a table and as RDF metadata to publish with the graph."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions import terms
from triplemill.graph import Graph
from triplemill.namespaces import STANDARD_PREFIXES, XSD_INTEGER, expand
from triplemill.operators.joins import union_all
from triplemill.operators.sizing import distinct_rows
from triplemill.sources.manifest import LoadResult, source_table
from triplemill.sources.releases import Release

# Standard vocabularies for dataset metadata: Dublin Core terms, PROV and VoID.
PREFIXES = {
    **STANDARD_PREFIXES,
    "dcterms": "http://purl.org/dc/terms/",
    "prov": "http://www.w3.org/ns/prov#",
    "void": "http://rdfs.org/ns/void#",
}


def source_contributions(load: LoadResult) -> DataFrame:
    """Count files, statements, rejected lines or files, and distinct triples per source, defaulting to 0."""
    file_stats = load.records.groupBy("g", "file_path").agg(
        F.count("s").alias("stated"), F.count("reason").alias("bad")
    )
    source_stats = file_stats.groupBy(F.col("g").alias("source_name")).agg(
        F.count("*").alias("file_count"),
        F.sum("stated").alias("statement_count"),
        F.sum("bad").alias("rejected_count"),
        F.count_if(F.col("bad") > 0).alias("bad_files"),
    )
    triples_by_source = distinct_rows(load.graph.triples).groupBy(
        F.col("g").alias("source_name")
    )
    triple_counts = triples_by_source.agg(F.count("*").alias("triple_count"))
    sources = source_table(load.records.sparkSession, load.sources)
    report = (
        sources.join(source_stats, "source_name", "left")
        .join(triple_counts, "source_name", "left")
        .fillna(0)
    )
    rejected_count = F.expr("if(rdf_syntax = 'ntriples', rejected_count, bad_files)")
    return report.withColumn("rejected_count", rejected_count).drop("bad_files")


def _text(value: Column | str) -> Column:
    return F.format_string('"%s"', terms.escape(value))


def _integer_literal(value: Column | str) -> Column:
    return F.format_string(f'"%d"^^{XSD_INTEGER}', value)


def _node(label: str) -> Column:
    return F.lit(f"_:{label}")


def _source_node() -> Column:
    return F.concat(_node("source"), F.md5("source_name"))


def _unpivot_to_triples(
    rows: DataFrame, subject: Column, properties: dict[str, Column]
) -> DataFrame:
    stack_args = [
        column
        for name, value in properties.items()
        for column in (F.lit(expand(name, PREFIXES)), value)
    ]
    return rows.select(
        subject.alias("s"), F.stack(F.lit(len(properties)), *stack_args).alias("p", "o")
    )


def describe_sources(contributions: DataFrame) -> Graph:
    """Convert each row of :func:`source_contributions` to a ``void:Dataset``."""
    properties = {
        "a": F.lit(expand("void:Dataset", PREFIXES)),
        "dcterms:title": _text("source_name"),
        "dcterms:identifier": _text("path_prefix"),
        "dcterms:format": _text("rdf_syntax"),
        "void:documents": _integer_literal("file_count"),
        "void:triples": _integer_literal("triple_count"),
    }
    return Graph(
        _unpivot_to_triples(contributions, _source_node(), properties), PREFIXES
    )


def describe_release(
    release: Release, triple_count: int, started_at: datetime, contributions: DataFrame
) -> Graph:
    """Describe a release, its build and its sources as RDF. ``contributions`` also needs a ``release_used`` column."""
    single_row = contributions.sparkSession.range(1, numPartitions=1)
    release_properties = {
        "a": F.lit(expand("void:Dataset", PREFIXES)),
        "dcterms:subject": _text(F.lit(release.category)),
        "dcterms:title": _text(F.lit(release.database)),
        "owl:versionInfo": _text(F.lit(release.name)),
        "void:triples": _integer_literal(F.lit(triple_count)),
        "prov:wasGeneratedBy": _node("build"),
    }
    build_properties = {
        "prov:startedAtTime": F.lit(
            f'"{started_at.isoformat()}"^^{expand("xsd:dateTime")}'
        )
    }
    source_properties = {
        "owl:versionInfo": _text("release_used"),
        "dcterms:isPartOf": _node("release"),
    }
    triples = union_all(
        describe_sources(contributions).triples,
        _unpivot_to_triples(contributions, _source_node(), source_properties),
        _unpivot_to_triples(single_row, _node("release"), release_properties),
        _unpivot_to_triples(single_row, _node("build"), build_properties),
    )
    return Graph(triples, PREFIXES)


def build_release_report(triples: DataFrame) -> DataFrame:
    """Pivot the triples from :func:`describe_release` into one row per source."""

    def pivot_property(predicate: str, output_col: str) -> Column:
        return F.max(
            F.when(F.col("p") == expand(predicate, PREFIXES), terms.text("o"))
        ).alias(output_col)

    nodes = triples.groupBy("s").agg(
        pivot_property("dcterms:title", "title"),
        pivot_property("owl:versionInfo", "version"),
        pivot_property("void:documents", "files"),
        pivot_property("void:triples", "triples"),
        F.max(
            F.when(F.col("p") == expand("dcterms:isPartOf", PREFIXES), F.col("o"))
        ).alias("whole"),
    )
    parents = nodes.selectExpr(
        "s AS whole", "version AS output_release", "bigint(triples) AS published_count"
    )
    return nodes.join(parents, "whole").selectExpr(
        "title AS source_name",
        "version AS release_used",
        "bigint(files) AS file_count",
        "bigint(triples) AS triple_count",
        "output_release",
        "published_count",
    )
