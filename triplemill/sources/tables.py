"""Schemas and readers for the input tables, each a ``NAME.parquet`` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from triplemill import settings
from triplemill.graph import Graph

SCHEMAS = {
    "triples": "s string, p string, o string, g string",
    "triple_feed": "feed_id bigint, arrived_at timestamp, stated_at timestamp, s string, p string, o string, g string",
    "ntriples_lines": "file_path string, line_no bigint, line_text string",
    "turtle_files": "file_path string, file_text string",
    "rdfxml_files": "file_path string, file_text string",
    "source_manifest": "source_name string, path_prefix string, rdf_syntax string",
    "store_entries": "entry_path string, is_dir boolean, modified_at timestamp",
    "release_requests": "request_id bigint, category string, db_name string, release_name string",
    "prefix_map": "prefix_name string, ns_iri string",
}

# The named graphs that come from released dumps, as opposed to vocabularies and third-party additions.
RELEASED_GRAPHS = (
    "links",
    "endpoints",
    "reference",
    "thesaurus",
    "compound",
    "ontology",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, dropping any undeclared partition columns."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{name}.parquet")
        .select(schema.names)
    )


def read_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read the ``triples`` table as a graph, using the session's configured prefixes."""
    return Graph(read_table(spark, data_dir, "triples"), settings.prefixes(spark))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
