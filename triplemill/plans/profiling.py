"""Jobs that profile and clean a loaded triple table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triplemill.analytics import consistency, ontology, profile
from triplemill.sources.tables import RELEASED_GRAPHS, read_graph, read_table


def dedup_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate triples across all sources, keeping the provenance of each."""
    return profile.count_triple_origins(read_graph(spark, data_dir).triples)


def select_from_graphs(
    spark: SparkSession, data_dir: str, graphs: Sequence[str] = RELEASED_GRAPHS
) -> DataFrame:
    """Return the distinct triples across the given named graphs."""
    return read_graph(spark, data_dir).only(*graphs).distinct_triples()


def graph_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of triples, duplicates and term kinds for every named graph and predicate."""
    return profile.compute_exact_statistics(read_graph(spark, data_dir).triples)


def approx_graph_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct triple, subject and object counts per predicate, to assess graph size before reasoning."""
    return profile.estimate_statistics(read_graph(spark, data_dir).triples)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent terms: those that are the subject or the object of at least 0.5% of rows."""
    return profile.find_frequent_terms(read_graph(spark, data_dir).triples)


def decode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary: the kind, text, language, datatype and class identifier of each term."""
    return profile.build_term_dictionary(read_graph(spark, data_dir))


def expand_prefixed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the ontology's cross-references to full IRIs."""
    return ontology.expand_cross_references(
        read_graph(spark, data_dir), read_table(spark, data_dir, "prefix_map")
    )


def validate_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asserted triples with a misplaced literal, a conflicting value, or an undescribed or deprecated object."""
    return consistency.find_violations(read_graph(spark, data_dir))
