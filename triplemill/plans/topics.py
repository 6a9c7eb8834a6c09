"""Jobs that associate compounds, classes and descriptors through their shared publications."""

from pyspark.sql import DataFrame, SparkSession

from triplemill.analytics import associations, enrichment
from triplemill.sources.tables import read_graph


def compound_descriptor_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications per compound and descriptor."""
    return associations.count_compound_descriptors(read_graph(spark, data_dir))


def class_descriptor_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications and compounds per chemical class and descriptor."""
    return associations.count_class_descriptors(read_graph(spark, data_dir))


def taxonomy_descriptor_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications per taxonomy category (including its subcategories) and descriptor."""
    return associations.count_taxon_descriptors(read_graph(spark, data_dir))


def descriptor_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the publications in which each pair of descriptors co-occurs."""
    return associations.count_descriptor_pairs(read_graph(spark, data_dir))


def descriptor_publication_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each descriptor's publications, both directly and rolled up over its narrower descriptors."""
    return associations.roll_up_descriptor_counts(read_graph(spark, data_dir))


def top_descriptors_per_class(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top descriptors for every mid-sized class below the root."""
    return associations.get_top_descriptors(read_graph(spark, data_dir), count)


def branch_descriptor_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join top-level classes with active topical descriptors to form the base of an association table."""
    return associations.build_branch_descriptor_grid(read_graph(spark, data_dir))


def compound_descriptor_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which associations between compounds and descriptors are stronger than expected by chance."""
    return enrichment.compute_compound_enrichment(read_graph(spark, data_dir))


def class_descriptor_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which associations between chemical classes and descriptors are stronger than expected by chance."""
    return enrichment.compute_class_enrichment(read_graph(spark, data_dir))


def taxonomy_descriptor_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which associations between taxonomy categories and descriptors are stronger than expected by chance."""
    return enrichment.compute_taxon_enrichment(read_graph(spark, data_dir))


def descriptor_pair_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which descriptor pairs co-occur in more publications than expected by chance."""
    return enrichment.compute_descriptor_pair_enrichment(read_graph(spark, data_dir))
