"""Publication and thesaurus jobs that report which publications are accepted and why others are rejected."""

from pyspark.sql import DataFrame, SparkSession

from triplemill.analytics import literature
from triplemill.analytics.thesaurus import Thesaurus
from triplemill.sources.tables import read_graph


def accepted_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus: publications with an active topical subject in an accepted branch of the thesaurus."""
    return literature.get_accepted_publications(read_graph(spark, data_dir))


def publication_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked publications excluded from the class counts, with the rejection reason."""
    return literature.get_rejected_publications(read_graph(spark, data_dir))


def compound_publication_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the linked, indexed and accepted publications for each compound."""
    return literature.count_compound_publications(read_graph(spark, data_dir))


def publication_tree_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct and indirect paths from each publication to each tree number."""
    return literature.count_tree_number_paths(read_graph(spark, data_dir))


def subject_term_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union plain and qualified subject headings, filling missing columns with nulls."""
    return literature.get_subject_term_solutions(read_graph(spark, data_dir))


def shared_tree_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms with the other active topical descriptors that share their tree number."""
    return Thesaurus(read_graph(spark, data_dir)).shared_tree_numbers()


def descriptor_filter_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each topical descriptor passes the branch-letter filter and the active filter."""
    return Thesaurus(read_graph(spark, data_dir)).filter_flags()
