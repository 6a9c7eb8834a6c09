"""Jobs that analyse the hierarchy, members and literature of chemical classes.

With ``active_by_value``, the counts treat a descriptor as active if its flag is any lexical form of 1 or true.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from triplemill.analytics import class_counts, ontology
from triplemill.operators.joins import union_all
from triplemill.sources.tables import RELEASED_GRAPHS, read_graph

# Default searches as (property, target, depth) tuples.
SEARCHES = (
    ("rdfs:subClassOf", ontology.ROOT_CLASS, 3),
    ("meshv:broaderDescriptor", "term:D2", 2),
)


def class_publication_count(
    spark: SparkSession, data_dir: str, active_by_value: bool = False
) -> DataFrame:
    """For each chemical class, count the distinct accepted publications that discuss one of its compounds."""
    return class_counts.count_class_publications(
        read_graph(spark, data_dir), active_by_value
    )


def class_publication_count_closure(
    spark: SparkSession,
    data_dir: str,
    graphs: Sequence[str] = RELEASED_GRAPHS,
    active_by_value: bool = False,
) -> DataFrame:
    """Count accepted publications in the given named graphs, per class below the root with 2 to 1000 members."""
    graph = read_graph(spark, data_dir).only(*graphs)
    return class_counts.count_mid_sized_class_publications(
        graph, active_by_value=active_by_value
    )


def class_publication_count_rollup(
    spark: SparkSession, data_dir: str, active_by_value: bool = False
) -> DataFrame:
    """Roll up counts of accepted publications and their compounds through the class hierarchy to the root."""
    return class_counts.roll_up_publication_counts(
        read_graph(spark, data_dir), active_by_value=active_by_value
    )


def approx_class_publication_count(
    spark: SparkSession, data_dir: str, active_by_value: bool = False
) -> DataFrame:
    """Estimate the rolled-up publication count of every chemical class using sketches."""
    return class_counts.estimate_publication_counts(
        read_graph(spark, data_dir), active_by_value=active_by_value
    )


def class_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return an arbitrary sample of links from a chemical class to a tree number via a compound and a publication."""
    return class_counts.preview_solutions(read_graph(spark, data_dir), rows)


def class_tree_number_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the query solutions and publications for each linked pair of chemical class and tree number."""
    return class_counts.count_tree_number_solutions(read_graph(spark, data_dir))


def classes_at_level(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = (0, 1, 3)
) -> DataFrame:
    """Return the non-empty classes at exactly the given subclass depths below the root."""
    return ontology.find_populated_classes(read_graph(spark, data_dir), depths)


def classes_by_level(
    spark: SparkSession, data_dir: str, max_depth: int = 10
) -> DataFrame:
    """Return the non-empty classes at each depth below the root. A class is listed at every depth where it occurs."""
    return ontology.classes_by_level(read_graph(spark, data_dir), max_depth)


def root_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every descendant of the root class with its shortest distance to the root."""
    return ontology.descendants(read_graph(spark, data_dir))


def type_path_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each term with every class reachable through type links, including metaclasses."""
    return ontology.find_type_paths(read_graph(spark, data_dir))


def subjects_at_depth(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[tuple[str, str, int]] = SEARCHES,
) -> DataFrame:
    """For each search, return the subjects that reach its target in exactly ``depth`` hops along its property."""
    graph = read_graph(spark, data_dir)
    return union_all(
        *(ontology.find_subjects_at_depth(graph, *search) for search in searches)
    )


def members_of_level_classes(
    spark: SparkSession, data_dir: str, depth: int = 3, type_steps: int = 3
) -> DataFrame:
    """Return the members of the classes at ``depth`` below the root, following up to ``type_steps`` type links."""
    return ontology.find_members_by_type_steps(
        read_graph(spark, data_dir), depth, type_steps
    )


def mid_sized_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes below the root that are specific enough to study, counting inherited members."""
    return ontology.find_mid_sized_classes(
        ontology.get_descendant_memberships(read_graph(spark, data_dir))
    )


def subclass_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of a class and a direct or indirect superclass."""
    return ontology.compute_subclass_closure(read_graph(spark, data_dir))


def subclass_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles in the class hierarchy. A reasoner would infer that the classes in a cycle are equivalent."""
    return ontology.find_subclass_cycles(read_graph(spark, data_dir))
