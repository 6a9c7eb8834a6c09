"""Class hierarchy and class membership queries."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplemill.functions import terms
from triplemill.graph import Graph
from triplemill.namespaces import (
    ALL_VALUES_FROM,
    HAS_VALUE,
    ON_PROPERTY,
    SOME_VALUES_FROM,
    SUBCLASS_OF,
)
from triplemill.operators import paths
from triplemill.operators.hierarchy import Hierarchy
from triplemill.operators.joins import semi_join, skew_join, union_all
from triplemill.operators.staging import run_concurrently, stage

# "Chemical entity", the root class of the chemical ontology.
ROOT_CLASS = "chebi:24431"

# Inclusive member count bounds for a class to be specific enough for analysis.
MIN_MEMBERS = 2
MAX_MEMBERS = 1000

RESTRICTION_KINDS = {
    SOME_VALUES_FROM: "some",
    ALL_VALUES_FROM: "all",
    HAS_VALUE: "value",
}


def build_class_hierarchy(graph: Graph) -> Hierarchy:
    return Hierarchy(graph.stated("rdfs:subClassOf"))


def get_asserted_types(graph: Graph, member_col: str = "member") -> DataFrame:
    """Return the asserted ``(member, class_term)`` rows, including duplicates."""
    return graph.stated("a", member_col, "class_term")


def get_memberships(graph: Graph, classes: DataFrame | None = None) -> DataFrame:
    """Return distinct ``(member, class_term, is_direct)`` rows for asserted types and all their superclasses.

    ``classes`` is an optional single-column filter, applied before types are expanded to their superclasses.
    """
    return build_class_hierarchy(graph).lift(
        get_asserted_types(graph), "class_term", classes
    )


def get_descendant_memberships(graph: Graph, root: str = ROOT_CLASS) -> DataFrame:
    """Return the rows of :func:`get_memberships` whose class is a direct or indirect subclass of ``root``."""
    hierarchy = build_class_hierarchy(graph)
    return hierarchy.lift(
        get_asserted_types(graph), "class_term", hierarchy.descendants(graph.term(root))
    )


def find_mid_sized_classes(
    memberships: DataFrame,
    min_members: int = MIN_MEMBERS,
    max_members: int = MAX_MEMBERS,
) -> DataFrame:
    """Return the classes with ``min_members`` to ``max_members`` members, given deduplicated ``memberships``."""
    counts = memberships.groupBy("class_term").agg(
        F.count("*").alias("member_count"),
        F.count_if("is_direct").alias("direct_count"),
    )
    return counts.where(F.col("member_count").between(min_members, max_members))


def descendants(graph: Graph, root: str = ROOT_CLASS) -> DataFrame:
    """Return ``(class_term, min_depth)`` for each descendant of ``root``."""
    return paths.distances_to(
        graph.stated("rdfs:subClassOf"), graph.term(root)
    ).frame.toDF("class_term", "min_depth")


def find_subjects_at_depth(
    graph: Graph, predicate: str, target: str, depth: int
) -> DataFrame:
    """Return the subjects that reach ``target`` in exactly ``depth`` ``predicate`` hops, with the query parameters."""
    return paths.subjects_at_depths(
        graph.stated(predicate), graph.term(target), [depth]
    ).select(
        F.lit(graph.term(predicate)).alias("property_term"),
        F.lit(graph.term(target)).alias("target_term"),
        F.col("steps").alias("depth"),
        F.col("s").alias("subject_term"),
    )


def find_populated_classes(
    graph: Graph, depths: Iterable[int], root: str = ROOT_CLASS
) -> DataFrame:
    """Return ``(depth, class_term)`` for classes with an asserted member at the given depths below ``root``."""
    levels = paths.subjects_at_depths(
        graph.stated("rdfs:subClassOf"), graph.term(root), depths
    )
    return semi_join(
        levels.selectExpr("steps AS depth", "s AS class_term"),
        get_asserted_types(graph),
        "class_term",
    )


def classes_by_level(
    graph: Graph, max_depth: int = 10, root: str = ROOT_CLASS
) -> DataFrame:
    """Run :func:`find_populated_classes` up to ``max_depth``; ``is_first`` flags each class's minimum depth."""
    levels = find_populated_classes(graph, range(1, max_depth + 1), root)
    return levels.withColumn(
        "is_first",
        F.col("depth") == F.min("depth").over(Window.partitionBy("class_term")),
    )


def find_members_by_type_steps(
    graph: Graph, depth: int, max_steps: int, root: str = ROOT_CLASS
) -> DataFrame:
    """Return the terms that reach each class at ``depth`` below ``root`` in 1 to ``max_steps`` ``rdf:type`` hops."""
    if max_steps < 1:
        raise ValueError(f"max_steps must be at least 1, not {max_steps}")
    classes = paths.subjects_at_depths(
        graph.stated("rdfs:subClassOf"), graph.term(root), [depth]
    )
    frontier = stage(classes.selectExpr("s", "s AS o"), "classes")
    levels = []
    for steps in range(1, max_steps + 1):
        frontier = stage(
            paths.compose(graph.stated("a"), frontier).distinct(), "members"
        )
        levels.append(
            frontier.frame.selectExpr(
                "o AS class_term", "s AS member", f"{steps} AS type_steps"
            )
        )
    return union_all(*levels)


def find_type_paths(graph: Graph) -> DataFrame:
    """Return the transitive closure of ``rdf:type`` as ``(member, class_term, min_steps)``, including metaclasses."""
    return paths.closure_with_leaves(graph.stated("a")).toDF(
        "member", "class_term", "min_steps"
    )


def find_descendant_type_paths(graph: Graph, root: str = ROOT_CLASS) -> DataFrame:
    """Return the rows of :func:`find_type_paths` for class IRIs below ``root``, without shuffling other type edges."""
    subclasses, non_leaf_closure = run_concurrently(
        graph.triples.sparkSession,
        lambda: paths.distances_to(graph.stated("rdfs:subClassOf"), graph.term(root)),
        lambda: paths.non_leaf_closure(graph.stated("a")),
    )
    classes = replace(
        subclasses, frame=subclasses.frame.where(terms.is_iri("s")).selectExpr("s AS o")
    )
    return paths.closure_with_leaves(graph.stated("a"), non_leaf_closure, classes).toDF(
        "member", "class_term", "min_steps"
    )


def compute_subclass_closure(graph: Graph) -> DataFrame:
    """Return the transitive subclass closure without self-pairs; ``is_new`` flags pairs that are only inferred."""
    pairs = build_class_hierarchy(graph).pairs.where("s != o")
    return pairs.selectExpr("s AS subclass", "o AS superclass", "steps > 1 AS is_new")


def find_subclass_cycles(graph: Graph) -> DataFrame:
    """Return each class on a subclass cycle with the representative and size of its strongly connected component."""
    pairs = paths.transitive_closure(
        paths.cyclic_core(graph.stated("rdfs:subClassOf")).frame
    ).frame
    mutual_pairs = skew_join(
        pairs, pairs.selectExpr("o AS s", "s AS o"), ["s", "o"], "left_semi"
    )
    return mutual_pairs.groupBy(F.col("s").alias("class_term")).agg(
        F.min("o").alias("representative"), F.count("*").alias("group_size")
    )


def extract_restrictions_by_file(triples: DataFrame) -> DataFrame:
    """Flatten the OWL restrictions on named classes per file. ``triples`` must have a ``file_path`` column."""
    subclass_edges = triples.where((F.col("p") == SUBCLASS_OF) & terms.is_iri("s"))
    properties = triples.where(F.col("p") == ON_PROPERTY).select(
        "file_path",
        F.col("s").alias("node"),
        terms.strip_blank_label("o").alias("property_term"),
    )
    fillers = triples.where(F.col("p").isin(*RESTRICTION_KINDS)).select(
        "file_path",
        F.col("s").alias("node"),
        F.col("p").alias("kind"),
        terms.strip_blank_label("o").alias("filler"),
    )
    join_keys = ["node", "file_path"]
    restrictions = skew_join(
        properties.distinct(),
        fillers.replace(RESTRICTION_KINDS, subset="kind").distinct(),
        join_keys,
    )
    flattened = skew_join(
        subclass_edges.selectExpr("file_path", "s AS class_term", "o AS node"),
        restrictions,
        join_keys,
    )
    return flattened.select(
        "file_path", "class_term", "property_term", "kind", "filler"
    ).distinct()


def expand_cross_references(graph: Graph, prefix_map: DataFrame) -> DataFrame:
    """Expand cross-references such as ``"chebi:15377"`` to IRIs and flag those that are subjects in the graph."""
    xref_text = terms.escaped_text("xref")
    prefix = F.when(
        terms.is_plain("xref") & xref_text.contains(":"),
        terms.unescape(F.substring_index(xref_text, ":", 1)),
    )
    references = graph.match(("?s", "oboInOwl:hasDbXref", "?xref")).withColumn(
        "prefix_name", prefix
    )
    expanded = skew_join(references, prefix_map, "prefix_name", "left").select(
        "s",
        "xref",
        terms.to_iri(F.concat("ns_iri", terms.str_after(xref_text, ":"))).alias("iri"),
    )
    subjects = graph.triples.selectExpr("s AS iri", "true AS is_described").distinct()
    return (
        skew_join(expanded, subjects, "iri", "left")
        .fillna(False)
        .select("s", "xref", "iri", "is_described")
    )
