"""Publications, their subject headings, and the acceptance filter.

A publication is *accepted* if one of its subject terms maps to a qualifying tree number (see
:mod:`triplemill.analytics.thesaurus`). Its *descriptors* are the active topical descriptors of those tree numbers.

The thesaurus is much smaller than the publication data, so these functions resolve it first and join the
publications to the result only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.analytics.thesaurus import Thesaurus
from triplemill.graph import Graph
from triplemill.operators.joins import (
    lookup_join,
    semi_join,
    skew_join,
    staged_join,
    union_all,
)
from triplemill.operators.sizing import repartition_for_grouping
from triplemill.operators.staging import stage


def get_discussions(graph: Graph) -> DataFrame:
    """Return the asserted ``(compound, publication)`` rows, including duplicates."""
    return graph.stated("cito:isDiscussedBy", "compound", "publication")


def get_subject_headings(graph: Graph) -> DataFrame:
    """Return the asserted ``(publication, subject_term)`` rows, including duplicates."""
    return graph.stated("fabio:hasSubjectTerm", "publication", "subject_term")


def get_accepted_discussions(graph: Graph, active_by_value: bool = False) -> DataFrame:
    """Filter :func:`get_discussions` to accepted publications."""
    accepted_headings = Thesaurus(graph, active_by_value).accept(
        get_subject_headings(graph)
    )
    return semi_join(get_discussions(graph), accepted_headings, "publication")


def get_publication_descriptors(graph: Graph) -> DataFrame:
    """Return the distinct ``(publication, descriptor)`` pairs."""
    headings = lookup_join(
        get_subject_headings(graph), Thesaurus(graph).term_descriptors(), "subject_term"
    )
    return headings.select("publication", "descriptor").distinct()


def get_accepted_publications(graph: Graph) -> DataFrame:
    """Return each accepted publication with its qualifying tree number count and whether a compound links to it."""
    tree_numbers = lookup_join(
        get_subject_headings(graph),
        Thesaurus(graph).qualifying_routes().distinct(),
        "subject_term",
    )
    counts = tree_numbers.groupBy("publication").agg(
        F.count_distinct("tree_number").alias("tree_number_count")
    )
    compound_flags = (
        get_discussions(graph)
        .select("publication")
        .distinct()
        .withColumn("has_compound", F.lit(True))
    )
    return skew_join(counts, compound_flags, "publication", "left").fillna(
        {"has_compound": False}
    )


def _flag_publications(graph: Graph) -> DataFrame:
    """Compute the ``has_tree_number`` and ``is_accepted`` flags for each publication with a subject term."""
    return (
        Thesaurus(graph)
        .grade(get_subject_headings(graph))
        .groupBy("publication")
        .agg(
            F.expr("count(qualifies) > 0 AS has_tree_number"),
            F.expr("count_if(qualifies) > 0 AS is_accepted"),
        )
    )


def get_rejected_publications(graph: Graph) -> DataFrame:
    """Return the compound-linked publications that are not accepted, with the first check each one fails."""
    compound_counts = (
        get_discussions(graph)
        .groupBy("publication")
        .agg(F.count_distinct("compound").alias("compound_count"))
    )
    reason = (
        F.when(F.col("has_tree_number").isNull(), "no_subject_term")
        .when(~F.col("has_tree_number"), "no_tree_number")
        .otherwise("not_qualifying")
    )
    rejected = skew_join(
        compound_counts, _flag_publications(graph), "publication", "left"
    ).where("is_accepted IS NOT TRUE")
    return rejected.select("publication", reason.alias("reason"), "compound_count")


def count_compound_publications(graph: Graph) -> DataFrame:
    """Count the linked, indexed (with subject terms) and accepted publications per compound."""
    return (
        skew_join(
            get_discussions(graph).distinct(),
            _flag_publications(graph),
            "publication",
            "left",
        )
        .groupBy("compound")
        .agg(
            F.count("*").alias("linked_count"),
            F.count("is_accepted").alias("indexed_count"),
            F.count_if("is_accepted").alias("accepted_count"),
        )
    )


def count_tree_number_paths(graph: Graph) -> DataFrame:
    """Count the direct and indirect paths from each publication to each tree number, without filtering."""
    grouped_paths = Thesaurus(graph).routes().groupBy("subject_term", "tree_number")
    path_counts = grouped_paths.agg(
        F.expr("count_if(is_direct) AS direct"),
        F.expr("count_if(NOT is_direct) AS indirect"),
    )
    staged_counts = stage(path_counts, "routes")
    heading_count = get_subject_headings(graph).count()
    joined = staged_join(
        repartition_for_grouping(
            get_subject_headings(graph), "publication", heading_count
        ).distinct(),
        staged_counts,
        "subject_term",
    )
    if not staged_counts.is_small:
        joined = repartition_for_grouping(
            joined, ["publication", "tree_number"], heading_count
        )
    return joined.groupBy("publication", "tree_number").agg(
        F.sum("direct").alias("direct_routes"),
        F.sum("indirect").alias("indirect_routes"),
    )


def get_subject_term_solutions(graph: Graph) -> DataFrame:
    """Union plain headings (with tree numbers) and qualified headings (with descriptors and qualifiers)."""
    plain = graph.match(("?subject_term", "meshv:treeNumber", "?tree_number"))
    qualified = graph.match(
        ("?subject_term", "meshv:hasDescriptor", "?descriptor"),
        ("?subject_term", "meshv:hasQualifier", "?qualifier"),
    )
    solutions = lookup_join(
        get_subject_headings(graph).distinct(),
        union_all(plain, qualified),
        "subject_term",
    )
    return solutions.select(
        "publication", "subject_term", "tree_number", "descriptor", "qualifier"
    )
