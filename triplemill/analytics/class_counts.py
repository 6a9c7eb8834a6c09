"""Counts of accepted publications per chemical class.

Links are filtered to accepted publications before the join with classes, and distinct counts include the publication
in the shuffle key, so neither a high-degree compound nor the root class causes partition skew. ``active_by_value``
has the same meaning as in :class:`triplemill.analytics.thesaurus.Thesaurus`.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from triplemill import settings
from triplemill.analytics import literature, ontology
from triplemill.analytics.thesaurus import TOPICAL_DESCRIPTOR
from triplemill.functions import terms
from triplemill.graph import TRIPLE, Graph
from triplemill.operators.joins import (
    semi_join_changes,
    semi_join,
    skew_join,
    staged_join,
    union_all,
)
from triplemill.operators.keys import aggregate_by
from triplemill.operators.sizing import distinct_rows, repartition_for_grouping
from triplemill.operators.staging import Staged, run_concurrently, stage

# 2^14 registers give a standard error below 1 %; sketches of small sets stay small and exact.
SKETCH_PRECISION = 14

# Number of subject headings sampled in each preview attempt before falling back to the full graph.
PREVIEW_SAMPLE_SIZES = (200, 50_000)
_PREVIEW_ROWS_PER_TASK = 100_000


def is_chemical_class(graph: Graph) -> Column:
    return terms.in_namespace("class_term", graph.prefixes["chebi"])


def extract_class_id(graph: Graph) -> Column:
    """Extract the ChEBI identifier from ``class_term``."""
    return terms.str_after(terms.iri_text("class_term"), graph.prefixes["chebi"]).alias(
        "class_id"
    )


def get_compound_classes(graph: Graph) -> DataFrame:
    """Return distinct asserted ``(compound, class_term)`` pairs for chemical classes, without inheritance."""
    return (
        ontology.get_asserted_types(graph, "compound")
        .where(is_chemical_class(graph))
        .distinct()
    )


def _count_publications(
    members: DataFrame, estimated_member_rows: int, links: Staged, class_col: str
) -> DataFrame:
    """Count distinct publications per ``class_col``. ``members`` and ``links`` may contain duplicates.

    Each compound's classes are collected into an array and merged per publication, which avoids shuffling a row per
    link and class. Only skewed publications, with more links than the tile size, are exploded before deduplication.
    """
    link_counts = (
        repartition_for_grouping(
            links.frame.select("publication"), "publication", links.rows
        )
        .groupBy("publication")
        .count()
    )
    is_skewed = F.col("count") > settings.tile_rows(members.sparkSession)
    skewed_keys = stage(
        link_counts.where(is_skewed).select("publication"), "crowded-publications"
    )
    non_skewed_links = (
        staged_join(links.frame, skewed_keys, "publication", "left_anti")
        if skewed_keys.rows
        else links.frame
    )

    compound_classes = aggregate_by(
        repartition_for_grouping(members, "compound", estimated_member_rows),
        "compound",
        F.collect_set(class_col).alias("classes"),
    )
    class_links = repartition_for_grouping(
        skew_join(non_skewed_links, compound_classes, "compound"),
        "publication",
        links.rows,
    )
    publication_classes = aggregate_by(
        class_links,
        "publication",
        F.expr("array_distinct(flatten(collect_list(classes))) AS classes"),
    )
    exploded = publication_classes.select(F.explode("classes").alias(class_col))
    if skewed_keys.rows:
        skewed_links = skew_join(
            semi_join_changes(links.frame, skewed_keys, "publication"),
            compound_classes,
            "compound",
        )
        exploded = exploded.union(
            skewed_links.select("publication", F.explode("classes").alias(class_col))
            .distinct()
            .select(class_col)
        )
    return exploded.groupBy(class_col).agg(F.count("*").alias("publication_count"))


def count_class_publications(graph: Graph, active_by_value: bool = False) -> DataFrame:
    """Count, per ``class_id``, the distinct accepted publications that discuss an asserted member of the class."""
    triples = graph.triples.select(TRIPLE)
    is_type = F.col("p") == graph.term("a")
    # Type triples dominate an inferred graph, so select the compound and thesaurus types in a single scan.
    is_needed = terms.in_namespace("o", graph.prefixes["chebi"]) | (
        F.col("o") == graph.term(TOPICAL_DESCRIPTOR)
    )
    types = stage(triples.where(is_type & is_needed), "types")
    graph = graph.with_triples(triples.where(~is_type).union(types.frame))
    links = stage(
        literature.get_accepted_discussions(graph, active_by_value), "accepted-links"
    )
    members = ontology.get_asserted_types(
        graph.with_triples(types.frame), "compound"
    ).where(is_chemical_class(graph))
    return _count_publications(
        members.select("compound", extract_class_id(graph)),
        types.rows,
        links,
        "class_id",
    )


def count_mid_sized_class_publications(
    graph: Graph,
    root: str = ontology.ROOT_CLASS,
    min_members: int = ontology.MIN_MEMBERS,
    max_members: int = ontology.MAX_MEMBERS,
    active_by_value: bool = False,
) -> DataFrame:
    """Count accepted publications for classes below ``root`` with ``min_members`` to ``max_members`` members.

    Membership follows one or more type edges and is not inherited from subclasses. Rows are sorted by class ID.
    """
    type_paths, links = run_concurrently(
        graph.triples.sparkSession,
        lambda: ontology.find_descendant_type_paths(graph, root),
        lambda: stage(
            literature.get_accepted_discussions(graph, active_by_value),
            "accepted-links",
        ),
    )
    members = stage(
        type_paths.selectExpr(
            "member AS compound", "class_term", "min_steps = 1 AS is_direct"
        ),
        "members",
    )
    selected_members = semi_join(
        members.frame,
        ontology.find_mid_sized_classes(members.frame, min_members, max_members),
        "class_term",
    )
    counts = _count_publications(selected_members, members.rows, links, "class_term")
    return counts.select(
        "class_term", extract_class_id(graph), "publication_count"
    ).orderBy("class_id", "class_term")


def roll_up_publication_counts(
    graph: Graph, root: str = ontology.ROOT_CLASS, active_by_value: bool = False
) -> DataFrame:
    """Count accepted publications and their compounds for ``root`` and each descendant, including subclasses.

    Both are first joined to asserted classes only, then propagated to ancestors after their last large shuffle.
    """
    hierarchy, links = run_concurrently(
        graph.triples.sparkSession,
        lambda: ontology.build_class_hierarchy(graph),
        lambda: stage(
            literature.get_accepted_discussions(graph, active_by_value),
            "accepted-links",
        ),
    )
    class_links = skew_join(
        links.frame,
        distinct_rows(ontology.get_asserted_types(graph, "compound")),
        "compound",
    )
    unpivoted = class_links.selectExpr(
        "class_term",
        "stack(2, publication, true, compound, false) AS (term, is_publication)",
    )
    propagated = hierarchy.lift(
        unpivoted,
        "class_term",
        hierarchy.subtree(graph.term(root)),
        count=2 * links.rows,
    )
    return propagated.groupBy("class_term").agg(
        F.count_if("is_publication").alias("publication_count"),
        F.count_if(~F.col("is_publication")).alias("compound_count"),
    )


def estimate_publication_counts(
    graph: Graph, precision: int = SKETCH_PRECISION, active_by_value: bool = False
) -> DataFrame:
    """Estimate the number of accepted publications per chemical class, including inherited members.

    Each compound's publications are aggregated into one HyperLogLog sketch. Only the sketches are propagated up
    the hierarchy, so the links never fan out by the number of ancestors.
    """
    links = literature.get_accepted_discussions(graph, active_by_value)
    sketch = F.hll_sketch_agg(F.xxhash64("publication"), precision)
    compound_sketches = aggregate_by(links, "compound", sketch.alias("sketch"))
    joined = skew_join(
        ontology.get_asserted_types(graph, "compound").distinct(),
        compound_sketches,
        "compound",
    )
    class_sketches = aggregate_by(
        joined, "class_term", F.hll_union_agg("sketch").alias("sketch")
    )
    propagated = (
        ontology.build_class_hierarchy(graph)
        .copy_upwards(class_sketches, "class_term")
        .where(is_chemical_class(graph))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return aggregate_by(
        propagated, "class_term", estimate.alias("publication_estimate")
    )


def count_publication_changes(
    old_graph: Graph, new_graph: Graph, active_by_value: bool = False
) -> DataFrame:
    """Count each chemical class's accepted publications in both graphs, and how many were added and removed."""

    def get_class_links(graph: Graph, is_new: bool) -> DataFrame:
        links = skew_join(
            literature.get_accepted_discussions(graph, active_by_value),
            get_compound_classes(graph),
            "compound",
        )
        return links.withColumn("is_new", F.lit(is_new))

    pairs = union_all(
        get_class_links(old_graph, False), get_class_links(new_graph, True)
    ).groupBy("class_term", "publication")
    presence = pairs.agg(
        F.expr("bool_or(NOT is_new) AS in_old"), F.expr("bool_or(is_new) AS in_new")
    )
    return presence.groupBy("class_term").agg(
        F.expr("count_if(in_old) AS old_count"),
        F.expr("count_if(in_new) AS new_count"),
        F.expr("count_if(NOT in_old) AS gained_count"),
        F.expr("count_if(NOT in_new) AS lost_count"),
    )


def _extract_heading_subgraph(graph: Graph, headings: list[Row]) -> Graph:
    """Extract the sampled subject headings and all triples their solutions use, with two scans and no shuffle."""

    def filter_by_predicates(*predicates: str) -> DataFrame:
        return graph.triples.where(
            F.col("p").isin(*map(graph.term, predicates))
        ).select(TRIPLE)

    seed_triples = graph.triples.sparkSession.createDataFrame(
        pa.table(list(zip(*headings)), TRIPLE)
    )
    join_key = F.when(
        F.col("p") == graph.term("cito:isDiscussedBy"), F.col("o")
    ).otherwise(F.col("s"))
    adjacent = filter_by_predicates(
        "cito:isDiscussedBy", "meshv:hasDescriptor"
    ).withColumn("end", join_key)
    adjacent = adjacent.join(
        F.broadcast(seed_triples.selectExpr("explode(array(s, o)) AS end")),
        "end",
        "left_semi",
    )
    links = stage(union_all(seed_triples, adjacent.drop("end")), "preview-links")
    attributes = semi_join_changes(
        filter_by_predicates("a", "meshv:treeNumber"),
        links,
        "s",
        links.frame.selectExpr("explode(array(s, o)) AS s"),
    )
    subgraph = stage(union_all(links.frame, attributes), "preview-graph")
    return graph.with_triples(
        subgraph.frame.coalesce(subgraph.rows // _PREVIEW_ROWS_PER_TASK + 1)
    )


def preview_solutions(
    graph: Graph, limit: int = 10, sample_sizes: tuple[int, ...] = PREVIEW_SAMPLE_SIZES
) -> DataFrame:
    """Return up to ``limit`` arbitrary solutions linking a chemical class to a tree number, to sanity-check a load.

    Searches increasingly large samples of subject headings before falling back to the full graph.
    """
    all_headings = graph.triples.where(
        F.col("p") == graph.term("fabio:hasSubjectTerm")
    ).select(TRIPLE)
    for sample_size in sample_sizes:
        if headings := all_headings.take(sample_size):
            solutions = stage(
                _match_solutions(_extract_heading_subgraph(graph, headings)).limit(
                    limit
                ),
                "preview",
            )
            if solutions.rows == limit or len(headings) < sample_size:
                return solutions.frame
    return _match_solutions(graph).limit(limit)


def _match_solutions(graph: Graph) -> DataFrame:
    tree_numbers = union_all(
        graph.match(("?subject_term", "meshv:treeNumber", "?tree_number")),
        graph.match(
            ("?subject_term", "meshv:hasDescriptor", "?_held"),
            ("?_held", "meshv:treeNumber", "?tree_number"),
        ),
    )
    subjects = graph.match(
        ("?_compound", "a", "?class_term"),
        ("?_compound", "cito:isDiscussedBy", "?_publication"),
        ("?_publication", "fabio:hasSubjectTerm", "?subject_term"),
    )
    solutions = skew_join(
        subjects.where(is_chemical_class(graph)), tree_numbers, "subject_term"
    )
    return solutions.select(
        terms.iri_text("class_term").alias("class_iri"), "tree_number"
    )


def count_tree_number_solutions(graph: Graph) -> DataFrame:
    """Count all matches of the :func:`preview_solutions` query per class and tree number, without enumerating them."""
    link_count = literature.get_discussions(graph).count()
    group_keys = ["class_term", "publication"]
    class_links = skew_join(
        distinct_rows(literature.get_discussions(graph), link_count),
        get_compound_classes(graph),
        "compound",
    )
    compound_counts = (
        repartition_for_grouping(class_links, group_keys, link_count)
        .groupBy(group_keys)
        .agg(F.count("*").alias("compounds"))
    )
    solutions = skew_join(
        compound_counts, literature.count_tree_number_paths(graph), "publication"
    )
    staged = stage(solutions.drop("publication"), "solutions")
    return (
        repartition_for_grouping(
            staged.frame, ["class_term", "tree_number"], staged.rows
        )
        .groupBy("class_term", "tree_number")
        .agg(
            F.expr(
                "sum(compounds * (direct_routes + indirect_routes)) AS solution_count"
            ),
            F.count("*").alias("publication_count"),
        )
    )
