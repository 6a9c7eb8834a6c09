"""Co-occurrence of compounds, classes and descriptors in the literature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.analytics import class_counts, literature, ontology
from triplemill.analytics.thesaurus import Thesaurus
from triplemill.functions import terms
from triplemill.graph import Graph
from triplemill.operators import ranking
from triplemill.operators.hierarchy import Hierarchy
from triplemill.operators.joins import (
    tiled_cross_join,
    lookup_join,
    semi_join,
    skew_join,
    tiled_join,
)
from triplemill.operators.staging import stage


def build_corpus(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Return the ``(compound, publication)`` links for publications with descriptors, and those descriptors."""
    descriptors = stage(
        literature.get_publication_descriptors(graph), "publication-descriptors"
    ).frame
    return (
        semi_join(literature.get_discussions(graph), descriptors, "publication"),
        descriptors,
    )


def _count_shared_publications(
    mentions: DataFrame, descriptors: DataFrame, entity_col: str
) -> DataFrame:
    """Count publications per entity and descriptor. Both join inputs are distinct, so the output is too."""
    joined = skew_join(
        mentions.select(entity_col, "publication").distinct(),
        descriptors,
        "publication",
    )
    return joined.groupBy(entity_col, "descriptor").agg(
        F.count("*").alias("publication_count")
    )


def count_compound_descriptors(graph: Graph) -> DataFrame:
    """Count publications per compound and descriptor."""
    return _count_shared_publications(
        literature.get_discussions(graph),
        literature.get_publication_descriptors(graph),
        "compound",
    )


def count_class_descriptors(graph: Graph) -> DataFrame:
    """Count publications and asserted member compounds per chemical class and descriptor."""
    links, descriptors = build_corpus(graph)
    links = links.distinct()
    classes = class_counts.get_compound_classes(graph)
    publication_counts = _count_shared_publications(
        skew_join(links, classes, "compound"), descriptors, "class_term"
    )
    compound_descriptors = (
        skew_join(links, descriptors, "publication")
        .select("compound", "descriptor")
        .distinct()
    )
    join_keys = ["class_term", "descriptor"]
    compound_counts = (
        skew_join(compound_descriptors, classes, "compound")
        .groupBy(join_keys)
        .agg(F.count("*").alias("compound_count"))
    )
    return skew_join(publication_counts, compound_counts, join_keys)


def get_compound_taxa(graph: Graph) -> DataFrame:
    """Return distinct ``(compound, taxon)`` pairs from the chemical taxonomy, including inherited taxa."""
    propagated = ontology.build_class_hierarchy(graph).copy_upwards(
        graph.stated("a", "compound", "taxon"), "taxon"
    )
    return (
        propagated.where(terms.in_namespace("taxon", graph.prefixes["chemtax"]))
        .select("compound", "taxon")
        .distinct()
    )


def count_taxon_descriptors(graph: Graph) -> DataFrame:
    """Count publications per chemical taxon and descriptor, including those of descendant taxa."""
    links, descriptors = build_corpus(graph)
    return _count_shared_publications(
        skew_join(links, get_compound_taxa(graph), "compound"), descriptors, "taxon"
    )


def get_top_descriptors(
    graph: Graph, top_n: int = 10, root: str = ontology.ROOT_CLASS
) -> DataFrame:
    """Return the ``top_n`` descriptors for each mid-sized class below ``root``, including inherited members."""
    links, descriptors = build_corpus(graph)
    members = stage(ontology.get_descendant_memberships(graph, root), "members").frame
    selected_members = lookup_join(
        members, ontology.find_mid_sized_classes(members), "class_term", "left_semi"
    )
    class_links = skew_join(
        links, selected_members.withColumnRenamed("member", "compound"), "compound"
    )
    counts = _count_shared_publications(class_links, descriptors, "class_term")
    top_descriptors = ranking.top_per_group(
        counts, "class_term", [F.desc("publication_count"), "descriptor"], top_n
    )
    return top_descriptors.select(
        "class_term", "place", "descriptor", "publication_count"
    )


def count_cooccurrences(descriptors: DataFrame) -> DataFrame:
    """Count publications per descriptor pair in distinct ``(publication, descriptor)`` rows, tiling skewed keys."""
    left, right = (
        descriptors.withColumnRenamed("descriptor", name)
        for name in ("descriptor_a", "descriptor_b")
    )
    pairs = tiled_join(left, right, "publication").where("descriptor_a < descriptor_b")
    return pairs.groupBy("descriptor_a", "descriptor_b").agg(
        F.count("*").alias("publication_count")
    )


def count_descriptor_pairs(graph: Graph) -> DataFrame:
    """Count the publications shared by each pair of descriptors."""
    return count_cooccurrences(
        stage(
            literature.get_publication_descriptors(graph), "publication-descriptors"
        ).frame
    )


def roll_up_descriptor_counts(graph: Graph) -> DataFrame:
    """Count each descriptor's direct publications and its total including all narrower descriptors."""
    hierarchy = Hierarchy(graph.stated("meshv:broaderDescriptor"))
    propagated = hierarchy.lift(
        literature.get_publication_descriptors(graph), "descriptor"
    )
    return propagated.groupBy("descriptor").agg(
        F.count_if("is_direct").alias("direct_count"), F.count("*").alias("total_count")
    )


def build_branch_descriptor_grid(
    graph: Graph, root: str = ontology.ROOT_CLASS
) -> DataFrame:
    """Cross join the direct subclasses of ``root`` with the active topical descriptors to form a dense grid."""
    return tiled_cross_join(
        graph.match(("?branch", "rdfs:subClassOf", root)),
        Thesaurus(graph).active_topics(),
    )
