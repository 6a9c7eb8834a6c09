"""Extraction of self-contained subgraphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.analytics import literature
from triplemill.analytics.thesaurus import Thesaurus
from triplemill.functions import terms
from triplemill.graph import TRIPLE, Graph
from triplemill.operators import paths
from triplemill.operators.joins import semi_join_changes, semi_join, union_all
from triplemill.operators.sizing import distinct_rows
from triplemill.operators.staging import Staged, keeps_only_result, stage


@keeps_only_result
def _find_reachable_terms(edges: DataFrame, seeds: Staged) -> Staged:
    """Return the seed terms ``s`` and all terms reachable from them via ``(s, o)`` edges.

    Most edges start at a term with no incoming edge. They can only be a first hop, so the traversal excludes them.
    """
    first_hop = stage(
        semi_join_changes(edges, seeds, "s").selectExpr("o AS s").distinct(),
        "first-steps",
    ).frame
    edge_targets = stage(edges.selectExpr("o AS s").distinct(), "entered-terms")
    reachable = paths.distances_from(
        semi_join_changes(edges, edge_targets, "s"), first_hop
    ).frame.select("s")
    return stage(
        distinct_rows(
            union_all(seeds.frame, first_hop, reachable), seeds.rows + edge_targets.rows
        ),
        "kept-terms",
    )


def extract_branch_triples(graph: Graph, branch_letter: str) -> DataFrame:
    """Extract the distinct triples that transitively describe a thesaurus branch's publications and their compounds.

    Traversal follows each subject's predicates and objects, except for publications linked by ``cito:isDiscussedBy``:
    a high-degree compound would pull in the entire corpus. A triple is kept if both its subject and object are reached.
    """
    if len(branch_letter) != 1 or not branch_letter.isalpha():
        raise ValueError(f"a branch is named by one letter, not {branch_letter!r}")
    headings = Thesaurus(graph, branches=branch_letter).accept(
        literature.get_subject_headings(graph)
    )
    publications = stage(
        headings.select("publication").distinct(), "chosen-publications"
    )
    compounds = semi_join_changes(
        literature.get_discussions(graph), publications, "publication"
    ).select("compound")
    seeds = stage(publications.frame.union(compounds).toDF("s").distinct(), "seeds")

    is_link = F.col("p") == graph.term("cito:isDiscussedBy")
    is_literal = terms.is_literal("o")
    # Literals have no outgoing edges, so exclude them from the traversal.
    targets = F.when(is_link | is_literal, F.array("p")).otherwise(F.array("p", "o"))
    reachable = _find_reachable_terms(
        graph.triples.select("s", F.explode(targets).alias("o")), seeds
    )

    candidate_triples = stage(
        semi_join_changes(graph.triples.select(TRIPLE), reachable, "s"), "kept-subjects"
    )
    links = candidate_triples.frame.where(is_link)
    descriptions = candidate_triples.frame.where(~is_link)
    literal_links = semi_join(
        links.where(is_literal), descriptions.where(is_literal), "o"
    )
    reachable_links = semi_join_changes(
        links, reachable, "o", reachable.frame.toDF("o")
    )
    return distinct_rows(
        union_all(descriptions, reachable_links, literal_links), candidate_triples.rows
    )
