"""The subject thesaurus and the acceptance filters for subject terms.

A subject term *maps to* its own tree numbers and those of its descriptors. A tree number *qualifies* if it is a
string that contains an accepted branch letter and belongs to at least one active topical descriptor.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions import terms
from triplemill.graph import TRIPLE, Graph
from triplemill.namespaces import RDF_TYPE
from triplemill.operators.joins import (
    semi_join_changes,
    skew_join,
    tiled_join,
    union_all,
)
from triplemill.operators.staging import stage

# Accepted thesaurus branches: anatomy, organisms, diseases, chemicals, psychology, processes, social
# sciences and technology. The letter may appear anywhere in the tree number.
ACCEPTED_BRANCHES = "[ABCDFGIJ]"

THESAURUS_PROPERTIES = ("meshv:treeNumber", "meshv:hasDescriptor", "meshv:active")
TOPICAL_DESCRIPTOR = "meshv:TopicalDescriptor"


def get_thesaurus_triples(graph: Graph) -> DataFrame:
    """Return the triples needed to determine which subject terms are accepted."""
    is_topical = (F.col("p") == RDF_TYPE) & (
        F.col("o") == graph.term(TOPICAL_DESCRIPTOR)
    )
    return graph.triples.where(
        F.col("p").isin(*map(graph.term, THESAURUS_PROPERTIES)) | is_topical
    ).select(TRIPLE)


class Thesaurus:
    """The thesaurus triples of a graph, staged in one scan so that later joins do not rescan the full graph.

    A descriptor is active if its flag is the integer term 1. With ``active_by_value``, any other lexical form of
    1 or true is also accepted. ``branches`` is a regex that must match somewhere in a qualifying tree number.
    """

    def __init__(
        self,
        graph: Graph,
        active_by_value: bool = False,
        branches: str = ACCEPTED_BRANCHES,
    ):
        self._active_by_value = active_by_value
        self._branches = branches
        self._triples = stage(get_thesaurus_triples(graph).distinct(), "thesaurus")
        self._graph = graph.with_triples(self._triples.frame)

    def _among(self, left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
        return semi_join_changes(left, self._triples, join_key, right)

    def _held_by(self, subject_col: str) -> DataFrame:
        return self._graph.stated("meshv:treeNumber", subject_col, "tree_number")

    def active_topics(self) -> DataFrame:
        """Return each active topical ``descriptor``."""
        is_active = (
            terms.has_value_one("o")
            if self._active_by_value
            else F.col("o") == self._graph.term(1)
        )
        active = self._graph.stated("meshv:active", "descriptor").where(is_active)
        return self._among(
            active.select("descriptor"),
            self._graph.stated("a", "descriptor"),
            "descriptor",
        )

    def _topic_tree_numbers(self) -> DataFrame:
        return self._among(
            self._held_by("descriptor"), self.active_topics(), "descriptor"
        )

    def _qualifying_tree_numbers(self) -> DataFrame:
        return self._topic_tree_numbers().where(
            terms.matches_regex("tree_number", self._branches)
        )

    def routes(self) -> DataFrame:
        """Return one ``(subject_term, tree_number, is_direct)`` row per path from a term to a tree number."""
        qualified_terms = self._graph.stated(
            "meshv:hasDescriptor", "subject_term", "holder"
        )
        indirect_paths = skew_join(
            qualified_terms, self._triples.side(self._held_by("holder")), "holder"
        )
        return union_all(
            self._held_by("subject_term").selectExpr("*", "true AS is_direct"),
            indirect_paths.selectExpr(
                "subject_term", "tree_number", "false AS is_direct"
            ),
        )

    def qualifying_routes(self) -> DataFrame:
        """Return one ``(subject_term, tree_number)`` row per path from a term to a qualifying tree number."""
        return self._among(
            self.routes().drop("is_direct"),
            self._qualifying_tree_numbers(),
            "tree_number",
        )

    def accepted_terms(self) -> DataFrame:
        """Return each distinct ``subject_term`` that maps to a qualifying tree number."""
        return self.qualifying_routes().select("subject_term").distinct()

    def accept(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose ``subject_term`` is in :meth:`accepted_terms`."""
        return skew_join(
            df,
            self._triples.reduced_side(self.accepted_terms()),
            "subject_term",
            "left_semi",
        )

    def grade(self, df: DataFrame) -> DataFrame:
        """Add a ``qualifies`` flag: whether any tree number of ``subject_term`` qualifies; null if it maps to none."""
        qualifying = (
            self._qualifying_tree_numbers()
            .selectExpr("tree_number", "true AS qualifies")
            .distinct()
        )
        flagged_paths = skew_join(
            self.routes(), self._triples.side(qualifying), "tree_number", "left"
        )
        term_flags = flagged_paths.groupBy("subject_term").agg(
            F.expr("count(qualifies) > 0 AS qualifies")
        )
        return skew_join(
            df, self._triples.reduced_side(term_flags), "subject_term", "left"
        )

    def term_descriptors(self) -> DataFrame:
        """Map each ``subject_term`` to every active topical ``descriptor`` of its qualifying tree numbers."""
        joined = tiled_join(
            self.routes(), self._qualifying_tree_numbers(), "tree_number"
        )
        return joined.select("subject_term", "descriptor").distinct()

    def shared_tree_numbers(self) -> DataFrame:
        """Pair each term with the other active topical descriptors that share one of its own tree numbers."""
        shared = tiled_join(
            self._held_by("holder"), self._topic_tree_numbers(), "tree_number"
        )
        return shared.where("holder != descriptor").select(
            "holder", "tree_number", "descriptor"
        )

    def filter_flags(self) -> DataFrame:
        """Return the branch-letter and active filter results for each tree number of a topical descriptor.

        ``active_by_term`` is the default check used for counts. ``active_by_value`` also accepts other lexical forms
        of 1, so rows where the two differ are descriptors excluded only by how their flag is written.
        """
        tree_numbers = self._among(
            self._held_by("descriptor"),
            self._graph.stated("a", "descriptor"),
            "descriptor",
        )
        active_flags = (
            self._graph.stated("meshv:active", "descriptor", "flag")
            .groupBy("descriptor")
            .agg(
                F.bool_or(F.col("flag") == self._graph.term(1)).alias("active_by_term"),
                F.bool_or(terms.has_value_one("flag")).alias("active_by_value"),
            )
        )
        branch_flags = tree_numbers.withColumn(
            "letter_match", terms.matches_regex("tree_number", self._branches)
        )
        return skew_join(branch_flags, active_flags, "descriptor", "left").fillna(False)
