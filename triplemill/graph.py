"""Graph pattern matching over a triple table and its namespace prefixes.

Matching returns an ordinary DataFrame with one column per variable, so use the DataFrame API for filters,
subqueries, grouping, ordering and limits::

    graph.match(
        ("?compound", "a", "chebi:24431"),
        ("?compound", Sequence("cito:isDiscussedBy", "fabio:hasSubjectTerm"), "?subject"),
    ).groupBy("subject").count()
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.namespaces import EXAMPLE_PREFIXES, XSD_INTEGER, expand
from triplemill.operators import paths
from triplemill.operators.joins import skew_join, union_all
from triplemill.operators.sizing import distinct_rows

TRIPLE = ["s", "p", "o"]


class Path:
    """A property path. Its steps are property names or other paths."""

    def __init__(self, first: Path | str, *rest: Path | str):
        self.steps = (first, *rest)

    def edges(self, graph: Graph) -> DataFrame:
        """Return one ``(s, o)`` row per match of the path."""
        raise NotImplementedError


class Sequence(Path):
    """Sequence path ``p/q``. Matches the steps in order, with one row per match."""

    def edges(self, graph: Graph) -> DataFrame:
        return reduce(paths.compose, map(graph.edges, self.steps))


class Alternative(Path):
    """Alternative path ``p|q``. Matches any one of the steps, with one row per match."""

    def edges(self, graph: Graph) -> DataFrame:
        return union_all(*map(graph.edges, self.steps))


class OneOrMore(Path):
    """Transitive closure ``p+``, or ``(p|q)+`` for several steps, with one row per connected pair."""

    def edges(self, graph: Graph) -> DataFrame:
        return paths.closure_with_leaves(Alternative(*self.steps).edges(graph)).select(
            "s", "o"
        )

    def edges_into(self, graph: Graph, target: str) -> DataFrame:
        """Return the pairs that end at ``target``, using a reverse traversal from it."""
        sources = paths.distances_to(Alternative(*self.steps).edges(graph), target)
        return sources.frame.select("s", F.lit(target).alias("o"))


Pattern = tuple[str, Path | str, str | int]


def _is_variable(name: object) -> bool:
    return isinstance(name, str) and name.startswith("?")


@dataclass(frozen=True)
class Graph:
    """A table of ``(s, p, o)`` triples with an optional named graph column ``g``. May contain duplicates."""

    triples: DataFrame
    prefixes: Mapping[str, str] = field(default_factory=lambda: EXAMPLE_PREFIXES)

    def term(self, name: str | int) -> str:
        """Convert a prefixed name, ``a`` or an integer to its canonical N-Triples form."""
        return (
            f'"{name}"^^{XSD_INTEGER}'
            if isinstance(name, int)
            else expand(name, self.prefixes)
        )

    def with_triples(self, triples: DataFrame) -> Graph:
        return Graph(triples, self.prefixes)

    def only(self, *graph_names: str) -> Graph:
        """Return the merge of the given named graphs (SPARQL ``FROM``)."""
        return self.with_triples(self.triples.where(F.col("g").isin(*graph_names)))

    def distinct_triples(self) -> DataFrame:
        return distinct_rows(self.triples.select(TRIPLE))

    def stated(
        self, predicate: str, subject_col: str = "s", object_col: str = "o"
    ) -> DataFrame:
        """Filter by predicate and return the subject and object under the given column names, keeping duplicates."""
        filtered = self.triples.where(F.col("p") == self.term(predicate))
        return filtered.selectExpr(f"s AS `{subject_col}`", f"o AS `{object_col}`")

    def edges(self, path: Path | str) -> DataFrame:
        """Return the ``(s, o)`` solutions of a property or path. Duplicate triples count once."""
        return (
            path.edges(self) if isinstance(path, Path) else self.stated(path).distinct()
        )

    def match(self, first: Pattern, *rest: Pattern) -> DataFrame:
        """Match triple patterns and join their solutions on shared variables, in the order given.

        ``?name`` is a variable. ``?_name`` also acts as a join key but is dropped from the result, like a blank node
        in a SPARQL pattern. Each pattern must share a variable with an earlier one; cross joins must be made
        explicitly with :func:`triplemill.operators.joins.tiled_cross_join`.
        """
        solutions = self._solve(*first)
        for pattern in rest:
            pattern_solutions = self._solve(*pattern)
            join_keys = [
                name for name in pattern_solutions.columns if name in solutions.columns
            ]
            if not join_keys:
                raise ValueError(
                    f"pattern {pattern} shares no variable with the patterns before it"
                )
            column_order = list(
                dict.fromkeys(solutions.columns + pattern_solutions.columns)
            )
            solutions = skew_join(solutions, pattern_solutions, join_keys).select(
                column_order
            )
        return solutions.select(
            [name for name in solutions.columns if not name.startswith("_")]
        )

    def _solve(self, subject: str, predicate: Path | str, obj: str | int) -> DataFrame:
        positions = {"s": subject, "o": obj}
        if _is_variable(predicate):
            df = self.distinct_triples()
            positions = {"s": subject, "p": predicate, "o": obj}
        elif isinstance(predicate, OneOrMore) and not _is_variable(obj):
            df = predicate.edges_into(self, self.term(obj))
        else:
            df = self.edges(predicate)
        bindings: dict[str, str] = {}
        for position, name in positions.items():
            if not _is_variable(name):
                df = df.where(F.col(position) == self.term(name))
            elif bindings.setdefault(name[1:], position) != position:
                df = df.where(F.col(position) == F.col(bindings[name[1:]]))
        return df.select(
            [F.col(position).alias(name) for name, position in bindings.items()]
        )
