"""Score each compound's proximity to a topic in the literature graph using personalised PageRank."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.analytics import literature
from triplemill.functions import terms
from triplemill.graph import Graph
from triplemill.operators.joins import skew_join
from triplemill.operators.network import Flow, propagate

LITERATURE_PROPERTIES = (
    "cito:isDiscussedBy",
    "fabio:hasSubjectTerm",
    "meshv:hasDescriptor",
)


def personalised_page_rank(
    edges: DataFrame, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(term, score)`` for the terms reached from ``source`` over undirected ``(s, o)`` edges."""
    flow = Flow(
        1,
        np.float64,
        seeds=lambda term: [(term == source).cast("long")],
        start=lambda is_source: is_source,
        share=lambda scores, degrees: scores * damping / degrees,
        settle=lambda sums, is_source: sums + (1 - damping) * is_source,
    )
    return (
        propagate(edges, flow, iterations)
        .frame.selectExpr("term", "value[0] AS score")
        .where("score != 0")
    )


def score_compound_proximity(
    graph: Graph, descriptor: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score every compound by a random walk with restart at ``descriptor`` over literature links and subject terms."""
    edges = graph.triples.where(
        F.col("p").isin(*map(graph.term, LITERATURE_PROPERTIES))
        & ~terms.is_literal("o")
    )
    scores = personalised_page_rank(
        edges, graph.term(descriptor), iterations, damping
    ).toDF("compound", "score")
    compounds = literature.get_discussions(graph).select("compound").distinct()
    return skew_join(compounds, scores, "compound", "left").fillna(0.0)
