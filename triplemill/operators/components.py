"""Connected components by iterative graph contraction.

Each task contracts its edges into star graphs, similar to a map-side combine. A node that appears in several
stars links their roots; those links form a much smaller graph, which is contracted in the same way.
No task has to hold an entire component, regardless of component size or node degree.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.joins import skew_join
from triplemill.operators.keys import aggregate_by
from triplemill.operators.staging import Staged, keeps_only_result, stage

CONTRACTION_BATCH_EDGES = 500_000


def local_components(edges: pa.Table) -> pa.Table:
    """Map each node in a bounded batch of edges to the smallest node of its component within that batch."""
    nodes = pc.unique(pa.chunked_array(edges["s"].chunks + edges["o"].chunks)).sort()
    src, dst = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("s", "o")
    )
    parent = np.arange(len(nodes))
    while not np.array_equal(parent[src], parent[dst]):
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return pa.table(
        {
            "term": nodes,
            "representative": nodes.take(parent),
            "is_first": np.arange(len(nodes)) == 0,
        }
    )


def _contract(edges: DataFrame, batch_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_edges:
                yield from local_components(pa.Table.from_batches(buffer)).to_batches()
                buffer = []
        if buffer:
            yield from local_components(pa.Table.from_batches(buffer)).to_batches()

    node_type = edges.schema["s"].dataType.simpleString()
    return edges.mapInArrow(
        contract_partition,
        f"term {node_type}, representative {node_type}, is_first boolean",
    )


def _colocate_adjacent_edges(
    edges: DataFrame, num_batches: int, seed: int
) -> DataFrame:
    """Range-partition and sort edges by the smaller of their two endpoint hashes.

    Adjacent edges are co-located with constant probability, so even a path graph shrinks by a constant factor.
    Range partitioning spreads the edges of a high-degree node over as many tasks as needed.
    """
    if num_batches == 1:
        return edges.repartition(1)
    sort_keys = [F.expr(f"least(xxhash64(s, {seed}), xxhash64(o, {seed}))"), "s", "o"]
    return edges.repartitionByRange(num_batches, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


@keeps_only_result
def connected_components(
    edges: DataFrame, batch_edges: int = CONTRACTION_BATCH_EDGES
) -> Staged:
    """Return a ``(term, representative)`` row for each endpoint of the undirected edges ``(s, o)``.

    Terms are strings or integers. The representative is the smallest term in the component and maps to itself.
    """
    edges = edges.select("s", "o").distinct()
    levels = []
    while True:
        labels = stars = stage(
            _contract(edges, batch_edges), "stars", batches="count_if(is_first)"
        )
        if stars.measures["batches"] <= 1:
            break
        roots = aggregate_by(
            stars.frame,
            "term",
            F.expr("min(representative) AS representative"),
            F.expr("min(representative) != max(representative) AS is_shared"),
        )
        labels = stage(roots, "components", shared="count_if(is_shared)")
        if not labels.measures["shared"]:
            break
        levels.append(labels)
        shared_nodes = labels.side(
            labels.frame.where("is_shared").selectExpr("term", "representative AS o")
        )
        root_edges = skew_join(stars.frame, shared_nodes, "term").selectExpr(
            "representative AS s", "o"
        )
        # A node in n stars yields n - 1 edges. Full batches contract best, so use as few batches as possible.
        num_batches = math.ceil((stars.rows - labels.rows) / batch_edges)
        edges = _colocate_adjacent_edges(
            root_edges.where("s != o").distinct(), num_batches, len(levels)
        )

    for level in reversed(levels):
        merged_roots = labels.side(
            labels.frame.selectExpr(
                "term AS representative", "representative AS merged"
            )
        )
        relabelled = skew_join(level.frame, merged_roots, "representative", "left")
        labels = stage(
            relabelled.selectExpr(
                "term", "coalesce(merged, representative) AS representative"
            ),
            "labels",
        )
    return labels.select("term", "representative")
