"""Graph traversal: transitive closure, shortest distance to a target and fixed-length walks.

Edges are ``(s, o)`` rows and may contain duplicates and cycles. All traversals are iterative joins over staged
tables. A small join side is broadcast; otherwise nodes with both high in-degree and out-degree are salted into tiles.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill import settings
from triplemill.operators.joins import (
    anti_join,
    semi_join_changes,
    screened,
    semi_join,
    skew_join,
    staged_join,
    tiled_join,
    union_all,
    anti_join_changes,
)
from triplemill.operators.sizing import repartition_for_grouping
from triplemill.operators.staging import Staged, keeps_only_result, stage, union_staged

_HOPS_PER_STAGE = 5
# Estimated number of paths that one closure iteration generates per known pair. Used to size partitions.
_CHAINS_PER_PAIR = 3


def compose(
    first: DataFrame, second: DataFrame | Staged, by: Sequence[str] = ()
) -> DataFrame:
    """Compose two relations, returning one ``(*by, s, o)`` row per ``first`` edge followed by a ``second`` edge."""
    return _extend_paths(first.select(*by, "s", "o"), second, by).select(*by, "s", "o")


def _extend_paths(
    first: DataFrame, second: DataFrame | Staged, by: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Extend each path in ``first`` by each adjacent edge in ``second``, selecting ``extra_exprs`` from that edge."""
    is_staged = isinstance(second, Staged)
    left = first.withColumnRenamed("o", "via")
    right = (second.frame if is_staged else second).selectExpr(
        *by, "s AS via", "o", *extra_exprs
    )
    if is_staged and second.is_small:
        return left.join(second.side(right), ["via", *by]).drop("via")
    return tiled_join(left, right, ["via", *by]).drop("via")


def _shortest_paths(paths: DataFrame, by: Sequence[str]) -> DataFrame:
    return paths.groupBy(*by, "s", "o").agg(F.expr("min(steps) AS steps"))


def _with_extended_paths(
    known: Staged, frontier: Staged, depth: int, by: Sequence[str]
) -> DataFrame:
    """Return the known paths plus their extensions by one frontier path.

    Partitions are sized by the potential output rather than by input bytes.
    """
    spark = known.frame.sparkSession
    num_tiles = math.ceil(
        known.rows * frontier.measures["far"] / settings.tile_rows(spark) ** 2
    )
    prefixes = known.frame
    if num_tiles > 1 and frontier.is_small:
        prefixes = prefixes.repartition(
            min(num_tiles, settings.shuffle_partitions(spark)), "s", "o"
        )
    paths = known.frame.union(
        _extend_paths(prefixes, frontier, by).selectExpr(
            *by, "s", "o", f"steps + {depth}"
        )
    )
    if num_tiles <= 1:
        return paths.coalesce(1)
    return repartition_for_grouping(
        paths, [*by, "s", "o"], _CHAINS_PER_PAIR * known.rows
    )


def transitive_closure(edges: DataFrame, by: Sequence[str] = ()) -> Staged:
    """Return all reachable pairs as ``(*by, s, o, steps)``, where ``steps`` is the shortest path length.

    Paths stay within one ``by`` group. Each iteration doubles the depth covered and writes only the new pairs, so
    depth d takes about log2(d) iterations. Known pairs are extended only by pairs at exactly the current depth,
    which finds every longer shortest path without deriving it once per split point.
    """
    deltas = [
        stage(
            edges.select(*by, "s", "o").distinct().withColumn("steps", F.lit(1)),
            "closure",
            far="count(1)",
        )
    ]
    depth = 1
    while deltas[-1].measures["far"]:
        paths = _with_extended_paths(
            union_staged(deltas), deltas[-1].where(f"steps = {depth}"), depth, by
        )
        new_pairs = _shortest_paths(paths, by).where(f"steps > {depth}")
        depth *= 2
        deltas.append(stage(new_pairs, "closure", far=f"count_if(steps = {depth})"))
    return union_staged(deltas)


@keeps_only_result
def cyclic_core(edges: DataFrame) -> Staged:
    """Return a subgraph that contains every cycle, by pruning edges from source nodes and edges to sink nodes.

    Pruning repeats until it reaches a fixpoint, or until all pairs of the remaining edges fit into one tile.
    """
    core = stage(edges.select("s", "o").distinct(), "core")
    previous_count = math.inf
    while settings.tile_rows(edges.sparkSession) < core.rows < previous_count:
        non_source_edges = semi_join_changes(
            core.frame, core, "s", core.frame.selectExpr("o AS s")
        )
        pruned = stage(
            semi_join_changes(
                non_source_edges, core, "o", core.frame.selectExpr("s AS o")
            ),
            "core",
        )
        core.drop()
        core, previous_count = pruned, core.rows
    return core


def successor_edges(first: DataFrame, second: Staged, by: Sequence[str] = ()) -> Staged:
    """Prefilter ``second`` to a superset of the edges that can follow an edge in ``first``.

    This avoids shuffling a large table to join only a few edges.
    """
    if second.is_small:
        return second
    endpoints = stage(first.selectExpr(*by, "o AS s").distinct(), "ends")
    return stage(screened(second.frame, endpoints, [*by, "s"]), "next-edges")


@keeps_only_result
def _find_new_pairs(
    edges: DataFrame, closed: DataFrame | Staged, by: Sequence[str]
) -> Staged:
    is_staged = isinstance(closed, Staged)
    join_keys = [*by, "s", "o"]
    existing, successors = (
        (closed.frame, successor_edges(edges, closed, by))
        if is_staged
        else (closed, closed)
    )
    suffixes = transitive_closure(union_all(edges, compose(edges, successors, by)), by)
    candidates = union_all(
        suffixes.frame.drop("steps"), compose(existing, suffixes, by)
    )
    if is_staged and not closed.is_small:
        return stage(
            anti_join_changes(
                stage(candidates.distinct(), "pairs"), existing, join_keys
            ),
            "gained-pairs",
        )
    return stage(
        skew_join(candidates, existing, join_keys, "left_anti").distinct(),
        "gained-pairs",
    )


def closure_delta(
    closed: DataFrame | Staged, edges: DataFrame, by: Sequence[str] = ()
) -> Staged:
    """Return the pairs ``(*by, s, o)`` that new edges add to an existing transitive closure.

    A new path is an optional existing pair and then new edges, each followed by an optional existing pair. The
    iteration therefore covers only the new edges, regardless of the size of the closure.
    """
    return _find_new_pairs(edges, closed, by)


def non_leaf_closure(edges: DataFrame) -> Staged:
    """Return the :func:`transitive_closure` of the edges that do not start at a leaf."""
    return transitive_closure(semi_join(edges, edges.selectExpr("o AS s"), "s"))


def closure_with_leaves(
    edges: DataFrame, inner: Staged | None = None, targets: Staged | None = None
) -> DataFrame:
    """Compute the :func:`transitive_closure` of edges that mostly start at a leaf, such as type links.

    Only the :func:`non_leaf_closure`, which may be passed as ``inner``, needs iteration; leaves are attached with
    one join. If ``targets`` (column ``o``) is given, only paths that end at a target are generated.
    """

    def filter_to_targets(pairs: DataFrame) -> DataFrame:
        return semi_join_changes(pairs, targets, "o") if targets else pairs

    inner = inner or non_leaf_closure(edges)
    indirect = _extend_paths(
        edges.select("s", "o"),
        replace(inner, frame=filter_to_targets(inner.frame)),
        (),
        "steps + 1 AS steps",
    )
    return _shortest_paths(
        filter_to_targets(edges)
        .selectExpr("s", "o", "1 AS steps")
        .unionByName(indirect),
        (),
    )


def single_node(spark: SparkSession, term: str) -> DataFrame:
    """Return a single-row DataFrame with ``term`` in column ``s``, to use as the start node of a traversal."""
    return spark.range(1, numPartitions=1).select(F.lit(term).alias("s"))


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("o AS s", "s AS o")


def _edges_with_self_loops(edges: DataFrame) -> Staged:
    """Stage the distinct edges with ``length`` 1, plus a zero-length self-loop for every destination node."""
    return stage(
        edges.selectExpr("stack(2, s, o, 1, o, o, 0) AS (s, o, length)").distinct(),
        "moves",
    )


def _min_distances(reached: DataFrame) -> DataFrame:
    return reached.groupBy("s").agg(F.expr("min(steps) AS steps"))


def _expand_frontier(
    adjacency: Staged,
    frontier: DataFrame,
    depths: range,
    dedupe: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the nodes ``(s, steps)`` within ``len(depths)`` hops of the frontier, deduplicating after each hop.

    Zero-length self-loops preserve earlier levels through each join, so the plan has one join per hop.
    """
    reached = frontier.selectExpr("s", f"{depths[0] - 1} AS steps")
    for depth in depths:
        joined = staged_join(reached, adjacency, "s").where(
            f"if(length = 0, steps >= {depths[0]}, steps = {depth - 1})"
        )
        reached = dedupe(joined.selectExpr("o AS s", "steps + length AS steps"))
    return reached


@keeps_only_result
def _expand_levels(edges: DataFrame, frontier: DataFrame, length: int) -> Staged:
    adjacency = _edges_with_self_loops(edges)
    walks = []
    for start_depth in range(1, length + 1, _HOPS_PER_STAGE):
        hops = range(start_depth, min(start_depth + _HOPS_PER_STAGE, length + 1))
        walks.append(
            stage(
                _expand_frontier(adjacency, frontier, hops, DataFrame.distinct),
                "levels",
                deepest="max(steps)",
            )
        )
        if walks[-1].measures["deepest"] != hops[-1]:
            break
        frontier = walks[-1].frame.where(f"steps = {hops[-1]}")
    return union_staged(walks)


@keeps_only_result
def distances_from(edges: DataFrame, starts: DataFrame) -> Staged:
    """Return shortest distances ``(s, steps)`` to all nodes reachable from ``starts`` in one or more hops.

    ``starts`` holds distinct nodes in column ``s``. This is a breadth-first search, so the cost is linear in the
    number of edges rather than in the size of their closure.
    """
    adjacency = _edges_with_self_loops(edges)
    frontier = starts
    visited = []
    depth = 0
    while not visited or visited[-1].measures["deepest"] == depth:
        hops = range(depth + 1, depth + _HOPS_PER_STAGE + 1)
        reached = _expand_frontier(adjacency, frontier, hops, _min_distances)
        if visited:
            reached = anti_join(reached, union_staged(visited).frame, "s")
        visited.append(stage(reached, "distances", deepest="max(steps)"))
        depth = hops[-1]
        frontier = visited[-1].frame.where(f"steps = {depth}")
    return union_staged(visited)


def distances_to(edges: DataFrame, target: str) -> Staged:
    """Return shortest distances ``(s, steps)`` from all nodes that reach ``target`` in one or more hops."""
    return distances_from(
        _reverse_edges(edges), single_node(edges.sparkSession, target)
    )


def subjects_at_depths(
    edges: DataFrame, target: str, depths: Iterable[int]
) -> DataFrame:
    """Return ``(s, steps)`` for subjects with a walk of exactly ``steps`` edges to ``target``, for each given depth.

    Walks may revisit nodes, so a subject can appear at several depths. Depths below 1 produce no rows.
    """
    valid_depths = sorted({depth for depth in depths if depth >= 1})
    if not valid_depths:
        return edges.selectExpr("s", "0 AS steps").where("false")
    walks = _expand_levels(
        _reverse_edges(edges), single_node(edges.sparkSession, target), valid_depths[-1]
    )
    return walks.frame.where(F.col("steps").isin(valid_depths))
