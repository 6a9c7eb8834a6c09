import random

import pytest

from tests.support import (
    create_large_input_session,
    to_multiset,
    create_df,
    group_by_key,
    create_isolated_session,
)
from triplemill import settings
from triplemill.operators import paths
from triplemill.operators.components import connected_components

EDGE_SCHEMA = "s string, o string"


@pytest.fixture(params=["broadcast", "tiled"])
def session(request, spark):
    return spark if request.param == "broadcast" else create_large_input_session(spark)


def generate_cyclic_edges(seed=1):
    """Generate an edge list with a long chain, a cycle, a self-loop, a duplicate edge and random edges."""
    rng = random.Random(seed)
    edges = [(f"chain{i + 1}", f"chain{i}") for i in range(17)] + [
        ("a", "b"),
        ("b", "a"),
        ("b", "chain3"),
        ("a", "b"),
    ]
    edges += [("n0", "n0"), ("n0", "chain0")]
    return edges + [
        (f"n{rng.randrange(25)}", f"n{rng.randrange(25)}") for _ in range(35)
    ]


def reference_nodes_by_depth(edges, start, max_depth):
    successors, frontier = group_by_key(edges), {start}
    for depth in range(1, max_depth + 1):
        frontier = {successor for node in frontier for successor in successors[node]}
        yield from ((node, depth) for node in frontier)


def reference_shortest_paths(edges):
    distances = {}
    for start in {s for s, _ in edges}:
        for node, depth in reference_nodes_by_depth(edges, start, len(edges)):
            distances.setdefault((start, node), depth)
    return distances


@pytest.mark.parametrize(
    "close",
    [
        lambda edges_df: paths.transitive_closure(edges_df).frame,
        paths.closure_with_leaves,
    ],
)
def test_closure_returns_shortest_path_length_for_each_pair(session, close):
    expected = to_multiset(
        (*pair, steps)
        for pair, steps in reference_shortest_paths(generate_cyclic_edges()).items()
    )
    assert (
        to_multiset(close(create_df(session, generate_cyclic_edges(), EDGE_SCHEMA)))
        == expected
    )


def test_closure_delta_returns_newly_reachable_pairs(session):
    edges = generate_cyclic_edges()
    base_closure = set(
        reference_shortest_paths([edge for i, edge in enumerate(edges) if i % 3])
    )
    delta = paths.closure_delta(
        create_df(session, base_closure, EDGE_SCHEMA),
        create_df(session, edges[::3], EDGE_SCHEMA),
    )
    assert to_multiset(delta.frame) == to_multiset(
        set(reference_shortest_paths(edges)) - base_closure
    )


@pytest.mark.parametrize("target", ["chain0", "a", "nowhere"])
def test_distances_to_target_match_reference(session, target):
    expected = to_multiset(
        (s, steps)
        for (s, o), steps in reference_shortest_paths(generate_cyclic_edges()).items()
        if o == target
    )
    assert (
        to_multiset(
            paths.distances_to(
                create_df(session, generate_cyclic_edges(), EDGE_SCHEMA), target
            ).frame
        )
        == expected
    )


@pytest.mark.parametrize("depths", [[0, 1, 5, 12], [-1, 0], []])
def test_subjects_at_depths_match_exact_length_walks(session, depths):
    reversed_edges = [(o, s) for s, o in generate_cyclic_edges()]
    expected = to_multiset(
        row
        for row in reference_nodes_by_depth(reversed_edges, "chain0", 12)
        if row[1] in depths
    )
    result_df = paths.subjects_at_depths(
        create_df(session, generate_cyclic_edges(), EDGE_SCHEMA), "chain0", depths
    )
    assert result_df.dtypes == [("s", "string"), ("steps", "int")]
    assert to_multiset(result_df) == expected


def test_closure_is_computed_independently_per_group(session):
    edges = [
        (f"p{k}", f"n{i + k % 2}", f"n{i + 1 - k % 2}")
        for k in range(4000)
        for i in range(3)
    ]
    pairs = [(start, end) for start in range(4) for end in range(start + 1, 4)]
    forward = [
        (f"p{k}", f"n{a}", f"n{b}", b - a) for k in range(0, 4000, 2) for a, b in pairs
    ]
    backward = [
        (f"p{k}", f"n{b}", f"n{a}", b - a) for k in range(1, 4000, 2) for a, b in pairs
    ]
    closure = paths.transitive_closure(
        create_df(session, edges, f"p string, {EDGE_SCHEMA}"), by=["p"]
    )
    assert to_multiset(closure.frame) == to_multiset(forward + backward)


def test_long_chain_closure_uses_multiple_tasks_without_rewriting_pairs(spark):
    conf = {
        settings.TILE_ROWS: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    chain_df = (
        create_isolated_session(spark, conf)
        .range(300, numPartitions=1)
        .selectExpr("string(id) s", "string(id + 1) o")
    )
    closure = paths.transitive_closure(chain_df)
    assert (
        closure.rows
        == closure.frame.where("int(o) - int(s) = steps").distinct().count()
        == 300 * 301 // 2
    )
    assert len(closure.paths) == 10
    assert len(spark.read.parquet(closure.paths[-1]).inputFiles()) > 1


def test_cyclic_core_prunes_acyclic_tails(spark):
    cycle = [("a", "b"), ("b", "c"), ("c", "a")]
    tails = [
        *((f"in{i + 1}", f"in{i}") for i in range(4)),
        ("in0", "a"),
        ("b", "out0"),
        ("out0", "out1"),
    ]
    edges_df = create_df(
        create_isolated_session(spark, {settings.TILE_ROWS: "1"}),
        cycle + tails,
        EDGE_SCHEMA,
    )
    assert to_multiset(paths.cyclic_core(edges_df).frame) == to_multiset(cycle)


def test_empty_graph_has_empty_closure_and_no_components(session):
    empty_df = create_df(session, [], EDGE_SCHEMA)
    assert (
        paths.transitive_closure(empty_df).rows
        == connected_components(empty_df).rows
        == 0
    )


@pytest.mark.parametrize("is_spread", [False, True])
def test_connected_components_of_chains_stars_and_cycles(spark, is_spread):
    edges = (
        generate_cyclic_edges()
        + [(f"p{i:03}", f"p{i + 1:03}") for i in range(120)]
        + [("hub", f"h{i}") for i in range(60)]
    )
    neighbours = group_by_key(edges + [(o, s) for s, o in edges])
    expected = {node: node for node in neighbours}
    for _ in edges:
        expected = {
            node: min(expected[other] for other in (node, *neighbours[node]))
            for node in neighbours
        }
    edges_df = create_df(
        create_large_input_session(spark) if is_spread else spark, edges, EDGE_SCHEMA
    )
    assert to_multiset(connected_components(edges_df).frame) == to_multiset(
        expected.items()
    )
