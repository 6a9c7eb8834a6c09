"""Test that shuffle volume and partition sizes stay bounded. Low thresholds make small graphs count as large."""

import re

import pytest
from tests.support import (
    to_multiset,
    create_df,
    create_graph,
    create_isolated_session,
    parse_triples,
)
from triplemill import Graph, settings
from triplemill.analytics import class_counts, extracts, ontology, profile
from triplemill.operators import joins, paths
from triplemill.operators.hierarchy import Hierarchy
from triplemill.operators.staging import stage

UNRELATED_TRIPLES = parse_triples(
    "\n".join(f":u{i} :unrelated :v{i}" for i in range(2000))
)
TOPIC_TRIPLES = parse_triples("""
    term:D a meshv:TopicalDescriptor
    term:D meshv:active "1"^^xsd:integer
    term:D meshv:treeNumber "C01"
    """)


@pytest.fixture(scope="module")
def screening(spark):
    """A session whose broadcast limit fits a Bloom filter of a few hundred keys, but not a table of them."""
    return create_isolated_session(spark, {settings.BROADCAST_BYTES: "3000"})


def spy_on(monkeypatch, target, name, metric_fn):
    """Patch ``target.name`` and return a list that records ``metric_fn(*args)`` for each call."""
    original, metrics = getattr(target, name), []

    def wrapper(*args, **kwargs):
        metrics.append(metric_fn(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return metrics


def test_large_change_set_does_not_shuffle_full_table(screening, monkeypatch):
    join_row_counts = spy_on(
        monkeypatch, joins, "anti_join", lambda _, right, *__: right.count()
    )
    changes = stage(screening.range(-100, 100), "changes")
    table = screening.range(10_000)
    assert to_multiset(joins.anti_join_changes(changes, table, "id")) == to_multiset(
        (i,) for i in range(-100, 0)
    )
    assert to_multiset(joins.semi_join_changes(table, changes, "id")) == to_multiset(
        (i,) for i in range(100)
    )
    assert max(join_row_counts) < 1000


def max_partition_rows(df):
    """Return the row count of the DataFrame's largest output partition."""
    return max(to_multiset(df.selectExpr("spark_partition_id()")).values())


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_inherited_type_partitions_are_sized_for_fan_out(spark, broadcast_bytes):
    session = create_isolated_session(
        spark, {settings.TASK_ROWS: "100", settings.BROADCAST_BYTES: broadcast_bytes}
    )
    lines = [f":C{i} rdfs:subClassOf :C{i + 1}" for i in range(3)] + [
        f":x{i} a :C0" for i in range(500)
    ]
    members = ontology.get_memberships(create_graph(session, "\n".join(lines)))
    assert to_multiset(members.select("is_direct")) == {(True,): 500, (False,): 1500}
    assert max_partition_rows(members) < 200


def test_extract_traverses_only_edges_with_predecessors(spark, monkeypatch):
    edge_counts = spy_on(
        monkeypatch, paths, "distances_from", lambda edges, _: edges.count()
    )
    triples = TOPIC_TRIPLES + parse_triples(
        "\n".join(f"pub:{i} fabio:hasSubjectTerm term:D" for i in range(500))
    )
    assert to_multiset(
        extracts.extract_branch_triples(
            Graph(create_df(spark, triples + UNRELATED_TRIPLES)), "C"
        )
    ) == to_multiset(triples)
    assert max(edge_counts) < 10


def test_small_edge_delta_does_not_shuffle_full_closure(screening, monkeypatch):
    join_row_counts = spy_on(
        monkeypatch,
        paths,
        "tiled_join",
        lambda left, right, _: left.count() + right.count(),
    )
    closure = stage(
        create_df(
            screening, [(f"a{i}", f"b{i}") for i in range(500)], "s string, o string"
        ),
        "closed",
    )
    delta = paths.closure_delta(
        closure, create_df(screening, [("b1", "a2")], "s string, o string")
    )
    assert to_multiset(delta.frame) == to_multiset(
        [("a1", "a2"), ("a1", "b2"), ("b1", "a2"), ("b1", "b2")]
    )
    assert max(join_row_counts, default=0) < 100


@pytest.fixture(scope="module")
def small_tasks(spark):
    return create_isolated_session(spark, {settings.TASK_ROWS: "100"})


def create_literature_graph(session):
    """Create 1,000 subclasses of the root, each with one compound discussed by one accepted publication."""
    lines = (
        f"chebi:{i} rdfs:subClassOf chebi:24431\ncid:{i} a chebi:{i}\n"
        f"cid:{i} cito:isDiscussedBy pub:{i}\npub:{i} fabio:hasSubjectTerm term:D"
        for i in range(1000)
    )
    return Graph(create_df(session, TOPIC_TRIPLES + parse_triples("\n".join(lines))))


def test_tree_number_solution_counts_use_bounded_partitions(small_tasks):
    solutions = class_counts.count_tree_number_solutions(
        create_literature_graph(small_tasks)
    )
    assert to_multiset(solutions.select("solution_count", "publication_count")) == {
        (1, 1): 1000
    }
    assert max_partition_rows(solutions) < 200


def create_quads_df(session):
    return create_df(
        session, UNRELATED_TRIPLES, "s string, p string, o string, g string"
    )


def first_shuffle_partition_count(df, capsys):
    """Return the partition count of each shuffle between the scan and the first aggregate."""
    df.explain()
    pre_aggregate_plan = capsys.readouterr().out.rpartition("Aggregate")[2]
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"hashpartitioning\(.*, (\d+)\)", pre_aggregate_plan
        )
    ]


def test_exact_statistics_use_bounded_partitions(small_tasks, capsys):
    statistics = profile.compute_exact_statistics(create_quads_df(small_tasks))
    assert first_shuffle_partition_count(statistics, capsys) >= [20]
    assert to_multiset(statistics.drop("g", "p")) == to_multiset(
        [(2000, 2000, 2000, 2000, 0, 0, 1)]
    )


def test_triple_origin_counts_use_bounded_partitions(small_tasks):
    origins = profile.count_triple_origins(create_quads_df(small_tasks))
    assert to_multiset(origins) == to_multiset(
        (*triple, 1, 0, True) for triple in UNRELATED_TRIPLES
    )
    assert max_partition_rows(origins) < 200


def test_triple_deduplication_uses_bounded_partitions(small_tasks):
    deduplicated = Graph(
        create_df(small_tasks, UNRELATED_TRIPLES + UNRELATED_TRIPLES[:100])
    ).distinct_triples()
    assert to_multiset(deduplicated) == to_multiset(UNRELATED_TRIPLES)
    assert max_partition_rows(deduplicated) < 200


def test_publication_rollup_uses_bounded_partitions(small_tasks, monkeypatch):
    original_lift = Hierarchy.lift
    partition_sizes = spy_on(
        monkeypatch,
        Hierarchy,
        "lift",
        lambda *args: max_partition_rows(original_lift(*args)),
    )
    counts = class_counts.roll_up_publication_counts(
        create_literature_graph(small_tasks)
    )
    assert to_multiset(counts.drop("class_term")) == {(1, 1): 1000, (1000, 1000): 1}
    assert max(partition_sizes) < 200


def test_named_graph_merge_uses_bounded_partitions(small_tasks):
    quads = create_df(small_tasks, UNRELATED_TRIPLES).selectExpr(
        "*", "explode(array('a', 'b', 'c', NULL)) AS g"
    )
    merged = Graph(quads).only("a", "b").distinct_triples()
    assert to_multiset(merged) == to_multiset(UNRELATED_TRIPLES)
    assert max_partition_rows(merged) < 200


def create_overlapping_literature_graph(session):
    """Create three compounds with overlapping classes, and publications that discuss one, two and all of them."""
    lines = """
        cid:1 a chebi:1 chebi:2 chebi:2 :Other
        cid:2 a chebi:2 chebi:3
        cid:3 a chebi:3 chebi:4
        cid:1 cito:isDiscussedBy pub:1 pub:1 pub:2 pub:3 pub:unindexed
        cid:2 cito:isDiscussedBy pub:2 pub:3
        cid:3 cito:isDiscussedBy pub:3
        """
    headings = "\n".join(f"pub:{i} fabio:hasSubjectTerm term:D" for i in (1, 2, 3))
    return Graph(create_df(session, TOPIC_TRIPLES + parse_triples(lines + headings)))


@pytest.mark.parametrize("tile_rows, shuffles_pairs", [("1000", False), ("2", True)])
def test_only_skewed_publications_are_shuffled_per_class(
    spark, capsys, tile_rows, shuffles_pairs
):
    session = create_isolated_session(spark, {settings.TILE_ROWS: tile_rows})
    counts = class_counts.count_class_publications(
        create_overlapping_literature_graph(session)
    )
    counts.explain()
    shuffle_keys = re.findall(r"hashpartitioning\((.*)\)", capsys.readouterr().out)
    assert (
        any("class_" in key and "publication" in key for key in shuffle_keys)
        == shuffles_pairs
    )
    assert to_multiset(counts) == to_multiset([("1", 3), ("2", 3), ("3", 2), ("4", 1)])
