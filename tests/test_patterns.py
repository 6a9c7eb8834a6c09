import pytest

from tests.support import to_multiset, create_graph, term
from triplemill import Alternative, OneOrMore, Sequence
from triplemill.operators.joins import tiled_cross_join, union_all


@pytest.fixture(scope="module")
def graph(spark):
    return create_graph(
        spark,
        """
        :a :p :b :c :b
        :b :q :d
        :c :q :d
        :a :q :b
        :d :p :d
        :a :n "1"^^xsd:integer
        :b :n "01"^^xsd:integer
        """,
    )


def expected_solutions(*rows):
    return to_multiset(
        tuple(None if name == "-" else term(f":{name}") for name in row) for row in rows
    )


def test_duplicate_triples_yield_one_solution(graph):
    assert to_multiset(graph.match(("?x", ":p", "?y"))) == expected_solutions(
        "ab", "ac", "dd"
    )


def test_constants_and_repeated_variables_filter_solutions(graph):
    assert to_multiset(graph.match((":a", "?p", ":b"))) == expected_solutions("p", "q")
    assert to_multiset(graph.match(("?x", ":p", "?x"))) == expected_solutions("d")
    assert to_multiset(graph.match(("?x", ":n", 1))) == expected_solutions("a")


def test_hidden_variables_act_as_join_keys_and_preserve_multiplicity(graph):
    matched_df = graph.match(("?x", ":p", "?_via"), ("?_via", ":q", "?y"))
    assert matched_df.columns == ["x", "y"]
    assert to_multiset(matched_df) == expected_solutions("ad", "ad")


def test_sequence_and_alternative_paths_use_bag_semantics(graph):
    assert to_multiset(
        graph.match(("?x", Sequence(":p", ":q"), "?y"))
    ) == expected_solutions("ad", "ad")
    assert to_multiset(
        graph.match((":a", Alternative(":p", ":q"), "?y"))
    ) == expected_solutions("b", "b", "c")


def test_one_or_more_deduplicates_and_excludes_zero_length_paths(graph):
    assert to_multiset(
        graph.match(("?x", OneOrMore(":p", ":q"), "?y"))
    ) == expected_solutions("ab", "ac", "ad", "bd", "cd", "dd")
    assert to_multiset(
        graph.match(("?x", OneOrMore(":q"), ":d"))
    ) == expected_solutions("a", "b", "c")


def test_union_leaves_missing_variables_unbound(graph):
    union_df = union_all(
        graph.match(("?x", ":n", 1)),
        graph.match(("?x", ":p", "?x"), ("?y", ":q", "?x")),
    )
    assert to_multiset(union_df) == expected_solutions("a-", "db", "dc")


def test_disconnected_patterns_require_explicit_cross_join(graph):
    with pytest.raises(ValueError, match="shares no variable"):
        graph.match((":a", ":p", "?x"), ("?y", ":q", ":d"))
    joined_df = tiled_cross_join(
        graph.match((":a", ":p", "?x")), graph.match(("?y", ":q", ":d"))
    )
    assert to_multiset(joined_df) == expected_solutions("bb", "bc", "cb", "cc")
    assert tiled_cross_join(
        graph.match((":a", ":p", "?x")), graph.match(("?y", ":absent", ":d"))
    ).isEmpty()
