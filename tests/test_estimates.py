"""Tests for approximate and preview jobs: estimates stay within error bounds and previews return valid solutions."""

from collections import Counter

import pytest

from tests.support import (
    to_multiset,
    query_shared_relations,
    read_table_rows,
    collect_tuples,
)
from triplemill.plans import classes, profiling


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_class_counts_are_within_tolerance(spark, data_dir):
    exact = query_shared_relations(
        data_dir,
        """SELECT class_term, count(DISTINCT publication) FROM membership JOIN accepted_discussion ON compound = member
        WHERE starts_with(class_term, '<http://obo.example/obo/CHEBI_') GROUP BY ALL""",
    )
    assert dict(
        collect_tuples(classes.approx_class_publication_count(spark, data_dir))
    ) == pytest.approx(dict(exact), rel=0.03)


def test_approx_graph_statistics_are_within_tolerance(spark, data_dir):
    count_exprs = (
        "count(*), count(DISTINCT (s, o)), count(DISTINCT s), count(DISTINCT o)"
    )
    exact = sorted(
        query_shared_relations(
            data_dir, f"SELECT p, {count_exprs} FROM triples GROUP BY p"
        )
    )
    estimated = sorted(
        collect_tuples(profiling.approx_graph_statistics(spark, data_dir))
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.03) for row in exact
    ]


def test_approx_frequent_terms_are_within_tolerance(spark, data_dir):
    rows = read_table_rows(data_dir, "triples")
    exact = Counter(key for s, _, o, _ in rows for key in (("s", s), ("o", o)))
    estimated = {
        (position, term): n
        for position, term, n in collect_tuples(
            profiling.approx_frequent_terms(spark, data_dir)
        )
    }
    assert {key for key, n in exact.items() if n >= 0.005 * len(rows)} <= set(estimated)
    assert all(
        exact[key] >= 0.004 * len(rows) and abs(n - exact[key]) <= 0.001 * len(rows)
        for key, n in estimated.items()
    )


@pytest.mark.parametrize("rows", [10, 1000])
def test_preview_returns_subset_of_solutions(spark, data_dir, rows):
    query = """
        SELECT class_term[2:-2], tree_number
        FROM chemical JOIN discussion ON compound = member JOIN route USING (publication)
    """
    solutions = to_multiset(query_shared_relations(data_dir, query))
    preview = to_multiset(classes.class_preview(spark, data_dir, rows))
    assert preview <= solutions
    assert preview.total() == min(rows, solutions.total())
