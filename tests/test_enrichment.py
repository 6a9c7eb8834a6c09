from functools import cache
from itertools import product
from math import comb

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_large_input_session,
    create_df,
    group_by_key,
    query_shared_relations,
    collect_tuples,
)
from triplemill.functions.statistics import fisher_greater
from triplemill.plans import topics

MENTIONS = {
    topics.compound_descriptor_enrichment: "FROM accepted_discussion",
    topics.class_descriptor_enrichment: (
        "SELECT class_term, publication FROM chemical JOIN accepted_discussion ON compound = member"
    ),
    topics.taxonomy_descriptor_enrichment: (
        "SELECT class_term, publication FROM membership JOIN accepted_discussion ON compound = member "
        "WHERE starts_with(class_term, '<http://obo.example/obo/CHEMTAX_')"
    ),
    topics.descriptor_pair_enrichment: "SELECT descriptor, publication FROM indexed",
}


@cache
def exact_tail(a, b, c, d):
    """Compute the hypergeometric upper-tail probability using exact integer arithmetic."""
    tail_count = sum(
        comb(a + c, k) * comb(b + d, a + b - k) for k in range(a, a + min(b, c) + 1)
    )
    return max(tail_count / comb(a + b + c + d, a + b), 1e-300)


def test_fisher_p_values_match_exact_tail_across_table_sizes(spark):
    tables = [
        *product([1, 2, 70], [0, 1, 200], [0, 3, 90_000], [0, 5, 10**4, 10**11]),
        (400, 0, 0, 10**6),
    ]
    df = create_df(spark, tables, "a bigint, b bigint, c bigint, d bigint")
    for *table, p_value in collect_tuples(
        df.withColumn("p", fisher_greater(*map(F.col, "abcd")))
    ):
        assert p_value == pytest.approx(exact_tail(*table), rel=1e-10, abs=0), table


@pytest.mark.parametrize(
    ("job", "data"),
    [
        *product(MENTIONS, ["small_data"]),
        (topics.compound_descriptor_enrichment, "odd_data"),
    ],
)
def test_enrichment_matches_brute_force(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    pubs_by_entity = group_by_key(query_shared_relations(data_dir, MENTIONS[job]))
    corpus = set().union(*pubs_by_entity.values())
    pairs = query_shared_relations(data_dir, "FROM indexed")
    pubs_by_descriptor = group_by_key(
        (descriptor, publication)
        for publication, descriptor in pairs
        if publication in corpus
    )
    expected = {}
    for (entity, entity_pubs), (descriptor, descriptor_pubs) in product(
        pubs_by_entity.items(), pubs_by_descriptor.items()
    ):
        a = len(entity_pubs & descriptor_pubs)
        b = len(entity_pubs - descriptor_pubs)
        c = len(descriptor_pubs - entity_pubs)
        d = len(corpus - entity_pubs - descriptor_pubs)
        if a and (job is not topics.descriptor_pair_enrichment or entity < descriptor):
            odds_ratio = (a + 0.5) * (d + 0.5) / (b + 0.5) / (c + 0.5)
            expected[entity, descriptor] = [
                a,
                a + b,
                a + c,
                len(corpus),
                odds_ratio,
                exact_tail(a, b, c, d),
            ]
    q_value = 1.0
    for rank, row in reversed(
        list(enumerate(sorted(expected.values(), key=lambda row: row[-1]), 1))
    ):
        q_value = min(q_value, row[-1] * len(expected) / rank)
        row.append(q_value)

    rows = collect_tuples(job(create_large_input_session(spark), data_dir))
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        assert list(row[2:]) == pytest.approx(expected[row[:2]], rel=1e-9, abs=0)
