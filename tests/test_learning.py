"""Test the models against brute force where an exact answer exists, and on held-out data otherwise."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    create_df,
    group_by_key,
    run_sql,
    term,
    collect_tuples,
)
from triplemill.learning.branches import predict_branches
from triplemill.learning.themes import cluster_compounds
from triplemill.plans.specifications import with_relations

TOPICS_SQL = with_relations(
    "SELECT compound, descriptor FROM discussion JOIN indexed USING (publication)"
)
TOPIC_SCHEMA = "compound string, descriptor string"
parametrize_datasets = pytest.mark.parametrize("data", ["medium", "odd"])


@pytest.fixture(scope="module")
def folders(medium_data, odd_data):
    return {"medium": medium_data, "odd": odd_data}


@pytest.fixture(scope="module")
def topics(folders):
    return {
        name: group_by_key(collect_tuples(run_sql(data_dir, TOPICS_SQL)))
        for name, data_dir in folders.items()
    }


def reference_similar_pairs(topic_sets):
    eligible_compounds = sorted(
        compound for compound in topic_sets if len(topic_sets[compound]) >= 5
    )
    jaccard_scores = {
        (a, b): len(topic_sets[a] & topic_sets[b]) / len(topic_sets[a] | topic_sets[b])
        for a, b in combinations(eligible_compounds, 2)
    }
    return {pair: score for pair, score in jaccard_scores.items() if score >= 0.5}


def create_topics_df(spark, topic_sets):
    return create_df(
        spark,
        [
            (compound, topic)
            for compound in topic_sets
            for topic in topic_sets[compound]
        ],
        TOPIC_SCHEMA,
    )


def test_topic_features_do_not_collide(spark):
    def create_topic_range_df(compound, start, end):
        return spark.range(start, end).selectExpr(
            f"'{compound}' AS compound", "string(id) AS descriptor"
        )

    # Hashing into fewer features than there are topics would give both compounds the same feature vector.
    disjoint_topics_df = create_topic_range_df("a", 0, 400_000).union(
        create_topic_range_df("b", 400_000, 800_000)
    )
    assert (
        len(
            set(
                collect_tuples(
                    cluster_compounds(
                        disjoint_topics_df, clusters=2, iterations=1
                    ).select("cluster_id")
                )
            )
        )
        == 2
    )


def test_compound_label_does_not_leak_into_own_prediction(spark):
    topic_sets = {
        "a1": "ab",
        "a2": "ab",
        "a3": "a",
        "b1": "xy",
        "liar": "abq",
        "loner": "z",
        "untyped": "y",
    }
    topics_df = create_topics_df(spark, topic_sets)
    labels = {"a1": "A", "a2": "A", "a3": "A", "b1": "B", "liar": "B", "loner": "B"}
    rows = collect_tuples(
        predict_branches(
            topics_df,
            create_df(spark, labels.items(), "compound string, known_branch string"),
        )
    )
    predicted = {compound: branch for compound, _, branch in rows}
    assert [predicted[compound] for compound in ("liar", "loner", "untyped")] == [
        "A",
        "A",
        "B",
    ]
