"""Compound topics, used as features by the models in this package."""

from pyspark.sql import DataFrame

from triplemill.analytics import associations
from triplemill.graph import Graph
from triplemill.operators.staging import stage


def get_compound_topics(graph: Graph) -> DataFrame:
    """Return distinct ``(compound, descriptor)`` pairs with their ``publication_count``, staged for reuse."""
    return stage(associations.count_compound_descriptors(graph), "topics").frame
