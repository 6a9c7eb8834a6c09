"""Suggest topics that a compound is not yet linked to.

Compounds are clustered into research themes. A topic's score for a compound is the fraction of compounds in the same
cluster that have the topic, smoothed towards the global fraction. This needs no cross join of compounds and topics:
a compound with n topics lacks at least k of the top n + k in any ranking, so its top k suggestions are guaranteed to
be in the top n + k of either its cluster or the whole corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.learning.themes import cluster_compounds
from triplemill.operators.joins import lookup_join, skew_join, union_all
from triplemill.operators.ranking import with_row_number, top_per_group
from triplemill.operators.staging import stage

# Weight of the corpus-wide prior, as a pseudocount of compounds added to each cluster.
PRIOR_COMPOUNDS = 20


def suggest_topics(
    topics: DataFrame, top_k: int = 10, num_clusters: int = 12
) -> DataFrame:
    """Return ``(compound, place, descriptor, score)`` suggestions from distinct ``(compound, descriptor)`` pairs."""
    compounds = stage(cluster_compounds(topics, num_clusters), "themes")
    prior = (F.count("*") * PRIOR_COMPOUNDS / max(compounds.rows, 1)).alias("weight")
    global_weights = topics.groupBy("descriptor").agg(prior)
    cluster_topic_counts = (
        skew_join(topics, compounds.side(), "compound")
        .groupBy("cluster_id", "descriptor")
        .count()
    )
    cluster_weights = skew_join(
        cluster_topic_counts, global_weights, "descriptor"
    ).selectExpr("cluster_id", "descriptor", "count + weight AS weight")

    order_by = [F.desc("weight"), "descriptor"]
    ranks = compounds.frame.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.col("topic_count") + top_k))
    )
    candidates = union_all(
        lookup_join(
            ranks,
            with_row_number(cluster_weights, order_by, ["cluster_id"]),
            ["rank", "cluster_id"],
        ),
        lookup_join(ranks, with_row_number(global_weights, order_by), "rank"),
    )
    new_topics = (
        skew_join(candidates, topics, ["compound", "descriptor"], "left_anti")
        .groupBy("compound", "descriptor", "cluster_id")
        .agg(F.max("weight").alias("weight"))
    )
    cluster_sizes = compounds.frame.groupBy("cluster_id").count()
    suggestions = lookup_join(
        top_per_group(new_topics, "compound", order_by, top_k),
        cluster_sizes,
        "cluster_id",
    )
    return suggestions.selectExpr(
        "compound",
        "place",
        "descriptor",
        f"weight / (count + {PRIOR_COMPOUNDS}) AS score",
    )
