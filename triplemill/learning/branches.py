"""Classify compounds into top-level chemical classes from the topics of their literature.

The model is naive Bayes, which depends only on counts. Subtracting a compound's own contribution from the counts is
equivalent to training without it, so a single fit yields leave-one-out predictions for all compounds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.analytics import ontology
from triplemill.graph import Graph
from triplemill.operators.joins import lookup_join, skew_join
from triplemill.operators.staging import stage

SMOOTHING = 0.5


def get_branch_labels(graph: Graph, root: str = ontology.ROOT_CLASS) -> DataFrame:
    """Return ``(compound, known_branch)`` for terms that belong to exactly one direct subclass of ``root``."""
    members = ontology.get_memberships(
        graph, graph.match(("?branch", "rdfs:subClassOf", root))
    )
    counts = members.groupBy("member").agg(
        F.min("class_term").alias("known_branch"), F.count("*").alias("branches")
    )
    return counts.where("branches = 1").selectExpr("member AS compound", "known_branch")


def _leave_one_out_majority_branch(branch_totals: DataFrame) -> Column:
    """Return the majority branch, excluding the current row from the counts. Only the two largest are candidates."""
    candidates = []
    for name, count in (
        branch_totals.select("branch", "members")
        .orderBy(F.desc("members"), F.desc("branch"))
        .take(2)
    ):
        adjusted_count = count - F.col("known_branch").eqNullSafe(name).cast("int")
        candidates.append(
            F.struct(adjusted_count.alias("others"), F.lit(name).alias("name"))
        )
    return F.array_max(F.array(candidates))["name"] if candidates else F.lit(None)


def predict_branches(
    topics: DataFrame, labels: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Return ``(compound, known_branch, predicted_branch)`` for every compound in ``topics``.

    ``topics`` must contain distinct ``(compound, descriptor)`` pairs. Candidate branches are those in which another
    compound shares a topic. If there are none, the prediction falls back to the other compounds' majority branch.
    """
    topic_counts = topics.groupBy("compound").agg(F.count("*").alias("size"))
    compounds = stage(skew_join(topic_counts, labels, "compound", "left"), "compounds")
    features = skew_join(
        topics.select("compound", "descriptor"), compounds.side(), "compound"
    )
    branch = F.col("known_branch").alias("branch")
    counts = (
        features.where("known_branch IS NOT NULL")
        .groupBy("descriptor", branch)
        .agg(F.count("*").alias("seen"))
    )
    labelled = compounds.frame.where("known_branch IS NOT NULL").groupBy(branch)
    branch_totals = stage(
        labelled.agg(F.count("*").alias("members"), F.sum("size").alias("mentions")),
        "branches",
    )
    pseudocounts = smoothing * topics.select("descriptor").distinct().count()

    in_branch = F.col("branch").eqNullSafe(F.col("known_branch")).cast("int")
    evidence = (
        lookup_join(features, counts, "descriptor")
        .where(F.col("seen") > in_branch)
        .groupBy("compound", "known_branch", "size", "branch")
        .agg(F.sum(F.log1p((F.col("seen") - in_branch) / smoothing)).alias("evidence"))
    )
    loo_mentions = F.col("mentions") - in_branch * F.col("size")
    score = (
        F.log(F.col("members") - in_branch)
        + F.col("evidence")
        - F.col("size") * F.log(loo_mentions + pseudocounts)
    )
    best_branches = (
        skew_join(evidence, branch_totals.side(), "branch")
        .groupBy("compound")
        .agg(F.max_by("branch", F.struct(F.round(score, 9), "branch")).alias("best"))
    )
    fallback = _leave_one_out_majority_branch(branch_totals.frame)
    predictions = skew_join(compounds.frame, best_branches, "compound", "left")
    return predictions.select(
        "compound",
        "known_branch",
        F.coalesce("best", fallback).alias("predicted_branch"),
    )
