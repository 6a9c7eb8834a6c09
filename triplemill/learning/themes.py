"""Cluster compounds into research themes with k-means over their topic vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.keys import aggregate_by
from triplemill.operators.staging import stage

# Each topic is a separate feature, and every task holds all centroids in memory: one double per cluster and topic.
MAX_CENTROID_BYTES = 1 << 30


def cluster_compounds(
    topics: DataFrame, clusters: int = 12, iterations: int = 15, seed: int = 0
) -> DataFrame:
    """Return each compound's ``topic_count`` and ``cluster_id``, given distinct ``(compound, descriptor)`` pairs."""
    descriptor_set = F.collect_set("descriptor").alias("own")
    topic_lists = aggregate_by(
        topics, "compound", F.count("*").alias("topic_count"), descriptor_set
    )
    vocab_size = topics.select("descriptor").distinct().count()
    if not vocab_size:
        return topic_lists.selectExpr("compound", "topic_count", "0 AS cluster_id")
    if 8 * clusters * vocab_size > MAX_CENTROID_BYTES:
        raise ValueError(
            f"the centres of {clusters} themes over {vocab_size} topics are too large to give to every task"
        )
    staged_lists = stage(topic_lists, "topic-lists")
    vectorizer = CountVectorizer(
        vocabSize=vocab_size, binary=True, inputCol="own", outputCol="indicator"
    )
    encoded = vectorizer.fit(staged_lists.frame).transform(staged_lists.frame)
    normalised = Normalizer(inputCol="indicator", outputCol="features").transform(
        encoded
    )
    vectors = stage(
        normalised.select("compound", "topic_count", "features"), "topic-vectors"
    )
    staged_lists.drop()
    # The block solver fails if there are fewer distinct vectors than clusters.
    k_means = KMeans(
        k=clusters,
        maxIter=iterations,
        seed=seed,
        predictionCol="cluster_id",
        solver="row",
    )
    return k_means.fit(vectors.frame).transform(vectors.frame).drop("features")
