"""Cluster papers into topics by title similarity, as a counterpart to the citation clusters."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.graph.communities import DEFAULT_SEED
from citeloom.learning.features import as_ml_input
from citeloom.operators.embedding import direction
from citeloom.plans.scratch import create_snapshot

# K-means keeps a task's vectors in memory, where they take several times their on-disk size.
_VALUES_PER_TASK = 4_000_000


def title_topics(
    vectors: DataFrame, k: int = 25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(uid, topic)`` from k-means on normalized ``title_vectors``; topics are 0..k-1."""
    points = create_snapshot(
        vectors.select("uid", direction().cast("array<float>").alias("features")),
        values=F.sum(F.size("features")),
    )
    if not points.count:
        return points.rows.select("uid", F.lit(0).alias("topic"))
    training = points.rows
    n_partitions = math.ceil(points.figures["values"] / _VALUES_PER_TASK)
    if n_partitions > training.rdd.getNumPartitions():
        training = training.repartition(n_partitions, "uid").sortWithinPartitions("uid")
    estimator = KMeans(k=k, seed=seed, maxIter=20, tol=0.005, predictionCol="topic")
    model = estimator.fit(as_ml_input(training))
    return model.transform(as_ml_input(points.rows)).select("uid", "topic")
