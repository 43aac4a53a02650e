"""K-means input is partitioned by data volume, regardless of the number of input files."""

from pyspark.ml.clustering import KMeans

from citeloom.learning import topics


def test_kmeans_partition_sizes_are_bounded(spark, monkeypatch):
    partition_sizes, original_fit = [], KMeans.fit

    def record_sizes_and_fit(estimator, df):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original_fit(estimator, df)

    monkeypatch.setattr(KMeans, "fit", record_sizes_and_fit)
    monkeypatch.setattr(topics, "_VALUES_PER_TASK", 200, raising=False)
    vectors = spark.range(600, numPartitions=1).selectExpr(
        "id AS uid", "array(id % 2, 1 - id % 2) AS vec", "1D AS length"
    )
    assignments = (
        topics.title_topics(vectors, k=2)
        .selectExpr("uid % 2", "topic")
        .distinct()
        .collect()
    )
    assert sorted(topic for _, topic in assignments) == [0, 1]
    assert sum(partition_sizes) == 600 and max(partition_sizes) < 150
