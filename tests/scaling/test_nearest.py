"""Nearest neighbor search shuffles each vector only a few times."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from citeloom.operators.nearest import _partition_by_tile, nearest_vectors
from tests.helpers import to_multiset, create_df


def test_high_probe_count_materializes_and_shuffles_few_rows(
    spark, stored_rows, shuffled_rows
):
    points = np.random.default_rng(1).normal(size=(2000, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = create_df(
        spark, "uid string, vec array<double>", zip(map(str, range(2000)), points)
    )
    neighbors = nearest_vectors(vectors, 5, probes=20, cell_size=10, tile_size=500)
    assert shuffled_rows(neighbors) <= 8 * len(points)
    assert sum(stored_rows()) == len(points)
    exact_neighbors = np.argsort(points @ points.T)[:, -6:-1]
    n_hits = sum(
        int(row.similar_uid) in exact_neighbors[int(row.uid)]
        for row in neighbors.collect()
    )
    assert n_hits >= 0.9 * exact_neighbors.size


def test_oversized_region_is_tiled_and_each_pair_is_compared_once(spark):
    assignments = spark.range(60).selectExpr(
        "0 region", "id uid", "array(1F) vec", "id < 30 is_filed"
    )
    rows = (
        _partition_by_tile(assignments, tile_size=3)
        .withColumn("tile", F.spark_partition_id())
        .collect()
    )
    candidate_pairs = [
        (query.uid, candidate.uid)
        for query, candidate in itertools.product(rows, rows)
        if query.tile == candidate.tile and query.searches and candidate.is_filed
    ]
    assert len({row.tile for row in rows}) == 8
    assert to_multiset(candidate_pairs) == to_multiset(
        itertools.product(range(60), range(30))
    )
