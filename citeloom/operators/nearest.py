"""Approximate nearest neighbour search over a table of vectors, by cosine similarity.

Centroids fitted on a bounded sample partition the vectors into coarse *regions*. Each vector is
indexed in its nearest region and probes that region and a few nearby ones. Each task clusters its
region into fine *cells* and compares a vector only with those in its ``probes`` nearest cells.
A vector is therefore shuffled at most ``_MAX_REGION_PROBES`` times, regardless of the table size
or the number of cells probed.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.plans.joins import hash_fraction, lookup_join
from citeloom.plans.ranking import top_k_per_group
from citeloom.plans.scratch import create_snapshot, materialize
from citeloom.plans.shipping import ship_library

_MATCH_SCHEMA = (
    "uid string, found array<struct<negated_cosine float, similar_uid string>>"
)
_SAMPLE_PER_REGION = 200
_MAX_SAMPLE = 100_000
_KMEANS_ITERATIONS = 5
# Medium-sized tables get this many regions so that the search runs on several cores.
_FEW_REGIONS_THRESHOLD = 16
_MAX_REGION_PROBES = 4
# Probe a region only if the similarity to its centroid is within this margin of the best.
_REGION_PROBE_MARGIN = 0.1
# Split a region into tiles when its indexed or query vectors exceed the target by this factor.
_OVERSIZE_FACTOR = 3
_MAX_PRODUCTS = 2**21
_BATCHES_PER_SEARCH = 4


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _split_into_chunks(rows: np.ndarray, n_candidates: int) -> list[np.ndarray]:
    """Chunk rows to bound the memory used by their dot products with ``n_candidates`` vectors."""
    step = max(1, _MAX_PRODUCTS // n_candidates)
    return [rows[start : start + step] for start in range(0, len(rows), step)]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of up to ``n`` nearest centroids for each point, nearest first."""

    def select_top_n(cosines: np.ndarray) -> np.ndarray:
        if n == 1:
            return cosines.argmax(axis=1, keepdims=True)
        indices = np.argpartition(cosines, -min(n, len(centroids)), axis=1)[:, -n:]
        return np.take_along_axis(
            indices, np.argsort(-np.take_along_axis(cosines, indices, 1)), 1
        )

    return np.concatenate(
        [
            select_top_n(chunk @ centroids.T)
            for chunk in _split_into_chunks(points, len(centroids))
        ]
    )


def _centres(points: np.ndarray, n: int) -> np.ndarray:
    """Fit up to ``n`` unit-length centroids with k-means. The points must be in random order."""
    centroids = points[:n].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids, 1)[:, 0]
        sums = np.stack(
            [np.bincount(labels, axis, len(centroids)) for axis in points.T], axis=1
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _group_by_cell(cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct cell id in the matrix with the indices of the rows that contain it."""
    order = np.argsort(cells, axis=None)
    cell_ids, offsets = np.unique(cells.ravel()[order], return_index=True)
    return zip(cell_ids, np.split(order // max(1, cells.shape[1]), offsets[1:]))


class _IvfIndex:
    """Inverted file (IVF) index over one tile's ``(uid, vec)`` rows, grouped by centroid."""

    def __init__(self, indexed: pa.Table, cell_size: int) -> None:
        self._uids = indexed["uid"].combine_chunks()
        self._points = _as_matrix(indexed["vec"].combine_chunks())
        centroids = _centres(self._points, math.ceil(len(indexed) / cell_size))
        cell_ids, self._members = zip(
            *_group_by_cell(_nearest_centroids(self._points, centroids, 1))
        )
        self._centres = centroids[list(cell_ids)]

    def search(self, queries: pa.Table, k: int, probes: int) -> pa.RecordBatch:
        """Return the top ``k`` matches for each query vector."""
        points = _as_matrix(queries["vec"].combine_chunks())
        cells = _nearest_centroids(points, self._centres, probes)
        cosines = np.full((len(queries), k), -np.inf, np.float32)
        neighbours = np.zeros((len(queries), k), np.int64)
        # Probe the nearest cell first: the remaining cells then rarely improve the top k.
        for cell, query_indices in (
            *_group_by_cell(cells[:, :1]),
            *_group_by_cell(cells[:, 1:]),
        ):
            members = self._members[cell]
            for chunk in _split_into_chunks(query_indices, len(members)):
                scores = points[chunk] @ self._points[members].T
                is_improved = scores.max(axis=1) > cosines[chunk, 0]
                chunk = chunk[is_improved]
                merged_scores = np.hstack([cosines[chunk], scores[is_improved]])
                top_k = np.argpartition(merged_scores, -k, axis=1)[:, -k:]
                current = np.take_along_axis(
                    neighbours[chunk], top_k.clip(max=k - 1), 1
                )
                neighbours[chunk] = np.where(
                    top_k < k, current, members[(top_k - k).clip(min=0)]
                )
                cosines[chunk] = np.take_along_axis(merged_scores, top_k, 1)
        is_found = cosines > -np.inf
        matches = pa.StructArray.from_arrays(
            [
                pa.array(-cosines[is_found].clip(-1, 1)),
                self._uids.take(neighbours[is_found]),
            ],
            ["negated_cosine", "similar_uid"],
        )
        offsets = np.r_[0, is_found.sum(axis=1).cumsum()].astype(np.int32)
        match_lists = pa.ListArray.from_arrays(offsets, matches)
        return pa.record_batch(
            {"uid": queries["uid"].combine_chunks(), "found": match_lists}
        )


def _search_tile(
    batches: Iterator[pa.RecordBatch], k: int, probes: int, cell_size: int
) -> Iterator[pa.RecordBatch]:
    """Index the ``is_filed`` rows, which must come first, then stream queries against the index."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if not pc.all(batch["is_filed"]).as_py():
            break
    if not buffered or not len(
        indexed := pa.Table.from_batches(buffered).filter(pc.field("is_filed"))
    ):
        return
    index = _IvfIndex(indexed, cell_size)
    for batch_group in itertools.batched(
        itertools.chain(buffered, batches), _BATCHES_PER_SEARCH
    ):
        if len(
            queries := pa.Table.from_batches(batch_group).filter(pc.field("searches"))
        ):
            yield index.search(queries, k, probes)


def _flag_excess_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Add an ``is_spare`` flag, true for all but the first ``max_copies`` identical vectors."""
    digest = F.xxhash64("vec").alias("digest")
    ranked = top_k_per_group(
        vectors.select(digest, "uid"), "digest", ["uid"], max_copies
    )
    cutoffs = materialize(
        ranked.filter(F.col("place") == max_copies).selectExpr("digest", "uid AS last")
    )
    with_cutoffs = lookup_join(vectors.select("*", digest), cutoffs, "digest", "left")
    return with_cutoffs.selectExpr("uid", "vec", "nvl(uid > last, false) AS is_spare")


def _assign_region_probes(
    vectors: DataFrame, n_vectors: int, n_regions: int
) -> DataFrame:
    """Return a ``(region, uid, vec, is_filed)`` row for each region that a vector probes."""
    n_sampled = min(_MAX_SAMPLE, _SAMPLE_PER_REGION * n_regions)
    uid_hash = hash_fraction("uid")
    sampled = (
        vectors.filter(uid_hash < 2 * n_sampled / n_vectors)
        .orderBy(uid_hash)
        .limit(n_sampled)
    )
    sample = sampled.select("vec").toArrow()["vec"].combine_chunks()
    centroids = np.unique(_centres(_as_matrix(sample), n_regions), axis=0)

    @F.arrow_udf("array<int>")
    def select_regions(column: pa.Array) -> pa.Array:
        points = _as_matrix(column)
        nearest = _nearest_centroids(points, centroids, _MAX_REGION_PROBES)
        cosines = np.einsum("pd,prd->pr", points, centroids[nearest])
        is_close = ~(cosines < cosines[:, :1] - _REGION_PROBE_MARGIN)
        offsets = np.r_[0, is_close.sum(axis=1).cumsum()].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, nearest[is_close].astype(np.int32))

    region_probes = vectors.select(
        "*", F.posexplode(select_regions("vec")).alias("place", "region")
    )
    return region_probes.selectExpr(
        "region", "uid", "vec", "place = 0 AND NOT is_spare AS is_filed"
    )


def _partition_by_tile(region_probes: DataFrame, tile_size: int) -> DataFrame:
    """Return ``(uid, vec, is_filed, searches)`` with one partition per tile, indexed rows first.

    A region's tiles form a grid. Each vector is indexed in one grid column and queries one grid
    row, so a query and an indexed vector share exactly one tile. Only two counts per region are
    collected to the driver.
    """
    grids, n_tiles = {}, 0
    sizes = (
        region_probes.groupBy("region")
        .agg(F.count_if("is_filed"), F.count("*"))
        .collect()
    )
    for region, n_indexed, n_queries in sorted(sizes):
        n_columns = max(1, math.ceil(n_indexed / (_OVERSIZE_FACTOR * tile_size)))
        n_rows = math.ceil(
            n_queries / (_OVERSIZE_FACTOR * _MAX_REGION_PROBES * tile_size)
        )
        grids[region] = [n_tiles, n_rows, n_columns]
        n_tiles += n_rows * n_columns
    grid_list = [grids.get(region, []) for region in range(max(grids) + 1)]
    grid = F.from_json(F.lit(str(grid_list)), "array<array<int>>")[F.col("region")]
    tile_offset = grid[0]
    n_rows = grid[1]
    n_columns = grid[2]
    tile = F.col("tile")
    in_column = tile % n_columns == F.pmod(F.hash("uid"), n_columns)
    in_row = F.floor(tile / n_columns) == F.pmod(F.xxhash64("uid"), n_rows)
    return (
        region_probes.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), n_rows * n_columns - 1))
        )
        .withColumns({"is_filed": F.col("is_filed") & in_column, "searches": in_row})
        .filter("is_filed OR searches")
        .repartitionById(n_tiles, tile_offset + tile)
        .sortWithinPartitions(
            F.when(F.col("is_filed"), F.xxhash64("uid")).asc_nulls_last()
        )
        .select("uid", "vec", "is_filed", "searches")
    )


def nearest_vectors(
    vectors: DataFrame,
    k: int,
    *,
    probes: int = 40,
    cell_size: int = 200,
    tile_size: int = 200_000,
) -> DataFrame:
    """Return up to ``k`` neighbours per ``(uid, vec)`` as ``(uid, place, similar_uid, cosine)``.

    Vectors must have unit length. Each region holds about ``tile_size`` vectors. Increasing
    ``probes`` improves recall; the returned cosine similarities are always exact.
    """
    snapshot = create_snapshot(
        vectors.select("uid", F.col("vec").cast("array<float>"))
    ).temporary()
    spark = vectors.sparkSession
    if snapshot.count:
        ship_library(spark)
        min_regions = min(
            _FEW_REGIONS_THRESHOLD, snapshot.count // (probes * cell_size)
        )
        n_regions = max(min_regions, math.ceil(snapshot.count / tile_size))
        # Identical vectors are interchangeable, so index only as many as one query can return.
        region_probes = _assign_region_probes(
            _flag_excess_duplicates(snapshot.rows, k + 1), snapshot.count, n_regions
        )
        search = partial(_search_tile, k=k + 1, probes=probes, cell_size=cell_size)
        matches = _partition_by_tile(region_probes, tile_size).mapInArrow(
            search, _MATCH_SCHEMA
        )
    else:
        matches = spark.createDataFrame([], _MATCH_SCHEMA)
    non_self_matches = F.filter(
        "found", lambda match: match["similar_uid"] != F.col("uid")
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k)
    return (
        matches.select("uid", non_self_matches.alias("found"))
        # Each tile emits one row per query, so map-side aggregation would not reduce the shuffle.
        .repartition("uid")
        .groupBy("uid")
        .agg(top_k.alias("found"))
        .select("uid", F.posexplode("found"))
        .selectExpr(
            "uid",
            "pos + 1 AS place",
            "col.similar_uid",
            "double(-col.negated_cosine) AS cosine",
        )
    )
