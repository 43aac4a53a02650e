"""Near-duplicate detection by LSH over HyperMinHash sketches, verified on full shingle sets.

Documents with the same shingle set form one *node*. Nodes that match on a band of registers share
a *bucket*. Buckets are never expanded into all pairs:

1. Each member is compared only with the bucket's first node, which connects nearly all duplicates.
   A pair must pass the sketch-based filter before its texts are fetched and compared.
2. If a bucket still spans several components, members outside the largest one are compared with
   all other members by sketch. The resulting candidate pairs form *candidate clusters*.
3. Step 2 is repeated within each candidate cluster using the full shingle sets.

This preserves every edge that could change a component. Steps 2 and 3 run tile by tile inside
tasks and return only the pairs needed to connect the matches they find.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from citeloom.functions.columns import most_frequent_value
from citeloom.graph.components import connected_components
from citeloom.llm import hyperminhash
from citeloom.llm.documents import KeyedDocuments, checkpoint_rows, temporary_checkpoint
from citeloom.llm.hashing import hash_strings, hash_ngrams
from citeloom.llm.tasks import Columns, as_columns, as_tuples, map_chunks
from citeloom.plans.joins import (
    TILE_KEYS,
    lookup_join,
    lookup_join_all,
    assign_tiles,
    with_group_aggregates,
)
from citeloom.plans.scratch import temporary_tables

_SKETCH_SCHEMA = (
    "row bigint, doc_id bigint, n_shingles bigint, digest binary, registers binary"
)
_PAIR_SCHEMA = "src bigint, dst bigint"
# When sizing tiles, a long text is weighted as multiple rows.
_SHINGLES_PER_ROW = 500

Pair = tuple[int, int]


class _Tile:
    """A block of comparisons between a group's outsiders and all of its members.

    Outsiders are the members outside the group's largest component.
    """

    def __init__(self, members: pa.ListScalar) -> None:
        *metadata, contents = members.values.flatten()
        self.is_outsider, self.node, self.component = map(np.asarray, metadata)
        self.contents: list[bytes] = contents.to_pylist()

    def unions(
        self, labels: np.ndarray, find_matches: Callable[[int, np.ndarray], np.ndarray]
    ) -> set[Pair]:
        """Union each outsider's label with the labels of its matches.

        Each label is paired with the smallest in its set, so overlapping tiles mostly emit the
        same edges.
        """
        roots = labels
        for index in np.flatnonzero(self.is_outsider):
            is_disconnected = (self.component != self.component[index]) & (
                roots != roots[index]
            )
            candidates = np.flatnonzero(is_disconnected & ~self.is_outsider)
            if len(candidates) and len(matches := find_matches(index, candidates)):
                matched_roots = roots[[index, *matches]]
                roots = np.where(
                    np.isin(roots, matched_roots), matched_roots.min(), roots
                )
        return {(root, label) for root, label in zip(roots, labels) if root != label}


@dataclass(frozen=True)
class _Similarity:
    """Near-duplicate criteria and the sketching and comparison steps that run on executors."""

    shingle_words: int
    threshold: float

    def _hashed_set(self, text: bytes) -> np.ndarray:
        word_hashes = hash_strings(text.lower().split())
        hashes = np.sort(
            hash_ngrams(word_hashes, min(self.shingle_words, max(len(word_hashes), 1)))
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def _is_link(
        self, intersection_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        ratio = Fraction(self.threshold).limit_denominator()
        return (
            intersection_size * ratio.denominator
            >= (total_size - intersection_size) * ratio.numerator
        )

    def sketch(self, chunk: pa.RecordBatch) -> Columns:
        summaries = (
            (
                len(hashes),
                xxh3_128_digest(hashes.tobytes()),
                hyperminhash.sketch(hashes),
            )
            for hashes in map(self._hashed_set, chunk["text"].to_pylist())
        )
        ids = {name: chunk[name] for name in ("row", "doc_id")}
        return ids | as_columns("n_shingles digest registers", summaries)

    def band(self, chunk: pa.RecordBatch) -> Columns:
        width = hyperminhash.band_width(self.threshold)
        sketches = hyperminhash.as_matrix(chunk["registers"].to_pylist())
        keys = np.stack(
            [hyperminhash.band_keys(registers, width) for registers in sketches]
        )
        return {
            "bucket": keys.ravel(),
            "node": np.repeat(chunk["node"].to_numpy(), keys.shape[1]),
        }

    def estimate_pairs(self, chunk: pa.RecordBatch) -> Columns:
        left = hyperminhash.as_matrix(chunk["src_registers"].to_pylist())
        right = hyperminhash.as_matrix(chunk["dst_registers"].to_pylist())
        candidates = hyperminhash.find_candidate_pairs(left, right, self.threshold)
        return {
            endpoint: chunk[endpoint].take(candidates) for endpoint in ("src", "dst")
        }

    def confirm_pairs(self, chunk: pa.RecordBatch) -> Columns:
        hashed_set = cache(self._hashed_set)

        def is_match(*texts: bytes) -> bool:
            left, right = map(hashed_set, texts)
            intersection = np.intersect1d(left, right, assume_unique=True)
            return self._is_link(len(intersection), len(left) + len(right))

        pairs = as_tuples(chunk, "src dst src_text dst_text")
        return as_columns(
            "src dst", ((src, dst) for src, dst, *texts in pairs if is_match(*texts))
        )

    def estimate_tile(self, tile: _Tile) -> set[Pair]:
        sketches = hyperminhash.as_matrix(tile.contents)

        def find_likely_matches(index: int, candidates: np.ndarray) -> np.ndarray:
            return candidates[
                hyperminhash.find_candidate_pairs(
                    sketches[index], sketches[candidates], self.threshold
                )
            ]

        return tile.unions(tile.node, find_likely_matches)

    def confirm_tile(self, tile: _Tile) -> set[Pair]:
        shingle_sets = list(map(cache(self._hashed_set), tile.contents))
        offsets = np.cumsum([0, *map(len, shingle_sets)])
        unique_hashes, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )

        def find_confirmed_matches(index: int, candidates: np.ndarray) -> np.ndarray:
            shingle_mask = np.zeros(len(unique_hashes), np.int32)
            shingle_mask[shingle_ids[offsets[index] : offsets[index + 1]]] = 1
            intersection_sizes = np.add.reduceat(
                shingle_mask[shingle_ids], offsets[:-1], dtype=np.int64
            )
            return candidates[
                self._is_link(
                    intersection_sizes, np.diff(offsets) + len(shingle_sets[index])
                )[candidates]
            ]

        return tile.unions(tile.component, find_confirmed_matches)


def _find_shared_buckets(nodes: DataFrame, similarity: _Similarity) -> DataFrame:
    """Return ``(bucket, node, first)`` for the LSH buckets with more than one node."""
    n_shingles = F.col("n_shingles")
    can_have_near_duplicates = n_shingles / (n_shingles + 1) >= similarity.threshold
    sketches = nodes.filter(can_have_near_duplicates).select("node", "registers")
    bands = temporary_checkpoint(
        map_chunks(sketches, similarity.band, "bucket bigint, node bigint")
    )
    buckets = bands.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    shared_buckets = temporary_checkpoint(
        buckets.filter(F.col("size") > 1).drop("size")
    )
    return temporary_checkpoint(bands.join(shared_buckets, "bucket"))


def _join_pair_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    values = nodes.select("node", column)
    return lookup_join_all(
        pairs,
        [
            (values.toDF(endpoint, f"{endpoint}_{column}"), endpoint)
            for endpoint in ("src", "dst")
        ],
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update ``(node, component)`` with new edges. A component's id is its smallest node."""
    edge_snapshot = checkpoint_rows(edges).temporary()
    if not edge_snapshot.count:
        return components
    with_components = _join_pair_values(edge_snapshot.rows, components, "component")
    component_edges = temporary_checkpoint(
        with_components.select("src_component", "dst_component").toDF("src", "dst")
    )
    labels = connected_components(component_edges)
    id_mapping = with_group_aggregates(labels, "label", name=F.min("node"))
    id_mapping = temporary_checkpoint(
        id_mapping.select(F.col("node").alias("component"), "name")
    )
    remapped = lookup_join(components, id_mapping, "component", "left")
    return temporary_checkpoint(
        remapped.select("node", F.coalesce("name", "component").alias("component"))
    )


def _search_across_components(
    members: DataFrame,
    contents: DataFrame,
    search: Callable[[_Tile], set[Pair]],
    tile_size: int,
) -> DataFrame:
    """Find matching pairs within the groups that span multiple components.

    ``members`` is ``(group, node, component, weight)``; ``contents`` has each node's sketch or text.
    """

    def search_tiles(chunk: pa.RecordBatch) -> Columns:
        return as_columns(
            "src dst", (pair for tile in chunk["tile"] for pair in search(_Tile(tile)))
        )

    component_sizes = members.groupBy("group", "component").agg(
        F.count("*").alias("size")
    )
    groups = component_sizes.groupBy("group").agg(
        most_frequent_value("component", "size").alias("largest"),
        F.count("*").alias("n_components"),
    )
    unresolved = temporary_checkpoint(
        members.join(
            temporary_checkpoint(groups.filter(F.col("n_components") > 1)), "group"
        )
    )
    outsiders = unresolved.filter(F.col("component") != F.col("largest"))
    outsiders, all_members = assign_tiles(
        outsiders, unresolved, "group", tile_size, "weight"
    )
    tile_members = outsiders.withColumn("is_outsider", F.lit(True)).unionByName(
        all_members.withColumn("is_outsider", F.lit(False))
    )
    member = F.struct("is_outsider", "node", "component", "content")
    tiles = tile_members.join(contents.toDF("node", "content"), "node").groupBy(
        "group", *TILE_KEYS
    )
    return map_chunks(
        tiles.agg(F.collect_list(member).alias("tile")), search_tiles, _PAIR_SCHEMA
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: _Similarity, tile_size: int
) -> DataFrame:
    """Return ``(node, component)`` for the nodes that share a bucket with another node."""
    buckets = _find_shared_buckets(nodes, similarity)
    bucketed_nodes = nodes.drop("digest").join(
        buckets.select("node").distinct(), "node"
    )
    candidates = temporary_checkpoint(
        bucketed_nodes.join(texts.select(F.col("row").alias("node"), "text"), "node")
    )
    components = candidates.select("node", F.col("node").alias("component"))

    non_first_members = buckets.filter(F.col("node") != F.col("first"))
    star_edges = temporary_checkpoint(
        non_first_members.select("first", "node").toDF("src", "dst").distinct()
    )
    candidate_pairs = map_chunks(
        _join_pair_values(star_edges, candidates, "registers"),
        similarity.estimate_pairs,
        _PAIR_SCHEMA,
    )
    with_texts = _join_pair_values(
        temporary_checkpoint(candidate_pairs), candidates, "text"
    )
    components = _merge_components(
        components, map_chunks(with_texts, similarity.confirm_pairs, _PAIR_SCHEMA)
    )

    members = non_first_members.selectExpr("bucket AS group", "node", "1 AS weight")
    members = temporary_checkpoint(members.join(components, "node"))
    sketches = candidates.select("node", "registers")
    candidate_pairs = _search_across_components(
        members, sketches, similarity.estimate_tile, tile_size
    )
    if not (
        edge_snapshot := checkpoint_rows(candidate_pairs.distinct()).temporary()
    ).count:
        return components

    weight = F.greatest(F.col("n_shingles") / _SHINGLES_PER_ROW, F.lit(1)).alias(
        "weight"
    )
    clusters = connected_components(edge_snapshot.rows).select(
        "node", F.xxhash64("label").alias("group")
    )
    members = clusters.join(components, "node").join(
        candidates.select("node", weight), "node"
    )
    contents = candidates.select("node", "text")
    confirmed_edges = _search_across_components(
        temporary_checkpoint(members), contents, similarity.confirm_tile, tile_size
    )
    return _merge_components(components, confirmed_edges)


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tile_size: int = 256,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (smallest id in the connected component) and ``kept``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words after ASCII
    lowercasing; a shorter text is one shingle. Documents match if the Jaccard similarity of their
    shingle sets is at least ``threshold``. A text that is null or has no words never matches.
    Exactly one row per component is kept, even if rows are identical.

    Every match is verified on the full sets of 64-bit shingle hashes. The false negative rate is
    below 1 in 100,000 for pairs exactly at the threshold, and far lower for more similar pairs.
    ``tile_size`` limits how much a task compares at once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    similarity = _Similarity(shingle_words, threshold)
    keyed = KeyedDocuments.of(documents)
    with temporary_tables():
        sketches = temporary_checkpoint(
            map_chunks(keyed.texts(), similarity.sketch, _SKETCH_SCHEMA)
        )
        nodes = temporary_checkpoint(
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest", "n_shingles", "registers")
            .agg(F.min("row").alias("node"))
        )
        components = _find_components(nodes, keyed.texts(), similarity, tile_size)
        digest_components = nodes.join(components, "node", "left").select(
            "digest", F.coalesce("component", "node").alias("component")
        )
        members = lookup_join(
            sketches.drop("registers"),
            temporary_checkpoint(digest_components),
            "digest",
            "left",
        ).select(
            "row",
            "doc_id",
            "n_shingles",
            F.coalesce("component", "row").alias("component"),
        )
        with_component_ids = with_group_aggregates(
            temporary_checkpoint(members), "component", component_id=F.min("doc_id")
        )
        is_canonical = (F.col("row") == F.col("component")).alias("kept")
        annotations = checkpoint_rows(
            with_component_ids.select("row", "n_shingles", "component_id", is_canonical)
        )
    return keyed.annotated(annotations)
