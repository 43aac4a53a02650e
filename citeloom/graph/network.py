"""A network with numbered vertices, used by the graph algorithms and exports."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.columns import stack_rows
from citeloom.operators.links import linked_ids, join_endpoints
from citeloom.plans.joins import lookup_join_all, with_group_aggregates
from citeloom.plans.ranking import with_row_number
from citeloom.plans.scratch import compact_tables, create_snapshot, materialize


@dataclass(frozen=True)
class Network:
    """Materialized ``vertices (uid, vertex_no)`` and ``arcs (src, dst)``.

    Vertices are numbered 1..N in id order, regardless of input order or partitioning. Iterative
    algorithms shuffle far fewer bytes with these integer keys than with string ids.
    """

    vertices: DataFrame
    arcs: DataFrame

    @classmethod
    @compact_tables()
    def from_links(cls, links: DataFrame) -> Self:
        """Build a network by numbering the endpoints of ``(uid, cited_uid)`` rows."""
        snapshot = create_snapshot(links.select("uid", "cited_uid"))
        vertices = assign_vertex_numbers(linked_ids(snapshot.rows))
        network = cls(vertices, materialize(encode_arcs(snapshot.rows, vertices)))
        snapshot.discard()
        return network

    @classmethod
    @compact_tables()
    def among(cls, ids: DataFrame, links: DataFrame) -> Self:
        """Build the subgraph induced by ``ids``, whose ``uid`` values must be distinct."""
        vertices = assign_vertex_numbers(ids)
        return cls(vertices, materialize(encode_arcs(links, vertices)))

    @property
    def nodes(self) -> DataFrame:
        """The vertex numbers, in the ``node`` column that the graph algorithms expect."""
        return self.vertices.select(F.col("vertex_no").alias("node"))

    def named(self, node_values: DataFrame) -> DataFrame:
        """Add ``uid`` to a table with one row per ``node``."""
        return self.vertices.withColumnRenamed("vertex_no", "node").join(
            node_values, "node"
        )

    def named_groups(self, labels: DataFrame, prefix: str) -> DataFrame:
        """Map ``(node, label)`` to ``uid``, ``PREFIX_uid`` (group minimum) and ``PREFIX_size``."""
        aggregates = {f"{prefix}_uid": F.min("uid"), f"{prefix}_size": F.count("*")}
        return with_group_aggregates(self.named(labels), "label", **aggregates).select(
            "uid", *aggregates
        )


def assign_vertex_numbers(ids: DataFrame, start: int = 1) -> DataFrame:
    """Return ``(uid, vertex_no)``, numbered in id order. The ids must be distinct."""
    return with_row_number(ids.select("uid"), ["uid"], "vertex_no", start)


def encode_arcs(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Encode the links between the given vertices as ``(src, dst)`` vertex numbers."""
    numbered_links = join_endpoints(links, vertices.select("uid", "vertex_no"))
    return numbered_links.select("citing_vertex_no", "cited_vertex_no").toDF(
        "src", "dst"
    )


def symmetrize_arcs(arcs: DataFrame) -> DataFrame:
    """Drop self-loops and return each arc in both directions, preserving other columns."""
    other_columns = [name for name in arcs.columns if name not in ("src", "dst")]
    endpoints = stack_rows({"src": "src", "dst": "dst"}, {"src": "dst", "dst": "src"})
    return arcs.filter(F.col("src") != F.col("dst")).select(endpoints, *other_columns)


def orient_arcs_ascending(arcs: DataFrame) -> DataFrame:
    """Drop self-loops and orient each arc so that ``src < dst``."""
    endpoints = {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    return arcs.filter(F.col("src") != F.col("dst")).withColumns(endpoints)


def with_labels(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from ``(node, label)``; drop arcs missing either."""
    labels = labels.select("node", "label")
    return lookup_join_all(
        arcs, [(labels.toDF(key, f"{key}_label"), key) for key in ("src", "dst")]
    )


def filter_same_label_arcs(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the arcs whose endpoints have the same label."""
    labelled_arcs = with_labels(arcs, labels)
    return labelled_arcs.filter(F.col("src_label") == F.col("dst_label")).select(
        *arcs.columns
    )
