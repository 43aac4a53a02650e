"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass relabels every node with the minimum hash within a few hops and merges nodes with the
same label. This shrinks each component by a constant factor, so the number of passes grows with
the logarithm of its size, not with its diameter. ``xxhash64`` is injective on 64-bit integers,
so disconnected nodes never share a label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.graph.network import symmetrize_arcs, with_labels
from citeloom.plans.joins import PrepartitionedTable, lookup_join
from citeloom.plans.scratch import create_snapshot, materialize

_STEPS_PER_PASS = 4


def _propagate_min_labels(nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return ``(node, label)``. A self-loop lets each node retain the minimum hash seen so far."""
    labels = nodes.select(F.col("node").alias("src"), F.xxhash64("node").alias("label"))
    edge_snapshot = create_snapshot(
        symmetrize_arcs(arcs).union(nodes.select("node", "node"))
    )
    with PrepartitionedTable(edge_snapshot.rows, "src") as edges:
        for _ in range(_STEPS_PER_PASS):
            labels = edges.join(labels).groupBy("dst").min("label").toDF("src", "label")
        labels = materialize(labels.toDF("node", "label"))
    edge_snapshot.discard()
    return labels


def _contract_arcs(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    label_cols = ("src_label", "dst_label")
    return (
        with_labels(arcs, labels)
        .select(F.least(*label_cols).alias("src"), F.greatest(*label_cols).alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def _resolve_final_labels(mappings: list[DataFrame]) -> DataFrame:
    """Label each component with its final id and the pass that assigned it.

    Passes are resolved in reverse, so each join is only as large as the graph was in that pass.
    """
    labels = None
    for pass_no, mapping in reversed(list(enumerate(mappings))):
        pass_label = F.struct(
            F.lit(pass_no).alias("pass_no"), F.col("label").alias("number")
        )
        if labels is None:
            labels = mapping.select("node", pass_label.alias("label"))
        else:
            joined = lookup_join(
                mapping, labels.toDF("label", "final"), "label", "left"
            )
            labels = joined.select(
                "node", F.coalesce("final", pass_label).alias("label")
            )
    return labels


def _distinct_endpoints(arcs: DataFrame) -> DataFrame:
    return materialize(
        arcs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    )


def connected_components(arcs: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Return ``(node, label)``, with one label per weakly connected component.

    ``arcs`` should already be materialized. ``nodes`` defaults to the endpoints of the arcs.
    """
    mappings = [
        _propagate_min_labels(
            _distinct_endpoints(arcs) if nodes is None else nodes, arcs
        )
    ]
    remaining = create_snapshot(_contract_arcs(arcs, mappings[-1]))
    while remaining.count:
        mappings.append(
            _propagate_min_labels(_distinct_endpoints(remaining.rows), remaining.rows)
        )
        previous = remaining
        remaining = create_snapshot(_contract_arcs(remaining.rows, mappings[-1]))
        previous.discard()
    return materialize(_resolve_final_labels(mappings))
