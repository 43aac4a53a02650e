"""Search path counts (Batagelj, 2003): the number of citation paths through each link.

A link's count is the number of paths into the citing paper times the number out of the cited one.
Both are computed together by propagating counts forward and backward along the arcs.
A node sends its count only once it is final, so each arc carries a single message.
The iteration count grows with the longest path, which is bounded by the years the corpus spans.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.columns import stack_rows
from citeloom.graph.network import Network
from citeloom.operators.links import ENDPOINT_COLUMNS, join_endpoints
from citeloom.plans.joins import PrepartitionedTable
from citeloom.plans.scratch import create_snapshot, materialize

_STEPS_PER_PASS = 6


def _propagate_path_counts(nodes: DataFrame, arcs: PrepartitionedTable) -> DataFrame:
    """Propagate counts from nodes with no pending incoming arcs, then set their ``waiting`` to -1.

    Self-loops carry each node's state into the next step.
    """
    return (
        arcs.join(nodes)
        .filter("src = dst OR waiting = 0")
        .groupBy("dst")
        .agg(F.sum("n_paths"), F.expr("sum(if(waiting = 0, -1, waiting))"))
        .toDF("src", "n_paths", "waiting")
    )


def _count_paths(arcs: DataFrame) -> DataFrame:
    """Return ``(node, n_paths)``, counting paths to each node from nodes with in-degree zero."""
    endpoints = stack_rows(
        {"src": "src", "enters": F.lit(False)}, {"src": "dst", "enters": F.lit(True)}
    )
    nodes = (
        arcs.select(endpoints).groupBy("src").agg(F.count_if("enters").alias("waiting"))
    )
    metrics = {
        "ready": F.expr("count_if(waiting = 0)"),
        "open": F.expr("count_if(waiting > 0)"),
    }
    state = create_snapshot(
        nodes.withColumn("n_paths", F.expr("double(waiting = 0)")), **metrics
    )
    states = [state.temporary().rows]
    with PrepartitionedTable(
        arcs.union(state.rows.select("src", "src")), "src"
    ) as partitioned_arcs:
        while state.figures["ready"]:
            nodes = state.rows.filter("waiting >= 0")
            for _ in range(_STEPS_PER_PASS):
                nodes = _propagate_path_counts(nodes, partitioned_arcs)
            state = create_snapshot(nodes, **metrics)
            states.append(state.temporary().rows)
    if state.figures["open"]:
        raise ValueError("the links form a cycle")
    final_counts = functools.reduce(DataFrame.unionByName, states).filter("waiting < 0")
    return final_counts.selectExpr("src AS node", "n_paths")


def search_path_counts(links: DataFrame) -> DataFrame:
    """Return ``(uid, cited_uid, n_chains, weight)``. The links must be distinct and acyclic."""
    links = materialize(links.select(*ENDPOINT_COLUMNS))
    network = Network.from_links(links)
    # Add the reversed graph with negated vertex numbers to count both directions in one run.
    counts = _count_paths(network.arcs.union(network.arcs.selectExpr("-dst", "-src")))
    nodes = counts.groupBy(F.abs("node").alias("node")).agg(
        F.expr("max(if(node > 0, n_paths, NULL))").alias("above"),
        F.expr("max(if(node < 0, n_paths, NULL))").alias("below"),
    )
    nodes = materialize(network.named(nodes))
    cited_nodes = network.arcs.selectExpr("dst AS node").distinct()
    [total_paths] = (
        nodes.join(cited_nodes, "node", "left_anti").agg(F.sum("below")).first()
    )
    n_chains = F.col("citing_above") * F.col("cited_below")
    weight = (n_chains / F.lit(total_paths)).alias("weight")
    return join_endpoints(links, nodes.drop("node")).select(
        *ENDPOINT_COLUMNS, n_chains.alias("n_chains"), weight
    )
