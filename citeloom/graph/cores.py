"""K-core decomposition by tightening an upper bound on each node's core number until it is exact.

A node can be in the k-core only if k of its neighbours can (Montresor, De Pellegrini and
Miorandi, 2013). The first passes apply that rule to all nodes, block by block. If the bounds have
not converged by then, all levels k are peeled in parallel instead: only nodes removed from a level
notify their neighbours, and levels with no further removals are skipped. Peeling would remove a
chain one node at a time, so cascading removals are applied in bulk before each pass.

Every node also has a self-loop, so it receives its own state without a second join.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.graph.blocks import Addressed, Arrays, Blocks, hub_limit, taken, told
from citeloom.graph.components import connected_components
from citeloom.graph.network import Network, symmetrize_arcs, orient_arcs_ascending
from citeloom.plans.joins import PrepartitionedTable, lookup_join, with_group_aggregates
from citeloom.plans.scratch import (
    Snapshot,
    create_snapshot,
    materialize,
    temporary_tables,
)

_STEPS_PER_PASS = 8
_BLOCK_PASSES = 5
# A core at this level would need more than 10^13 edges.
_MAX_LEVELS = 2**23


def _get_local_bounds(block: Arrays, mail: Arrays) -> np.ndarray:
    return mail["bound"][mail["n_ties"] == 0][block["own"]]


def _compute_slack(block: Arrays, mail: Arrays) -> Arrays:
    """Compute the slack (``spare``) per node index (``place``) at each level up to its bound."""
    received = mail["bound"][mail["n_ties"] == 0]
    hub_counts = taken(mail, mail["n_ties"] > 0)
    bound, src = received[block["own"]], block["src"]
    offsets = np.cumsum(bound + 1) - (bound + 1)
    recipients = np.r_[src, np.searchsorted(block["node"], hub_counts["hub"])]
    level = np.minimum(
        np.r_[received[block["dst"]], hub_counts["bound"]], bound[recipients]
    )
    n_edges = np.r_[~block["is_hub"][src], hub_counts["n_ties"]]
    counts = np.bincount(offsets[recipients] + level, n_edges).astype(np.int64)
    node_index = np.repeat(np.arange(len(bound)), bound + 1)
    cumulative = counts.cumsum()
    level = np.arange(len(node_index)) - offsets[node_index]
    degree_with_loop = cumulative[offsets + bound][node_index] - cumulative + counts
    return {"place": node_index, "level": level, "spare": degree_with_loop - 1 - level}


def _tighten_bounds(block: Arrays, mail: Arrays) -> Arrays:
    slack = _compute_slack(block, mail)
    bound = np.bincount(slack["place"][slack["spare"] >= 0]) - 1
    decreased = bound < _get_local_bounds(block, mail)
    return {
        "src": block["node"],
        "degree": block["degree"],
        "bound": bound,
        "fell": decreased,
    }


def _send_bounds(block: Arrays, bound: np.ndarray) -> Addressed:
    """Send bounds to neighbours (``n_ties`` is 0), and pre-aggregated counts per bound to hubs."""
    recipients, messages = told(block, bound=bound)
    hub_keys = block["hub"] * _MAX_LEVELS + bound[block["src"][block["to_hub"]]]
    unique_keys, n_edges = np.unique(hub_keys, return_counts=True)
    (hub, level), zeros = np.divmod(unique_keys, _MAX_LEVELS), np.zeros_like(recipients)
    hub_counts = {"hub": np.r_[zeros, hub], "n_ties": np.r_[zeros, n_edges]}
    return np.r_[recipients, hub], {
        "bound": np.r_[messages["bound"], level],
        **hub_counts,
    }


def _send_degree_bounds(deepest: int, block: Arrays) -> Addressed:
    return _send_bounds(block, np.minimum(block["degree"], deepest))


def _send_stored_bounds(block: Arrays, state: Arrays) -> Addressed:
    return _send_bounds(block, state["bound"][state["src"].argsort()])


def _send_tightened_bounds(block: Arrays, mail: Arrays) -> Addressed:
    return _send_bounds(block, _tighten_bounds(block, mail)["bound"])


def _initial_peeling_rows(block: Arrays, heard: Arrays) -> Arrays:
    slack = _compute_slack(block, heard)
    return taken(
        {"src": block["node"][slack.pop("place")], **slack}, slack["level"] > 1
    )


def _compute_block_bounds(edges: Snapshot) -> tuple[DataFrame, Snapshot | None]:
    """Return ``(src, degree, bound)`` and the initial peeling state (None if bounds converged)."""
    blocks = Blocks.holding(edges.rows.sparkSession, edges.count)
    hubs = edges.figures["hubs"]
    schema = "src bigint, degree bigint, bound bigint, fell boolean"

    def build_block(local_edges: Arrays) -> Arrays:
        block = blocks.neighbourhood(hubs, local_edges)
        degree_with_loop = block.pop("n_ties")
        return block | {"degree": degree_with_loop[degree_with_loop > 0] - 1}

    with blocks.laid_out(build_block, blocks.deal_ties(edges.rows, hubs)) as layout:
        # A k-core has more than k * k rows in the symmetrized edge list.
        messages = blocks.send(
            partial(_send_degree_bounds, math.isqrt(edges.count)), layout
        )
        for _ in range(_BLOCK_PASSES):
            for _ in range(_STEPS_PER_PASS):
                messages = blocks.send(_send_tightened_bounds, layout, messages)
            bounds = blocks.rows(_tighten_bounds, schema, layout, messages)
            state = create_snapshot(bounds, is_busy=F.bool_or("fell")).temporary()
            if not state.figures["is_busy"]:
                return state.rows, None
            stored_bounds = blocks.deal(state.rows.select("src", "bound"), "src")
            messages = blocks.send(_send_stored_bounds, layout, stored_bounds)
        active = blocks.rows(
            _initial_peeling_rows,
            "src bigint, level bigint, spare bigint",
            layout,
            messages,
        )
        return state.rows, _snapshot_peeling_state(
            active.withColumn("is_told", F.lit(False))
        )


def _snapshot_peeling_state(df: DataFrame) -> Snapshot:
    """Snapshot ``(src, level, spare, is_told)``, recording levels with unpropagated removals.

    ``spare`` is the slack: how many neighbours a node can lose and still remain in the level.
    """
    pending_level = F.expr("if(spare < 0 AND NOT is_told, level, NULL)")
    return create_snapshot(df, live_levels=F.collect_set(pending_level))


def _peel(edges: PrepartitionedTable, active: DataFrame) -> DataFrame:
    """Run several peeling steps; in each, all nodes removed so far notify their neighbours.

    Only their messages are reshuffled and re-aggregated; all steps reuse one shuffle of ``active``.
    """
    join_keys = ["src", "level"]
    slack = active.select(*join_keys, "spare").dropna()
    removed = slack.filter("spare < 0")
    for _ in range(_STEPS_PER_PASS):
        decrements = (
            edges.join(removed.select(*join_keys))
            .groupBy("dst", "level")
            .agg(F.count("*"), F.expr("bool_or(src = dst)"))
            .toDF(*join_keys, "lost", "is_told")
            .hint("shuffle_hash")
        )
        removed = slack.join(decrements, join_keys).filter("lost > spare")
    return slack.join(decrements, join_keys, "left").selectExpr(
        *join_keys, "spare - nvl(lost, 0) AS spare", "nvl(is_told, false) AS is_told"
    )


def _cascade_removals(edges: PrepartitionedTable, active: DataFrame) -> DataFrame:
    """Mark as removed every node connected to a removed node by a path of zero-slack nodes."""
    node_level_key = (F.col("src") * _MAX_LEVELS + F.col("level")).alias("node")
    no_slack = materialize(active.filter("spare <= 0").select("*", node_level_key))
    node_keys = no_slack.select("src", "level", "node")
    neighbours = edges.join(node_keys).selectExpr(
        "dst AS src", "level", "node AS origin"
    )
    arcs = lookup_join(neighbours, node_keys, ["src", "level"]).selectExpr(
        "origin AS src", "node AS dst"
    )
    labelled = no_slack.join(connected_components(materialize(arcs)), "node")
    updated = with_group_aggregates(labelled, "label", least_spare=F.min("spare"))
    updated = updated.withColumn("spare", F.col("least_spare")).select(*active.columns)
    return materialize(active.filter("spare > 0").union(updated))


def _find_removed_levels(edges: PrepartitionedTable, state: Snapshot) -> DataFrame:
    """Return ``(src, level)`` for each level up to a node's bound whose core excludes the node."""
    while True:
        if not state.figures["live_levels"]:
            return state.temporary().rows.filter("is_told").select("src", "level")
        is_active_level = F.col("level").isin(state.figures["live_levels"])
        active = state.rows.filter(is_active_level & ~F.col("is_told"))
        with temporary_tables():
            peeled = _peel(edges, _cascade_removals(edges, active))
            previous, state = state, _snapshot_peeling_state(
                peeled.union(state.rows.filter("is_told"))
            )
        previous.discard()


def core_numbers(network: Network) -> DataFrame:
    """Return ``(node, n_neighbours, core_number)``, treating the network as undirected."""
    pairs = create_snapshot(orient_arcs_ascending(network.arcs).distinct())
    endpoints = pairs.rows.select(F.explode(F.array("src", "dst")).alias("node")).union(
        network.nodes
    )
    self_loops = endpoints.groupBy("node").count().select("node", "node", "count")
    edges = (
        symmetrize_arcs(pairs.rows)
        .selectExpr("src", "dst", "0L AS n_ties")
        .union(self_loops)
    )
    is_hub = F.col("n_ties") > hub_limit()
    edges = create_snapshot(edges, hubs=F.collect_set(F.when(is_hub, F.col("src"))))
    pairs.discard()
    bounds, state = _compute_block_bounds(edges)
    if state:
        with PrepartitionedTable(edges.rows.drop("n_ties"), "src") as partitioned_edges:
            removed = _find_removed_levels(partitioned_edges, state)
        bounds = bounds.join(
            removed.groupBy("src").agg(F.min("level").alias("k")), "src", "left"
        )
        bounds = bounds.withColumn("bound", F.expr("coalesce(k - 1, bound)"))
    edges.discard()
    return bounds.selectExpr(
        "src AS node", "degree AS n_neighbours", "int(bound) AS core_number"
    )
