"""Strongly connected components: groups of mutually reachable nodes.

Nodes in one component have the same ancestors and the same descendants. Each node computes a few
min-hashes of both sets, and arcs between nodes that differ in any of them are removed. If an
ancestor min-hash equals the corresponding descendant min-hash, the node lies on a cycle with the
node that produced that hash, and its component is resolved. Each pass leaves a small unresolved
subgraph for the next.
"""

import functools
import math
import random

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.columns import stack_rows
from citeloom.graph.blocks import Addressed, Arrays, Blocks, hub_limit, outgoing, taken
from citeloom.graph.network import Network, filter_same_label_arcs
from citeloom.plans.joins import lookup_join, lookup_join_all
from citeloom.plans.scratch import (
    Snapshot,
    materialize_if_needed,
    create_snapshot,
    materialize,
    temporary_tables,
)

_HASH_COLUMNS = ("hash_1", "hash_2", "hash_3", "hash_4")
_STEPS_PER_BATCH = 6
# Pointer jumping costs extra joins, so it starts only once paths are known to be this long.
_LONG_PATH_THRESHOLD = 48
_TRIM_RATIO_THRESHOLD = 0.9


def _trim(arcs: Snapshot) -> Snapshot:
    """Repeatedly drop source and sink nodes until an iteration removes few arcs."""
    endpoints = stack_rows(
        {"node": "src", "cites": F.lit(True)}, {"node": "dst", "cites": F.lit(False)}
    )
    is_internal = F.bool_or("cites") & ~F.bool_and("cites")
    while arcs.count:
        internal_nodes = (
            arcs.rows.select(endpoints).groupBy("node").agg(is_internal.alias("label"))
        )
        with temporary_tables():
            internal_nodes = materialize_if_needed(
                internal_nodes.filter("label").select("node")
            )
            lookups = [
                (internal_nodes.toDF(endpoint), endpoint) for endpoint in ("src", "dst")
            ]
            previous, arcs = arcs, _snapshot_arcs(
                lookup_join_all(arcs.rows, lookups).select("src", "dst")
            )
        previous.discard()
        if arcs.count > _TRIM_RATIO_THRESHOLD * previous.count:
            break
    return arcs


def _snapshot_arcs(arcs: DataFrame) -> Snapshot:
    return create_snapshot(arcs, last_node=F.max(F.greatest("src", "dst")))


def _split_hubs(arcs: Snapshot, hub_col: str, other_col: str) -> Snapshot:
    """Reduce skew by routing hub arcs through new relay nodes, without adding or breaking cycles."""
    hubs = dict(
        arcs.rows.groupBy(hub_col)
        .count()
        .filter(F.col("count") > hub_limit())
        .collect()
    )
    if not hubs:
        return arcs
    n_relays = math.ceil(max(hubs.values()) / hub_limit())
    is_hub = F.col(hub_col).isin(list(hubs))
    first_relay = (
        arcs.figures["last_node"]
        + F.array_position(F.lit(list(hubs)), F.col(hub_col)) * n_relays
    )
    relay = first_relay + F.pmod(F.xxhash64(other_col), F.lit(n_relays))
    relay_arcs = [
        arcs.rows.filter(is_hub).withColumn(endpoint, relay)
        for endpoint in (hub_col, other_col)
    ]
    rerouted = _snapshot_arcs(
        arcs.rows.filter(~is_hub).union(relay_arcs[0]).union(relay_arcs[1].distinct())
    )
    arcs.discard()
    return rerouted


def _node_hash_columns(pass_no: int, max_node_id: int) -> list[Column]:
    """Build random, collision-free node hashes with about the same bit width as the node ids.

    All hashes are negative, so 0 can serve as the "no hash" sentinel when taking minima.
    """
    rng = random.Random(pass_no)
    n_bits = max_node_id.bit_length() + 1
    hashes = []
    for name in _HASH_COLUMNS:
        value = F.abs("src")
        for _ in range(2):
            multiplier = rng.randrange(1, 2 ** (62 - n_bits), 2)
            offset = rng.randrange(2**n_bits)
            value = (value * multiplier + offset) % 2**n_bits
            value = value.bitwiseXOR(F.shiftright(value, n_bits // 2))
        hashes.append((-1 - value).alias(name))
    return hashes


def _update_min_hashes(df: DataFrame, was_new: Column) -> DataFrame:
    """Take the minimum of each hash and its ``heard_NAME``, flagging nodes with updates to send."""
    minima = [F.least(name, f"heard_{name}") for name in _HASH_COLUMNS]
    return df.select(
        "src",
        *[value.alias(name) for name, value in zip(_HASH_COLUMNS, minima)],
        (was_new | (F.array(*minima) != F.array(*_HASH_COLUMNS))).alias("is_new"),
    )


def _compute_block_minima(
    block: Arrays, stored: Arrays, mail: Arrays | None
) -> tuple[Arrays, Arrays, Arrays]:
    """Return a block's min-hashes, those not yet saved, and those updated in this step.

    At the start of a batch ``mail`` is None, and all hashes of ``is_new`` nodes count as updated.
    """
    stored = taken(stored, stored["src"].argsort())
    minima, unsaved, updates = {}, {}, {}
    if mail is not None:
        node_index = np.searchsorted(block["node"], mail["src"])
        is_retained = mail["is_new"] == 0
    for name in _HASH_COLUMNS:
        minima[name], previous = stored[name].copy(), stored[name].copy()
        if mail is None:
            previous[stored["is_new"]] = 0
        else:
            np.minimum.at(previous, node_index[is_retained], mail[name][is_retained])
            np.minimum.at(minima[name], node_index, mail[name])
        unsaved[name] = minima[name] * (minima[name] < stored[name])
        updates[name] = minima[name] * (minima[name] < previous)
    return minima, unsaved, updates


def _send_min_hashes(
    block: Arrays, stored: Arrays, mail: Arrays | None = None
) -> Addressed:
    """Send each target the minimum of the updated hashes, and carry over unsaved local minima."""
    _, unsaved, updates = _compute_block_minima(block, stored, mail)
    messages = {"src": np.r_[block["node"], block["target"]]}
    messages["is_new"] = np.arange(len(messages["src"])) >= len(block["node"])
    for name in _HASH_COLUMNS:
        target_minima = np.zeros_like(block["target"])
        np.minimum.at(target_minima, block["dst"], updates[name][block["src"]])
        messages[name] = np.r_[unsaved[name], target_minima]
    messages = taken(
        messages, np.any([messages[name] for name in _HASH_COLUMNS], axis=0)
    )
    return messages["src"], messages


def _next_state(block: Arrays, stored: Arrays, mail: Arrays) -> Arrays:
    minima, _, updates = _compute_block_minima(block, stored, mail)
    return {
        "src": block["node"],
        **minima,
        "is_new": np.any(list(updates.values()), axis=0),
    }


def _propagate_hashes(state: DataFrame, blocks: Blocks, layout: DataFrame) -> DataFrame:
    """Propagate hashes several hops, forwarding only those that have just lowered a minimum."""
    block_state = blocks.deal(state, "src")
    messages = blocks.send(_send_min_hashes, layout, block_state)
    for _ in range(_STEPS_PER_BATCH - 1):
        messages = blocks.send(_send_min_hashes, layout, block_state, messages)
    return blocks.rows(_next_state, state.schema.toDDL(), layout, block_state, messages)


def _pointer_jump(state: DataFrame, node_hashes: list[Column]) -> DataFrame:
    """Adopt the minimum of the node that produced each hash, traversing a chain in log n jumps."""
    state = state.withColumn("is_forward", F.col("src") > 0)
    lookups = []
    for name, node_hash in zip(_HASH_COLUMNS, node_hashes):
        lookup = state.select("is_forward", node_hash, name)
        lookups.append(
            (lookup.toDF("is_forward", name, f"heard_{name}"), ["is_forward", name])
        )
    return _update_min_hashes(lookup_join_all(state, lookups), was_new=F.col("is_new"))


def _compute_min_hashes(
    arcs: DataFrame, n_arcs: int, node_hashes: list[Column]
) -> Snapshot:
    """Compute the min-hashes of each node ``src`` over all nodes that can reach it."""
    nodes = arcs.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    state = create_snapshot(
        nodes.select("src", *node_hashes, F.lit(True).alias("is_new")),
        news=F.count("*"),
    )
    blocks = Blocks.holding(arcs.sparkSession, n_arcs)
    distance = 0
    with blocks.laid_out(
        lambda local_nodes, local_arcs: outgoing(local_nodes["src"], local_arcs),
        blocks.deal(state.rows.select("src"), "src"),
        blocks.deal(arcs, "src"),
    ) as layout:
        while state.figures["news"]:
            with temporary_tables():
                df = (
                    materialize(_pointer_jump(state.rows, node_hashes))
                    if distance >= _LONG_PATH_THRESHOLD
                    else state.rows
                )
                df = _propagate_hashes(df, blocks, layout)
                previous, state = state, create_snapshot(df, news=F.count_if("is_new"))
            previous.discard()
            distance += _STEPS_PER_BATCH
    return state


def _reachability_signatures(arcs: Snapshot, node_hashes: list[Column]) -> DataFrame:
    """Return ``(node, above, below)``: the min-hashes of each node's ancestors and descendants."""
    # Process both directions at once: node -n represents n in the reversed graph.
    combined_arcs = arcs.rows.select(
        stack_rows(
            {"src": "src", "dst": "dst"}, {"src": -F.col("dst"), "dst": -F.col("src")}
        )
    )
    minima = _compute_min_hashes(combined_arcs, 2 * arcs.count, node_hashes)
    ancestor_hashes, descendant_hashes = (
        minima.rows.filter(condition).select(
            F.abs("src").alias("node"), F.array(*_HASH_COLUMNS).alias(name)
        )
        for name, condition in (
            ("above", F.col("src") > 0),
            ("below", F.col("src") < 0),
        )
    )
    signatures = materialize(ancestor_hashes.join(descendant_hashes, "node"))
    minima.discard()
    return signatures


def cycle_groups(network: Network) -> DataFrame:
    """Return ``(node, label)`` for nodes in strongly connected components of size two or more."""
    arcs = _trim(_snapshot_arcs(network.arcs.filter(F.col("src") != F.col("dst"))))
    is_original_node = F.col("node") <= F.lit(arcs.figures["last_node"])
    arcs = _split_hubs(_split_hubs(arcs, "src", "dst"), "dst", "src")
    resolved = [
        network.nodes.select("node", F.array(F.col("node")).alias("label")).limit(0)
    ]
    while arcs.count:
        pass_no = len(resolved)
        matching_hashes = F.zip_with("above", "below", lambda a, b: F.when(a == b, a))
        node_hashes = _node_hash_columns(pass_no, arcs.figures["last_node"])
        nodes = _reachability_signatures(arcs, node_hashes).withColumn(
            "agreed", matching_hashes
        )
        is_resolved = F.exists("agreed", lambda value: value.isNotNull())
        label = F.array_append("agreed", F.lit(pass_no).cast("bigint")).alias("label")
        resolved.append(nodes.filter(is_resolved).select("node", label))
        # A signature hash collision is harmless: the arc is just retained until a later pass.
        unresolved = nodes.filter(~is_resolved).select(
            "node", F.xxhash64("above", "below").alias("label")
        )
        previous = arcs
        arcs = _trim(create_snapshot(filter_same_label_arcs(arcs.rows, unresolved)))
        previous.discard()
    labels = functools.reduce(DataFrame.union, resolved).filter(is_original_node)
    components = labels.groupBy("label").count().filter(F.col("count") > 1)
    return lookup_join(labels, components, "label").select("node", "label")
