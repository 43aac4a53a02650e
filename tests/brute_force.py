"""Brute-force reference implementations of graph algorithms on ``(citing, cited)`` pairs."""

import math
from collections import Counter, defaultdict

import numpy as np

Links = set[tuple[str, str]]


def prune(links: Links) -> Links:
    in_degree = Counter(cited for _, cited in links)
    citing_ids = {uid for uid, _ in links}
    return {
        (uid, cited)
        for uid, cited in links
        if cited in citing_ids or in_degree[cited] > 1
    }


def compute_removal_passes(links: Links) -> dict[tuple[str, str], int | None]:
    passes, pass_number = dict.fromkeys(links), 0
    while removed := links - prune(links):
        pass_number += 1
        passes |= dict.fromkeys(removed, pass_number)
        links = links - removed
    return passes


def build_adjacency_sets(links: Links) -> dict[str, set[str]]:
    adjacency = {node: set() for link in links for node in link}
    for uid, cited in links:
        if uid != cited:
            adjacency[uid].add(cited)
            adjacency[cited].add(uid)
    return adjacency


def find_reachable(start: str, adjacency: dict[str, set[str]]) -> set[str]:
    visited, frontier = {start}, [start]
    while frontier:
        unvisited = adjacency[frontier.pop()] - visited
        visited |= unvisited
        frontier += unvisited
    return visited


def find_connected_components(links: Links) -> dict[str, tuple[str, int]]:
    """Map each node to the minimum id and size of its connected component."""
    adjacency = build_adjacency_sets(links)
    components = {}
    for node in adjacency:
        if node not in components:
            component = find_reachable(node, adjacency)
            components |= dict.fromkeys(component, (min(component), len(component)))
    return components


def find_strongly_connected_components(links: Links) -> dict[str, tuple[str, int]]:
    successors, components = defaultdict(set), {}
    for uid, cited in links:
        successors[uid].add(cited)
    for node in successors.keys() & {cited for _, cited in links}:
        if node not in components:
            predecessors = defaultdict(set)
            for uid in find_reachable(node, successors):
                for cited in successors[uid]:
                    predecessors[cited].add(uid)
            if len(component := find_reachable(node, predecessors)) > 1:
                components |= dict.fromkeys(component, (min(component), len(component)))
    return components


def compute_core_numbers(links: Links) -> dict[str, int]:
    adjacency = build_adjacency_sets(links)
    core, core_numbers, k = set(adjacency), {}, 1
    while core:
        while low_degree_nodes := {
            node for node in core if len(adjacency[node] & core) < k
        }:
            core -= low_degree_nodes
        core_numbers |= dict.fromkeys(core, k)
        k += 1
    return core_numbers


def compute_pagerank(
    links: list | Links, teleport_weights: dict[str, float] | None = None
) -> dict[str, float]:
    """Compute PageRank by power iteration, weighting each link by how often it is listed."""
    teleport_weights = teleport_weights or {
        node: 1.0 for link in links for node in link
    }
    node_index = {node: i for i, node in enumerate(teleport_weights)}
    src, dst = (
        np.array([(node_index[uid], node_index[cited]) for uid, cited in links], int)
        .reshape(-1, 2)
        .T
    )
    teleport_probs = np.array(list(teleport_weights.values())) / sum(
        teleport_weights.values()
    )
    ranks = teleport_probs
    out_degree = np.bincount(src)
    for _ in range(300):
        contributions = np.bincount(
            dst, 0.85 * ranks[src] / out_degree[src], len(teleport_probs)
        )
        ranks = contributions + (1 - contributions.sum()) * teleport_probs
    return dict(zip(teleport_weights, ranks))


def compute_modularity(links: Links, assignments: dict[str, object]) -> float:
    edges = {frozenset(link) for link in links if link[0] != link[1]}
    n_intra_cluster = sum(
        len({assignments[node] for node in edge}) == 1 for edge in edges
    )
    volumes = Counter(assignments[node] for edge in edges for node in edge)
    return n_intra_cluster / len(edges) - sum(
        (n / (2 * len(edges))) ** 2 for n in volumes.values()
    )


def compute_code_length(links: Links, paths: dict[str, tuple]) -> float:
    """Evaluate the hierarchical map equation, in bits per step along a citation."""
    flow = compute_pagerank(links)
    out_degree = Counter(uid for uid, _ in links)
    codebooks = defaultdict(Counter)
    for uid, cited in links:
        link_flow = flow[uid] / out_degree[uid]
        src_path = paths[uid]
        dst_path = paths[cited]
        while src_path != dst_path[: len(src_path)]:
            codebooks[src_path]["exit"] += link_flow
            src_path = src_path[:-1]
        for depth in range(len(src_path), len(dst_path)):
            codebooks[dst_path[:depth]][dst_path[: depth + 1]] += link_flow
        codebooks[dst_path][cited] += link_flow
    bits = 0.0
    for codebook in codebooks.values():
        total = codebook.total()
        bits -= sum(rate * math.log2(rate / total) for rate in codebook.values())
    return bits / sum(flow[uid] for uid in out_degree)


def is_valid_tree(paths: list[str]) -> bool:
    """Check that each split has two or more positive child ids and that no path extends another."""
    leaves = {tuple(map(int, path.split(":"))) for path in paths}
    children = defaultdict(set)
    for leaf in leaves:
        for depth in range(1, len(leaf)):
            children[leaf[:depth]].add(leaf[depth])
    return not leaves & children.keys() and all(
        len(child_ids) > 1 and min(child_ids) > 0 for child_ids in children.values()
    )
