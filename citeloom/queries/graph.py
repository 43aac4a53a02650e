"""Queries that run iterative graph algorithms on the citation network."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.graph import cores, hierarchy, peeling
from citeloom.graph.components import connected_components
from citeloom.graph.cycles import cycle_groups
from citeloom.graph.flow import citation_flow
from citeloom.graph.main_paths import search_path_counts
from citeloom.graph.map_equation import code_length
from citeloom.graph.network import Network
from citeloom.operators.clusters import node_paths, top_clusters
from citeloom.operators.links import (
    distinct_links,
    links_by_citer,
    pruned_links,
    join_endpoints,
)
from citeloom.operators.papers import aggregate_paper_attributes
from citeloom.plans.scratch import compact_tables, materialize
from citeloom.reports.clusters import compare_clusterings
from citeloom.sources.corpus import Corpus


def _load_pruned_network(spark: SparkSession, folder: str) -> Network:
    return Network.from_links(pruned_links(Corpus(spark, folder).citations()))


def _load_network_without_self_links(spark: SparkSession, folder: str) -> Network:
    return Network.from_links(
        links_by_citer(Corpus(spark, folder).citations(), self_links=False)
    )


def node_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the flow (random walk visit probability) of each node in the pruned network.

    This is PageRank with a damping factor of 0.85. The flows sum to 1, and each is within 1% of
    its exact value.
    """
    network = _load_pruned_network(spark, folder)
    return network.named(citation_flow(network)).select("uid", "flow")


@compact_tables()
def flat_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Detect non-overlapping communities in the pruned network (the first clustering step).

    Returns one row per node, with its cluster's minimum node id and size. The clustering optimizes
    modularity, treats links as undirected and is independent of input row order.
    """
    network = _load_pruned_network(spark, folder)
    return network.named_groups(hierarchy.flat_clusters(network), "cluster")


@compact_tables()
def nested_subclusters(spark: SparkSession, folder: str) -> DataFrame:
    """Split large precomputed top-level clusters into subclusters (the second clustering step).

    Returns one row per node in the cluster file, with a new cluster path ``cl``. Clusters with at
    least 100 nodes are split recursively, provided their internal links form communities.
    """
    corpus = Corpus(spark, folder)
    cluster_assignments = materialize(top_clusters(corpus.cluster_rows()))
    network = Network.among(cluster_assignments, distinct_links(corpus.citations()))
    indexed_assignments = cluster_assignments.join(
        network.vertices, "uid"
    ).withColumnRenamed("vertex_no", "node")
    return indexed_assignments.join(
        hierarchy.nested_clusters(network, indexed_assignments), "node"
    ).select("uid", "cl_top", "cl")


@compact_tables()
def clustering_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the detected flat clusters with the precomputed top-level clusters.

    Returns a single row: the number of nodes common to both clusterings, each clustering's cluster
    count over those nodes, the normalized mutual information and the adjusted Rand index.
    """
    network = _load_pruned_network(spark, folder)
    detected_clusters = network.named(hierarchy.flat_clusters(network)).select(
        "uid", "label"
    )
    scores = compare_clusterings(
        detected_clusters, top_clusters(Corpus(spark, folder).cluster_rows())
    )
    return scores.withColumnsRenamed(
        {
            "n_first_clusters": "n_found_clusters",
            "n_second_clusters": "n_delivered_clusters",
        }
    )


@compact_tables()
def hierarchy_code_length(spark: SparkSession, folder: str) -> DataFrame:
    """Score the precomputed hierarchy with the multilevel map equation for directed flow.

    Returns a single row: the code length (bits per step) of a random walk on the pruned network
    without and with the hierarchy, and the relative savings. This code length is the objective
    that ``map_equation_hierarchy`` minimizes.
    """
    network = _load_pruned_network(spark, folder)
    precomputed_paths = node_paths(Corpus(spark, folder).cluster_rows())
    indexed_paths = network.vertices.join(precomputed_paths, "uid").selectExpr(
        "vertex_no AS node", "cl"
    )
    return code_length(network, citation_flow(network), indexed_paths)


def prune_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Prune until convergence and label each link with the iteration that removes it, if any.

    Removing a link can leave the citing work with no outgoing links, which may make it eligible
    for pruning in the next iteration. ``removed_in`` is 1 for links removed by standard
    single-pass pruning and null for links that are never removed.
    """
    return peeling.prune_until_stable(distinct_links(Corpus(spark, folder).citations()))


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weakly connected components of the pruned network.

    Returns one row per node, with its component's minimum node id and size. Use this to
    distinguish the giant component from small disconnected ones.
    """
    network = _load_pruned_network(spark, folder)
    return network.named_groups(
        connected_components(network.arcs, network.nodes), "component"
    )


@compact_tables()
def citation_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of papers that form citation cycles.

    Citations should point back in time, so cycles suggest incorrect ids. Returns one row per node
    in a strongly connected component of at least two nodes, with the component's minimum node id
    and size.
    """
    links = materialize(
        links_by_citer(Corpus(spark, folder).citations(), self_links=False)
    )
    # Nodes with no outgoing links cannot be part of a cycle, so they need no vertex index.
    network = Network.among(links.select("uid").distinct(), links)
    return network.named_groups(cycle_groups(network), "group")


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the k-core decomposition of the citation network.

    ``core_number`` is the largest k such that the work belongs to a subgraph in which every node
    has at least k neighbours. Filtering on a minimum k is a stricter alternative to pruning.
    """
    network = _load_network_without_self_links(spark, folder)
    return network.named(cores.core_numbers(network)).select(
        "uid", "n_neighbours", "core_number"
    )


def main_path_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of source-to-sink paths through each link, for main path analysis.

    Returns one row per link to a paper published in an earlier year. Paths run within this
    subgraph, from a source (no incoming links) to a sink (no outgoing links).
    """
    corpus = Corpus(spark, folder)
    pub_years = (
        aggregate_paper_attributes(corpus.records()).select("uid", "pub_year").dropna()
    )
    links_with_years = join_endpoints(distinct_links(corpus.citations()), pub_years)
    return search_path_counts(
        links_with_years.filter("citing_pub_year > cited_pub_year")
    )
