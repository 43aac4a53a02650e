"""Clustering quality metrics for the citation network.

``links`` must be deduplicated; ``members`` comes from ``top_clusters`` and ``paths`` from
``node_paths``. Links with an unclustered endpoint are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.cluster_paths import path_depth, common_prefix_depth
from citeloom.functions.columns import most_frequent_value, stack_rows, sum_or_zero
from citeloom.functions.numeric import plogp
from citeloom.operators.links import ENDPOINT_COLUMNS, join_endpoints
from citeloom.plans.joins import lookup_join_all, with_group_aggregates
from citeloom.plans.scratch import materialize_if_needed


def _count_links_by_cluster_pair(links: DataFrame, members: DataFrame) -> DataFrame:
    pairs = join_endpoints(links, members).groupBy("citing_cl_top", "cited_cl_top")
    return pairs.agg(F.count("*").alias("n_links"))


def _is_intra_cluster() -> Column:
    return F.col("citing_cl_top") == F.col("cited_cl_top")


def build_citation_matrix(links: DataFrame, members: DataFrame) -> DataFrame:
    """Count links per top-level cluster pair, with their share of the citing cluster's links."""
    pair_counts = _count_links_by_cluster_pair(links, members)
    totals = with_group_aggregates(pair_counts, "citing_cl_top", n_out=F.sum("n_links"))
    return totals.selectExpr(*pair_counts.columns, "n_links / n_out AS out_share")


def compute_cohesion(links: DataFrame, members: DataFrame) -> DataFrame:
    """Compute internal, outgoing and incoming link counts and conductance per top-level cluster."""
    endpoints = stack_rows(
        {"cl_top": "citing_cl_top", "cites": F.lit(True)},
        {"cl_top": "cited_cl_top", "cites": F.lit(False)},
    )
    is_citing = F.col("cites")
    cluster_stats = materialize_if_needed(
        _count_links_by_cluster_pair(links, members)
        .select("*", endpoints)
        .groupBy("cl_top")
        .agg(
            sum_or_zero("n_links", is_citing & _is_intra_cluster()).alias("n_inner"),
            sum_or_zero("n_links", is_citing & ~_is_intra_cluster()).alias("n_out"),
            sum_or_zero("n_links", ~is_citing & ~_is_intra_cluster()).alias("n_in"),
        )
    )
    cut = F.col("n_out") + F.col("n_in")
    volume = 2 * F.col("n_inner") + cut
    complement_volume = cluster_stats.select(F.sum(volume)).scalar() - volume
    return cluster_stats.withColumn(
        "conductance", F.try_divide(cut, F.least(volume, complement_volume))
    )


def compute_code_length(links: DataFrame, members: DataFrame) -> DataFrame:
    """Score the top-level clustering by the undirected map equation (in bits) and by modularity.

    Entropy terms are summed over raw counts and normalised afterwards, so the total link count
    is not needed up front and a single pass is enough.
    """
    cluster_stats = (
        join_endpoints(links, members)
        .select(
            stack_rows(
                {"work": "uid", "cl_top": "citing_cl_top"},
                {"work": "cited_uid", "cl_top": "cited_cl_top"},
            ),
            (~_is_intra_cluster()).alias("crosses"),
        )
        .groupBy("cl_top", "work")
        .agg(F.count("*").alias("degree"), F.count_if("crosses").alias("cut"))
        .groupBy("cl_top")
        .agg(
            F.sum("degree").alias("volume"),
            F.sum("cut").alias("cut"),
            F.sum(plogp("degree")).alias("node_terms"),
        )
    )
    volume, cut = F.col("volume"), F.col("cut")
    total_volume = F.sum(volume)

    def normalize_plogp_sum(terms: Column, counts: Column) -> Column:
        return (F.sum(terms) - F.sum(counts) * F.log2(total_volume)) / total_volume

    node_bits = -normalize_plogp_sum(F.col("node_terms"), volume)
    cluster_bits = normalize_plogp_sum(
        plogp(volume + cut), volume + cut
    ) - 2 * normalize_plogp_sum(plogp(cut), cut)
    return cluster_stats.agg(
        (sum_or_zero(volume) / 2).cast("bigint").alias("n_links"),
        F.count("*").alias("n_clusters"),
        node_bits.alias("one_level_bits"),
        (plogp(F.sum(cut) / total_volume) + cluster_bits + node_bits).alias(
            "two_level_bits"
        ),
        (1 - F.sum(cut) / total_volume - F.sum(volume**2) / total_volume**2).alias(
            "modularity"
        ),
    )


def compute_tree_distances(links: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute the common prefix depth and tree distance between each link's endpoints."""
    depth_sum = path_depth("citing_cl") + path_depth("cited_cl")
    return (
        join_endpoints(links, paths.select("uid", "cl"))
        .withColumn("shared_levels", common_prefix_depth("citing_cl", "cited_cl"))
        .withColumn("tree_distance", depth_sum - 2 * F.col("shared_levels"))
        .select(*ENDPOINT_COLUMNS, "shared_levels", "tree_distance")
    )


def assign_unclustered(
    neighbours: DataFrame, papers: DataFrame, members: DataFrame
) -> DataFrame:
    """Assign each unclustered paper to the most common cluster among its neighbours, if any."""
    unclustered = materialize_if_needed(
        papers.select("uid").join(members, "uid", "left_anti")
    )
    neighbour_clusters = members.withColumnRenamed("uid", "neighbour")
    votes = (
        lookup_join_all(
            neighbours, [(unclustered, "uid"), (neighbour_clusters, "neighbour")]
        )
        .groupBy("uid", "cl_top")
        .count()
        .groupBy("uid")
        .agg(
            F.sum("count").alias("n_neighbours"),
            most_frequent_value("cl_top", "count").alias("cl_top"),
            F.max("count").alias("n_votes"),
        )
    )
    return unclustered.join(votes, "uid", "left").fillna(0, ["n_neighbours", "n_votes"])
