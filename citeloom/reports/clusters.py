"""Reports on cluster structure and composition.

``members`` comes from ``top_clusters``, ``paths`` from ``node_paths``, ``nodes`` from
``aggregate_node_attributes``, ``papers`` from ``aggregate_paper_attributes`` and ``subjects`` from
``collect_paper_subjects``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.cluster_paths import ancestor_path, path_depth
from citeloom.functions.columns import most_frequent_value, sum_or_zero
from citeloom.functions.numeric import plogp
from citeloom.functions.text import terms
from citeloom.operators.clusters import LARGE_CLUSTER_SIZE, cluster_sizes
from citeloom.plans.joins import lookup_join_all, with_group_aggregates
from citeloom.plans.ranking import top_k_per_group
from citeloom.plans.scratch import materialize_if_needed


def compute_coverage(papers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the papers that have a cluster path, per publication year and overall."""
    yearly_counts = (
        papers.join(nodes, "uid", "left")
        .groupBy("pub_year")
        .agg(F.count("*").alias("n_papers"), F.count_if("has_cl").alias("n_clustered"))
    )
    year_label = F.coalesce(
        F.lpad(F.col("pub_year").cast("string"), 4, "0"), F.lit("unknown")
    )
    return (
        yearly_counts.withColumn("period", F.explode(F.array(year_label, F.lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("n_papers").alias("n_papers"),
            F.sum("n_clustered").alias("n_clustered"),
        )
        .withColumn("clustered_share", F.col("n_clustered") / F.col("n_papers"))
    )


def compute_depth_profile(paths: DataFrame) -> DataFrame:
    """Compute top-level and leaf cluster counts and depth statistics; nodes are the last level."""
    depth = path_depth("cl") + 1
    return paths.agg(
        F.count("*").alias("n_nodes"),
        F.count_distinct(ancestor_path("cl", 1)).alias("n_top_clusters"),
        F.count_distinct("cl").alias("n_bottom_clusters"),
        F.max(depth).alias("max_depth"),
        F.avg(depth).alias("mean_depth"),
        F.stddev_samp(depth).alias("std_depth"),
    )


def large_clusters(members: DataFrame, min_size: int = LARGE_CLUSTER_SIZE) -> DataFrame:
    """Return top-level clusters of at least ``min_size`` nodes, with their share of all nodes."""
    sizes = cluster_sizes(members)
    total_nodes = sizes.select(F.sum("n_nodes")).scalar()
    large_clusters = sizes.filter(F.col("n_nodes") >= min_size)
    return large_clusters.withColumn("node_share", F.col("n_nodes") / total_nodes)


def roll_up_hierarchy(paths: DataFrame) -> DataFrame:
    """Aggregate the node count, child count and total flow of each cluster at every level."""
    level = F.col("tree_level")
    return (
        paths.groupBy(F.col("cl").alias("path"))
        .agg(F.count("*").alias("n_nodes"), sum_or_zero("flow").alias("flow"))
        .withColumn("tree_level", F.explode(F.sequence(F.lit(1), path_depth("path"))))
        .withColumn(
            "branch",
            F.when(level < path_depth("path"), ancestor_path("path", level + 1)),
        )
        .groupBy(
            ancestor_path("path", level).alias("cl"),
            level,
            F.when(level > 1, ancestor_path("path", level - 1)).alias("parent_cl"),
        )
        .agg(
            F.sum("n_nodes").alias("n_nodes"),
            F.count_distinct("branch").alias("n_children"),
            F.sum("flow").alias("total_flow"),
        )
    )


def get_top_papers(papers: DataFrame, nodes: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` papers by flow in each top-level cluster."""
    candidates = papers.join(nodes.dropna(subset=["cl_top", "flow"]), "uid")
    top_papers = top_k_per_group(candidates, "cl_top", [F.desc("flow"), "uid"], k)
    return top_papers.select("cl_top", "place", "uid", "flow", "title")


def summarize_clusters(members: DataFrame, papers: DataFrame) -> DataFrame:
    """Return each top-level cluster's size, publication year range and most frequent journal."""
    return (
        members.join(papers.withColumn("is_paper", F.lit(True)), "uid", "left")
        .groupBy("cl_top", "journal")
        .agg(
            F.count("*").alias("n_nodes"),
            F.count("is_paper").alias("n_papers"),
            F.min("pub_year").alias("first_year"),
            F.max("pub_year").alias("last_year"),
        )
        .groupBy("cl_top")
        .agg(
            F.sum("n_nodes").alias("n_nodes"),
            F.sum("n_papers").alias("n_papers"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.count("journal").alias("n_journals"),
            most_frequent_value("journal", "n_papers").alias("top_journal"),
        )
    )


def compute_subject_mix(members: DataFrame, subjects: DataFrame) -> DataFrame:
    """Weight subjects per top-level cluster, splitting each paper evenly across its subjects."""
    subject_weights = materialize_if_needed(
        members.join(subjects, "uid")
        .select(
            "cl_top",
            F.size("subjects").alias("k"),
            F.explode("subjects").alias("subject"),
        )
        .groupBy("cl_top", "subject")
        .agg(F.count("*").alias("n_papers"), F.sum(1 / F.col("k")).alias("weight"))
    )
    totals = [
        (
            materialize_if_needed(
                subject_weights.groupBy(key).agg(F.sum("weight").alias(f"{key}_weight"))
            ),
            key,
        )
        for key in ("cl_top", "subject")
    ]
    return lookup_join_all(subject_weights, totals).selectExpr(
        *subject_weights.columns,
        "weight / cl_top_weight AS cluster_share",
        "weight / subject_weight AS subject_share",
    )


def get_top_title_terms(members: DataFrame, papers: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most representative title terms of each top-level cluster.

    A term must appear in at least two of the cluster's papers. Its score is its document frequency
    in the cluster times the cluster's share of its document frequency across all clusters.
    """
    term_counts = (
        members.join(papers, "uid")
        .select("cl_top", F.explode(terms("title")).alias("term"))
        .groupBy("cl_top", "term")
        .agg(F.count("*").alias("n_papers"))
    )
    scored_terms = (
        with_group_aggregates(term_counts, "term", everywhere=F.sum("n_papers"))
        .filter(F.col("n_papers") > 1)
        .withColumn("score", F.expr("double(n_papers) * n_papers / everywhere"))
    )
    top_terms = top_k_per_group(scored_terms, "cl_top", [F.desc("score"), "term"], k)
    return top_terms.select("cl_top", "place", "term", "n_papers", "score")


def compare_clusterings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Measure the agreement between two ``(uid, label)`` clusterings on their common nodes.

    Normalised mutual information and the adjusted Rand index are 1 for identical clusterings and
    near 0 for independent ones; they are null when both clusterings are trivial.
    """
    contingency = (
        first.toDF("uid", "a")
        .join(second.toDF("uid", "b"), "uid")
        .groupBy("a", "b")
        .count()
    )
    # A single cube yields the contingency table's cell counts, both marginals and the grand total.
    sizes = contingency.cube("a", "b").agg(
        F.sum("count").alias("n"), F.grouping_id().alias("kind")
    )
    grouping_counts = [
        F.when(F.col("kind") == grouping_id, F.col("n")) for grouping_id in range(4)
    ]
    cell_terms, a_terms, b_terms, all_terms = (F.sum(plogp(n)) for n in grouping_counts)
    cell_pairs, a_pairs, b_pairs, all_pairs = (
        F.sum(n / 2 * (n - 1)) for n in grouping_counts
    )
    mutual_information = cell_terms + all_terms - a_terms - b_terms
    mean_entropy = all_terms - (a_terms + b_terms) / 2
    expected_index = F.try_divide(a_pairs * b_pairs, all_pairs)
    max_index = (a_pairs + b_pairs) / 2
    return sizes.agg(
        sum_or_zero(grouping_counts[3]).alias("n_nodes"),
        F.count(grouping_counts[1]).alias("n_first_clusters"),
        F.count(grouping_counts[2]).alias("n_second_clusters"),
        F.try_divide(mutual_information, mean_entropy).alias("mutual_information"),
        F.try_divide(cell_pairs - expected_index, max_index - expected_index).alias(
            "rand_index"
        ),
    )
