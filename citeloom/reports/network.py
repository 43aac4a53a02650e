"""Reports on citation network structure and the effects of pruning.

``links`` contains deduplicated links, ``papers`` is the output of ``aggregate_paper_attributes``
and ``nodes`` is the output of ``aggregate_node_attributes``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.columns import stack_rows, sum_or_zero
from citeloom.operators.links import (
    ENDPOINT_COLUMNS,
    degrees,
    retained_ids,
    survives_prune,
    join_endpoints,
)
from citeloom.operators.overlap import overlapping_sets
from citeloom.plans.joins import lookup_join
from citeloom.plans.scratch import materialize_if_needed

_STAGES = ("full", "pruned", "clustered")


def _with_membership_flag(
    df: DataFrame, lookup_df: DataFrame, flag_column: str
) -> DataFrame:
    """Flag whether each ``uid`` is in ``lookup_df``. Both inputs must be unique on ``uid``."""
    flags = lookup_df.select("uid", F.lit(True).alias(flag_column))
    return df.join(flags, "uid", "left").fillna(False, flag_column)


def compute_node_degrees(links: DataFrame) -> DataFrame:
    """Compute each node's degrees and flag whether its incoming citations survive pruning."""
    return degrees(links).withColumn("is_kept", survives_prune())


def compute_degree_distribution(links: DataFrame) -> DataFrame:
    """Count the nodes with exactly, and with at least, each in-degree and out-degree.

    The window functions run over the histogram, which has fewer than ``2 * sqrt(links)`` rows.
    """
    degree_rows = stack_rows(
        {"direction": F.lit("in"), "degree": "in_degree"},
        {"direction": F.lit("out"), "degree": "out_degree"},
    )
    window = Window.partitionBy("direction")
    return (
        degrees(links)
        .select(degree_rows)
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("n_nodes"))
        .withColumn(
            "n_at_least", F.sum("n_nodes").over(window.orderBy(F.desc("degree")))
        )
        .withColumn(
            "share_at_least", F.col("n_at_least") / F.sum("n_nodes").over(window)
        )
    )


def find_removed_nodes(links: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the nodes removed by pruning, with the reason and a ``has_record`` flag."""
    links = materialize_if_needed(links)
    node_degrees = materialize_if_needed(degrees(links))
    pruned_ids = node_degrees.filter(~survives_prune()).select(
        F.col("uid").alias("cited_uid")
    )
    removed_links = materialize_if_needed(lookup_join(links, pruned_ids, "cited_uid"))
    cited_once = removed_links.selectExpr(
        "cited_uid AS uid", "'cited_once' AS reason", "uid AS cited_by"
    )
    isolated_nodes = (
        node_degrees.join(removed_links.groupBy("uid").count(), "uid")
        .filter((F.col("in_degree") == 0) & (F.col("out_degree") == F.col("count")))
        .selectExpr("uid", "'lost_all_links'", "NULL")
    )
    return _with_membership_flag(cited_once.union(isolated_nodes), papers, "has_record")


def find_nodes_without_record(
    links: DataFrame, papers: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the linked nodes that have no paper record, with their degrees."""
    unmatched_nodes = degrees(links).join(papers, "uid", "left_anti")
    return _with_membership_flag(unmatched_nodes, nodes, "in_cluster_file")


def _build_stage_aggregates(stage: str) -> dict[str, Column]:
    in_degree = F.col(f"{stage}_in")
    out_degree = F.col(f"{stage}_out")
    return {
        "stage": F.lit(stage),
        "n_links": sum_or_zero(in_degree),
        "n_nodes": F.count_if(in_degree + out_degree > 0),
        "n_citing": F.count_if(out_degree > 0),
        "n_cited": F.count_if(in_degree > 0),
        "n_self_links": sum_or_zero(f"{stage}_self"),
        "max_in_degree": F.coalesce(F.max(in_degree), F.lit(0)),
        "max_out_degree": F.coalesce(F.max(out_degree), F.lit(0)),
    }


def _with_last_stage(
    links: DataFrame, papers: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add ``last_stage``, the index in ``_STAGES`` of the last stage that retains the link."""
    links = materialize_if_needed(links)
    clustered_papers = papers.join(nodes.filter("has_cl"), "uid")
    flagged_links = join_endpoints(
        links,
        _with_membership_flag(retained_ids(links), clustered_papers, "is_clustered"),
        "left",
    )
    last_stage = (
        F.when(F.col("citing_is_clustered") & F.col("cited_is_clustered"), 2)
        .when(F.col("cited_is_clustered").isNotNull(), 1)
        .otherwise(0)
    )
    return flagged_links.select(*ENDPOINT_COLUMNS, last_stage.alias("last_stage"))


def network_profile(links: DataFrame, papers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute size metrics for the full network, the pruned network and its clustered subgraph.

    Each link is tagged with the last stage that retains it, so one aggregation covers all three.
    """
    endpoint_rows = [
        {"work": column, "cites": F.lit(column == "uid")} for column in ENDPOINT_COLUMNS
    ]
    endpoints = _with_last_stage(links, papers, nodes).select(
        stack_rows(*endpoint_rows),
        (F.col("uid") == F.col("cited_uid")).alias("is_self"),
        "last_stage",
    )
    conditions = {
        "in": ~F.col("cites"),
        "out": F.col("cites"),
        "self": F.expr("cites AND is_self"),
    }
    count_exprs = [
        F.count_if(condition & (F.col("last_stage") >= stage_index)).alias(
            f"{stage}_{link_type}"
        )
        for stage_index, stage in enumerate(_STAGES)
        for link_type, condition in conditions.items()
    ]
    return (
        endpoints.groupBy("work")
        .agg(*count_exprs)
        .select(stack_rows(*map(_build_stage_aggregates, _STAGES)))
    )


def count_removed_links_by_year(
    links: DataFrame, papers: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Count links removed by pruning and by the clustered-paper filter, per citing year."""
    outcome_columns = ("n_pruned", "n_unclustered", "n_kept")
    return (
        _with_last_stage(links, papers, nodes)
        .groupBy("uid", "last_stage")
        .count()
        .join(papers, "uid", "left")
        .groupBy(F.col("pub_year").alias("citing_year"))
        .agg(
            F.sum("count").alias("n_links"),
            *[
                sum_or_zero("count", F.col("last_stage") == i).alias(name)
                for i, name in enumerate(outcome_columns)
            ],
        )
        .withColumn("kept_share", F.col("n_kept") / F.col("n_links"))
    )


def find_co_cited_pairs(links: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find pairs co-cited at least ``min_shared`` times; ``strength`` is cosine similarity."""
    citers = links.selectExpr("cited_uid AS owner", "uid AS element")
    return overlapping_sets(citers, min_shared).selectExpr(
        "owner_1 AS uid_1",
        "owner_2 AS uid_2",
        "n_shared",
        "n_shared / sqrt(double(size_1) * size_2) AS strength",
    )


def find_coupled_pairs(links: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find pairs sharing at least ``min_shared`` references; ``overlap`` is Jaccard similarity."""
    references = links.selectExpr("uid AS owner", "cited_uid AS element")
    return overlapping_sets(references, min_shared).selectExpr(
        "owner_1 AS uid_1",
        "owner_2 AS uid_2",
        "n_shared",
        "n_shared / (size_1 + size_2 - n_shared) AS overlap",
    )
