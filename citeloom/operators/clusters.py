"""Aggregate cluster file rows, which may contain duplicate nodes, to one row per node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.cluster_paths import is_well_formed
from citeloom.functions.missing import empty_as_null, is_present
from citeloom.functions.numeric import finite_or_null

# Top-level clusters with at least this many nodes are split further by the second clustering step.
LARGE_CLUSTER_SIZE = 100


def aggregate_node_attributes(cluster_rows: DataFrame) -> DataFrame:
    """Return one row per named node in a cluster file.

    ``cl_top`` is the node's minimum top-level cluster id, ``cl`` its minimum well-formed path and
    ``flow`` its maximum finite flow; each is null if no such value exists. ``has_cl`` is true if
    any of its rows has a non-empty ``cl``, even a malformed one.
    """
    return (
        cluster_rows.filter(is_present("node_name"))
        .groupBy(F.col("node_name").alias("uid"))
        .agg(
            F.min("cl_top").alias("cl_top"),
            F.min(F.when(is_well_formed("cl"), F.col("cl"))).alias("cl"),
            F.max(finite_or_null("flow")).alias("flow"),
            F.bool_or(empty_as_null("cl").isNotNull()).alias("has_cl"),
        )
    )


def top_clusters(cluster_rows: DataFrame) -> DataFrame:
    """Return ``(uid, cl_top)`` for nodes that have a top-level cluster."""
    return aggregate_node_attributes(
        cluster_rows.filter(F.col("cl_top").isNotNull())
    ).select("uid", "cl_top")


def node_paths(cluster_rows: DataFrame) -> DataFrame:
    """Return ``(uid, cl, flow)`` for nodes that have a well-formed path."""
    return (
        aggregate_node_attributes(cluster_rows)
        .filter(F.col("cl").isNotNull())
        .select("uid", "cl", "flow")
    )


def cluster_sizes(members: DataFrame) -> DataFrame:
    """Count nodes per cluster in the output of ``top_clusters``, as ``(cl_top, n_nodes)``."""
    return members.groupBy("cl_top").agg(F.count("*").alias("n_nodes"))
