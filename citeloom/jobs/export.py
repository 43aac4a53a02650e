"""Export the network, whole or by cluster, with numbered vertices for external clustering tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.graph.network import assign_vertex_numbers, encode_arcs
from citeloom.operators.clusters import LARGE_CLUSTER_SIZE, cluster_sizes
from citeloom.operators.links import ENDPOINT_COLUMNS, linked_ids, join_endpoints
from citeloom.plans.joins import lookup_join
from citeloom.plans.ranking import with_group_row_number
from citeloom.plans.scratch import (
    observe_metrics,
    materialize_if_needed,
    materialize,
    temporary_tables,
)
from citeloom.sources.files import published, require_absent
from citeloom.sources.pajek import write_network


@temporary_tables()
def export_pajek(
    spark: SparkSession,
    edges: str,
    output: str,
    *,
    id_column: str = "uid",
    cited_column: str = "cited_uid",
) -> dict[str, int]:
    """Export a Parquet edge list as Pajek text, with vertices numbered in id order.

    The output is a directory; ``cat OUTPUT/part-*`` produces the ``.net`` file. Edges with a null
    endpoint are dropped, so they count towards ``edges_read`` but not ``arcs``.
    """
    require_absent(spark, output)
    raw_links = (
        spark.read.parquet(edges)
        .select(id_column, cited_column)
        .toDF(*ENDPOINT_COLUMNS)
    )
    links = raw_links.dropna()
    vertices = assign_vertex_numbers(linked_ids(links))
    arcs, observation = observe_metrics(encode_arcs(links, vertices))
    n_vertices = write_network(vertices, arcs, output)
    return {
        "edges_read": raw_links.count(),
        "vertices": n_vertices,
        "arcs": observation.get["rows"],
    }


@temporary_tables()
def export_subnetworks(
    links: DataFrame,
    members: DataFrame,
    output: str,
    min_size: int = LARGE_CLUSTER_SIZE,
) -> None:
    """Write the induced subgraph of each large cluster in ``members (uid, cl_top)``.

    ``OUTPUT/members/cl_top=N`` contains the cluster's members, numbered from 1 in id order.
    ``OUTPUT/arcs/cl_top=N`` contains its links with the vertex numbers of their endpoints.
    """
    members = materialize_if_needed(members)
    large_clusters = materialize_if_needed(
        cluster_sizes(members).filter(F.col("n_nodes") >= min_size)
    )
    members = materialize(lookup_join(members, large_clusters, "cl_top", "left_semi"))
    vertices = materialize(
        with_group_row_number(members, "cl_top", ["uid"], "vertex_no")
    )
    arcs = materialize(
        join_endpoints(links, vertices)
        .filter(F.col("citing_cl_top") == F.col("cited_cl_top"))
        .select(
            "citing_cl_top", *ENDPOINT_COLUMNS, "citing_vertex_no", "cited_vertex_no"
        )
        .toDF("cl_top", *ENDPOINT_COLUMNS, "src_no", "dst_no")
    )
    with published(links.sparkSession, output) as staging_dir:
        # Range partitioning gives a small cluster one file and spreads a huge one over many tasks.
        for name, df, range_keys in (
            ("members", vertices, ["uid"]),
            ("arcs", arcs, ENDPOINT_COLUMNS),
        ):
            partitioned = df.repartitionByRange("cl_top", *range_keys)
            partitioned.write.partitionBy("cl_top").parquet(f"{staging_dir}/{name}")


def read_subnetwork_arcs(spark: SparkSession, path: str) -> DataFrame:
    """Read the arcs written by ``export_subnetworks``. Filters on ``cl_top`` prune partitions."""
    columns = (
        "cl_top bigint",
        "uid string",
        "cited_uid string",
        "src_no bigint",
        "dst_no bigint",
    )
    arcs = spark.read.schema(", ".join(columns)).parquet(f"{path}/arcs")
    return arcs.select("cl_top", *ENDPOINT_COLUMNS, "src_no", "dst_no")
