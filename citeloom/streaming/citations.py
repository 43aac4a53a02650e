"""Streaming jobs over incoming citations. Each public function starts a query and returns it.

Streaming state is keyed by link or work, so a micro-batch looks up only the keys it affects and
never reads earlier output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeloom.functions.columns import stack_rows
from citeloom.operators.links import (
    ENDPOINT_COLUMNS,
    filter_complete_citations,
    degrees,
    linked_ids,
    survives_prune,
    join_endpoints,
)
from citeloom.plans.joins import lookup_join, prefilter_by_keys
from citeloom.plans.scratch import materialize
from citeloom.sources.files import exists
from citeloom.sources.history import VersionedTable
from citeloom.sources.schemas import CITATION_SCHEMA
from citeloom.streaming.feed import FileStreamSource, deduplicate_stream


def _read_link_stream(feed: FileStreamSource) -> DataFrame:
    return filter_complete_citations(feed.read(CITATION_SCHEMA))


def append_new_links(
    feed: FileStreamSource, known: str, output: VersionedTable
) -> StreamingQuery:
    """Append new links, deduplicated against the edge list at ``known`` and earlier batches.

    The first batch loads that edge list into the state store, using more state partitions than
    ``feed`` specifies if its size requires it. Read the output with ``all_rows``.
    """
    if exists(feed.spark, known):
        feed = feed.sized_for(
            feed.spark.read.schema(CITATION_SCHEMA).parquet(known).count()
        )
    existing = filter_complete_citations(feed.read_stored(known, CITATION_SCHEMA))
    incoming = _read_link_stream(feed).withColumn("is_known", F.lit(False))
    combined = incoming.union(existing.withColumn("is_known", F.lit(True)))
    links = deduplicate_stream(
        combined, ENDPOINT_COLUMNS, F.bool_or("is_known").alias("is_known")
    )
    return feed.append(
        links.filter("NOT is_known").select(*ENDPOINT_COLUMNS), output, output.add
    )


def count_citers(feed: FileStreamSource, output: VersionedTable) -> StreamingQuery:
    """Maintain a running ``n_citers`` per ``cited_uid``. Each batch upserts the changed counts.

    Read the table with ``current_rows(["cited_uid"])``.
    """
    links = _read_link_stream(feed).distinct()
    counts = links.groupBy("cited_uid").agg(F.count("*").alias("n_citers"))
    return feed.upsert(counts, output, ["cited_uid"])


def _compute_running_degrees(links: DataFrame) -> DataFrame:
    """Aggregate a stream of distinct links into ``(work, in_degree, out_degree, first_citer)``."""
    endpoints = stack_rows(
        {"work": "cited_uid", "citer": "uid"}, {"work": "uid", "citer": F.lit(None)}
    )
    citing_time = F.when(F.col("citer").isNotNull(), F.col("batch_time"))
    return (
        links.select(endpoints, F.current_timestamp().alias("batch_time"))
        .groupBy("work")
        .agg(
            F.count("citer").alias("in_degree"),
            F.count_if(F.col("citer").isNull()).alias("out_degree"),
            F.min_by("citer", citing_time).alias("first_citer"),
        )
    )


def _get_newly_eligible_links(batch_df: DataFrame) -> DataFrame:
    """Return the links that first pass the pruning filter in this batch.

    ``batch_df`` holds the new links and the running degrees of their endpoints. An earlier link
    was deferred if it was its target's only incident link before this batch.
    """
    links = batch_df.filter(F.col("work").isNull()).select(*ENDPOINT_COLUMNS)
    eligible_targets = (
        batch_df.filter(survives_prune())
        .drop(*ENDPOINT_COLUMNS)
        .withColumnRenamed("work", "cited_uid")
    )
    deferred_links = (
        eligible_targets.join(
            degrees(links).toDF("cited_uid", "new_in", "new_out"), "cited_uid"
        )
        .filter("in_degree = new_in + 1 AND out_degree = new_out")
        .selectExpr("first_citer AS uid", "cited_uid", "true AS had_waited")
    )
    new_links = lookup_join(
        links, eligible_targets.select("cited_uid"), "cited_uid"
    ).selectExpr(*ENDPOINT_COLUMNS, "false")
    return deferred_links.union(new_links)


def grow_pruned_network(
    feed: FileStreamSource, output: VersionedTable
) -> StreamingQuery:
    """Append each link once its target has at least two citers or an outgoing citation.

    Read the output with ``all_rows``; ``had_waited`` flags links deferred to a later batch.
    """
    links = _read_link_stream(feed).distinct()
    changes = links.unionByName(
        _compute_running_degrees(links), allowMissingColumns=True
    )
    return feed.append(
        changes,
        output,
        lambda batch_df, batch_id: output.add(
            _get_newly_eligible_links(batch_df), batch_id
        ),
    )


def append_clustered_links(
    feed: FileStreamSource, members: DataFrame, output: VersionedTable
) -> StreamingQuery:
    """Append the links between ``members (uid, cl_top)``, with the cluster of each endpoint."""
    members = materialize(members.select("uid", "cl_top"))

    def write_batch(links: DataFrame, batch_id: int) -> None:
        output.add(
            join_endpoints(links, prefilter_by_keys(members, linked_ids(links), "uid")),
            batch_id,
        )

    return feed.append(
        deduplicate_stream(_read_link_stream(feed), ENDPOINT_COLUMNS),
        output,
        write_batch,
    )
