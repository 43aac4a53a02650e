"""Streaming commands that either process the available data and stop, or run indefinitely."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citeloom.operators.clusters import top_clusters
from citeloom.operators.embedding import WordModel
from citeloom.sources.history import VersionedTable
from citeloom.sources.tsv import Dialect, read_cluster_rows
from citeloom.streaming import citations as citation_streams
from citeloom.streaming import papers as paper_streams
from citeloom.streaming.feed import FileStreamSource


def _read_paper_clusters(spark: SparkSession, papers: str) -> DataFrame:
    return top_clusters(
        spark.read.parquet(papers).withColumnRenamed("uid", "node_name")
    )


def new_citations(
    spark: SparkSession, output: str, edges: str, **feed: Any
) -> StreamingQuery:
    """Append incoming citations, deduplicated within the stream and against an edge list."""
    return citation_streams.append_new_links(
        FileStreamSource(spark, **feed), edges, VersionedTable(spark, output)
    )


def citation_counts(spark: SparkSession, output: str, **feed: Any) -> StreamingQuery:
    """Maintain a running count of distinct citing papers for each work."""
    return citation_streams.count_citers(
        FileStreamSource(spark, **feed), VersionedTable(spark, output)
    )


def pruned_citations(spark: SparkSession, output: str, **feed: Any) -> StreamingQuery:
    """Build a pruned network incrementally, buffering edges until they pass the pruning rule."""
    return citation_streams.grow_pruned_network(
        FileStreamSource(spark, **feed), VersionedTable(spark, output)
    )


def clustered_citations(
    spark: SparkSession, output: str, papers: str, **feed: Any
) -> StreamingQuery:
    """Append incoming citations between clustered papers in a paper table, with their clusters."""
    members = _read_paper_clusters(spark, papers)
    sink = VersionedTable(spark, output)
    return citation_streams.append_clustered_links(
        FileStreamSource(spark, **feed), members, sink
    )


def paper_table(
    spark: SparkSession, output: str, clusters: str, dialect: Dialect, **feed: Any
) -> StreamingQuery:
    """Upsert the latest record for each paper, with its top-level cluster from a cluster dump."""
    members = top_clusters(read_cluster_rows(spark, clusters, dialect=dialect))
    return paper_streams.upsert_latest_records(
        FileStreamSource(spark, **feed), members, VersionedTable(spark, output)
    )


def weekly_loads(spark: SparkSession, output: str, **feed: Any) -> StreamingQuery:
    """Count incoming paper records and their missing values by load week."""
    return paper_streams.monitor_weekly_loads(
        FileStreamSource(spark, **feed), VersionedTable(spark, output)
    )


def title_vectors(
    spark: SparkSession, output: str, word_vectors: str, **feed: Any
) -> StreamingQuery:
    """Append an embedding for every new or changed title."""
    model = WordModel(spark.read.parquet(word_vectors))
    return paper_streams.append_title_vectors(
        FileStreamSource(spark, **feed), model, VersionedTable(spark, output)
    )
