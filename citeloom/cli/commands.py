"""CLI wrappers that open files or databases for jobs that do not accept paths directly."""

import os
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from citeloom.jobs import export
from citeloom.jobs.duplicates import merge_duplicate_papers
from citeloom.jobs.extract import extract_citations, extract_papers
from citeloom.jobs.incremental import IncrementalNetwork, PaperTable, VertexRegistry
from citeloom.operators.clusters import top_clusters
from citeloom.queries.catalog import QUERIES
from citeloom.reports.quality import describe_source_fields
from citeloom.sources.catalog import describe_tables
from citeloom.sources.database import Database, Split
from citeloom.sources.schemas import RECORD_SCHEMA
from citeloom.sources.tsv import Dialect, read_citation_rows, read_cluster_rows

PASSWORD_ENV_VAR = "CITELOOM_DB_PASSWORD"

EXTRACTORS = {"citations": extract_citations, "papers": extract_papers}


def _build_database(url: str, user: str | None) -> Database:
    return Database(url, user, os.environ.get(PASSWORD_ENV_VAR))


def extract(
    spark: SparkSession,
    kind: str,
    url: str,
    output: str,
    *,
    user: str | None = None,
    table: str | None = None,
    split_by: str | None = None,
    **ranges: Any,
) -> None:
    """Extract the citation or paper table from a database into a TSV dump."""
    split = Split(split_by, **ranges) if split_by else None
    EXTRACTORS[kind](
        spark, _build_database(url, user), output, table=table or kind, split=split
    )


def list_fields(
    spark: SparkSession, url: str, tables: Sequence[str], user: str | None = None
) -> DataFrame:
    """List the columns of database tables side by side to compare schemas before combining them."""
    database = _build_database(url, user)
    return describe_source_fields(
        {table: database.table(spark, table) for table in tables}
    )


def describe_catalog(
    spark: SparkSession, url: str, tables: Sequence[str], user: str | None = None
) -> DataFrame:
    """List native types, keys, defaults and candidate partition columns for an extract."""
    return describe_tables(spark, _build_database(url, user), tables)


def merge_duplicates(
    spark: SparkSession, edges: str, records: Sequence[str], output: str
) -> None:
    """Merge duplicate papers, rewriting edges and papers to use one canonical id per work."""
    papers = spark.read.schema(RECORD_SCHEMA).parquet(*records)
    merge_duplicate_papers(spark.read.parquet(edges), papers, output)


def export_subnetworks(
    spark: SparkSession,
    edges: str,
    clusters: str,
    output: str,
    dialect: Dialect,
    min_size: int,
) -> None:
    """Export a subnetwork with local vertex ids for each large cluster in a cluster dump."""
    members = top_clusters(read_cluster_rows(spark, clusters, dialect=dialect))
    export.export_subnetworks(spark.read.parquet(edges), members, output, min_size)


def merge_citations(
    spark: SparkSession, inputs: Sequence[str], output: str, dialect: Dialect
) -> None:
    """Merge citation dumps into a stored pruned network, restoring edges that now qualify."""
    IncrementalNetwork(spark, output).merge(
        read_citation_rows(spark, inputs, dialect=dialect)
    )


def number_vertices(
    spark: SparkSession, inputs: Sequence[str], output: str, dialect: Dialect
) -> None:
    """Assign vertex numbers to new ids in citation dumps and add them to the stored registry."""
    VertexRegistry(spark, output).extend(
        read_citation_rows(spark, inputs, dialect=dialect)
    )


def upsert_papers(spark: SparkSession, inputs: Sequence[str], output: str) -> DataFrame:
    """Upsert Parquet paper records into a stored table, keeping the latest record per paper."""
    table = PaperTable(spark, output)
    table.merge(spark.read.schema(RECORD_SCHEMA).parquet(*inputs))
    return table.papers().groupBy("outcome").count()


def run_query(
    spark: SparkSession, name: str, corpus: str, output: str | None = None
) -> DataFrame | None:
    """Run a named query on a corpus folder, and write its result as Parquet or show it."""
    result = QUERIES[name](spark, corpus)
    if output is None:
        return result
    result.write.parquet(output)
    return None
