"""Deduplicate papers and rewrite the corpus with one canonical id per work."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.missing import missing_as_null
from citeloom.graph.components import connected_components
from citeloom.graph.network import Network
from citeloom.operators.links import ENDPOINT_COLUMNS, linked_ids, join_endpoints
from citeloom.operators.papers import get_latest_records
from citeloom.plans.joins import lookup_join, with_group_aggregates
from citeloom.plans.scratch import materialize, temporary_tables
from citeloom.sources.files import published

WORKS = "works"
LINKS = "links"
PAPERS = "papers"


def _normalize_column(name: str) -> Column:
    return missing_as_null(F.upper(F.trim(name))).alias(name)


def _build_canonical_id_map(records: DataFrame) -> DataFrame:
    """Return ``(uid, work_uid)`` for normalized ids that match a smaller id by DOI and title.

    Each id is linked only to the smallest id with the same DOI and title, so the number of links
    is linear in the group size.
    """
    match_keys = (
        records.select(*map(_normalize_column, ("uid", "doi", "title")))
        .dropna()
        .distinct()
    )
    links = with_group_aggregates(match_keys, ["doi", "title"], cited_uid=F.min("uid"))
    network = Network.from_links(links.filter(F.col("uid") != F.col("cited_uid")))
    works = network.named_groups(
        connected_components(network.arcs, network.nodes), "work"
    )
    return materialize(
        works.filter(F.col("uid") != F.col("work_uid")).select("uid", "work_uid")
    )


@temporary_tables()
def merge_duplicate_papers(
    citations: DataFrame, records: DataFrame, output: str
) -> None:
    """Write the id-to-work mapping, links between different works, and each work's latest record.

    Values are normalized by trimming spaces and upper-casing. Ids belong to the same work if they
    are equal after normalization, or if their records match on both normalized DOI and title.
    Matching is transitive. A work's canonical id is its smallest normalized id.
    """
    canonical_ids = _build_canonical_id_map(records)
    ids = linked_ids(citations).union(records.select("uid")).distinct()
    ids = ids.select(F.col("uid").alias("spelling"), _normalize_column("uid")).dropna()
    mapped_ids = lookup_join(ids, canonical_ids, "uid", "left")
    works = mapped_ids.selectExpr(
        "spelling AS uid", "coalesce(work_uid, uid) AS work_uid"
    )

    normalized_links = (
        citations.select(*map(_normalize_column, ENDPOINT_COLUMNS)).dropna().distinct()
    )
    links = join_endpoints(normalized_links, canonical_ids, "left").select(
        F.coalesce("citing_work_uid", "uid").alias("uid"),
        F.coalesce("cited_work_uid", "cited_uid").alias("cited_uid"),
    )

    papers = lookup_join(
        records.withColumn("uid", _normalize_column("uid")).distinct(),
        canonical_ids,
        "uid",
        "left",
    )
    papers = get_latest_records(papers.withColumn("uid", F.coalesce("work_uid", "uid")))
    with published(citations.sparkSession, output) as staging_dir:
        with_group_aggregates(works, "work_uid", n_ids=F.count("*")).write.parquet(
            f"{staging_dir}/{WORKS}"
        )
        links.filter(F.col("uid") != F.col("cited_uid")).distinct().write.parquet(
            f"{staging_dir}/{LINKS}"
        )
        papers.write.parquet(f"{staging_dir}/{PAPERS}")
