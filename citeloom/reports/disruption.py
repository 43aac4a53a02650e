"""Exact disruption index (Funk and Owen-Smith, 2017) without a self-join of each hub's citers.

Each paper's index requires the number of later papers that cite any of its references. Papers are
grouped by *signature*, the set of hubs they cite, and those sharing a hub are counted by signature
and year. Only citations of non-hub works are self-joined, excluding pairs that also share a hub.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.plans.joins import tiled_join, lookup_join
from citeloom.plans.ranking import with_row_number
from citeloom.plans.scratch import materialize

# Works with more citers than this are hubs. This affects the counting strategy, not the result.
_HUB_CITER_THRESHOLD = 500
_TILE_SIZE = 1_000


def _count_later_hub_citers(papers: DataFrame) -> DataFrame:
    """Return ``(uid, n_through_hubs)``, counting later papers that cite any of a paper's hubs.

    Citers of a signature's first (most cited) hub are counted from per-hub totals. Signatures are
    self-joined only on their remaining hubs, to count the additional citers.
    """
    cohorts = materialize(
        papers.filter(F.size("hubs") > 0).groupBy("hubs", "year").count()
    )
    year_counts = F.collect_list(F.struct("year", "count")).alias("years")
    exploded = materialize(
        cohorts.groupBy("hubs").agg(year_counts).withColumn("hub", F.explode("hubs"))
    )
    hub_counts = cohorts.withColumn("hub", F.explode("hubs")).groupBy("hub", "year")
    hub_counts = (
        hub_counts.agg(F.sum("count").alias("count")).groupBy("hub").agg(year_counts)
    )
    signatures = exploded.drop("years")
    is_first_hub = F.col("hub") == F.col("hubs")[0]
    other_signatures = exploded.withColumnRenamed("hubs", "other_hubs")
    citers_by_year = materialize(
        tiled_join(
            signatures.filter(~is_first_hub), other_signatures, "hub", _TILE_SIZE
        )
        # Signature pairs match once per shared hub; keep only the first to avoid double counting.
        .filter(F.col("hub") == F.array_min(F.array_intersect("hubs", "other_hubs")))
        .drop("other_hubs")
        .unionByName(lookup_join(signatures.filter(is_first_hub), hub_counts, "hub"))
        .select("hubs", F.inline("years"))
        .groupBy("hubs", "year")
        .agg(F.sum("count").alias("count"))
        .groupBy("hubs")
        .agg(year_counts)
    )
    later_counts = F.filter("years", lambda entry: entry["year"] > F.col("year"))[
        "count"
    ]
    n_later = F.aggregate(
        later_counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )
    return lookup_join(papers, citers_by_year, "hubs").select(
        "uid", n_later.alias("n_through_hubs")
    )


def _find_non_hub_coupled_pairs(links: DataFrame) -> DataFrame:
    """Return one ``(later, earlier)`` row per shared reference for papers with no common hub."""
    later = links.selectExpr("cited_uid", "number AS later", "year", "hubs")
    earlier = later.toDF("cited_uid", "earlier", "earlier_year", "earlier_hubs")
    pairs = tiled_join(later, earlier, "cited_uid", _TILE_SIZE)
    non_hub_pairs = pairs.filter(
        "year > earlier_year AND NOT arrays_overlap(hubs, earlier_hubs)"
    )
    return non_hub_pairs.select("later", "earlier")


def compute_disruption_index(
    links: DataFrame, papers: DataFrame, hub_threshold: int = _HUB_CITER_THRESHOLD
) -> DataFrame:
    """Compute the disruption index of each citing paper with a known publication year.

    Returns ``uid, n_paper_only, n_both, n_references_only, disruption``. ``links`` must be
    deduplicated and exclude self-links; ``papers`` comes from ``aggregate_paper_attributes``.
    """
    # Numeric surrogate keys make the self-join cheaper; materializing keeps them stable.
    paper_years = papers.selectExpr("uid", "pub_year AS year").dropna()
    paper_years = materialize(
        paper_years.withColumn("number", F.monotonically_increasing_id())
    )
    dated_links = materialize(lookup_join(links, paper_years, "uid"))
    hubs = materialize(
        dated_links.groupBy("cited_uid").count().filter(F.col("count") > hub_threshold)
    )
    hubs = with_row_number(hubs, [F.desc("count"), "cited_uid"], "hub").drop("count")
    dated_links = lookup_join(dated_links, hubs, "cited_uid", "left")
    signature = F.sort_array(F.collect_list("hub")).alias("hubs")
    papers = materialize(dated_links.groupBy("number", "uid", "year").agg(signature))
    dated_links = materialize(
        lookup_join(dated_links.drop("uid"), papers.select("number", "hubs"), "number")
    )

    cited_papers = papers.toDF("earlier", "cited_uid", "earlier_year", "earlier_hubs")
    direct_citations = (
        lookup_join(dated_links, cited_papers, "cited_uid")
        .filter("year > earlier_year")
        .selectExpr(
            "number AS later",
            "earlier",
            "arrays_overlap(hubs, earlier_hubs) shares_hub",
        )
    )
    coupled_pairs = _find_non_hub_coupled_pairs(
        dated_links.filter("hub IS NULL")
    ).withColumn("is_coupled", F.lit(True))
    citer_counts = (
        direct_citations.unionByName(coupled_pairs, allowMissingColumns=True)
        .groupBy("later", "earlier")
        .agg(*[F.bool_or(name).alias(name) for name in ("shares_hub", "is_coupled")])
        .groupBy(F.col("earlier").alias("number"))
        # `shares_hub` is non-null only when the later paper directly cites the earlier one.
        .agg(
            F.count("shares_hub").alias("n_citers"),
            F.expr("count_if(shares_hub OR NOT shares_hub AND is_coupled) AS n_both"),
            F.count_if("is_coupled").alias("n_besides_hubs"),
        )
    )
    paper_stats = papers.join(citer_counts, "number", "left").join(
        _count_later_hub_citers(papers), "uid", "left"
    )
    return paper_stats.fillna(0).selectExpr(
        "uid",
        "n_citers - n_both AS n_paper_only",
        "n_both",
        "n_through_hubs + n_besides_hubs - n_both AS n_references_only",
        "try_divide(n_paper_only - n_both, n_citers + n_references_only) AS disruption",
    )
