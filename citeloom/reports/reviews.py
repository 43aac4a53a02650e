"""Reports on review papers and their bibliographies.

``links`` contains deduplicated links without self-links, ``papers`` is the output of
``aggregate_paper_attributes`` and ``members`` is the output of ``top_clusters``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.columns import most_frequent_value
from citeloom.operators.links import neighbours
from citeloom.operators.related import closest_to_seeds
from citeloom.plans.joins import lookup_join
from citeloom.plans.scratch import materialize_if_needed


def profile_bibliographies(
    links: DataFrame, papers: DataFrame, members: DataFrame
) -> DataFrame:
    """Summarize the record coverage and cluster distribution of each review's references."""
    papers = materialize_if_needed(papers.select("uid", "is_review"))
    reviews = materialize_if_needed(papers.filter("is_review").select("uid"))
    node_attributes = papers.select("uid", F.lit(True).alias("has_record")).join(
        members, "uid", "full"
    )
    review_links = materialize_if_needed(
        lookup_join(links, reviews, "uid", "left_semi")
    )
    clustered_count = F.when(F.col("cl_top").isNotNull(), F.col("n"))
    profiles = (
        lookup_join(
            review_links,
            node_attributes.withColumnRenamed("uid", "cited_uid"),
            "cited_uid",
            "left",
        )
        .groupBy("uid", "cl_top")
        .agg(F.count("*").alias("n"), F.count("has_record").alias("n_with_record"))
        .groupBy("uid")
        .agg(
            F.sum("n").alias("n_references"),
            F.sum("n_with_record").alias("n_with_record"),
            F.sum(clustered_count).alias("n_clustered"),
            F.count("cl_top").alias("n_clusters"),
            most_frequent_value("cl_top", "n").alias("main_cl_top"),
            (F.max(clustered_count) / F.sum(clustered_count)).alias("main_share"),
        )
    )
    count_columns = ["n_references", "n_with_record", "n_clustered", "n_clusters"]
    return reviews.join(profiles, "uid", "left").fillna(0, count_columns)


def find_candidate_papers(
    links: DataFrame, papers: DataFrame, k: int = 20
) -> DataFrame:
    """Find the top ``k`` papers each review omits, by how many of its references they neighbour."""
    links = materialize_if_needed(links)
    papers = materialize_if_needed(papers.select("uid", "is_review"))
    seeds = lookup_join(
        links, materialize_if_needed(papers.filter("is_review")), "uid"
    ).select("uid", "cited_uid")
    adjacency = lookup_join(neighbours(links), papers, "uid").select("neighbour", "uid")
    top_candidates = closest_to_seeds(
        seeds.toDF("owner", "seed"), adjacency.toDF("seed", "candidate"), k
    )
    return top_candidates.toDF("review_uid", "place", "candidate_uid", "n_seeds")
