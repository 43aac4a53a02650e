"""Citation impact of papers, journals and subjects.

``links`` must be deduplicated and exclude self-links. ``papers`` comes from
``aggregate_paper_attributes`` and ``subjects`` from ``collect_paper_subjects``. Window functions
here run over pre-aggregated histograms, never over individual papers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.graph.flow import pagerank
from citeloom.operators.links import citation_counts, join_endpoints
from citeloom.plans.joins import lookup_join
from citeloom.plans.ranking import top_k_per_group
from citeloom.plans.scratch import materialize_if_needed, materialize


def with_citation_counts(papers: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_citations`` to a DataFrame with one row per ``uid``, using 0 for uncited papers."""
    return papers.join(citation_counts(links), "uid", "left").fillna(0, "n_citations")


def get_paper_journals(papers: DataFrame) -> DataFrame:
    """Return ``(uid, journal)`` for papers with a non-null journal."""
    return papers.select("uid", "journal").dropna()


def get_most_cited_per_year(
    links: DataFrame, papers: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most cited papers for each publication year."""
    cited_papers = papers.filter(F.col("pub_year").isNotNull()).join(
        citation_counts(links), "uid"
    )
    top_papers = top_k_per_group(
        cited_papers, "pub_year", [F.desc("n_citations"), "uid"], k
    )
    return top_papers.select("pub_year", "place", "uid", "n_citations", "title")


def compute_citation_ages(links: DataFrame, papers: DataFrame) -> DataFrame:
    """Count citations by citing year and cited paper age (negative if the cited paper is newer)."""
    year_window = Window.partitionBy("citing_year")
    cumulative_share = F.sum("n_links").over(year_window.orderBy("age_years")) / F.sum(
        "n_links"
    ).over(year_window)
    return (
        join_endpoints(
            links, papers.select("uid", F.col("pub_year").alias("year")).dropna()
        )
        .groupBy(
            "citing_year",
            (F.col("citing_year") - F.col("cited_year")).alias("age_years"),
        )
        .agg(F.count("*").alias("n_links"))
        .withColumn("cumulative_share", cumulative_share)
    )


def compute_normalized_scores(
    links: DataFrame, papers: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Score each paper's citation count relative to papers with the same subject and year."""
    paper_years = papers.select("uid", "pub_year").dropna()
    paper_citations = materialize_if_needed(
        with_citation_counts(paper_years.join(subjects, "uid"), links).select(
            "uid", F.explode("subjects").alias("subject"), "pub_year", "n_citations"
        )
    )
    keys = ["subject", "pub_year", "n_citations"]
    peer_window = Window.partitionBy("subject", "pub_year")
    count = F.col("count")
    n_peers = F.sum(count).over(peer_window)
    mean_citations = F.sum(count * F.col("n_citations")).over(peer_window) / n_peers
    n_below = F.sum(count).over(peer_window.orderBy("n_citations")) - count
    histogram = paper_citations.groupBy(*keys).count()
    scores = histogram.select(
        *keys,
        F.try_divide("n_citations", mean_citations).alias("citation_ratio"),
        (n_below / n_peers).alias("share_below"),
    )
    return lookup_join(paper_citations, materialize_if_needed(scores), keys).select(
        "uid", *scores.columns
    )


def compute_journal_impact(
    links: DataFrame, papers: DataFrame, window_years: int = 2
) -> DataFrame:
    """Compute yearly journal impact factors over papers from the prior ``window_years`` years."""
    papers = materialize_if_needed(
        papers.selectExpr("uid", "pub_year AS year", "journal").dropna(subset="year")
    )
    year = F.col("year")
    paper_counts = (
        papers.filter(F.col("journal").isNotNull())
        .withColumn("impact_year", F.explode(F.sequence(year + 1, year + window_years)))
        .groupBy("journal", "impact_year")
        .agg(F.count("*").alias("n_papers"))
        .filter(F.col("impact_year") <= papers.select(F.max(year)).scalar())
    )
    citations = (
        join_endpoints(links, papers)
        .filter((F.col("citing_year") - F.col("cited_year")).between(1, window_years))
        .groupBy(
            F.col("cited_journal").alias("journal"),
            F.col("citing_year").alias("impact_year"),
        )
        .agg(
            F.count("*").alias("n_citations"),
            F.count_if(F.col("citing_journal") == F.col("cited_journal")).alias(
                "n_self_citations"
            ),
        )
    )
    return (
        paper_counts.join(citations, ["journal", "impact_year"], "left")
        .fillna(0, ["n_citations", "n_self_citations"])
        .withColumn("impact", F.col("n_citations") / F.col("n_papers"))
    )


def compute_journal_pagerank(links: DataFrame, papers: DataFrame) -> DataFrame:
    """Compute PageRank over inter-journal citations, weighting teleportation by paper count."""
    papers = materialize(get_paper_journals(papers))
    journals = papers.groupBy("journal").agg(F.count("*").alias("n_papers"))
    edges = materialize(
        join_endpoints(links, papers)
        .filter(F.col("citing_journal") != F.col("cited_journal"))
        .groupBy("citing_journal", "cited_journal")
        .count()
        .toDF("src", "dst", "weight")
    )
    incoming_counts = edges.groupBy(F.col("dst").alias("journal")).agg(
        F.sum("weight").alias("n_citations")
    )
    ranks = pagerank(journals.toDF("node", "jump"), edges, tolerance=1e-9).toDF(
        "journal", "flow"
    )
    return (
        journals.join(incoming_counts, "journal", "left")
        .fillna(0)
        .join(ranks, "journal")
    )


def build_subject_citation_matrix(links: DataFrame, subjects: DataFrame) -> DataFrame:
    """Count citations between subjects, splitting each citation's weight across its subject pairs.

    Links are pre-aggregated per pair of subject lists, so only the aggregated rows are exploded.
    """
    return (
        join_endpoints(links, subjects)
        .groupBy("citing_subjects", "cited_subjects")
        .count()
        .withColumn(
            "weight", F.expr("count / (size(citing_subjects) * size(cited_subjects))")
        )
        .withColumn("citing_subject", F.explode("citing_subjects"))
        .withColumn("cited_subject", F.explode("cited_subjects"))
        .groupBy("citing_subject", "cited_subject")
        .agg(F.sum("count").alias("n_links"), F.sum("weight").alias("weight"))
    )
