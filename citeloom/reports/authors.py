"""Citation impact by author name. ``links`` must be deduplicated and exclude self-links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.missing import is_present
from citeloom.operators.links import join_endpoints
from citeloom.operators.papers import filter_valid_uids
from citeloom.plans.joins import tiled_join, lookup_join
from citeloom.plans.scratch import materialize_if_needed, materialize
from citeloom.reports.impact import with_citation_counts

AUTHOR_SEPARATOR = ";"

_TILE_SIZE = 2_000


def extract_authorships(records: DataFrame) -> DataFrame:
    """Explode the ``authors`` column into distinct ``(uid, author)`` pairs."""
    author_col = F.explode(F.split("authors", AUTHOR_SEPARATOR)).alias("author")
    exploded = (
        filter_valid_uids(records)
        .select("uid", author_col)
        .withColumn("author", F.trim("author"))
    )
    return exploded.filter(is_present("author")).distinct()


def _count_self_citations(
    links: DataFrame, authorships: DataFrame, papers: DataFrame
) -> DataFrame:
    """Return ``(author, n_self_citations)``, expanding only each link's shorter author list."""
    endpoints = join_endpoints(links, papers.select("uid", "n_authors")).selectExpr(
        "if(citing_n_authors <= cited_n_authors, uid, cited_uid) AS listed",
        "if(citing_n_authors <= cited_n_authors, cited_uid, uid) AS uid",
    )
    return (
        tiled_join(
            materialize(endpoints),
            authorships.toDF("listed", "author"),
            "listed",
            _TILE_SIZE,
        )
        .groupBy("uid", "author")
        .count()
        .join(authorships, ["uid", "author"], "left_semi")
        .groupBy("author")
        .agg(F.sum("count").alias("n_self_citations"))
    )


def compute_author_impact(links: DataFrame, authorships: DataFrame) -> DataFrame:
    """Compute each author's paper count, citation counts and h-index.

    ``authorships`` comes from ``extract_authorships``. The h-index uses a histogram of citation
    counts, so the rows of a hot key (e.g. a name on a third of all papers) are never collected.
    """
    links = materialize_if_needed(links)
    authorships = materialize(authorships)
    papers = authorships.groupBy("uid").agg(F.count("*").alias("n_authors"))
    papers = materialize(with_citation_counts(papers, links))
    author_window = Window.partitionBy("author").orderBy(F.desc("level"))
    totals = (
        lookup_join(authorships, papers, "uid")
        .groupBy("author", F.col("n_citations").alias("level"))
        .agg(F.count("*").alias("n"), F.sum(1 / F.col("n_authors")).alias("shares"))
        .withColumn("at_least", F.sum("n").over(author_window))
        .groupBy("author")
        .agg(
            F.sum("n").alias("n_papers"),
            F.sum(F.col("n") * F.col("level")).alias("n_citations"),
            F.sum(F.col("shares") * F.col("level")).alias("fractional_citations"),
            F.max(F.least("level", "at_least")).cast("int").alias("h_index"),
        )
    )
    metrics = totals.join(
        _count_self_citations(links, authorships, papers), "author", "left"
    ).fillna(0)
    return metrics.select(*totals.columns[:3], "n_self_citations", *totals.columns[3:])
