"""Queries on the citation impact of papers, journals and subjects, and on review articles."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.clusters import top_clusters
from citeloom.operators.links import distinct_links
from citeloom.operators.papers import aggregate_paper_attributes, collect_paper_subjects
from citeloom.queries.definitions import COMMON_CTES
from citeloom.reports import authors, disruption, estimates, impact, reviews
from citeloom.sources.corpus import Corpus


def _load_links_without_self_links(corpus: Corpus) -> DataFrame:
    """Load deduplicated links, excluding self-links because they do not count toward impact."""
    return distinct_links(corpus.citations(), self_links=False)


def most_cited_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most cited papers for each publication year.

    Each row includes the paper's rank, citation count and title; ties are broken by ascending id.
    """
    corpus = Corpus(spark, folder)
    return impact.get_most_cited_per_year(
        _load_links_without_self_links(corpus),
        aggregate_paper_attributes(corpus.records()),
    )


MOST_CITED_PER_YEAR_SQL = f"""{COMMON_CTES}
SELECT pub_year,
       (row_number() OVER (PARTITION BY pub_year ORDER BY n_citations DESC, uid))::INT AS place,
       uid, n_citations, title
FROM papers JOIN citation_counts USING (uid) WHERE pub_year IS NOT NULL QUALIFY place <= 10
"""


def citation_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count citations by citing year and age of the cited paper.

    Returns one row per year and age, with the cumulative share of that year's links up to that
    age. A negative age means that the cited paper is dated after the citing paper, which indicates
    an incorrect date.
    """
    corpus = Corpus(spark, folder)
    return impact.compute_citation_ages(
        _load_links_without_self_links(corpus),
        aggregate_paper_attributes(corpus.records()),
    )


CITATION_AGE_PROFILE_SQL = f"""{COMMON_CTES}
SELECT *, sum(n_links) OVER (PARTITION BY citing_year ORDER BY age_years)
          / sum(n_links) OVER (PARTITION BY citing_year) AS cumulative_share
FROM (SELECT s.pub_year AS citing_year, s.pub_year - t.pub_year AS age_years, count(*) AS n_links
      FROM proper_links l JOIN papers s ON s.uid = l.uid JOIN papers t ON t.uid = l.cited_uid
      WHERE age_years IS NOT NULL GROUP BY ALL)
"""


def normalized_citation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each paper's citation count by subject and publication year.

    Returns one row per paper and subject, with the ratio of its count to the peer group mean and
    the share of peers with fewer citations. Papers without a publication year are excluded.
    """
    corpus = Corpus(spark, folder)
    records = corpus.records()
    return impact.compute_normalized_scores(
        _load_links_without_self_links(corpus),
        aggregate_paper_attributes(records),
        collect_paper_subjects(records),
    )


NORMALIZED_CITATION_SCORES_SQL = f"""{COMMON_CTES}
SELECT *, n_citations / nullif(avg(n_citations) OVER peers, 0) AS citation_ratio,
       (rank() OVER (peers ORDER BY n_citations) - 1) / count(*) OVER peers AS share_below
FROM (SELECT uid, subject, pub_year, coalesce(n_citations, 0) AS n_citations
      FROM papers JOIN subjects USING (uid) LEFT JOIN citation_counts USING (uid)
      WHERE pub_year IS NOT NULL)
WINDOW peers AS (PARTITION BY subject, pub_year)
"""


def journal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each journal's two-year impact factor and self-citation count by year.

    ``impact`` is the mean number of citations received that year by the papers that the journal
    published in the previous two years. ``n_self_citations`` counts those citations that come from
    the same journal.
    """
    corpus = Corpus(spark, folder)
    return impact.compute_journal_impact(
        _load_links_without_self_links(corpus),
        aggregate_paper_attributes(corpus.records()),
    )


JOURNAL_IMPACT_SQL = f"""{COMMON_CTES},
windows AS (
    SELECT uid, journal, unnest([pub_year + 1, pub_year + 2]) AS impact_year
    FROM papers WHERE journal IS NOT NULL),
citers AS (FROM proper_links JOIN papers USING (uid))
SELECT w.journal, impact_year, count(DISTINCT w.uid) AS n_papers, count(c.uid) AS n_citations,
       count(*) FILTER (c.journal = w.journal) AS n_self_citations,
       n_citations / n_papers AS impact
FROM windows w LEFT JOIN citers c ON c.cited_uid = w.uid AND c.pub_year = impact_year
WHERE impact_year <= (SELECT max(pub_year) FROM papers) GROUP BY w.journal, impact_year
"""


def journal_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Rank journals by PageRank on the journal citation network.

    Returns one row per journal. Only links between different journals are used, and the
    probability of teleporting to a journal is proportional to its paper count.
    """
    corpus = Corpus(spark, folder)
    return impact.compute_journal_pagerank(
        _load_links_without_self_links(corpus),
        aggregate_paper_attributes(corpus.records()),
    )


def subject_citation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the subject-to-subject citation matrix.

    Returns one row per pair of citing and cited subjects. ``n_links`` counts a link once for each
    of its subject pairs (full counting), while ``weight`` splits it among them (fractional
    counting).
    """
    corpus = Corpus(spark, folder)
    return impact.build_subject_citation_matrix(
        _load_links_without_self_links(corpus), collect_paper_subjects(corpus.records())
    )


SUBJECT_CITATION_MATRIX_SQL = f"""{COMMON_CTES}
SELECT s.subject AS citing_subject, t.subject AS cited_subject, count(*) AS n_links,
       sum(s.fraction * t.fraction) AS weight
FROM proper_links l JOIN subjects s ON s.uid = l.uid JOIN subjects t ON t.uid = l.cited_uid
GROUP BY ALL
"""


def author_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute paper, citation and self-citation counts and the h-index for each author name.

    ``fractional_citations`` splits a paper's citations evenly among its authors.
    """
    corpus = Corpus(spark, folder)
    return authors.compute_author_impact(
        _load_links_without_self_links(corpus),
        authors.extract_authorships(corpus.author_lists()),
    )


AUTHOR_IMPACT_SQL = f"""{COMMON_CTES},
authorships AS (
    SELECT *, count(*) OVER (PARTITION BY uid) AS n_authors
    FROM (SELECT DISTINCT uid, trim(unnest(string_split(authors, ';')), ' ') AS author FROM records)
    WHERE author NOT IN ('', 'NULL')),
ranked AS (
    SELECT author, n_authors, coalesce(n_citations, 0) AS n,
           row_number() OVER (PARTITION BY author ORDER BY n DESC) AS place
    FROM authorships LEFT JOIN citation_counts USING (uid)),
own AS (
    SELECT s.author, count(*) AS n_own FROM proper_links l JOIN authorships s ON s.uid = l.uid
    JOIN authorships t ON t.uid = l.cited_uid AND t.author = s.author GROUP BY ALL)
SELECT author, count(*) AS n_papers, sum(n)::BIGINT AS n_citations,
       coalesce(max(n_own), 0) AS n_self_citations, sum(n / n_authors) AS fractional_citations,
       (count(*) FILTER (n >= place))::INT AS h_index
FROM ranked LEFT JOIN own USING (author) GROUP BY author
"""


def disruption_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the disruption index of each paper with a publication year and references.

    Returns one row per focal paper, based on the later papers that cite it or its references.
    ``disruption`` ranges from -1 (all of them cite both) to 1 (all of them cite the focal paper
    but none of its references).
    """
    corpus = Corpus(spark, folder)
    return disruption.compute_disruption_index(
        _load_links_without_self_links(corpus),
        aggregate_paper_attributes(corpus.records()),
    )


DISRUPTION_INDEX_SQL = f"""{COMMON_CTES},
dated AS (SELECT uid, cited_uid, pub_year FROM proper_links JOIN papers USING (uid)
          WHERE pub_year IS NOT NULL),
focal AS (SELECT DISTINCT uid, pub_year FROM dated),
later AS (
    SELECT uid, other, bool_or(is_direct) AS cites_it, bool_or(NOT is_direct) AS cites_along
    FROM (SELECT f.uid, l.uid AS other, true AS is_direct
          FROM focal f JOIN dated l ON l.cited_uid = f.uid AND l.pub_year > f.pub_year
          UNION ALL SELECT f.uid, l.uid, false
          FROM dated f JOIN dated l ON l.cited_uid = f.cited_uid AND l.pub_year > f.pub_year)
    GROUP BY ALL)
SELECT uid, count(*) FILTER (cites_it AND NOT cites_along) AS n_paper_only,
       count(*) FILTER (cites_it AND cites_along) AS n_both,
       count(*) FILTER (cites_along AND NOT cites_it) AS n_references_only,
       (n_paper_only - n_both) / nullif(count(other), 0) AS disruption
FROM focal LEFT JOIN later USING (uid) GROUP BY uid
"""


def approx_citation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts by publication year.

    Returns one row per year, with a null year for undated papers. Uncited papers are included,
    and each estimate's rank error is at most 0.01% of the paper count.
    """
    corpus = Corpus(spark, folder)
    return estimates.estimate_citation_quantiles(
        _load_links_without_self_links(corpus),
        aggregate_paper_attributes(corpus.records()),
    )


def approx_journal_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct papers that cite each journal.

    Returns one row per journal, with its exact paper count. The estimate has a relative error of
    about 1%.
    """
    corpus = Corpus(spark, folder)
    return estimates.estimate_journal_reach(
        _load_links_without_self_links(corpus),
        aggregate_paper_attributes(corpus.records()),
    )


def review_reference_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the corpus coverage and cluster distribution of each review's references.

    Returns one row per review: its reference count, how many references have a paper record, how
    many have a cluster assignment, and their most common cluster.
    """
    corpus = Corpus(spark, folder)
    papers = aggregate_paper_attributes(corpus.records())
    cluster_assignments = top_clusters(corpus.cluster_rows())
    return reviews.profile_bibliographies(
        _load_links_without_self_links(corpus), papers, cluster_assignments
    )


REVIEW_REFERENCE_PROFILE_SQL = f"""{COMMON_CTES},
cited AS (
    SELECT r.uid, cited_uid, p.uid AS recorded, cl_top,
           count(cl_top) OVER (PARTITION BY r.uid, cl_top) AS n
    FROM papers r LEFT JOIN proper_links USING (uid)
    LEFT JOIN papers p ON p.uid = cited_uid LEFT JOIN members m ON m.uid = cited_uid
    WHERE r.is_review)
SELECT uid, count(cited_uid) AS n_references, count(recorded) AS n_with_record,
       count(cl_top) AS n_clustered, count(DISTINCT cl_top) AS n_clusters,
       first(cl_top ORDER BY n DESC, cl_top) AS main_cl_top,
       max(n) / nullif(n_clustered, 0) AS main_share
FROM cited GROUP BY uid
"""


def review_candidate_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty papers linked to each review's references but not cited by it.

    Candidates are ranked by ``n_seeds``, the number of the review's references that they cite or
    are cited by, which must be at least 2. Ties are broken by ascending id. The result is exact,
    even for high-degree nodes.
    """
    corpus = Corpus(spark, folder)
    return reviews.find_candidate_papers(
        _load_links_without_self_links(corpus),
        aggregate_paper_attributes(corpus.records()),
    )


REVIEW_CANDIDATE_PAPERS_SQL = f"""{COMMON_CTES},
seeds AS (
    SELECT uid AS review_uid, cited_uid AS seed
    FROM proper_links JOIN papers USING (uid) WHERE is_review),
counted AS (
    SELECT review_uid, uid AS candidate_uid, count(*) AS n_seeds
    FROM seeds JOIN neighbours ON neighbour = seed
    WHERE uid <> review_uid AND uid IN (SELECT uid FROM papers) GROUP BY ALL)
SELECT review_uid,
       (row_number() OVER (PARTITION BY review_uid ORDER BY n_seeds DESC, candidate_uid))::INT
           AS place,
       candidate_uid, n_seeds
FROM counted c ANTI JOIN seeds s ON s.review_uid = c.review_uid AND seed = candidate_uid
WHERE n_seeds >= 2 QUALIFY place <= 20
"""
