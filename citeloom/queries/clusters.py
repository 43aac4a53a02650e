"""Queries on the precomputed clustering supplied with the corpus."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.clusters import (
    aggregate_node_attributes,
    node_paths,
    top_clusters,
)
from citeloom.operators.links import distinct_links, neighbours
from citeloom.operators.papers import aggregate_paper_attributes, collect_paper_subjects
from citeloom.queries.definitions import COMMON_CTES
from citeloom.reports import cluster_links, clusters
from citeloom.sources.corpus import Corpus


def cluster_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count papers with a cluster assignment, overall and by publication year.

    Returns one row per ``period``: a year, ``unknown`` or ``all``. Any non-empty ``cl`` counts as
    an assignment.
    """
    corpus = Corpus(spark, folder)
    return clusters.compute_coverage(
        aggregate_paper_attributes(corpus.records()),
        aggregate_node_attributes(corpus.cluster_rows()),
    )


CLUSTER_COVERAGE_SQL = f"""{COMMON_CTES}
SELECT period, count(*) AS n_papers, count(*) FILTER (has_cl) AS n_clustered,
       n_clustered / n_papers AS clustered_share
FROM (SELECT unnest(['all', coalesce(lpad(pub_year::TEXT, 4, '0'), 'unknown')]) AS period, has_cl
      FROM papers LEFT JOIN nodes USING (uid))
GROUP BY period
"""


def cluster_depth_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute top-level and leaf cluster counts and depth statistics for the hierarchy.

    Returns a single row, aggregated over nodes with a well-formed cluster path. The node itself
    counts as the last level, so the minimum depth is 2.
    """
    return clusters.compute_depth_profile(
        node_paths(Corpus(spark, folder).cluster_rows())
    )


CLUSTER_DEPTH_PROFILE_SQL = f"""{COMMON_CTES}
SELECT count(*) AS n_nodes, count(DISTINCT parts[1]) AS n_top_clusters,
       count(DISTINCT cl) AS n_bottom_clusters, max(len(parts) + 1)::INT AS max_depth,
       avg(len(parts) + 1) AS mean_depth, stddev_samp(len(parts) + 1) AS std_depth
FROM paths
"""


def large_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-level clusters with at least 100 nodes.

    These are the clusters that the second clustering step splits. Each row includes the cluster's
    size and its share of all clustered nodes.
    """
    return clusters.large_clusters(top_clusters(Corpus(spark, folder).cluster_rows()))


LARGE_CLUSTERS_SQL = f"""{COMMON_CTES}
SELECT cl_top, count(*) AS n_nodes, count(*) / (SELECT count(*) FROM members) AS node_share
FROM members GROUP BY cl_top HAVING n_nodes >= 100
"""


def cluster_tree_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up node counts and flow to every cluster at every level of the hierarchy.

    Returns one row per cluster path or path prefix, with its level, parent and child count.
    """
    return clusters.roll_up_hierarchy(node_paths(Corpus(spark, folder).cluster_rows()))


CLUSTER_TREE_ROLLUP_SQL = f"""{COMMON_CTES}
SELECT array_to_string(parts[:k], ':') AS cl, k::INT AS tree_level,
       CASE WHEN k > 1 THEN array_to_string(parts[:k - 1], ':') END AS parent_cl,
       count(*) AS n_nodes, count(DISTINCT parts[k + 1]) AS n_children,
       sum(coalesce(flow::DOUBLE, 0)) AS total_flow
FROM (SELECT parts, flow, generate_subscripts(parts, 1) AS k FROM paths) GROUP BY 1, 2, 3
"""


def top_papers_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten papers by flow in each top-level cluster.

    Each row includes the paper's rank and title; ties are broken by ascending id. Nodes that lack
    a paper record or a finite flow are excluded.
    """
    corpus = Corpus(spark, folder)
    return clusters.get_top_papers(
        aggregate_paper_attributes(corpus.records()),
        aggregate_node_attributes(corpus.cluster_rows()),
    )


TOP_PAPERS_PER_CLUSTER_SQL = f"""{COMMON_CTES}
SELECT cl_top, (row_number() OVER (PARTITION BY cl_top ORDER BY flow DESC, uid))::INT AS place,
       uid, flow, title
FROM papers JOIN nodes USING (uid) WHERE cl_top IS NOT NULL AND flow IS NOT NULL
QUALIFY place <= 10
"""


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each top-level cluster's size, year range and most frequent journal.

    Returns one row per cluster. Years and journals come from the nodes that have a paper record.
    """
    corpus = Corpus(spark, folder)
    return clusters.summarize_clusters(
        top_clusters(corpus.cluster_rows()),
        aggregate_paper_attributes(corpus.records()),
    )


CLUSTER_SUMMARY_SQL = f"""{COMMON_CTES}
SELECT cl_top, count(*) AS n_nodes, count(is_review) AS n_papers, min(pub_year) AS first_year,
       max(pub_year) AS last_year, count(DISTINCT journal) AS n_journals,
       first(journal ORDER BY n DESC, journal) AS top_journal
FROM (SELECT *, count(journal) OVER (PARTITION BY cl_top, journal) AS n
      FROM members LEFT JOIN papers USING (uid))
GROUP BY cl_top
"""


def cluster_subject_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each top-level cluster's subject distribution and its share of each subject.

    Returns one row per cluster and subject. A paper with k subjects contributes a weight of 1/k to
    each. ``cluster_share`` and ``subject_share`` divide the summed weight by the cluster total and
    the subject total, respectively.
    """
    corpus = Corpus(spark, folder)
    cluster_assignments = top_clusters(corpus.cluster_rows())
    return clusters.compute_subject_mix(
        cluster_assignments, collect_paper_subjects(corpus.records())
    )


CLUSTER_SUBJECT_MIX_SQL = f"""{COMMON_CTES}
SELECT *, weight / sum(weight) OVER (PARTITION BY cl_top) AS cluster_share,
       weight / sum(weight) OVER (PARTITION BY subject) AS subject_share
FROM (SELECT cl_top, subject, count(*) AS n_papers, sum(fraction) AS weight
      FROM members JOIN subjects USING (uid) GROUP BY ALL)
"""


def cluster_title_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most distinctive title terms for each top-level cluster.

    Terms are lowercased and must appear in at least two of the cluster's papers. The ``score``
    favors terms that are frequent in the cluster and rare elsewhere, so no stop word list is
    needed.
    """
    corpus = Corpus(spark, folder)
    return clusters.get_top_title_terms(
        top_clusters(corpus.cluster_rows()),
        aggregate_paper_attributes(corpus.records()),
    )


CLUSTER_TITLE_TERMS_SQL = rf"""{COMMON_CTES},
used AS (
    SELECT DISTINCT cl_top, uid, lower(unnest(regexp_extract_all(title, '[\pL\pN]+'))) AS term
    FROM members JOIN papers USING (uid)),
scored AS (
    SELECT cl_top, term, count(*) AS n_papers,
           count(*) * count(*) / sum(count(*)) OVER (PARTITION BY term) AS score
    FROM used GROUP BY cl_top, term)
SELECT cl_top, (row_number() OVER (PARTITION BY cl_top ORDER BY score DESC, term))::INT AS place,
       term, n_papers, score
FROM scored WHERE n_papers >= 2 QUALIFY place <= 5
"""


def cluster_citation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the citation network into a weighted network of top-level clusters.

    Returns one row per pair of citing and cited clusters, with the link count and its share of the
    citing cluster's links. Links with an unclustered endpoint are excluded.
    """
    corpus = Corpus(spark, folder)
    links = distinct_links(corpus.citations())
    return cluster_links.build_citation_matrix(
        links, top_clusters(corpus.cluster_rows())
    )


CLUSTER_CITATION_MATRIX_SQL = f"""{COMMON_CTES}
SELECT s.cl_top AS citing_cl_top, t.cl_top AS cited_cl_top, count(*) AS n_links,
       count(*) / sum(count(*)) OVER (PARTITION BY s.cl_top) AS out_share
FROM links l JOIN members s ON s.uid = l.uid JOIN members t ON t.uid = l.cited_uid
GROUP BY s.cl_top, t.cl_top
"""

_LINK_ENDS = f"""{COMMON_CTES},
ends AS (
    SELECT unnest([s.uid, t.uid]) AS uid, unnest([s.cl_top, t.cl_top]) AS cl_top,
           unnest([true, false]) AS cites, s.cl_top <> t.cl_top AS crosses
    FROM proper_links l JOIN members s ON s.uid = l.uid JOIN members t ON t.uid = l.cited_uid)
"""


def cluster_cohesion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute intra- and inter-cluster link counts and conductance for each top-level cluster.

    Returns one row per cluster that has links. ``conductance`` is the cut size divided by the
    volume (number of link endpoints) of the smaller side of the cut; 0 means that the cluster is
    disconnected from the others.
    """
    corpus = Corpus(spark, folder)
    links = distinct_links(corpus.citations(), self_links=False)
    return cluster_links.compute_cohesion(links, top_clusters(corpus.cluster_rows()))


CLUSTER_COHESION_SQL = f"""{_LINK_ENDS}
SELECT cl_top, count(*) FILTER (cites AND NOT crosses) AS n_inner,
       count(*) FILTER (cites AND crosses) AS n_out,
       count(*) FILTER (NOT cites AND crosses) AS n_in,
       (n_out + n_in) / nullif(least(count(*), sum(count(*)) OVER () - count(*)), 0) AS conductance
FROM ends GROUP BY cl_top
"""


def cluster_code_length(spark: SparkSession, folder: str) -> DataFrame:
    """Score the precomputed top-level clusters by map equation code length and modularity.

    Returns a single row. Links are treated as undirected. For a good clustering,
    ``two_level_bits`` is well below ``one_level_bits``.
    """
    corpus = Corpus(spark, folder)
    links = distinct_links(corpus.citations(), self_links=False)
    return cluster_links.compute_code_length(links, top_clusters(corpus.cluster_rows()))


CLUSTER_CODE_LENGTH_SQL = f"""{_LINK_ENDS},
visits AS (SELECT count(*) / (SELECT count(*) FROM ends) AS p FROM ends GROUP BY uid),
node_bits AS (SELECT -sum(p * log2(p)) FROM visits),
modules AS (
    SELECT count(*) / (SELECT count(*) FROM ends) AS p,
           count(*) FILTER (crosses) / (SELECT count(*) FROM ends) AS q
    FROM ends GROUP BY cl_top)
SELECT (SELECT count(*) // 2 FROM ends) AS n_links, count(*) AS n_clusters,
       (FROM node_bits) AS one_level_bits,
       coalesce(sum(q) * log2(nullif(sum(q), 0)) - 2 * sum(q * log2(nullif(q, 0))), 0)
           + (FROM node_bits) + sum((p + q) * log2(p + q)) AS two_level_bits,
       sum(p - q - p * p) AS modularity
FROM modules
"""


def citation_cluster_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance between each citation's endpoints in the cluster hierarchy.

    Returns one row per link whose endpoints both have a cluster path, with the depth of their
    common prefix and the tree distance between their leaf clusters.
    """
    corpus = Corpus(spark, folder)
    links = distinct_links(corpus.citations())
    return cluster_links.compute_tree_distances(
        links, node_paths(corpus.cluster_rows())
    )


CITATION_CLUSTER_DISTANCE_SQL = f"""{COMMON_CTES}
SELECT l.uid, cited_uid,
       len([k FOR k IN range(1, 1 + least(len(s.parts), len(t.parts)))
            IF s.parts[:k] = t.parts[:k]])::INT AS shared_levels,
       (len(s.parts) + len(t.parts) - 2 * shared_levels)::INT AS tree_distance
FROM links l JOIN paths s ON s.uid = l.uid JOIN paths t ON t.uid = l.cited_uid
"""


def assign_unclustered_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each unclustered paper to the most common top-level cluster among its neighbours.

    Returns one row per unclustered paper, with its number of clustered neighbours and the vote
    count for the assigned cluster. Ties are broken by ascending cluster id, and new assignments
    do not count as votes.
    """
    corpus = Corpus(spark, folder)
    papers = aggregate_paper_attributes(corpus.records())
    cluster_assignments = top_clusters(corpus.cluster_rows())
    return cluster_links.assign_unclustered(
        neighbours(corpus.citations()), papers, cluster_assignments
    )


ASSIGN_UNCLUSTERED_PAPERS_SQL = f"""{COMMON_CTES},
votes AS (
    SELECT n.uid, cl_top, count(*) AS n
    FROM neighbours n JOIN members m ON m.uid = neighbour GROUP BY ALL)
SELECT uid, coalesce(sum(n), 0)::BIGINT AS n_neighbours,
       first(cl_top ORDER BY n DESC, cl_top) AS cl_top, coalesce(max(n), 0) AS n_votes
FROM papers ANTI JOIN members USING (uid) LEFT JOIN votes USING (uid) GROUP BY uid
"""
