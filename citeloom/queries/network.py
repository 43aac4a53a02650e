"""Queries on the structure of the citation network."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.clusters import aggregate_node_attributes
from citeloom.operators.links import distinct_links, links_by_citer, pruned_links
from citeloom.operators.papers import aggregate_paper_attributes
from citeloom.queries.definitions import COMMON_CTES
from citeloom.reports import estimates, network
from citeloom.sources.corpus import SOURCES, Corpus


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each node's in- and out-degree and whether pruning retains its incoming links.

    Returns one row per id that appears in a link. A self-link counts toward both degrees.
    """
    return network.compute_node_degrees(
        distinct_links(Corpus(spark, folder).citations())
    )


NODE_DEGREES_SQL = (
    f"{COMMON_CTES} SELECT *, out_degree > 0 OR in_degree > 1 AS is_kept FROM degrees"
)


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the in- and out-degree distributions of the unpruned network.

    Returns one row per direction and degree (including 0), with the number of nodes that have
    exactly and at least that degree. Use this to see what a degree threshold would remove.
    """
    return network.compute_degree_distribution(
        distinct_links(Corpus(spark, folder).citations())
    )


DEGREE_DISTRIBUTION_SQL = f"""{COMMON_CTES}
SELECT direction, degree, count(*) AS n_nodes,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS n_at_least,
       n_at_least / (SELECT count(*) FROM degrees) AS share_at_least
FROM (SELECT 'in' AS direction, in_degree AS degree FROM degrees
      UNION ALL SELECT 'out', out_degree FROM degrees)
GROUP BY direction, degree
"""


def pruned_away_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes removed by pruning, with the reason and whether each has a paper record.

    ``reason`` is either ``cited_once``, with the only citing work in ``cited_by``, or
    ``lost_all_links`` for an uncited work whose references were all removed as ``cited_once``.
    """
    corpus = Corpus(spark, folder)
    links = distinct_links(corpus.citations())
    return network.find_removed_nodes(
        links, aggregate_paper_attributes(corpus.records())
    )


PRUNED_AWAY_NODES_SQL = f"""{COMMON_CTES}
SELECT d.uid, if(out_degree = 0, 'cited_once', 'lost_all_links') AS reason, l.uid AS cited_by,
       d.uid IN (SELECT uid FROM papers) AS has_record
FROM degrees d LEFT JOIN links l ON l.cited_uid = d.uid
WHERE d.uid NOT IN (SELECT unnest([uid, cited_uid]) FROM pruned_links)
"""


def nodes_without_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes in the pruned network that have no matching paper record.

    Each id has one row, with its degrees in the pruned network and whether it appears in the
    cluster file.
    """
    corpus = Corpus(spark, folder)
    papers = aggregate_paper_attributes(corpus.records())
    nodes = aggregate_node_attributes(corpus.cluster_rows())
    return network.find_nodes_without_record(
        pruned_links(corpus.citations()), papers, nodes
    )


NODES_WITHOUT_RECORD_SQL = f"""{COMMON_CTES}
SELECT uid, count(*) FILTER (is_cited) AS in_degree, count(*) FILTER (NOT is_cited) AS out_degree,
       uid IN (SELECT uid FROM nodes) AS in_cluster_file
FROM (SELECT unnest([uid, cited_uid]) AS uid, unnest([false, true]) AS is_cited FROM pruned_links)
ANTI JOIN papers USING (uid) GROUP BY uid
"""


def network_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the network before pruning, after pruning and after filtering to clustered papers.

    Returns one row per ``stage``, with link, node and self-link counts and maximum degrees.
    """
    corpus = Corpus(spark, folder)
    papers = aggregate_paper_attributes(corpus.records())
    nodes = aggregate_node_attributes(corpus.cluster_rows())
    return network.network_profile(distinct_links(corpus.citations()), papers, nodes)


_STAGE_LINKS = f"""{COMMON_CTES},
clustered AS (SELECT uid FROM papers JOIN nodes USING (uid) WHERE has_cl),
full_links AS (FROM links),
clustered_links AS (
    FROM pruned_links WHERE uid IN (FROM clustered) AND cited_uid IN (FROM clustered))
"""

NETWORK_PROFILE_SQL = _STAGE_LINKS + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS n_links,
           (SELECT count(DISTINCT id)
            FROM (SELECT unnest([uid, cited_uid]) AS id FROM {stage}_links)) AS n_nodes,
           count(DISTINCT uid) AS n_citing, count(DISTINCT cited_uid) AS n_cited,
           count(*) FILTER (uid = cited_uid) AS n_self_links,
           coalesce(max(n_in), 0) AS max_in_degree, coalesce(max(n_out), 0) AS max_out_degree
    FROM (SELECT *, count(*) OVER (PARTITION BY cited_uid) AS n_in,
                 count(*) OVER (PARTITION BY uid) AS n_out FROM {stage}_links)"""
    for stage in ("full", "pruned", "clustered")
)


def link_losses_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count the links removed during cleaning by citing year, to reveal bias across years.

    Returns one row per year, with a null year for undated citing works. Each link is counted as
    pruned, dropped because of an unclustered endpoint, or retained.
    """
    corpus = Corpus(spark, folder)
    papers = aggregate_paper_attributes(corpus.records())
    nodes = aggregate_node_attributes(corpus.cluster_rows())
    return network.count_removed_links_by_year(
        distinct_links(corpus.citations()), papers, nodes
    )


LINK_LOSSES_BY_YEAR_SQL = f"""{_STAGE_LINKS}
SELECT pub_year AS citing_year, count(*) AS n_links, count(*) - count(p.uid) AS n_pruned,
       count(p.uid) - count(c.uid) AS n_unclustered, count(c.uid) AS n_kept,
       n_kept / n_links AS kept_share
FROM links LEFT JOIN pruned_links p USING (uid, cited_uid)
LEFT JOIN clustered_links c USING (uid, cited_uid) LEFT JOIN papers USING (uid)
GROUP BY pub_year
"""


def co_cited_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of works that are co-cited by at least three papers.

    Returns one row per pair, with the smaller id first. ``strength`` is the cosine similarity: the
    co-citation count divided by the geometric mean of the two citation counts. The result is
    exact, even for high-degree nodes.
    """
    citations = Corpus(spark, folder).citations()
    return network.find_co_cited_pairs(links_by_citer(citations, self_links=False))


CO_CITED_PAIRS_SQL = f"""{COMMON_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY cited_uid) AS n FROM proper_links)
SELECT a.cited_uid AS uid_1, b.cited_uid AS uid_2, count(*) AS n_shared,
       count(*) / sqrt(a.n * b.n) AS strength
FROM sized a JOIN sized b ON a.uid = b.uid AND a.cited_uid < b.cited_uid
GROUP BY uid_1, uid_2, a.n, b.n HAVING n_shared >= 3
"""


def coupled_paper_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of papers that share at least three references (bibliographic coupling).

    Returns one row per pair, with the smaller id first. ``overlap`` is the Jaccard similarity of
    the two reference sets. The result is exact, even for high-degree nodes.
    """
    citations = Corpus(spark, folder).citations()
    return network.find_coupled_pairs(distinct_links(citations, self_links=False))


COUPLED_PAPER_PAIRS_SQL = f"""{COMMON_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY uid) AS n FROM proper_links)
SELECT a.uid AS uid_1, b.uid AS uid_2, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM sized a JOIN sized b ON a.cited_uid = b.cited_uid AND a.uid < b.uid
GROUP BY uid_1, uid_2, a.n, b.n HAVING n_shared >= 3
"""


def approx_network_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct link and node counts per source and overall, for capacity planning.

    Returns one row each for ``a``, ``b`` and ``all``. The row count is exact; the other counts
    have a relative error of about 1%.
    """
    corpus = Corpus(spark, folder)
    return estimates.estimate_network_size(
        {source: corpus.citations(source) for source in SOURCES}
    )


def approx_most_cited(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (highly cited ids and placeholders) in the raw ``cited_uid`` column.

    Returns one row per value that occurs in about 0.04% of rows or more, including ``NULL`` and
    the empty string. The error in ``est_rows`` is less than 0.01% of the total row count.
    """
    return estimates.find_frequent_targets(Corpus(spark, folder).citations())
