"""Queries on title embeddings."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.clusters import top_clusters
from citeloom.operators.embedding import WordModel, direction, title_vectors
from citeloom.operators.links import distinct_links
from citeloom.operators.nearest import nearest_vectors
from citeloom.operators.papers import aggregate_paper_attributes
from citeloom.queries.definitions import COMMON_CTES, tokens_sql, vectors_sql
from citeloom.reports import titles
from citeloom.sources.corpus import Corpus

_TITLE_VECTORS = f"""{COMMON_CTES},
vectors AS (
    SELECT uid, vec FROM ({vectors_sql("SELECT uid, title AS text FROM papers")})
    WHERE list_dot_product(vec, vec) > 0)
"""


def unknown_title_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-vocabulary title tokens, which bias title vectors toward zero.

    Returns one row per token, with its occurrence and paper counts and whether its lowercase form
    is in the vocabulary.
    """
    corpus = Corpus(spark, folder)
    return titles.find_oov_tokens(
        aggregate_paper_attributes(corpus.records()), corpus.word_vectors()
    )


UNKNOWN_TITLE_TOKENS_SQL = f"""{COMMON_CTES}
SELECT token, count(*) AS n_occurrences, count(DISTINCT uid) AS n_papers,
       lower(token) IN (SELECT token FROM word_vectors) AS known_in_lower_case
FROM (SELECT uid, unnest({tokens_sql("title")}) AS token FROM papers)
ANTI JOIN word_vectors USING (token) GROUP BY token
"""


def citation_title_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each citation by the title similarity of the citing and cited papers.

    Returns one row per link between two distinct papers with nonzero title vectors, with their
    ``cosine`` similarity.
    """
    corpus = Corpus(spark, folder)
    vectors = title_vectors(corpus.records(), WordModel(corpus.word_vectors()))
    return titles.compute_citation_similarity(
        distinct_links(corpus.citations(), self_links=False), vectors
    )


CITATION_TITLE_SIMILARITY_SQL = f"""{_TITLE_VECTORS}
SELECT l.uid, cited_uid, list_cosine_similarity(s.vec, t.vec) AS cosine
FROM proper_links l JOIN vectors s ON s.uid = l.uid JOIN vectors t ON t.uid = l.cited_uid
"""


def cluster_title_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean title vector and coherence of each top-level cluster.

    Returns one row per cluster with nonzero title vectors. ``coherence`` is their mean cosine
    similarity to the ``centroid``.
    """
    corpus = Corpus(spark, folder)
    model = WordModel(corpus.word_vectors())
    members = top_clusters(corpus.cluster_rows())
    vectors = title_vectors(corpus.records(), model)
    return titles.compute_cluster_centroids(members, vectors, model.dimensions)


CLUSTER_TITLE_CENTROIDS_SQL = f"""{_TITLE_VECTORS},
placed AS (FROM members JOIN vectors USING (uid)),
centroids AS (
    SELECT cl_top, list(x ORDER BY i) AS centroid
    FROM (SELECT cl_top, i, avg(x) AS x
          FROM (SELECT cl_top, unnest(vec) AS x, generate_subscripts(vec, 1) AS i FROM placed)
          GROUP BY ALL)
    GROUP BY ALL)
SELECT cl_top, count(*) AS n_papers, centroid,
       avg(list_cosine_similarity(vec, centroid))
           FILTER (list_dot_product(centroid, centroid) > 0) AS coherence
FROM placed JOIN centroids USING (cl_top) GROUP BY cl_top, centroid
"""


def similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find each paper's five approximate nearest neighbours by title vector.

    Each match has a rank and an exact ``cosine`` similarity. Some true neighbours may be missed.
    """
    corpus = Corpus(spark, folder)
    vectors = title_vectors(corpus.records(), WordModel(corpus.word_vectors()))
    return nearest_vectors(vectors.select("uid", direction().alias("vec")), k=5)
