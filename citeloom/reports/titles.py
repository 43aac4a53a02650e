"""Title embedding reports: vocabulary coverage, citation similarity and cluster centroids.

``vectors`` is the output of ``title_vectors``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.numeric import dot, l2_norm, vector_mean
from citeloom.functions.text import tokens
from citeloom.operators.embedding import direction
from citeloom.operators.links import ENDPOINT_COLUMNS, join_endpoints
from citeloom.plans.scratch import materialize


def find_oov_tokens(papers: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Find out-of-vocabulary title tokens and flag those whose lowercase form has a word vector.

    Tokens are aggregated before the join, so even a frequent token contributes only one row.
    """
    vocabulary = word_vectors.select("token")
    # Append each title's distinct tokens to get term and document frequency in one aggregation.
    exploded_tokens = F.posexplode(
        F.concat("tokens", F.array_distinct("tokens"))
    ).alias("place", "token")
    is_occurrence = F.col("place") < F.col("n_tokens")
    return (
        papers.select(tokens("title").alias("tokens"))
        .withColumn("n_tokens", F.size("tokens"))
        .select("n_tokens", exploded_tokens)
        .groupBy("token")
        .agg(
            F.count_if(is_occurrence).alias("n_occurrences"),
            F.count_if(~is_occurrence).alias("n_papers"),
        )
        .join(vocabulary, "token", "left_anti")
        .join(vocabulary.toDF("known"), F.lower("token") == F.col("known"), "left")
        .withColumn("known_in_lower_case", F.col("known").isNotNull())
        .drop("known")
    )


def compute_citation_similarity(links: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the cosine similarity of the citing and cited title vectors for each link."""
    cosine = dot("citing_vec", "cited_vec") / (
        F.col("citing_length") * F.col("cited_length")
    )
    return join_endpoints(links, materialize(vectors), cited_first=True).select(
        *ENDPOINT_COLUMNS, cosine.alias("cosine")
    )


def compute_cluster_centroids(
    members: DataFrame, vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Compute each top-level cluster's centroid and its titles' mean cosine similarity to it.

    The mean similarity equals the mean of the unit vectors projected onto the centroid, so both
    are computed in one pass.
    """
    return (
        members.join(vectors, "uid")
        .withColumn("direction", direction())
        .groupBy("cl_top")
        .agg(
            F.count("*").alias("n_papers"),
            vector_mean("vec", dimensions).alias("centroid"),
            vector_mean("direction", dimensions).alias("direction"),
        )
        .withColumn(
            "coherence", F.try_divide(dot("direction", "centroid"), l2_norm("centroid"))
        )
        .drop("direction")
    )
