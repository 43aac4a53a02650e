"""Train word vectors on the corpus using correspondence analysis.

A paper's vector is the mean of its token vectors, and a token's vector is the mean of its paper
vectors (reciprocal averaging; Hill, 1973). Iterating from a random initialization, with whitening
after each step, finds the directions in which paper vocabularies differ most, so tokens that
co-occur get similar vectors.

The vocabulary grows with the corpus, but the most frequent tokens cover nearly all occurrences. A
bounded number of these are broadcast; only the remaining *rare* tokens are looked up with a join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.numeric import l2_normalize, vector_mean, vector_sum
from citeloom.functions.text import tokens
from citeloom.operators.embedding import WordModel
from citeloom.plans.joins import hash_fraction, lookup_join
from citeloom.plans.scratch import (
    Snapshot,
    create_snapshot,
    materialize,
    temporary_tables,
)

# Extra dimensions speed up convergence of the requested ones.
_OVERSAMPLING_DIMENSIONS = 10


def _explode_tokens(texts: DataFrame, *extra_columns: str) -> DataFrame:
    return texts.select(F.explode(F.split("text", " ")).alias("token"), *extra_columns)


def _rare_token_threshold(vocabulary: DataFrame, max_common: int) -> int:
    """Return the highest ``n_papers`` of a rare token, leaving at most ``max_common`` above it.

    Collects one row per distinct count: fewer than ``sqrt(2 * n)`` rows for n token occurrences.
    """
    n_common = 0
    for n_papers, n_tokens in sorted(vocabulary.groupBy("n_papers").count().collect())[
        ::-1
    ]:
        if (n_common := n_common + n_tokens) > max_common:
            return n_papers
    return 0


def _with_rare_tokens(
    texts: DataFrame, vocabulary: DataFrame, rare_threshold: int
) -> DataFrame:
    """Add ``rare_text``: the rare tokens of each text, or null if it has none."""
    is_rare = F.col("n_papers") <= rare_threshold
    common_tokens, rare_tokens = (
        vocabulary.filter(condition).select("token")
        for condition in (~is_rare, is_rare)
    )
    occurrences = materialize(
        _explode_tokens(texts, "uid").join(
            F.broadcast(common_tokens), "token", "left_anti"
        )
    )
    rare_text = F.array_join(F.sort_array(F.collect_list("token")), " ").alias(
        "rare_text"
    )
    rare_texts = (
        lookup_join(occurrences, rare_tokens, "token").groupBy("uid").agg(rare_text)
    )
    return materialize(texts.join(rare_texts, "uid", "left"))


def _embed_texts(
    texts: DataFrame, vectors: DataFrame, rare_threshold: int
) -> DataFrame:
    """Return ``(text, vec)`` with the mean token vector of each text."""
    is_rare = F.col("n_papers") <= rare_threshold

    def embed_with(model: WordModel, df: DataFrame) -> DataFrame:
        return model.embed(df, "text", keep=["text"]).select("text", "vec")

    if not rare_threshold:
        return embed_with(WordModel(vectors), texts)
    rare_model = WordModel(vectors.filter(is_rare), max_broadcast_bytes=0)
    if vectors.filter(~is_rare).isEmpty():
        return embed_with(rare_model, texts)
    common_model = WordModel(vectors.filter(~is_rare))
    mixed_texts = texts.filter("rare_text IS NOT NULL")
    rare_embeddings = rare_model.embed(mixed_texts, "rare_text", keep=["text"])
    rare_embeddings = rare_embeddings.selectExpr(
        "uid", "text", "n_tokens AS n_rare", "vec AS rare_vec"
    )
    rare_fraction = F.col("n_rare") / F.col("n_tokens")
    combined_vec = F.zip_with(
        "vec", "rare_vec", lambda x, y: (x + y * rare_fraction).cast("float")
    )
    mixed_embeddings = common_model.embed(
        rare_embeddings, "text", keep=["text", "n_rare", "rare_vec"]
    ).select("text", combined_vec)
    return embed_with(common_model, texts.filter("rare_text IS NULL")).union(
        mixed_embeddings
    )


def _average_by_token(
    text_vectors: DataFrame, width: int, min_papers: int
) -> DataFrame:
    """Return ``(token, n_papers, vec)`` with the mean vector of the texts containing each token."""
    return (
        _explode_tokens(text_vectors, "vec")
        .groupBy("token")
        .agg(
            F.count("*").alias("n_papers"),
            vector_mean("vec", width).cast("array<float>").alias("vec"),
        )
        .filter(F.col("n_papers") >= min_papers)
    )


def _second_moments(vectors: DataFrame, width: int) -> np.ndarray:
    """Compute the second-moment matrix of the token vectors, weighted by ``n_papers``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width, width))
        for batch in batches:
            block = (
                batch["vec"].flatten().to_numpy().reshape(-1, width).astype(np.float64)
            )
            moments += block.T * batch["n_papers"].to_numpy() @ block
        yield pa.record_batch({"axis": np.arange(width), "vec": list(moments)})

    partial_sums = vectors.drop("token").mapInArrow(
        compute_partial_sums, "axis bigint, vec array<double>"
    )
    rows = partial_sums.groupBy("axis").agg(vector_sum("vec", width)).collect()
    return np.array([row for _, row in sorted(rows)])


def _whiten_vectors(vectors: DataFrame, width: int) -> tuple[Snapshot, np.ndarray]:
    """Project ``vec`` onto uncorrelated, equally scaled axes, in descending eigenvalue order.

    Also returns the eigenvalues of the second-moment matrix before whitening.
    """
    eigenvectors, eigenvalues, _ = np.linalg.svd(_second_moments(vectors, width))
    is_significant = eigenvalues > 1e-10 * eigenvalues[0]
    whitening_matrix = (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1))
    )

    @F.arrow_udf("array<float>")
    def whiten(column: pa.Array) -> pa.Array:
        block = (
            column.flatten().to_numpy().reshape(-1, width) @ whitening_matrix
        ).astype(np.float32)
        offsets = np.arange(len(column) + 1, dtype=np.int32) * width
        return pa.ListArray.from_arrays(offsets, block.ravel())

    return create_snapshot(vectors.withColumn("vec", whiten("vec"))), eigenvalues


def learn_word_vectors(
    papers: DataFrame,
    dimensions: int = 50,
    min_papers: int = 2,
    tolerance: float = 0.05,
    max_common: int = 250_000,
) -> DataFrame:
    """Return unit vectors ``(token, vec)`` for tokens that occur in at least ``min_papers`` papers.

    Tokens come from the titles and abstracts in ``papers``, the output of
    ``aggregate_paper_attributes``. The result can be used as the table of a ``WordModel``.
    Explained variance rises as the axes converge, and training stops once its relative gain falls
    below ``tolerance``. At most ``max_common`` tokens are broadcast; this affects only the lookup
    strategy and never excludes a token.
    """
    width = dimensions + _OVERSAMPLING_DIMENSIONS
    # Deduplicate tokens within each text so that repeated words do not dominate its vector.
    text = F.array_join(
        F.array_distinct(tokens(F.concat_ws(" ", "title", "abstract"))), " "
    )
    texts = materialize(papers.select("uid", text.alias("text"))).filter(
        F.col("text") != ""
    )
    vocabulary = (
        _explode_tokens(texts)
        .groupBy("token")
        .count()
        .filter(F.col("count") >= min_papers)
    )
    axes = F.sequence(F.lit(1), F.lit(width))
    random_vec = F.transform(
        axes, lambda axis: (hash_fraction("token", axis) - 0.5).cast("float")
    )
    initial_vectors = create_snapshot(
        vocabulary.select(
            "token", F.col("count").alias("n_papers"), random_vec.alias("vec")
        )
    )
    if not initial_vectors.count:
        return initial_vectors.rows.drop("n_papers")
    if rare_threshold := _rare_token_threshold(initial_vectors.rows, max_common):
        texts = _with_rare_tokens(texts, initial_vectors.rows, rare_threshold)
    (vectors, _), variances = _whiten_vectors(initial_vectors.rows, width), [0.0]
    initial_vectors.discard()
    while len(variances) < 2 or variances[-1] > (1 + tolerance) * variances[-2]:
        with temporary_tables():
            text_vectors = _embed_texts(texts, vectors.temporary().rows, rare_threshold)
            vectors, eigenvalues = _whiten_vectors(
                materialize(_average_by_token(text_vectors, width, min_papers)), width
            )
        variances.append(eigenvalues[:dimensions].sum())
    unit_vec = l2_normalize(F.slice("vec", 1, dimensions)).cast("array<float>")
    return vectors.rows.select("token", unit_vec.alias("vec"))
