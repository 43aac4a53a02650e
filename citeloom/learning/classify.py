"""Classify papers with models trained on labelled records from another source."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.learning.features import as_ml_input, logistic_scores, title_features
from citeloom.operators.embedding import WordModel
from citeloom.operators.links import degrees
from citeloom.plans.scratch import create_snapshot, materialize


def predict_subjects(
    training: DataFrame, targets: DataFrame, model: WordModel
) -> DataFrame:
    """Return ``(uid, predicted_subject, confidence)`` for each ``(uid, title)`` in ``targets``.

    ``training`` contains ``(uid, title, subjects)``. The classifier is a multinomial logistic
    regression on title vectors. A paper with k subjects yields k examples, each with weight 1/k.
    """
    examples = create_snapshot(
        title_features(training, model, "subjects").select(
            "features",
            F.explode("subjects").alias("subject"),
            (1 / F.size("subjects")).alias("weight"),
        )
    )
    if not examples.count:
        raise ValueError("no training paper has a subject")
    indexer = StringIndexer(inputCol="subject", outputCol="label").fit(examples.rows)
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    )
    classifier = estimator.fit(indexer.transform(as_ml_input(examples.rows)))
    examples.discard()
    return classifier.transform(as_ml_input(title_features(targets, model))).select(
        "uid",
        F.lit(indexer.labels)[F.col("prediction").cast("int")].alias(
            "predicted_subject"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def score_reviews(
    training: DataFrame, targets: DataFrame, links: DataFrame, model: WordModel
) -> DataFrame:
    """Return ``(uid, review_score)``, the probability that each target paper is a review.

    ``training`` contains ``(uid, title, is_review)`` and ``targets`` contains ``(uid, title)``.
    Features are the title vector, log-scaled out- and in-degree, and a flag for no references.
    """
    paper_degrees = materialize(degrees(links))
    link_features = F.array(
        F.log1p("out_degree"),
        F.log1p("in_degree"),
        (F.col("out_degree") == 0).cast("double"),
    )

    def build_features(papers: DataFrame, *extra_columns: str) -> DataFrame:
        joined = (
            title_features(papers, model, *extra_columns)
            .join(paper_degrees, "uid", "left")
            .fillna(0)
        )
        return joined.withColumn("features", F.concat("features", link_features))

    examples = build_features(training, "is_review").withColumnRenamed(
        "is_review", "label"
    )
    scored = logistic_scores(examples, build_features(targets), regularization=0.003)
    return scored.select("uid", F.col("score").alias("review_score"))
