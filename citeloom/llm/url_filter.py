"""Allow or block URLs using rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of host and path. Rules and weights
are inlined in one column expression, so URLs are classified during the scan, without a Python UDF
or a shuffle.
"""

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import bounded_sample, lower_ascii, null_as_empty

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _ngram_hashes() -> Column:
    """Return the distinct n-gram hashes of ``host`` and ``path``, namespaced by column."""

    def hash_ngrams(col_name: str, length: int) -> Column:
        padded = F.concat(F.lit("^"), col_name, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(col_name), ngram))

    hash_arrays = [
        hash_ngrams(col_name, length)
        for col_name in ("host", "path")
        for length in _NGRAM_LENGTHS
    ]
    return F.array_distinct(F.concat(*hash_arrays))


@dataclass(frozen=True)
class UrlModel:
    """A model whose log odds of blocking are ``intercept`` plus one weight per hashed n-gram."""

    weights: list[float]
    intercept: float

    def block_probability(self) -> Column:
        """Predict the block probability from the ``host`` and ``path`` columns."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")

        def add_weight(acc: Column, ngram_hash: Column) -> Column:
            # Matches HashingTF's feature index for a number: both use MurmurHash3 with seed 42.
            return acc + weights[F.pmod(F.hash(ngram_hash), F.lit(len(self.weights)))]

        return 1 / (
            1 + F.exp(-F.aggregate(_ngram_hashes(), F.lit(self.intercept), add_weight))
        )


def split_urls(pages: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``; both are empty if it is null or lacks ``://``.

    The host is everything between ``://`` and the path, with ASCII letters lowercased.
    """
    host, path = (
        F.regexp_extract(null_as_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": lower_ascii(host), "path": path})


def apply_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Ties are broken in favor of the longer host, then the blocking rule.
    """

    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def matches_url(rule: Column) -> Column:
        dot = F.lit(".")
        in_domain = F.concat(dot, "host").endswith(F.concat(dot, rule["host"]))
        return in_domain & F.col("path").startswith(rule["path"])

    sorted_rules = [
        rule._asdict() for rule in sorted(rules, key=precedence, reverse=True)
    ]
    rules_array = F.from_json(
        F.lit(json.dumps(sorted_rules)),
        "array<struct<verdict: string, host: string, path: string>>",
    )
    best_match = F.get(F.filter(rules_array, matches_url), 0)
    return split_urls(pages).withColumns(
        {
            "rule": F.concat(best_match["host"], best_match["path"]),
            "verdict": best_match["verdict"],
        }
    )


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 5_000,
    n_features: int = 1 << 15,
    reg_param: float = 1e-3,
) -> UrlModel:
    """Fit the model on at most ``max_examples`` distinct ``(url, verdict)`` rows, sampled by hash.

    Rows with a verdict other than ``allow`` or ``block`` are ignored. If only one class is present,
    the model always predicts it. With no training examples, the model allows every URL.
    """
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    training_urls = split_urls(
        labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK))
    )
    sample = bounded_sample(training_urls.select("host", "path", label), max_examples)
    examples = sample.select("label", _ngram_hashes().alias("grams")).persist()
    try:
        n_examples, n_blocked = examples.agg(
            F.count("*"), F.count_if(F.col("label") > 0)
        ).first()
        if n_blocked in (0, n_examples):
            return UrlModel(
                [0.0], math.log((n_blocked + 1) / (n_examples - n_blocked + 1))
            )
        hashing_tf = HashingTF(
            numFeatures=n_features, inputCol="grams", outputCol="features"
        )
        regression = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-4
        )
        model = regression.fit(hashing_tf.transform(examples))
        return UrlModel(model.coefficients.toArray().tolist(), model.intercept)
    finally:
        examples.unpersist()


def classify_urls(
    pages: DataFrame, rules: Iterable[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability``.

    When no rule matches, a URL is blocked if that probability exceeds ``threshold``. Null or
    malformed URLs match no rule and are scored with an empty host and path.
    """
    scored = apply_rules(pages, rules).withColumn(
        "block_probability", model.block_probability()
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
