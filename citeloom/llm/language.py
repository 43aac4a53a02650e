"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known n-grams, using the longest n-gram length that has a match. A word
is a lowercased sequence of letters, so scripts without spaces are classified by their n-grams.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import temporary_checkpoint, null_as_empty
from citeloom.llm.tasks import (
    Columns,
    as_columns,
    as_tuples,
    computed_columns,
    map_chunks,
)
from citeloom.plans.joins import hash_fraction, with_group_aggregates
from citeloom.plans.scratch import temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_RUN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_WORD_LEVEL = 0
# Log frequency assigned to a feature that was never observed in a language.
_UNSEEN_LOG_PROB = math.log(1e-8)


def _words(text: str) -> list[str]:
    return _LETTER_RUN.findall(text.lower())


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by feature and language.

    ``features[0]`` maps words to rows of ``log_frequencies``; ``features[n]`` does so for n-grams.
    """

    languages: list[str]
    features: list[dict[str, int]]
    log_frequencies: np.ndarray

    def _backed_off(self, word: str) -> list[int]:
        padded = f" {word} "
        for length in range(len(self.features) - 1, _WORD_LEVEL, -1):
            ngrams = [
                padded[start : start + length]
                for start in range(len(padded) - length + 1)
            ]
            indices = map(self.features[length].get, ngrams)
            if known_indices := [index for index in indices if index is not None]:
                return known_indices
        return []

    def identify(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, based on the mean score per word."""
        words = _words(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        word_indices = list(map(self.features[_WORD_LEVEL].get, words))
        scores = self.log_frequencies[
            [index for index in word_indices if index is not None]
        ].sum(0, float)
        ngram_indices, weights = [], []
        for word, index in zip(words, word_indices):
            if index is None and (backoff_indices := self._backed_off(word)):
                ngram_indices += backoff_indices
                weights += [1 / len(backoff_indices)] * len(backoff_indices)
        scores += np.array(weights) @ self.log_frequencies[ngram_indices]
        best = scores.argmax()
        return (
            self.languages[best],
            1 / np.exp((scores - scores[best]) / len(words)).sum(),
        )


def _sample_by_language(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample roughly ``texts_per_language`` distinct texts per language by text hash."""
    text_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    fractions = [
        F.lit(item)
        for lang, n_texts in text_counts
        for item in (lang, texts_per_language / n_texts)
    ]
    sample_fraction = F.create_map(*fractions).cast("map<string, double>")[
        F.col("lang")
    ]
    return labelled.filter(hash_fraction("text") <= sample_fraction).distinct()


def _count_words(chunk: pa.RecordBatch) -> Columns:
    counts = defaultdict(Counter)
    for lang, text in as_tuples(chunk, "lang text"):
        counts[lang].update(_words(text))
    rows = (
        (lang, word, n)
        for lang, word_counts in counts.items()
        for word, n in word_counts.items()
    )
    return as_columns("lang word n", rows)


def _feature_counts(sample: DataFrame, max_ngram_length: int) -> DataFrame:
    """Count features as ``(lang, level, feature, n)``, extracting n-grams from distinct words."""
    partial_counts = map_chunks(
        sample, _count_words, "lang string, word string, n bigint"
    )
    word_counts = temporary_checkpoint(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    levels = word_counts.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(max_ngram_length)))
    )
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    features = F.when(F.col("level") == _WORD_LEVEL, F.array("word"))
    for length in range(1, max_ngram_length + 1):
        ngrams = F.regexp_extract_all(
            padded, F.lit(f"(?=([^\\p{{Cs}}]{{{length}}}))"), 1
        )
        features = features.when(F.col("level") == length, ngrams)
    exploded = levels.select("lang", "level", F.explode(features).alias("feature"), "n")
    return exploded.groupBy("lang", "level", "feature").agg(F.sum("n").alias("n"))


def _build_model(
    languages: list[str], max_ngram_length: int, table: pa.Table
) -> LanguageModel:
    features = [{} for _ in range(max_ngram_length + 1)]
    for index, (level, feature) in enumerate(as_tuples(table, "level feature")):
        features[level][feature] = index
    entries = table["entries"].combine_chunks()
    lang, frequency = entries.flatten().flatten()
    lang_indices = pc.index_in(lang, pa.array(languages, lang.type))
    log_frequencies = np.full(
        (len(table), len(languages)), _UNSEEN_LOG_PROB, np.float32
    )
    log_frequencies[entries.value_parent_indices(), lang_indices] = np.log(
        frequency
    ).clip(_UNSEEN_LOG_PROB)
    return LanguageModel(languages, features, log_frequencies)


def train_language_model(
    documents: DataFrame,
    texts_per_language: int = 2_000,
    max_features: int = 300_000,
    max_ngram_length: int = 5,
) -> LanguageModel:
    """Train a language identification model on the rows with non-null ``text`` and ``lang``.

    The model is fitted on about ``texts_per_language`` distinct texts per language and keeps the
    ``max_features`` words and n-grams with the highest frequency in any one language, so its size
    is bounded regardless of the corpus. Without labelled rows, the model has no languages.
    """
    labelled = documents.select(F.col("lang").cast("string"), "text").dropna()
    with temporary_tables():
        counts = temporary_checkpoint(
            _feature_counts(
                _sample_by_language(labelled, texts_per_language), max_ngram_length
            )
        )
        languages = sorted(
            row.lang for row in counts.select("lang").distinct().collect()
        )
        frequency = (F.col("n") / F.col("total")).alias("frequency")
        top_features = (
            with_group_aggregates(counts, ["lang", "level"], total=F.sum("n"))
            .groupBy("level", "feature")
            .agg(
                F.max(frequency).alias("peak"),
                F.collect_list(F.struct("lang", frequency)).alias("entries"),
            )
            .orderBy(F.desc("peak"), "level", "feature")
            .limit(max_features)
        )
        return _build_model(languages, max_ngram_length, top_features.toArrow())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on each document's full text.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has
    no languages. Ties are broken alphabetically. Texts that mix languages or match no known
    language get low scores.
    """
    identify = partial(map, model.identify)
    return documents.withColumns(
        computed_columns(identify, "lang_pred string, score double", null_as_empty())
    )
