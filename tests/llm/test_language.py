"""Test language identification: n-gram backoff, held-out accuracy and edge cases."""

import math

import numpy as np
import pytest
from pytest import approx

from citeloom.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.documents import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 100, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    duplicate_rows = [(100, generate_text("copy", 50, "bb"), "bb")] * 200
    train_df = documents(spark, rows + duplicate_rows + EDGE_CASE_ROWS[:5])
    return train_language_model(train_df, texts_per_language=20, max_features=3_000)


def test_scoring_backs_off_from_word_to_longest_known_ngram():
    features = [{"known": 0}, {"z": 1}, {"ab": 2, "b ": 3}]
    log_frequencies = np.log([[0.9, 0.1], [0.2, 0.8], [0.3, 0.1], [0.12, 0.01]])
    model = LanguageModel(["first", "second"], features, log_frequencies)
    assert model.identify("KNOWN!") == ("first", approx(0.9))
    assert model.identify("zq") == ("second", approx(0.8))
    assert model.identify("zab") == ("first", approx(6 / 7))
    assert model.identify("known zq") == ("first", approx(1 / (1 + math.sqrt(4 / 9))))
    assert model.identify("qq") == ("first", 0.5)


def test_identifies_language_of_unseen_texts_and_words(spark, model):
    rows = [
        (n, generate_text(f"new {n}", 3, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 50)
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in predictions)
    assert len(model.log_frequencies) <= 3_000


def test_prediction_uses_full_text(model):
    assert (
        model.identify(
            f"{generate_text(1, 5_000, 'bb')} {generate_text(2, 20_000, 'cc')}"
        )[0]
        == "cc"
    )


def test_language_is_undetermined_for_text_without_letters(spark, model):
    predictions = identify_languages(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        if row.doc_id in (-5, -4, -3, -2):
            assert (row.lang_pred, row.score) == ("und", 0)
        else:
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
