"""Contract tests for how every operator handles empty input and existing input columns."""

import pytest
from pyspark.sql import functions as F

from citeloom.llm.documents import KeyedDocuments
from citeloom.llm.exact_dedup import exact_duplicates
from citeloom.llm.fingerprints import fingerprint_documents
from citeloom.llm.language import identify_languages, train_language_model
from citeloom.llm.mixing import mix_sources
from citeloom.llm.near_dedup import near_duplicates
from citeloom.llm.pii.detection import find_personal_data, train_tagger
from citeloom.llm.pii.examples import bootstrap_examples
from citeloom.llm.queries import URL_RULES, cycling_weights
from citeloom.llm.substring_dedup import remove_seen_passages
from citeloom.llm.suffix_dedup import remove_repeated_bytes
from citeloom.llm.url_filter import apply_rules, classify_urls, train_url_model
from tests.helpers import to_multiset
from tests.llm.documents import EDGE_CASE_ROWS, documents

OPERATORS = {
    "lang_pred score": lambda df: identify_languages(df, train_language_model(df)),
    "fingerprint n_shingles": fingerprint_documents,
    "size source_size target copies": lambda df: mix_sources(df, cycling_weights(df)),
    "n_shingles component_id kept": near_duplicates,
    "removed kept_bytes": remove_repeated_bytes,
    "host path rule verdict block_probability": lambda df: classify_urls(
        df, URL_RULES, train_url_model(apply_rules(df, URL_RULES))
    ),
    "keep_id group_size kept": exact_duplicates,
    "pattern_spans spans": lambda df: find_personal_data(
        df, train_tagger(bootstrap_examples(df, 10), n_steps=1)
    ),
    "n_words removed kept_text": remove_seen_passages,
}
INTERNAL_COLUMN_NAMES = (
    "ROW row_ group seed node words weight document variant _salt _place a.b"
)
EXTRA_COLUMNS = {
    name for names in (*OPERATORS, INTERNAL_COLUMN_NAMES) for name in names.split()
} | {"url"}


@pytest.mark.parametrize("added", OPERATORS)
def test_overwrites_output_columns_and_preserves_other_columns(spark, added):
    rows = [
        (1, "some words", "aa", "web"),
        (1, None, None, None),
        (None, "more", "aa", "web"),
    ]
    input_df = documents(spark, rows).withColumns(
        dict.fromkeys(EXTRA_COLUMNS, F.lit("extra"))
    )
    result_df = OPERATORS[added](input_df)
    assert sorted(result_df.columns) == sorted(input_df.columns)
    results = result_df.collect()
    assert to_multiset(
        (row.doc_id, row.text, row.lang, row.source) for row in results
    ) == to_multiset(rows)
    for row in results:
        unchanged_columns = {
            name for name, value in row.asDict().items() if value == "extra"
        }
        assert unchanged_columns == EXTRA_COLUMNS - set(added.split())


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_result(spark, added):
    result_df = OPERATORS[added](documents(spark, []).withColumn("url", F.col("text")))
    assert set(added.split()) <= set(result_df.columns)
    assert not result_df.collect()


def test_row_keys_are_unique_and_ordered_by_doc_id(spark):
    keyed_rows = sorted(
        KeyedDocuments.of(documents(spark, EDGE_CASE_ROWS)).select("doc_id").collect()
    )
    assert len({row.row for row in keyed_rows}) == len(EDGE_CASE_ROWS)
    doc_ids = sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None)
    assert [row.doc_id for row in keyed_rows] == [*doc_ids, None, None]
