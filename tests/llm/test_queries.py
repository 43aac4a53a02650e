"""Test the queries on the sample corpus and the pipeline end to end."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

import corpus_pipeline
from citeloom.llm import queries
from citeloom.llm.pii.patterns import match_patterns
from tests.comparison import assert_matches_sql, run_sql
from tests.helpers import to_multiset, write_parquet
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.llm.test_suffix_dedup import compute_expected_results


@pytest.fixture(scope="module")
def sample(sample_corpus):
    return {
        row["doc_id"]: row
        for row in run_sql(sample_corpus, "FROM documents").to_pylist()
    }


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.seen_passage_removal, queries.SEEN_PASSAGE_REMOVAL_SQL),
    ],
    ids=["exact", "near", "passages"],
)
def test_query_matches_reference_sql(spark, sample_corpus, query, sql):
    assert_matches_sql(query(spark, sample_corpus), sample_corpus, sql)


def test_language_accuracy_on_held_out_documents(spark, sample_corpus, sample):
    results = queries.document_languages(spark, sample_corpus).collect()
    assert {row.doc_id: row.held_out for row in results} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in sample
    }
    is_correct = [
        row.lang_pred == sample[row.doc_id]["lang"] for row in results if row.held_out
    ]
    assert np.mean(is_correct) >= 0.95


def test_source_mix_preserves_corpus_size(spark, sample_corpus):
    results = queries.source_mix(spark, sample_corpus).collect()
    assert sum(row.taken for row in results) == approx(
        sum(row.size for row in results), rel=0.03
    )
    assert all(row.taken <= 3 * row.size for row in results)


def test_repeated_byte_removal_matches_reference(spark, sample_corpus, sample):
    expected = []
    for doc_id, spans, kept_bytes in compute_expected_results(
        [(n, row["text"]) for n, row in sample.items()], 400
    ):
        n_bytes = len(sample[doc_id]["text"].encode())
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        )
    assert to_multiset(
        queries.repeated_byte_removal(spark, sample_corpus)
    ) == to_multiset(expected)


def test_packed_piece_checksums_match_token_ids(spark, sample_corpus, sample):
    tokenizer = queries.word_tokenizer()
    for row in queries.packed_pieces(spark, sample_corpus).collect():
        token_ids = [
            *tokenizer.encode(sample[row.doc_id]["text"], add_special_tokens=False).ids,
            2,
        ]
        piece = np.array(token_ids[row.start : row.start + row.length], "<u4")
        assert (row.doc_tokens, row.ids_crc32) == (len(token_ids), zlib.crc32(piece))


def test_classifies_every_page(spark, sample_corpus):
    results = queries.url_verdicts(spark, sample_corpus).collect()
    assert len(results) == run_sql(sample_corpus, "FROM pages").num_rows
    assert {row.verdict for row in results} == {"allow", "block"}


def test_pii_spans_include_all_pattern_matches(spark, sample_corpus, sample):
    for row in queries.personal_data(spark, sample_corpus).collect():
        text = sample[row.doc_id]["text"]
        matches = [f"{kind}:{start}:{end}" for kind, start, end in match_patterns(text)]
        assert row.base_sha256 == sha256(",".join(matches).encode())
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(matches)
        assert set(matches) <= set(row.spans.split(","))
        assert any(map(str.isdigit, text)) or not row.spans


def run_stages(spark, docs_df, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        conflicting_columns_df = docs_df.withColumns(
            dict.fromkeys(["kept", "score", "copies", "row"], F.lit("extra"))
        )
        docs_df = spark.read.parquet(
            write_parquet(
                stage(spark, conflicting_columns_df, str(output_dir)), output_dir / name
            )
        )
        yield docs_df


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    lang_source_pairs = [("aa", "web"), ("bb", "books"), ("cc", "web")] * 20
    clean_rows = [
        (n, generate_text(n, 100, lang), lang, source)
        for n, (lang, source) in enumerate(lang_source_pairs)
    ]
    duplicate_rows = [
        (100, clean_rows[0][1].replace(" ", "\n")),
        (101, replace_random_words(clean_rows[1][1], 0, 1)),
    ]
    *stage_dfs, pieces_df = run_stages(
        spark, documents(spark, clean_rows + duplicate_rows + EDGE_CASE_ROWS), tmp_path
    )
    assert all(
        tuple(df.columns) == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_dfs
    )
    after_lang_filter, after_exact_dedup, after_near_dedup, after_mixing = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert not after_lang_filter.keys() & {-5, -4, -3, -2}
    assert after_lang_filter - after_exact_dedup == {100: 1, 9003: 1, None: 1}
    assert after_exact_dedup - after_near_dedup == {101: 1}
    assert after_near_dedup.keys() >= set(range(60))
    assert (
        after_mixing.keys() <= after_near_dedup.keys()
        and after_mixing != after_near_dedup
    )
    assert (
        Counter(row.doc_id for row in pieces_df.filter("start = 0").collect())
        == after_mixing
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_parquet(documents(spark, []), tmp_path / "documents.parquet")
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
