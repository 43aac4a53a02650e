"""Test bottom-k sketch estimates against exact shingle sets."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from citeloom.llm import fingerprints
from tests.helpers import get_executed_plan, create_df
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text


def extract_shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def compare_fingerprints(spark, first, second, k):
    pair_df = create_df(spark, "first string, second string", [(first, second)])
    fingerprints_df = pair_df.select(
        *[fingerprints.fingerprint(name, k).alias(name) for name in pair_df.columns]
    )
    return fingerprints_df.select(
        fingerprints.resemblance("first", "second", k),
        fingerprints.containment("first", "second", k),
        fingerprints.estimate_distinct_shingles(
            fingerprints.merge("first", "second", k), k
        ),
    ).first()


@pytest.mark.parametrize(
    ("n_words", "k", "error"), [(30, 128, 1e-12), (6_000, 1024, 0.1)]
)
def test_estimates_are_exact_for_short_texts_and_close_for_long_ones(
    spark, n_words, k, error
):
    first, second = (
        f"{generate_text(seed, n_words)} {generate_text('end', n_words)}"
        for seed in (1, 2)
    )
    intersection = extract_shingles(first) & extract_shingles(second)
    union = extract_shingles(first) | extract_shingles(second)
    expected = (
        len(intersection) / len(union),
        len(intersection) / len(extract_shingles(first)),
        len(union),
    )
    assert tuple(compare_fingerprints(spark, first, second, k)) == approx(
        expected, rel=error
    )


def test_blank_texts_match_only_other_blank_texts(spark):
    assert compare_fingerprints(spark, None, " ", 8) == (1, 1, 0)
    assert compare_fingerprints(spark, "two words", "", 8) == (0, 0, 1)


def test_merged_chunk_fingerprints_equal_full_text_fingerprint(spark):
    words = generate_text(3, 7_000).split()
    chunks = [
        (n, " ".join(words[n : n + 504]), None, "parts") for n in range(0, 7_000, 500)
    ]
    rows = [
        *chunks,
        *chunks,
        (0, " ".join(words), None, None),
        (1, None, None, "empty"),
    ]
    fingerprints_df = fingerprints.fingerprint_documents(documents(spark, rows))
    merged = dict(
        fingerprints.merge_fingerprints_by_group(fingerprints_df, "source").collect()
    )
    assert (
        merged["parts"] == merged[None]
        and len(merged[None]) == fingerprints.SKETCH_SIZE
    )
    assert merged["empty"] == []


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    fingerprints_df = fingerprints.fingerprint_documents(
        documents(spark, EDGE_CASE_ROWS)
    )
    fingerprints_df = fingerprints_df.withColumn(
        "digits", F.length(fingerprints.as_hex("fingerprint"))
    )
    assert not any(
        name in get_executed_plan(fingerprints_df) for name in ("Python", "Arrow")
    )
    for row in fingerprints_df.collect():
        assert row.n_shingles == approx(len(extract_shingles(row.text)), rel=0.3)
        assert row.digits == 16 * len(row.fingerprint)
