"""Test sparse suffix array deduplication against a reference that counts every byte window."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm.suffix_dedup import remove_repeated_bytes
from citeloom.llm.suffix_sort import SortedStrings
from tests.helpers import to_multiset
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)


def compute_expected_results(rows, window):
    texts = [(row[1] or "").encode() for row in rows]
    window_hashes = [
        [hash(text[start : start + window]) for start in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for row, text, doc_hashes in zip(rows, texts, window_hashes):
        is_removed = np.zeros(len(text), bool)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                is_removed[start : start + window] = True
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        yield row[0], tuple(zip(bounds[::2], bounds[1::2])), kept_bytes


def assert_matches_reference(spark, rows, window, **options):
    results = remove_repeated_bytes(documents(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, tuple(row.removed), bytes(row.kept_bytes)) for row in results
    ]
    assert to_multiset(actual) == to_multiset(compute_expected_results(rows, window))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1, 255]), max_size=20).map(bytes), min_size=1
    )
)
def test_string_sort_computes_ranks_and_lcp_array(strings):
    result = SortedStrings.of(strings)
    sorted_strings = sorted(strings)
    assert [sorted_strings[rank] for rank in result.ranks] == strings
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_strings, sorted_strings[1:])
    ]
    assert result.shared.tolist() == [0, *lcp_lengths]


def test_matches_reference_for_repeats_near_threshold_and_edge_cases(spark):
    passages = [generate_text(length, 200)[:length] for length in (399, 400, 401, 900)]
    texts = [f"{n}{passage}{n}" for passage in passages for n in range(2)]
    texts += [
        f"{passages[0]}<",
        f">{generate_text('within', 99) * 2}",
        "é" * 200,
        "ü" * 201,
    ]
    assert_matches_reference(spark, [*enumerate(texts), *EDGE_CASE_ROWS], 400)


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_reference_when_frequent_passage_spans_many_buckets(spark):
    shared_passage = generate_text("common", 100)[:390]
    base = generate_text("base", 150)
    texts = [
        f"{generate_text(n, 20)} {shared_passage} {generate_text(-n, 20)}"
        for n in range(150)
    ]
    texts += [base] * 60 + [replace_random_words(base, n, 1) for n in range(40)]
    assert_matches_reference(spark, [*enumerate(texts)], 400, bucket_size=150)


@pytest.mark.parametrize("window", [1, 5, 16])
def test_matches_reference_for_random_texts_with_small_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("\0ab", [1, 6, 6], k=rng.randrange(90))) for _ in range(60)
    ]
    assert_matches_reference(spark, [*enumerate(texts)], window, bucket_size=200)
