"""Test seed-and-extend deduplication against a reference that indexes every word window."""

import random

import pytest

from citeloom.llm.substring_dedup import remove_seen_passages
from tests.helpers import to_multiset
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    doc_id_sort_key,
    generate_text,
)


def compute_expected_results(rows, window):
    first_seen_ids = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: doc_id_sort_key(row[0])):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            first_seen_id = first_seen_ids.setdefault(
                tuple(words[start : start + window]), doc_id_sort_key(doc_id)
            )
            if first_seen_id < doc_id_sort_key(doc_id):
                removed_indices.update(range(start, start + window))
        kept_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), kept_bytes.decode()


def assert_matches_reference(spark, rows, window):
    actual = []
    for row in remove_seen_passages(documents(spark, rows), window).collect():
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.removed, row.removed[1:])
        )
        n_removed = sum(end - start for start, end in row.removed)
        actual.append((row.doc_id, row.n_words, n_removed, row.kept_text))
    assert to_multiset(actual) == to_multiset(compute_expected_results(rows, window))


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_reference_for_shared_passages_duplicates_and_edge_cases(spark):
    shared_passage = generate_text("line", 11)
    base = generate_text("base", 80)
    texts = [
        f"{generate_text(n % 40, 3)} {shared_passage} {generate_text(-n, 4)}"
        for n in range(200)
    ]
    texts += [replace_random_words(base, n, n % 3) for n in range(60)] + [
        "to and fro " * 9,
        base.upper(),
    ]
    texts += [
        f"{n} {generate_text(length, length)}\t{n}"
        for length in (12, 13, 14)
        for n in range(2)
    ]
    assert_matches_reference(spark, [*enumerate(texts), *EDGE_CASE_ROWS], 13)


@pytest.mark.parametrize("window", [2, 13])
def test_matches_reference_for_random_texts_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(80)]
    assert_matches_reference(spark, [*enumerate(texts)], window)
