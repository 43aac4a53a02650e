"""Test exact deduplication by radix partitioning against a reference that groups by full text."""

from collections import defaultdict

import pytest

from citeloom.llm.documents import remove_white_space
from citeloom.llm.exact_dedup import exact_duplicates
from tests.helpers import to_multiset
from tests.llm.documents import EDGE_CASE_ROWS, documents, doc_id_sort_key


def compute_expected_results(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[b"".join((text or "").encode().split())].append(
            (doc_id, len(text or ""))
        )
    for members in groups.values():
        members.sort(key=lambda member: (-member[1], doc_id_sort_key(member[0])))
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_reference_for_varying_common_prefix_lengths(spark):
    prefix_lengths = [0, 1, 31, 32, 33, 543, 544, 545, 8_736, 150_000]
    texts = [
        "a" * length + suffix
        for length in prefix_lengths
        for suffix in ("", " ", "b", "\0", "é", "è")
    ]
    rows = [*enumerate(texts + ["a third of all rows"] * 2_000), *EDGE_CASE_ROWS]
    result_df = exact_duplicates(documents(spark, rows), remove_white_space())
    assert to_multiset(
        result_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_multiset(compute_expected_results(rows))


def test_does_not_normalize_text_by_default(spark):
    result_df = exact_duplicates(
        documents(spark, [*enumerate(["a b", "ab", "a b", None, ""])])
    )
    assert dict(result_df.select("doc_id", "keep_id").collect()) == {
        0: 0,
        1: 1,
        2: 0,
        3: 3,
        4: 3,
    }
