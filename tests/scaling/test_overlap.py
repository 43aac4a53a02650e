"""Pairs that share only one element are filtered out during candidate generation."""

import itertools

import pytest

from citeloom.reports import network
from tests.helpers import to_multiset, citations

# Any two grid cells share at most one of their row, column and diagonal.
GRID_MEMBERS = [
    (f"{x} {y}", line)
    for x, y in itertools.product(range(31), repeat=2)
    for line in (f"row {x}", f"column {y}", f"diagonal {(x + y) % 31}")
]
MEMBERS = GRID_MEMBERS + [
    ("twin", line) for cell, line in GRID_MEMBERS if cell == "0 0"
]


@pytest.mark.usefixtures("without_broadcasts")
def test_pairs_with_one_shared_reference_are_not_materialized(spark, stored_rows):
    assert to_multiset(
        network.find_coupled_pairs(citations(spark, MEMBERS))
    ) == to_multiset([("0 0", "twin", 3, 1)])
    assert max(stored_rows()) <= len(MEMBERS)


@pytest.mark.usefixtures("without_broadcasts")
def test_pairs_with_one_shared_citer_are_not_materialized(spark, stored_rows):
    links = citations(spark, [(line, cell) for cell, line in MEMBERS])
    assert to_multiset(network.find_co_cited_pairs(links)) == to_multiset(
        [("0 0", "twin", 3, 1)]
    )
    assert max(stored_rows()) <= len(MEMBERS)
