"""The disruption index counts pairs of citing papers without materializing them."""

import pytest

from citeloom.reports.disruption import compute_disruption_index
from tests.helpers import to_multiset, citations, create_df


@pytest.mark.parametrize("hub_citers", [10, 100])
def test_citer_pairs_are_not_materialized(spark, stored_rows, hub_citers):
    papers = create_df(
        spark, "uid string, pub_year int", [(str(n), 1950 + n) for n in range(60)]
    )
    links = [
        (str(n), cited_uid)
        for n in range(60)
        for cited_uid in ("classic", f"school {n % 3}")
    ]
    disruption_df = compute_disruption_index(
        citations(spark, links), papers, hub_citers
    )
    assert to_multiset(disruption_df.drop("disruption")) == to_multiset(
        (str(n), 0, 0, 59 - n) for n in range(60)
    )
    assert max(stored_rows()) <= len(links)
