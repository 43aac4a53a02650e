"""Title vectors are joined only to the links that need them."""

import pytest

from citeloom.reports.titles import compute_citation_similarity
from tests.helpers import to_multiset, citations, create_df


@pytest.mark.usefixtures("without_broadcasts")
def test_links_to_untitled_works_skip_vector_join(spark, shuffled_rows):
    links = [("a", "b"), *[("a", f"untitled {n}") for n in range(200)]]
    rows = [(uid, [3.0, 4.0], 5.0) for uid in "ab"]
    vectors = create_df(spark, "uid string, vec array<float>, length double", rows)
    similarities = compute_citation_similarity(citations(spark, links), vectors)
    assert shuffled_rows(similarities) < 1.5 * len(links)
    assert to_multiset(similarities) == to_multiset([("a", "b", 1)])
