"""Search path counts are propagated only once they are final."""

import itertools

import pytest

from citeloom.graph.main_paths import search_path_counts
from tests.helpers import to_multiset, citations, parse_links


def test_counts_include_paths_of_every_length(spark):
    links = list(itertools.combinations(range(15), 2))
    counts = search_path_counts(citations(spark, [(str(a), str(b)) for a, b in links]))
    expected_counts = {
        (str(a), str(b)): 2 ** max(a - 1, 0) * 2 ** max(13 - b, 0) for a, b in links
    }
    assert to_multiset(counts) == to_multiset(
        (*link, n, n / 2**13) for link, n in expected_counts.items()
    )


def test_cyclic_graph_is_rejected(spark):
    with pytest.raises(ValueError, match="cycle"):
        search_path_counts(citations(spark, parse_links("a>b b>a")))
