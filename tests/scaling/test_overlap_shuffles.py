"""Both sides of the prefix self-join reuse a single shuffle."""

import pytest

from citeloom.operators.overlap import overlapping_sets
from tests.helpers import to_multiset, create_df
from tests.scaling.test_overlap import MEMBERS


@pytest.mark.usefixtures("without_broadcasts")
def test_prefixes_are_shuffled_once(spark, shuffled_per_table):
    shuffle_counts = shuffled_per_table("n_shared")
    actual = overlapping_sets(
        create_df(spark, "owner string, element string", MEMBERS), 3
    )
    assert to_multiset(actual) == to_multiset([("0 0", "twin", 3, 3, 3)])
    n_prefixes = len(MEMBERS) / 3
    assert shuffle_counts[0] < 1.5 * n_prefixes
