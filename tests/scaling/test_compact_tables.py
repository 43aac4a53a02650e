"""Dumps and tables can be compressed without changing their rows."""

from citeloom.plans.scratch import compact_tables, materialize
from tests.helpers import to_multiset, citations
from tests.scaling.networks import DENSE_LINKS


def test_zstd_is_used_only_inside_compact_tables_context(spark):
    with compact_tables():
        zstd_df = materialize(citations(spark, DENSE_LINKS))
    assert all(".zstd." in name for name in zstd_df.inputFiles()) and to_multiset(
        zstd_df
    ) == to_multiset(DENSE_LINKS)
    assert not any(".zstd." in name for name in materialize(zstd_df).inputFiles())
