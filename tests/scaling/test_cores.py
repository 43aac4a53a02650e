"""Core number bounds are sent between blocks in batches, and to hubs as aggregated counts."""

import pytest

from citeloom.graph.cores import core_numbers
from citeloom.graph.network import Network
from tests import brute_force
from tests.helpers import citations
from tests.scaling.networks import DENSE_LINKS


def collect_core_numbers(spark, links):
    network = Network.from_links(citations(spark, links))
    return dict(
        network.named(core_numbers(network)).select("uid", "core_number").collect()
    )


def test_bound_updates_shuffle_fewer_rows_than_nodes(spark, shuffled_per_table):
    shuffle_counts = shuffled_per_table("bound")
    assert collect_core_numbers(spark, DENSE_LINKS) == brute_force.compute_core_numbers(
        DENSE_LINKS
    )
    assert 0 < max(shuffle_counts) < 40
