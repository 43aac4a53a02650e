"""Hashes are sent between blocks in batches, and propagated past hubs through relay nodes."""

import pytest

from citeloom.graph.cycles import cycle_groups
from citeloom.graph.network import Network
from tests import brute_force
from tests.helpers import citations
from tests.scaling.networks import DENSE_LINKS


def groups(spark, links):
    network = Network.from_links(citations(spark, links))
    rows = network.named_groups(cycle_groups(network), "group").collect()
    return {uid: (first_uid, size) for uid, first_uid, size in rows}


def test_each_pass_shuffles_fewer_rows_than_nodes(spark, shuffled_per_table):
    shuffle_counts = shuffled_per_table("is_new")
    assert groups(spark, DENSE_LINKS) == brute_force.find_strongly_connected_components(
        DENSE_LINKS
    )
    assert 0 < max(shuffle_counts[1:]) < 40
