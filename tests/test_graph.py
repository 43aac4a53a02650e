"""Compare graph algorithms with brute-force results on edge-case graphs, using full-scale query plans."""

import itertools
import random

import pytest
from pytest import approx
from citeloom.graph.components import connected_components
from citeloom.graph.cores import core_numbers
from citeloom.graph.cycles import cycle_groups
from citeloom.graph.network import Network
from citeloom.graph.peeling import prune_until_stable
from tests import brute_force
from tests.helpers import to_multiset, citations, parse_links


def make_chain(prefix, length):
    return {(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(length)}


def make_cycle(prefix, length):
    return {(f"{prefix}{n}", f"{prefix}{(n + 1) % length}") for n in range(length)}


def make_clique(prefix, size):
    return set(itertools.combinations([f"{prefix}{n}" for n in range(size)], 2))


def make_random_graph(n_nodes, n_links):
    rng = random.Random(2)
    return {
        (f"n{rng.randrange(n_nodes)}", f"n{rng.randrange(n_nodes)}")
        for _ in range(n_links)
    }


HUB_LINKS = {(f"fan{n}", "n0") for n in range(1500)}
MIXED_GRAPH_LINKS = {
    *make_random_graph(60, 110),
    *HUB_LINKS,
    *make_chain("c", 9),
    *make_cycle("r", 7),
    *make_cycle("pair", 2),
    *make_clique("k", 6),
    *parse_links("self>self r0>pair0 r3>c0 n0>k0"),
}
CLIQUE_LINKS = {
    *parse_links("a0>b0 b1>c0 c1>d0"),
    *[link for prefix in "abcde" for link in make_clique(prefix, 6)],
}


@pytest.fixture(scope="module")
def shapes(spark):
    return Network.from_links(citations(spark, MIXED_GRAPH_LINKS))


@pytest.fixture(scope="module")
def cliques(spark):
    return Network.from_links(citations(spark, CLIQUE_LINKS))


def groups(network, labels):
    return {
        uid: (first_uid, size)
        for uid, first_uid, size in network.named_groups(labels, "group").collect()
    }


@pytest.mark.usefixtures("without_broadcasts")
def test_strongly_connected_components_match_brute_force(shapes):
    assert groups(
        shapes, cycle_groups(shapes)
    ) == brute_force.find_strongly_connected_components(MIXED_GRAPH_LINKS)


def test_long_cycle_is_detected_in_few_passes(spark, caplog):
    links = make_cycle("long", 2000)
    network = Network.from_links(citations(spark, links))
    with caplog.at_level("DEBUG", "citeloom.plans.scratch"):
        assert groups(
            network, cycle_groups(network)
        ) == brute_force.find_strongly_connected_components(links)
    assert 0 < len(caplog.records) < 50


@pytest.mark.usefixtures("without_broadcasts")
def test_core_numbers_match_brute_force(shapes):
    actual = dict(
        shapes.named(core_numbers(shapes)).select("uid", "core_number").collect()
    )
    assert actual == {"self": 0} | brute_force.compute_core_numbers(MIXED_GRAPH_LINKS)


def test_core_numbers_converge_in_few_passes_on_long_chain(spark, caplog):
    links = (
        make_chain("long", 5000)
        | make_cycle("r", 50)
        | make_clique("k", 4)
        | set(parse_links("long0>r0 r9>k0"))
    )
    network = Network.from_links(citations(spark, links))
    with caplog.at_level("DEBUG", "citeloom.plans.scratch"):
        actual = network.named(core_numbers(network)).selectExpr(
            "left(uid, 1)", "core_number"
        )
    assert to_multiset(actual) == {("l", 1): 5001, ("r", 2): 50, ("k", 3): 4}
    assert 0 < len(caplog.records) < 40


def test_connected_components_span_long_chains(spark):
    links = MIXED_GRAPH_LINKS | make_chain("long", 1000)
    network = Network.from_links(citations(spark, links))
    assert groups(
        network, connected_components(network.arcs)
    ) == brute_force.find_connected_components(links)


def test_iterative_pruning_removes_long_chains_and_preserves_cycles(spark):
    links = (
        MIXED_GRAPH_LINKS
        | make_chain("long", 300)
        | make_cycle("o", 37)
        | set(parse_links("long7>twig o0>leaf"))
    )
    removal_passes = prune_until_stable(citations(spark, links)).collect()
    assert {
        (uid, cited): n for uid, cited, n in removal_passes
    } == brute_force.compute_removal_passes(links)


@pytest.fixture(scope="module")
def noisy(spark):
    return Network.from_links(citations(spark, make_random_graph(120, 330)))
