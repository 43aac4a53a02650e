"""Compare searches and embeddings with brute-force results, using limits low enough to cover every branch."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pytest import approx
from citeloom.operators.links import distinct_links
from citeloom.operators.nearest import nearest_vectors
from citeloom.operators.overlap import overlapping_sets
from citeloom.operators.papers import aggregate_paper_attributes
from citeloom.queries.impact import DISRUPTION_INDEX_SQL
from citeloom.reports.clusters import compare_clusterings
from citeloom.reports.disruption import compute_disruption_index
from citeloom.sources.corpus import Corpus
from tests.comparison import assert_matches_sql
from tests.helpers import to_multiset, citations, create_df


def generate_skewed_sets(seed, n_sets):
    """Generate integer sets skewed so that the smallest values appear in nearly every set."""
    rng = random.Random(seed)
    return {
        owner: {int(rng.paretovariate(0.5)) % 60 for _ in range(rng.randrange(1, 12))}
        for owner in range(n_sets)
    }


def flatten_sets(sets):
    return [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]


@pytest.mark.parametrize("min_shared", [2, 3, 4])
def test_overlapping_sets_match_brute_force(spark, min_shared):
    sets = generate_skewed_sets(1, 120) | {120: set(range(500))}
    members = create_df(spark, "owner int, element int", flatten_sets(sets))
    assert to_multiset(
        overlapping_sets(members, min_shared, tile_size=10)
    ) == to_multiset(
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    )


def rank_expected_candidates(seed_sets, candidate_sets):
    for owner, seeds in seed_sets.items():
        counts = [
            (-len(seeds & candidate_sets[c]), c)
            for c in candidate_sets
            if c != owner and c not in seeds
        ]
        ranked = enumerate(sorted(counts), start=1)
        yield from (
            (owner, rank, candidate, -n) for rank, (n, candidate) in ranked if -n >= 2
        )


@pytest.mark.parametrize("hub_citers", [0, 12])
def test_disruption_index_matches_sql_with_many_hubs(spark, odd_corpus, hub_citers):
    corpus = Corpus(spark, odd_corpus)
    links = distinct_links(corpus.citations(), self_links=False)
    papers = aggregate_paper_attributes(corpus.records())
    assert_matches_sql(
        compute_disruption_index(links, papers, hub_citers),
        odd_corpus,
        DISRUPTION_INDEX_SQL,
    )


def test_nearest_vectors_handles_multiple_index_levels_and_duplicates(spark):
    points = np.random.default_rng(1).normal(size=(1500, 4))
    points[1000:] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = create_df(
        spark, "uid string, vec array<double>", zip(map(str, range(1500)), points)
    )
    cosines_by_uid = defaultdict(list)
    for uid, _, similar_uid, cosine in nearest_vectors(
        vectors, 5, cell_size=10, tile_size=100
    ).collect():
        assert uid != similar_uid and cosine == approx(
            points[int(uid)] @ points[int(similar_uid)], abs=1e-5
        )
        cosines_by_uid[int(uid)].append(cosine)
    fifth_best = np.sort(points @ points.T)[:, -6]
    hits = [
        sum(np.array(cosines_by_uid[n]) >= fifth_best[n] - 1e-5) for n in range(1500)
    ]
    assert np.mean(hits[:1000]) >= 4
    assert set(hits[1000:]) == {5}


@pytest.mark.parametrize(
    ("labels", "expected"), [("yyyxxx", (2, 1, 1)), ("xxyyzz", (3, 0.5158037, 8 / 33))]
)
def test_clustering_agreement_metrics(spark, labels, expected):
    first = create_df(spark, "uid int, label string", enumerate("aaabbbc"))
    second = create_df(spark, "uid int, label string", enumerate(labels))
    assert tuple(compare_clusterings(first, second).first()) == approx(
        (6, 2, *expected)
    )
