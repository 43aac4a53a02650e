"""Test HyperMinHash estimates and check connected components against an all-pairs reference."""

import itertools

import numpy as np
import pytest
from pytest import approx

from citeloom.llm import hyperminhash
from citeloom.llm.hashing import mix_bits
from citeloom.llm.near_dedup import near_duplicates
from tests import brute_force
from tests.helpers import to_multiset
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    doc_id_sort_key,
    generate_text,
)


def build_sketches(*ranges):
    hashes = [
        mix_bits(np.arange(start, start + size, dtype=np.uint64))
        for start, size in ranges
    ]
    return hyperminhash.as_matrix(list(map(hyperminhash.sketch, hashes)))


def compute_expected_results(rows):
    rows, shingle_sets = sorted(rows, key=lambda row: doc_id_sort_key(row[0])), []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        )
    edges = {(node, node) for node in range(len(rows))}
    for (i, first), (j, second) in itertools.combinations(enumerate(shingle_sets), 2):
        n_shared = len(first & second)
        if n_shared and 100 * n_shared >= 75 * (len(first) + len(second) - n_shared):
            edges.add((i, j))
    for node, (first, _) in brute_force.find_connected_components(edges).items():
        yield rows[node][0], len(shingle_sets[node]), rows[first][0], node == first


def assert_matches_reference(spark, rows, **options):
    result_df = near_duplicates(documents(spark, rows), **options)
    actual_df = result_df.select("doc_id", "n_shingles", "component_id", "kept")
    assert to_multiset(actual_df) == to_multiset(compute_expected_results(rows))


def test_register_stores_leading_zeros_and_mantissa():
    min_hash = 5 << 56 | 0b0001_1010_0000_11 << 39
    [registers] = hyperminhash.as_matrix(
        [hyperminhash.sketch(np.uint64([min_hash, min_hash | 1 << 52]))]
    )
    assert registers[5] == 4 << 10 | 0b1010_0000_11
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [7, 700, 70_000])
def test_estimates_and_lsh_bands_at_similarity_threshold(size):
    first, second = (
        build_sketches(*[(n * 10**6 + shift, size) for n in range(60)])
        for shift in (0, size // 7)
    )
    assert hyperminhash.cardinality(first).mean() == approx(size, rel=0.05)
    assert hyperminhash.jaccard(first, second).mean() == approx(0.75, abs=0.015)
    assert len(hyperminhash.find_candidate_pairs(first, second, 0.75)) == 60
    band_width = hyperminhash.band_width(0.75)
    band_keys = [
        [set(hyperminhash.band_keys(row, band_width)) for row in sketches]
        for sketches in (first, second)
    ]
    assert all(map(set.intersection, *band_keys))
    assert not any(map(set.intersection, band_keys[0], band_keys[1][1:]))


def test_random_collisions_match_expected_count():
    disjoint_sketches = build_sketches(*[(n * 10**6, 20_000) for n in range(200)])
    first, second = (disjoint_sketches[indices] for indices in np.triu_indices(200, 1))
    mean_collisions = (first == second).sum(axis=1).mean()
    assert hyperminhash.expected_collisions(first, second).mean() == approx(
        mean_collisions, rel=0.15
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_reference_for_large_cluster_near_threshold(spark):
    base = generate_text("base", 150)
    footer = generate_text("footer", 60)
    variants = [replace_random_words(base, n, 2 + n % 5) for n in range(150)]
    edited_variants = [replace_random_words(text, "twin", 2) for text in variants[4::5]]
    edit_chain = itertools.accumulate(
        range(25),
        lambda text, n: replace_random_words(text, n, 3),
        initial=generate_text(0, 150),
    )
    shared_footer_texts = [f"{generate_text(n, 12)} {footer}" for n in range(60)]
    assert_matches_reference(
        spark,
        [*enumerate([*variants, *edited_variants, *edit_chain, *shared_footer_texts])],
        tile_size=16,
    )


def test_handles_short_texts_case_folding_exact_threshold_and_edge_cases(spark):
    texts = [
        "a b",
        "A  B",
        "a b c",
        "É",
        "é",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6",
    ]
    assert_matches_reference(
        spark,
        [*enumerate(texts + [generate_text("copied", 40)] * 300), *EDGE_CASE_ROWS],
    )
