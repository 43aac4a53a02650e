"""Test source mixing: target sizes, guaranteed copy counts and Pareto sampling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from citeloom.llm.mixing import mix_sources, explode_copies
from citeloom.llm.queries import cycling_weights
from tests.helpers import to_multiset, create_df
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text


def create_weights_df(spark, weights):
    return create_df(spark, "source string, weight double", weights.items())


def compute_expected_targets(sizes, weights):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped_targets
        }
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        if not (
            over_cap := [
                name
                for name in uncapped_weights
                if uncapped_weights[name] * size_per_weight > 3 * sizes[name]
            ]
        ):
            return capped_targets | {
                source: weight * size_per_weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= {source: 3 * sizes[source] for source in over_cap}


@pytest.mark.usefixtures("without_broadcasts")
def test_mix_meets_redistributed_targets_and_is_deterministic(spark):
    rng = random.Random(1)
    sources = Counter(
        {"hot": 1_500, "mid": 300, None: 250, "small": 170, "tiny": 5}
    ).elements()
    rows = [
        (n, generate_text(n, int(rng.lognormvariate(3, 1))), None, source)
        for n, source in enumerate(sources)
    ]
    input_df = documents(spark, rows)
    weights = dict(cycling_weights(input_df).collect())
    assert weights == {"hot": 1, "mid": 2, "small": 3, "tiny": 1, None: 2}
    mixed_df = mix_sources(input_df, create_weights_df(spark, weights))
    source_sizes = Counter()
    sampled_sizes = Counter()
    results = mixed_df.collect()
    for row in results:
        assert row.size == len(row.text.split())
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = compute_expected_targets(source_sizes, weights)
    for row in results:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            approx(targets[row.source]),
        )
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            or row.size == row.copies == 0
        )
    assert sampled_sizes == approx(targets, rel=0.01)
    assert to_multiset(
        mix_sources(input_df.repartition(5), create_weights_df(spark, weights))
    ) == to_multiset(results)
    expected_copies = [
        (row.doc_id, copy + 1) for row in results for copy in range(row.copies)
    ]
    assert to_multiset(
        explode_copies(mixed_df).select("doc_id", "copy")
    ) == to_multiset(expected_copies)


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    input_df = documents(
        spark, [(n, "three short words", None, "web") for n in range(6_000)]
    )
    weights_df = create_weights_df(spark, {"web": 1})
    copy_counts = []
    for seed in (1, 2):
        mixed_df = mix_sources(
            input_df, weights_df, 1.5, preference=F.col("doc_id") % 3 / 2, seed=seed
        )
        copy_counts.append(np.array([row.copies for row in sorted(mixed_df.collect())]))
        assert copy_counts[-1].sum() == 9_000
        assert copy_counts[-1].reshape(-1, 3).mean(axis=0) == approx(
            [1.25, 1.5, 1.75], abs=0.03
        )
    assert (copy_counts[0] != copy_counts[1]).any()


def test_handles_edge_case_rows_and_missing_source_weights(spark):
    weights_df = create_weights_df(spark, {"web": 1, "": 1, "books": None, "absent": 5})
    results = mix_sources(documents(spark, EDGE_CASE_ROWS), weights_df).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    for row in results:
        assert row.copies == (3 if row.source == "web" and row.size else 0)
        assert row.target == (3 * row.source_size if row.source == "web" else 0)
