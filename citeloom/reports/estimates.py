"""Approximate aggregations using mergeable sketches, where exact results aren't worth a shuffle."""

import functools
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.links import ENDPOINT_COLUMNS, filter_complete_citations
from citeloom.plans.joins import lookup_join
from citeloom.plans.scratch import materialize_if_needed
from citeloom.reports.impact import get_paper_journals, with_citation_counts

# HyperLogLog sketches with 2^14 buckets have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# Per-task sketches are merged in two stages: into this many groups, then into a single sketch.
_N_MERGE_GROUPS = 256
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "merge_group", F.pmod(F.spark_partition_id(), F.lit(_N_MERGE_GROUPS))
    )


def estimate_network_size(citations: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct link and ID counts per source and for ``all`` in one scan of raw rows."""
    sketch_inputs = {
        "links": F.xxhash64(*ENDPOINT_COLUMNS),
        "citing": F.col("uid"),
        "cited": F.col("cited_uid"),
    }
    sketches = [
        F.hll_sketch_agg(col, _HLL_LG_CONFIG_K).alias(name)
        for name, col in sketch_inputs.items()
    ]
    merged_sketches = [
        F.hll_union_agg(name, True).alias(name) for name in sketch_inputs
    ]
    source_sketches = [
        _with_merge_group(filter_complete_citations(df))
        .groupBy("merge_group")
        .agg(F.count("*").alias("n_rows"), *sketches)
        .agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), *merged_sketches)
        .withColumn("source_db", F.explode(F.lit([source, "all"])))
        for source, df in citations.items()
    ]
    return (
        functools.reduce(DataFrame.union, source_sketches)
        .groupBy("source_db")
        .agg(F.sum("n_rows").alias("n_rows"), *merged_sketches)
        .withColumn("nodes", F.hll_union("citing", "cited", True))
        .select(
            "source_db",
            "n_rows",
            *[
                F.hll_sketch_estimate(name).alias(f"est_{name}")
                for name in (*sketch_inputs, "nodes")
            ],
        )
    )


def estimate_citation_quantiles(links: DataFrame, papers: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile citation counts per publication year."""
    quantiles = F.percentile_approx("n_citations", list(_QUANTILES.values()))
    return (
        with_citation_counts(papers, links)
        .groupBy("pub_year")
        .agg(
            F.count("*").alias("n_papers"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def find_frequent_targets(citations: DataFrame, min_share: float = 0.0004) -> DataFrame:
    """Find raw ``cited_uid`` values with an estimated row share of at least ``min_share``.

    Placeholder values are included. A frequent-items sketch of size m has an error of at most
    3.5 / m of the row count; the size is chosen so that this bound is a fifth of ``min_share``.
    """
    sketch_size = math.ceil(3.5 / (min_share / 5))
    top_k = math.ceil(2 / min_share)
    return (
        _with_merge_group(citations.filter(F.col("cited_uid").isNotNull()))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(cited_uid, {sketch_size}) sketch"),
        )
        # Group by a constant; otherwise a task with no input would fail on its empty sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"approx_top_k_combine(sketch, {sketch_size}) sketch"),
        )
        .selectExpr("n", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= min_share * F.col("n"))
        .selectExpr("item AS cited_uid", "count AS est_rows")
    )


def estimate_journal_reach(links: DataFrame, papers: DataFrame) -> DataFrame:
    """Estimate the number of distinct works citing each journal, using one sketch per journal."""
    papers = materialize_if_needed(get_paper_journals(papers))
    citer_estimates = (
        lookup_join(links, papers.toDF("cited_uid", "journal"), "cited_uid")
        .groupBy("journal")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("uid", _HLL_LG_CONFIG_K)).alias(
                "est_citers"
            )
        )
    )
    journals = papers.groupBy("journal").agg(F.count("*").alias("n_papers"))
    return journals.join(citer_estimates, "journal", "left").fillna(0, "est_citers")
