"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.4 contributes two guaranteed copies of every document, plus a
sample for the remaining 0.4. That sample uses unequal inclusion probabilities: documents are
ranked by the ratio of random odds to inclusion odds, and a fixed number is taken in rank order.

Targets are word counts and document lengths span four orders of magnitude, so the sample size is
fixed per *stratum*: the documents of one source that have similar lengths.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.columns import sum_or_zero
from citeloom.llm.documents import (
    KeyedDocuments,
    checkpoint_rows,
    temporary_checkpoint,
    split_words,
)
from citeloom.plans.joins import hash_fraction, lookup_join
from citeloom.plans.ranking import with_group_row_number
from citeloom.plans.scratch import temporary_tables

_STRATA_PER_DOUBLING = 8


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that treats null as a source of its own."""
    prefixed = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(prefixed, F.lit("")).alias("source")


def _measure_documents(keyed: KeyedDocuments, preference: Column | None) -> DataFrame:
    """Compute ``(row, source, size, size_class, preference)`` for each document."""
    if preference is None:
        tokenized = keyed.select(_source_key(), split_words().alias("words"))
        preference = F.try_divide(F.size(F.array_distinct("words")), F.size("words"))
    else:
        tokenized = keyed.select(
            _source_key(), split_words().alias("words"), preference.alias("preference")
        )
        preference = F.col("preference").cast("double")
    n_words = F.size("words").cast("bigint")
    return tokenized.select(
        "row",
        "source",
        n_words.alias("size"),
        F.floor(F.log2(n_words + 1) * _STRATA_PER_DOUBLING).alias("size_class"),
        F.least(F.greatest(preference, F.lit(0.0)), F.lit(1.0)).alias("preference"),
    )


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight > cap)
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            sum_or_zero("source_size"),
            sum_or_zero(cap, is_capped),
            sum_or_zero(weight, ~is_capped),
        ).first()
        if n_capped == prev_n_capped:
            target = F.when(
                weight > 0, F.least(cap, weight * words_per_weight)
            ).otherwise(0.0)
            return sources.withColumn("target", target)
        prev_n_capped = n_capped
        next_words_per_weight = (
            (total_words * total_share - capped_words) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        words_per_weight = max(words_per_weight, next_words_per_weight)


def _sample_sizes(strata: Column, fraction: Column) -> Column:
    """Compute the sample size of each stratum, starting with the longest documents.

    Each stratum's rounding error, measured in words, is carried over to the next.
    """

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + fraction * stratum["n_words"]
        mean_size = stratum["n_words"] / stratum["n_documents"]
        target_documents = F.greatest(
            F.round(F.try_divide(target_words, mean_size)).cast("bigint"), F.lit(0)
        )
        sample_size = F.least(target_documents, stratum["n_documents"])
        return F.struct(
            (target_words - sample_size * mean_size).alias("owed"),
            F.array_append(acc["sizes"], sample_size).alias("sizes"),
        )

    initial = F.struct(F.lit(0.0), F.array()).cast(
        "struct<owed: double, sizes: array<bigint>>"
    )
    return F.aggregate(strata, initial, allocate_stratum)["sizes"]


def _plan_strata(
    document_stats: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each stratum's source statistics, guaranteed copy count and sample size."""
    # Decimal sums are order-independent, so reruns draw the same sample.
    mean_preference = F.avg(F.col("preference").cast("decimal(10, 9)")).cast("double")
    strata = document_stats.groupBy("source", "size_class").agg(
        F.min("row").alias("stratum"),
        F.count("*").alias("n_documents"),
        F.sum("size").alias("n_words"),
        mean_preference.alias("mean_preference"),
    )
    sorted_strata = F.sort_array(
        F.collect_list(F.struct(*strata.columns[1:])), asc=False
    )
    sources = strata.groupBy("source").agg(
        F.sum("n_words").alias("source_size"), sorted_strata.alias("strata")
    )
    weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sources.join(weights, "source", "left")
    sources = temporary_checkpoint(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return (
        _with_targets(sources, total_share, max_copies)
        .withColumns({"certain": F.floor(rate), "fraction": rate - F.floor(rate)})
        .withColumn("sample_size", _sample_sizes(F.col("strata"), F.col("fraction")))
        .withColumn("planned", F.explode(F.arrays_zip("strata", "sample_size")))
        .select(
            *["source", "source_size", "target", "certain", "fraction"],
            *["planned.strata.*", "planned.sample_size"],
        )
    )


def _pareto_order(seed: int) -> Column:
    """Return the Pareto sort key: random odds divided by inclusion odds.

    Inclusion probabilities average ``fraction`` within each stratum.
    """
    fraction = F.col("fraction")
    max_adjustment = F.least(fraction, 1 - fraction)
    inclusion_prob = fraction + max_adjustment * (
        F.col("preference") - F.col("mean_preference")
    )
    uniform_draw = hash_fraction(F.lit(seed), "row")
    return F.try_divide(
        uniform_draw * (1 - inclusion_prob), (1 - uniform_draw) * inclusion_prob
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and ``copies``.

    A budget of ``total_share`` times the total word count is allocated by the ``(source, weight)``
    table. Targets are capped at ``max_copies`` times the source size, and each document at
    ``max_copies`` copies. Null is treated as a source of its own. Sources without a positive
    weight and texts without words get no copies.

    A higher ``preference`` (0 to 1, null counts as 0) makes a document more likely to be sampled
    than others in its stratum. It defaults to the fraction of the document's words that are
    distinct. The random draw depends only on ``seed`` and the ids, and ties go to the smaller id.
    """
    keyed = KeyedDocuments.of(documents)
    with temporary_tables():
        document_stats = temporary_checkpoint(_measure_documents(keyed, preference))
        strata = temporary_checkpoint(
            _plan_strata(document_stats, weights, total_share, max_copies)
        )
        with_sort_key = lookup_join(
            document_stats, strata, ["source", "size_class"]
        ).select(
            *[
                "row",
                "size",
                "source_size",
                "target",
                "certain",
                "stratum",
                "sample_size",
            ],
            _pareto_order(seed).alias("order"),
        )
        ranked = with_group_row_number(
            with_sort_key, "stratum", [F.asc_nulls_last("order"), "row"], "rank"
        )
        sampled_copies = (F.col("rank") <= F.col("sample_size")).cast("bigint")
        copies = (
            F.when(F.col("size") > 0, F.col("certain") + sampled_copies)
            .otherwise(0)
            .alias("copies")
        )
        annotations = checkpoint_rows(
            ranked.select("row", "size", "source_size", "target", copies)
        )
    return keyed.annotated(annotations)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per ``copy``, numbered from 1."""
    copy_numbers = F.sequence(F.lit(1), F.col("copies"))
    return mixed.filter(F.col("copies") > 0).withColumn("copy", F.explode(copy_numbers))
