"""Derive links, degrees and the pruned network from ``(uid, cited_uid)`` citation rows.

Ids are compared exactly, without trimming or case folding.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.columns import stack_rows
from citeloom.functions.missing import empty_as_null, is_present
from citeloom.plans.joins import SaltingPlan, lookup_join_all
from citeloom.plans.scratch import materialize_if_needed
from citeloom.plans.sizing import is_broadcastable

ENDPOINT_COLUMNS = ("uid", "cited_uid")


def filter_resolved_citations(citations: DataFrame) -> DataFrame:
    """Return citations whose cited id is present. The citing id is not checked."""
    return citations.select(*ENDPOINT_COLUMNS).filter(is_present("cited_uid"))


def filter_complete_citations(
    citations: DataFrame, *, self_links: bool = True
) -> DataFrame:
    """Return citations with both ids present, keeping duplicates."""
    complete = citations.select(*ENDPOINT_COLUMNS).filter(
        is_present("uid") & is_present("cited_uid")
    )
    return (
        complete if self_links else complete.filter(F.col("uid") != F.col("cited_uid"))
    )


def distinct_links(citations: DataFrame, *, self_links: bool = True) -> DataFrame:
    """Return the network's links: the distinct pairs with both ids present."""
    return filter_complete_citations(citations, self_links=self_links).distinct()


def _citer_salting(citations: DataFrame) -> SaltingPlan:
    return (
        SaltingPlan(["uid"], [], 1)
        if is_broadcastable(citations)
        else SaltingPlan.measure(citations, "uid")[0]
    )


def _reference_lists(
    citations: DataFrame, salting: SaltingPlan, output_col: str
) -> DataFrame:
    """Collect the set of works each ``uid`` cites; salting splits hot keys into disjoint sets."""
    by_citer = salting.spread(citations.select(*ENDPOINT_COLUMNS)).groupBy(
        *salting.join_keys
    )
    return by_citer.agg(F.collect_set("cited_uid").alias(output_col))


def links_by_citer(citations: DataFrame, *, self_links: bool = True) -> DataFrame:
    """Return the same rows as ``distinct_links``, clustered by citing id.

    This lets files and shuffles by ``uid`` store each citing id roughly once, not once per link.
    """
    complete = filter_complete_citations(citations, self_links=self_links)
    references = _reference_lists(complete, _citer_salting(complete), "cited")
    return references.select("uid", F.explode("cited").alias("cited_uid"))


def linked_ids(links: DataFrame) -> DataFrame:
    """Return the distinct ids of all link endpoints as ``uid``."""
    return links.select(F.explode(F.array(*ENDPOINT_COLUMNS)).alias("uid")).distinct()


def neighbours(citations: DataFrame) -> DataFrame:
    """Return distinct ``(uid, neighbour)`` pairs in both directions, excluding self-links."""
    symmetric_pairs = stack_rows(
        {"uid": "uid", "neighbour": "cited_uid"},
        {"uid": "cited_uid", "neighbour": "uid"},
    )
    return (
        filter_complete_citations(citations, self_links=False)
        .select(symmetric_pairs)
        .distinct()
    )


def degrees(links: DataFrame) -> DataFrame:
    """Compute ``(uid, in_degree, out_degree)`` for every linked id in one pass and one shuffle."""
    endpoints = stack_rows(
        {"uid": "uid", "is_cited": F.lit(False)},
        {"uid": "cited_uid", "is_cited": F.lit(True)},
    )
    return (
        links.select(endpoints)
        .groupBy("uid")
        .agg(
            F.count_if("is_cited").alias("in_degree"),
            F.count_if(~F.col("is_cited")).alias("out_degree"),
        )
    )


def citation_counts(links: DataFrame) -> DataFrame:
    """Return ``(uid, n_citations)`` for every cited id."""
    return links.groupBy(F.col("cited_uid").alias("uid")).agg(
        F.count("*").alias("n_citations")
    )


def survives_prune() -> Column:
    """Return a predicate on ``degrees``: the work cites something or is cited more than once."""
    return (F.col("out_degree") > 0) | (F.col("in_degree") > 1)


def retained_ids(links: DataFrame) -> DataFrame:
    """Return the ``uid`` of each work whose incoming citations are retained after pruning."""
    return degrees(links).filter(survives_prune()).select("uid")


def with_prune_flag(citations: DataFrame, citing_ids: DataFrame) -> DataFrame:
    """Deduplicate citation pairs and set ``is_pruned`` on those that pruning removes.

    ``citing_ids`` holds the distinct ``uid`` of all citing works. A pruned pair is its target's
    only citation, so the aggregation by target recovers the full pair. Joining it back to the
    citer's reference list reuses the deduplication shuffle and leaves the pairs clustered as in
    ``links_by_citer``.
    """
    pairs = citations.select(*ENDPOINT_COLUMNS).fillna("")
    salting = _citer_salting(pairs)
    references = _reference_lists(pairs, salting, "cited")
    # min() on a string forces a sort-based aggregation; a leading hash key makes the sort numeric.
    target_keys = (F.hash("cited_uid").alias("hash"), "cited_uid")
    cited_once = (
        references.select("uid", F.explode("cited").alias("cited_uid"))
        .groupBy(*target_keys)
        .agg(F.min("uid").alias("uid"), F.count("*").alias("n_citers"))
        .filter(F.col("n_citers") == 1)
    )
    citers = citing_ids.selectExpr("uid AS cited_uid").select(*target_keys)
    removed_pairs = cited_once.join(citers, ["hash", "cited_uid"], "anti")
    flagged = (
        references.join(
            _reference_lists(removed_pairs, salting, "removed"),
            salting.join_keys,
            "left",
        )
        .withColumn("removed", F.coalesce("removed", F.array()))
        .select("uid", F.size("removed"), F.array_union("removed", "cited"))
        .toDF("uid", "n_removed", "removed_first")
        .select(
            "uid",
            "n_removed",
            F.posexplode("removed_first").alias("place", "cited_uid"),
        )
    )
    return flagged.select(
        *[empty_as_null(endpoint).alias(endpoint) for endpoint in ENDPOINT_COLUMNS],
        (F.col("place") < F.col("n_removed")).alias("is_pruned"),
    )


def prune(citations: DataFrame) -> DataFrame:
    """Deduplicate pairs and drop citations to works that cite nothing and are cited only once.

    Most of these works are placeholders for unresolved references; they can make up half of all
    nodes and add nothing to a clustering. Pruning is a single pass: degrees are not recomputed
    after the removals. A null citing id counts as one citer.
    """
    flagged = with_prune_flag(citations, citations.select("uid").distinct())
    return flagged.filter(~F.col("is_pruned")).select(*ENDPOINT_COLUMNS)


def pruned_links(citations: DataFrame) -> DataFrame:
    """Build the links of the pruned network from raw citation rows."""
    return prune(filter_complete_citations(citations))


def join_endpoints(
    links: DataFrame, works: DataFrame, how: str = "inner", *, cited_first: bool = False
) -> DataFrame:
    """Join a table keyed by ``uid`` to both endpoints of each link.

    Its non-key columns are added twice, as ``citing_NAME`` and ``cited_NAME``. An inner join
    keeps only links with both endpoints in the table. Columns from the first join are shuffled
    with every link. For wide columns ``cited_first`` is cheaper: many cited works have no matching
    row, and the repeated values of highly cited works compress well.
    """
    works = materialize_if_needed(works)
    value_cols = [name for name in works.columns if name != "uid"]
    prefixed_cols = {
        "uid": [f"citing_{name}" for name in value_cols],
        "cited_uid": [f"cited_{name}" for name in value_cols],
    }
    lookups = [
        (works.select("uid", *value_cols).toDF(key, *prefixed_cols[key]), key)
        for key in ENDPOINT_COLUMNS
    ]
    joined = lookup_join_all(links, lookups[::-1] if cited_first else lookups, how)
    return joined.select(
        *links.columns, *prefixed_cols["uid"], *prefixed_cols["cited_uid"]
    )


def links_between(
    links: DataFrame, works: DataFrame, *, fan_out: bool = False
) -> DataFrame:
    """Return links whose endpoints both match a ``uid`` in ``works``.

    With ``fan_out``, ``works`` is not deduplicated, so a link appears once per pair of matches.
    """
    ids = works.select("uid")
    return join_endpoints(links, ids if fan_out else ids.distinct())
