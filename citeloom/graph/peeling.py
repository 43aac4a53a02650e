"""Iterative pruning of the citation graph to a fixed point.

A link is removed only if it is its target's sole citation, so a work cited twice stays cited
twice. Works with in-degree 1 form a forest in which the citing work is the parent. The link to such
a work is removed in the pass equal to its height, unless its subtree has a link that is never
removed. Heights are computed by pointer doubling, so a chain of n works takes log n steps, not n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.links import degrees
from citeloom.plans.joins import lookup_join
from citeloom.plans.scratch import materialize_if_needed, create_snapshot, materialize

_NEVER_REMOVED = float("inf")


def _init_forest(links: DataFrame) -> DataFrame:
    """Return the initial ``(uid, above, height)`` of works cited once; ``above`` is the parent."""
    cited_once = degrees(links).filter(F.col("in_degree") == 1)
    works = materialize_if_needed(
        lookup_join(
            links, cited_once.withColumnRenamed("uid", "cited_uid"), "cited_uid"
        ).selectExpr("cited_uid AS uid", "uid AS above", "out_degree")
    )
    child_counts = works.groupBy(F.col("above").alias("uid")).agg(
        F.count("*").alias("n_children")
    )
    has_unprunable_link = F.col("out_degree") > F.coalesce("n_children", F.lit(0))
    height = F.when(has_unprunable_link, _NEVER_REMOVED).otherwise(1.0)
    return works.join(child_counts, "uid", "left").select(
        "uid", "above", height.alias("height")
    )


def _double_pointers(forest: DataFrame, distance: int) -> DataFrame:
    """Propagate heights to the ancestors ``distance`` links up, then double each pointer's span."""
    descendant_heights = forest.groupBy(F.col("above").alias("uid")).agg(
        F.max("height").alias("below")
    )
    pointers = forest.selectExpr("uid AS above", "above AS further")
    return (
        lookup_join(forest, pointers, "above", "left")
        .join(descendant_heights, "uid", "left")
        .select(
            "uid",
            F.col("further").alias("above"),
            F.greatest("height", F.col("below") + distance).alias("height"),
            F.col("below").isNotNull().alias("is_growing"),
        )
    )


def prune_until_stable(links: DataFrame) -> DataFrame:
    """Add ``removed_in`` to distinct links: the 1-based pass that prunes the link, or null."""
    links = materialize(links)
    state = create_snapshot(_init_forest(links))
    distance, active_counts = 1, []
    # Heights converge level by level. If a step finalizes no nodes, only cycles remain.
    while not active_counts or active_counts[-1] not in (0, *active_counts[:-1]):
        next_forest = _double_pointers(state.rows, distance)
        previous_state = state
        state = create_snapshot(next_forest, growing=F.count_if("is_growing"))
        previous_state.discard()
        active_counts.append(state.figures["growing"])
        distance *= 2
    pruned_works = state.temporary().rows.filter(
        ~F.col("is_growing") & (F.col("height") < _NEVER_REMOVED)
    )
    removal_passes = pruned_works.selectExpr(
        "uid AS cited_uid", "int(height) AS removed_in"
    )
    return lookup_join(links, removal_passes, "cited_uid", "left").select(
        "uid", "cited_uid", "removed_in"
    )
