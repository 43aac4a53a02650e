"""Exact set similarity join: find pairs of sets with a minimum overlap.

A naive self-join on element is quadratic in the count of the most frequent element. Prefix
filtering instead splits each set into a *tail*, its ``min_shared - 1`` most frequent elements, and
a *prefix* of the rarer ones. Two sets that share ``min_shared`` elements must share a prefix
element, so only prefixes generate candidate pairs, and tails are verified only for candidates.

Most candidate pairs share just one element. A bitmap of each set's hashed elements gives an upper
bound on the overlap (Sandes, Teodoro and Melo, 2020), which prunes these pairs before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.plans.joins import PrepartitionedTable, lookup_join, lookup_join_all
from citeloom.plans.ranking import with_row_number, top_k_per_group
from citeloom.plans.scratch import compact_tables, materialize_if_needed, materialize

_BITMAP_WORDS = 4
_TILE_PAIR_KEYS = ("element", "low", "high")


def _build_bitmaps(members: DataFrame, min_shareable: int) -> DataFrame:
    """Return ``(owner, size, bitmap)`` for sets with at least ``min_shareable`` non-null elements.

    Each non-null element is hashed to one bit; ``n_hidden`` counts those lost to hash collisions.
    """
    bit = F.pmod(F.xxhash64("element"), F.lit(64 * _BITMAP_WORDS)).cast("int")
    words = [f"word_{n}" for n in range(_BITMAP_WORDS)]
    word_aggregates = [
        F.expr(f"bit_or(if(bit div 64 = {n}, shiftleft(1L, bit % 64), 0L)) AS {word}")
        for n, word in enumerate(words)
    ]
    n_collisions = (F.col("n_bits") - sum(map(F.bit_count, words))).alias("n_hidden")
    return (
        members.select("owner", F.when(F.col("element").isNotNull(), bit).alias("bit"))
        .groupBy("owner")
        .agg(
            F.count("*").alias("size"), F.count("bit").alias("n_bits"), *word_aggregates
        )
        .filter(F.col("n_bits") >= min_shareable)
        .select("owner", "size", F.struct(*words, n_collisions).alias("bitmap"))
    )


def _overlap_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on the overlap of two sets, given their bitmaps."""
    common = [
        left[f"word_{n}"].bitwiseAND(right[f"word_{n}"]) for n in range(_BITMAP_WORDS)
    ]
    return sum(map(F.bit_count, common)) + F.least(left["n_hidden"], right["n_hidden"])


def _assign_element_ids(members: DataFrame) -> DataFrame:
    """Replace each element with a numeric id and add its frequency as ``n_sets``.

    Both are null for elements that occur in only one set and so cannot be shared.
    """
    counts = (
        members.groupBy("element")
        .agg(F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    element_ids = materialize(
        counts.withColumn("number", F.monotonically_increasing_id())
    )
    members = lookup_join(members, element_ids, "element", "left")
    return materialize_if_needed(
        members.selectExpr("owner", "number AS element", "n_sets")
    )


def _rank_sets(by_owner: PrepartitionedTable, min_shared: int) -> DataFrame:
    """Rank the sets with at least ``min_shared`` shareable elements by their first tail element.

    Each row has the set's ``rank``, ``tail`` (rarest first), first tail entry (``start``),
    ``size`` and ``bitmap``.
    """
    bitmaps = materialize_if_needed(_build_bitmaps(by_owner.rows, min_shared))
    members = by_owner.join(bitmaps.select("owner"))
    sets = (
        top_k_per_group(
            members, "owner", [F.desc("n_sets"), F.desc("element")], min_shared - 1
        )
        .groupBy("owner")
        .agg(F.sort_array(F.collect_list(F.struct("n_sets", "element"))).alias("tail"))
        .select(
            "owner",
            F.col("tail")[0].alias("start"),
            F.col("tail.element").alias("tail"),
        )
        .join(bitmaps, "owner")
    )
    return with_row_number(sets, ["start.n_sets", "start.element", "owner"], "rank")


def _extract_prefixes(by_owner: PrepartitionedTable, sets: DataFrame) -> DataFrame:
    """Return ``(element, rank, bitmap)`` for each set's prefix (non-tail) elements."""
    members = by_owner.join(sets)
    prefixes = members.filter(F.struct("n_sets", "element") < F.col("start"))
    return prefixes.select("element", "rank", "bitmap")


def _generate_candidate_pairs(
    prefixes: DataFrame, min_shared: int, tile_size: int
) -> DataFrame:
    """Return candidate pairs and their prefix overlap as ``(rank, other_rank, n_shared)``.

    Any other shared element is in the tail of the set with the lower ``rank``. Sets that contain a
    frequent element are hashed into tiles, and each pair of tiles gets its own join key. Both
    sides of the self-join are the same rows, so they reuse a single shuffle.
    """
    counts = prefixes.groupBy("element").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    if (hot_elements := materialize_if_needed(counts.filter("n_tiles > 1"))).isEmpty():
        prefixes = prefixes.withColumn("n_tiles", F.lit(1))
    else:
        prefixes = lookup_join(prefixes, hot_elements, "element", "left").fillna(
            1, "n_tiles"
        )
    tiled = (
        prefixes.withColumn("tile", F.pmod(F.xxhash64("rank"), "n_tiles"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .withColumns({"low": F.least("tile", "met"), "high": F.greatest("tile", "met")})
        .drop("n_tiles", "met")
        .repartition(*_TILE_PAIR_KEYS)
    )
    other_tiled = tiled.withColumnsRenamed(
        {n: f"other_{n}" for n in ("rank", "bitmap", "tile")}
    )
    return (
        tiled.join(other_tiled.hint("merge"), list(_TILE_PAIR_KEYS))
        .filter("rank < other_rank AND tile + other_tile = low + high")
        .filter(
            _overlap_upper_bound(F.col("bitmap"), F.col("other_bitmap")) >= min_shared
        )
        .groupBy("rank", "other_rank")
        .agg(F.count("*").alias("n_shared"))
    )


@compact_tables()
def overlapping_sets(
    members: DataFrame, min_shared: int, tile_size: int = 2000
) -> DataFrame:
    """Return all pairs of sets with at least ``min_shared`` (2 or more) elements in common.

    ``members`` must contain distinct ``(owner, element)`` rows. The result has
    ``owner_1 < owner_2``, ``n_shared``, and the set sizes ``size_1`` and ``size_2``.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    members = materialize(members.select("owner", "element"))
    with PrepartitionedTable(_assign_element_ids(members), "owner") as by_owner:
        sets = _rank_sets(by_owner, min_shared)
        prefixes = materialize(_extract_prefixes(by_owner, sets))
    pairs = materialize(_generate_candidate_pairs(prefixes, min_shared, tile_size))
    pairs = lookup_join(pairs, sets.select("rank", "tail"), "rank")

    memberships = prefixes.select("rank", "element").union(
        sets.select("rank", F.explode("tail"))
    )
    memberships = memberships.selectExpr(
        "rank AS other_rank", "element", "1 AS is_held"
    )
    for tail_index in range(min_shared - 1):
        probes = materialize_if_needed(pairs).withColumn(
            "element", F.col("tail")[tail_index]
        )
        n_remaining = min_shared - 2 - tail_index
        pairs = (
            lookup_join(probes, memberships, ["other_rank", "element"], "left")
            .withColumn("n_shared", F.col("n_shared") + F.coalesce("is_held", F.lit(0)))
            .filter(F.col("n_shared") + n_remaining >= min_shared)
            .select("rank", "other_rank", "tail", "n_shared")
        )

    set_lookup = sets.select("rank", F.struct("owner", "size"))
    lookups = [
        (set_lookup.toDF(key, f"{key}_set"), key) for key in ("rank", "other_rank")
    ]
    first = F.least("rank_set", "other_rank_set")
    second = F.greatest("rank_set", "other_rank_set")
    return (
        lookup_join_all(materialize_if_needed(pairs.drop("tail")), lookups)
        .select(
            first["owner"], second["owner"], "n_shared", first["size"], second["size"]
        )
        .toDF("owner_1", "owner_2", "n_shared", "size_1", "size_2")
    )
