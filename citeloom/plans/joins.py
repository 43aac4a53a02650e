"""Skew-aware joins for data where one key accounts for a large share of the rows.

Hot keys are common in citation data: a work cited by half of all papers, a placeholder DOI, the
largest cluster. Adaptive query execution splits a skewed partition only if both join inputs come
directly from a shuffle. An aggregated input does not, so hot keys are salted explicitly.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.plans.scratch import materialize_if_needed
from citeloom.plans.sizing import is_broadcastable

JoinKeys = str | Sequence[str]

TILE_KEYS = ("left_tile", "right_tile")

_SALT_COLUMN = "_salt"
_SKEW_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 10
_MAX_HOT_KEYS = 1000


def _normalize_keys(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def hash_fraction(*columns: Column | str) -> Column:
    """Hash columns to a uniform value in [0, 1] that, unlike ``rand``, is stable on task retry."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


@dataclass(frozen=True)
class SaltingPlan:
    """The hot keys of a join and the number of salt buckets to split each into."""

    keys: list[str]
    hot_hashes: list[int]
    ways: int

    @classmethod
    def measure(cls, rows: DataFrame, *key_sets: JoinKeys) -> list[Self]:
        """Build a plan per join, marking keys that would fill over half a shuffle partition as hot.

        Key frequencies are estimated in one pass over a hash-based sample, whose filter Catalyst
        pushes below ``distinct`` to the scan. The estimates affect partitioning, never results.
        """
        hashes = F.array(*[F.xxhash64(*_normalize_keys(on)) for on in key_sets])
        counts = (
            rows.filter(hash_fraction(*rows.columns) < _SKEW_SAMPLE_FRACTION)
            .select(F.posexplode(hashes).alias("join_no", "key"))
            .groupingSets([["join_no", "key"], []], "join_no", "key")
            .agg(F.count("*").alias("hits"))
            .filter(F.col("hits") >= _MIN_SAMPLE_HITS)
            .orderBy(F.desc("hits"))
            .take(_MAX_HOT_KEYS + 1)
        )
        n_sampled = max((row.hits for row in counts), default=0) / len(key_sets)
        limit = (
            n_sampled
            / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            / 2
        )
        plans = []
        for join_no, on in enumerate(key_sets):
            hot_counts = {
                key: hits
                for index, key, hits in counts
                if index == join_no and hits > limit
            }
            n_salts = math.ceil(max(hot_counts.values()) / limit) if hot_counts else 1
            plans.append(cls(_normalize_keys(on), list(hot_counts), n_salts))
        return plans

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if any key is hot."""
        return [*self.keys, _SALT_COLUMN] if self.hot_hashes else self.keys

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt rows that have a hot key, using a hash of the whole row."""
        if not self.hot_hashes:
            return rows
        is_hot = F.xxhash64(*self.keys).isin(self.hot_hashes)
        salt = F.pmod(F.hash(*rows.columns), F.lit(self.ways))
        return rows.withColumn(_SALT_COLUMN, F.when(is_hot, salt).otherwise(0))

    def join(
        self, salted_rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows salted by ``spread`` to a table, replicating its hot keys for every salt."""
        if self.hot_hashes:
            # Cast to the same key types, since equal numbers of different types hash differently.
            types = dict(salted_rows.dtypes)
            keys = [F.col(key).try_cast(types[key]) for key in self.keys]
            max_salt = F.when(
                F.xxhash64(*keys).isin(self.hot_hashes), self.ways - 1
            ).otherwise(0)
            table = table.withColumn(
                _SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
            )
        return salted_rows.join(table, self.join_keys, how).drop(_SALT_COLUMN)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    The table is broadcast if it is small enough; otherwise both sides are shuffled with hot keys
    salted. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    Identical rows get the same salt, so deduplicate heavily duplicated input first.
    """
    return lookup_join_all(rows, [(table, on)], how)


def lookup_join_all(
    rows: DataFrame, tables: Sequence[tuple[DataFrame, JoinKeys]], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join`` for several tables, each on its own key, measuring skew in one pass."""
    is_large = [not is_broadcastable(table) for table, _ in tables]
    shuffle_keys = [on for _, on in itertools.compress(tables, is_large)]
    plans = iter(SaltingPlan.measure(rows, *shuffle_keys) if shuffle_keys else ())
    for (table, on), needs_shuffle in zip(tables, is_large):
        if needs_shuffle:
            plan = next(plans)
            rows = plan.join(plan.spread(rows), table, how)
        else:
            rows = rows.join(F.broadcast(table), _normalize_keys(on), how)
    return rows


def prefilter_by_keys(table: DataFrame, batch: DataFrame, on: JoinKeys) -> DataFrame:
    """Filter a large table to the keys of an incoming batch, if the batch can be broadcast.

    An outer or anti join cannot broadcast its preserved side, so without this filter every small
    batch would shuffle the whole table.
    """
    if is_broadcastable(batch) and not is_broadcastable(table):
        return table.join(F.broadcast(batch), _normalize_keys(on), "left_semi")
    return table


def exclude_existing_rows(
    batch: DataFrame, known: DataFrame, on: JoinKeys
) -> DataFrame:
    """Return the batch rows whose key is not in ``known``. The batch must be unique by ``on``."""
    keys = _normalize_keys(on)
    return batch.join(
        prefilter_by_keys(known.select(*keys), batch, keys), keys, "left_anti"
    )


def with_group_aggregates(
    rows: DataFrame, by: JoinKeys, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would put a group in one task."""
    rows = materialize_if_needed(rows)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return lookup_join(
        rows,
        materialize_if_needed(rows.groupBy(*_normalize_keys(by)).agg(*agg_exprs)),
        by,
    )


class PrepartitionedTable:
    """A materialized table partitioned once for the repeated joins of an iterative algorithm.

    A large table is salted, partitioned, sorted and cached so that each join shuffles only the
    other side. Lost cache blocks are rebuilt from the materialized table. Use as a context manager.
    """

    def __init__(self, rows: DataFrame, on: JoinKeys) -> None:
        self._keys = _normalize_keys(on)
        self._salting = (
            None if is_broadcastable(rows) else SaltingPlan.measure(rows, on)[0]
        )
        if self._salting:
            keys = self._salting.join_keys
            rows = (
                self._salting.spread(rows)
                .repartition(*keys)
                .sortWithinPartitions(*keys)
            )
            rows.persist()
        self._rows = rows

    @property
    def rows(self) -> DataFrame:
        """The prepartitioned rows. Grouping them by key shuffles little more than the results."""
        return self._rows.drop(_SALT_COLUMN)

    def join(self, table: DataFrame) -> DataFrame:
        """Inner join with a table that has one row per key."""
        if self._salting:
            return self._salting.join(self._rows, table)
        return self._rows.join(table, self._keys)

    def sum_and_join(
        self, rows: DataFrame, value_col: str, table: DataFrame
    ) -> DataFrame:
        """Sum ``value_col`` grouped by all other columns, then join the sums to a table.

        Assumes ``rows`` has the same hot keys as the prepartitioned table. Both steps share one
        shuffle; only hot keys are pre-aggregated, so that salting can distribute them.
        """
        by = [name for name in rows.columns if name != value_col]
        total = F.sum(value_col).alias(value_col)
        if not self._salting:
            return rows.groupBy(*by).agg(total).join(table, self._keys)
        if self._salting.hot_hashes:
            is_hot = F.xxhash64(*self._keys).isin(self._salting.hot_hashes)
            hot_sums = rows.filter(is_hot).groupBy(*by).agg(total)
            rows, by = self._salting.spread(
                rows.filter(~is_hot).unionByName(hot_sums)
            ), [*by, _SALT_COLUMN]
        # Prevent partition coalescing: the aggregation needs far more memory than its input size.
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sums = (
            rows.repartition(n_partitions, *self._salting.join_keys)
            .groupBy(*by)
            .agg(total)
        )
        return self._salting.join(sums, table)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._salting:
            self._rows.unpersist()


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    on: str,
    size: int,
    weight_col: str | None = None,
    *,
    keep_unmatched: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split each key of a many-to-many join into tiles to bound the work per task.

    Adds the ``TILE_KEYS`` columns to both sides. A left and a right row with the same key share
    exactly one tile, and a tile holds at most about ``size`` rows from each side. The optional
    ``weight_col`` gives the number of rows that each row counts as. With ``keep_unmatched``,
    unmatched rows may be retained; only multi-tile keys are then looked up, which saves one
    shuffle per side.
    """
    weight = F.least(weight_col, F.lit(size)) if weight_col else F.lit(1)
    left_weights = left.select(on, weight.alias("left"), F.lit(0).alias("right"))
    grid = (
        left_weights.union(right.select(on, F.lit(0), weight))
        .groupBy(on)
        .agg(
            *[
                F.ceil(F.sum(side) / size).alias(f"{side}_tiles")
                for side in ("left", "right")
            ]
        )
    )
    count_cols = ["left_tiles", "right_tiles"]
    grid = materialize_if_needed(
        grid.filter(
            F.greatest(*count_cols) > 1 if keep_unmatched else F.least(*count_cols) > 0
        )
    )

    def add_tile_keys(rows: DataFrame, side: str, other: str) -> DataFrame:
        with_counts = lookup_join(rows, grid, on, "left" if keep_unmatched else "inner")
        with_counts = with_counts.fillna(1, count_cols).filter(f"{other}_tiles > 0")
        return with_counts.select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), F.col(f"{side}_tiles")).alias(
                f"{side}_tile"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_tiles") - 1)).alias(
                f"{other}_tile"
            ),
        )

    return add_tile_keys(left, "left", "right"), add_tile_keys(right, "right", "left")


def tiled_join(left: DataFrame, right: DataFrame, on: str, size: int) -> DataFrame:
    """Inner join two materialized tables that may both have many rows per key."""
    left, right = assign_tiles(left, right, on, size, keep_unmatched=True)
    keys = [on, *TILE_KEYS]
    # Fix the partition count so that tiles with small inputs are not coalesced into a few tasks.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(n_partitions, *keys) for side in (left, right))
    return left.join(right, keys).drop(*TILE_KEYS)
