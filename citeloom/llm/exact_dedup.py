"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each level splits the groups by their next bytes, the *digit*.
Singleton groups are unique documents and are dropped; a group with no bytes left is a set of
duplicates. Raw bytes are compared, so there are no hash collisions. The digit width grows at each
level: most documents differ within a few bytes, and the longest need logarithmically many levels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.columns import ColumnOrName
from citeloom.llm.documents import (
    KeyedDocuments,
    checkpoint_rows,
    temporary_checkpoint,
    null_as_empty,
    utf8_bytes,
)
from citeloom.plans.joins import with_group_aggregates
from citeloom.plans.scratch import Snapshot, temporary_tables

_FIRST_DIGIT_BYTES = 32
_DIGIT_GROWTH = 16


def _next_digit(remaining_bytes: Column, width: int) -> dict[str, Column]:
    return {
        "digit": F.substring(remaining_bytes, 1, width),
        "rest": F.substr(remaining_bytes, F.lit(width + 1)),
    }


def _checkpoint_level(df: DataFrame) -> Snapshot:
    return checkpoint_rows(df, n_open=F.count("digit"))


def _split_groups_by_digit(df: DataFrame, width: int) -> DataFrame:
    """Split unresolved groups by their current digit. Fully compared rows get a null digit."""
    unresolved = df.filter(F.col("digit").isNotNull())
    subgroups = unresolved.groupBy("group", "digit").agg(
        F.min("row").alias("part"), F.count("*").alias("n_rows")
    )
    candidate_groups = temporary_checkpoint(
        subgroups.filter(F.col("n_rows") > 1).drop("n_rows")
    )
    remaining_bytes = F.when(F.octet_length("digit") == width, F.col("rest"))
    # Force a sort-merge join: digits can be as long as documents, so broadcasting is unsafe.
    next_level = unresolved.join(
        candidate_groups.hint("merge"), ["group", "digit"]
    ).withColumns(
        {"group": F.col("part"), **_next_digit(remaining_bytes, width * _DIGIT_GROWTH)}
    )
    return df.filter(F.col("digit").isNull()).unionByName(next_level.drop("part"))


def _find_duplicate_rows(keys: DataFrame) -> Snapshot:
    """Return the rows with duplicate ``rest`` bytes, assigning equal rows the same ``group``."""
    width = _FIRST_DIGIT_BYTES
    initial_columns = {
        "group": F.lit(0).cast("bigint"),
        **_next_digit(F.col("rest"), width),
    }
    level = _checkpoint_level(keys.withColumns(initial_columns))
    while level.figures["n_open"]:
        with temporary_tables():
            level = _checkpoint_level(
                _split_groups_by_digit(level.temporary().rows, width)
            )
        width *= _DIGIT_GROWTH
    return level


def exact_duplicates(documents: DataFrame, key: ColumnOrName = "text") -> DataFrame:
    """Flag exact duplicates on ``key``, adding ``keep_id``, ``group_size`` and ``kept``.

    A null key is treated as an empty string. Exactly one row per group is kept, even if rows are
    identical: the one with the most code points in ``text``, then the smallest ``doc_id``.
    """
    keyed = KeyedDocuments.of(documents)
    keys = keyed.select(
        "doc_id",
        F.length(null_as_empty()).alias("n_chars"),
        utf8_bytes(key).alias("rest"),
    )
    with temporary_tables():
        duplicates = (
            _find_duplicate_rows(keys)
            .temporary()
            .rows.select("row", "doc_id", "n_chars", "group")
        )
        canonical_row = F.min(F.struct(-F.col("n_chars"), "row", "doc_id"))
        annotations = checkpoint_rows(
            with_group_aggregates(
                duplicates, "group", keeper=canonical_row, group_size=F.count("*")
            ).select(
                "row",
                F.col("keeper.doc_id").alias("keep_id"),
                "group_size",
                (F.col("row") == F.col("keeper.row")).alias("kept"),
            )
        )
    is_unique = F.col("kept").isNull()
    return keyed.annotated(annotations).withColumns(
        {
            "keep_id": F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")),
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": is_unique | F.col("kept"),
        }
    )
