"""Ranking and row numbering without sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.columns import ColumnOrName
from citeloom.plans.joins import lookup_join
from citeloom.plans.scratch import materialize_if_needed, materialize


def top_k_per_group(
    df: DataFrame, group_col: ColumnOrName, order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to 1000, Spark limits each group to ``k`` rows per task before the shuffle
    (``WindowGroupLimit``), so a large group is never shuffled in full to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``. The ordering should have no ties.

    Rows are range-partitioned, sorted and materialized, so their positions within a partition are
    stable across task retries. Only a summary of each partition is collected, to compute offsets.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partitions = sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 0)
    for partition_id, first_row_id, n_rows in partitions:
        offsets[partition_id] = start - first_row_id
        start += n_rows
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
    return sorted_df.select(*df.columns, (F.col("_place") + offset).alias(output_col))


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 within each group. Large groups span multiple tasks."""
    numbered = with_row_number(df, [group_col, *order_by], output_col)
    group_starts = materialize_if_needed(
        numbered.groupBy(group_col).agg(F.min(output_col).alias("_first"))
    )
    return lookup_join(numbered, group_starts, group_col).select(
        *df.columns, (F.col(output_col) - F.col("_first") + 1).alias(output_col)
    )
