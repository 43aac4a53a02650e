"""Helpers for referencing, stacking and aggregating columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return F.col(column) if isinstance(column, str) else column


def stack_rows(*rows: Mapping[str, ColumnOrName]) -> Column:
    """Explode each input row into one output row per mapping of column name to value."""
    structs = [
        F.struct(*[as_column(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    filtered_value = (
        as_column(value) if where is None else F.when(where, as_column(value))
    )
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by smallest value."""
    candidate = F.struct(-F.col(count_col), F.col(value_col).alias("value"))
    return F.min(F.when(F.col(value_col).isNotNull(), candidate))["value"]
