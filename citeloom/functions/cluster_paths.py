"""Column expressions for hierarchical cluster paths such as ``17:3:2``, top level first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.columns import ColumnOrName, as_column

SEPARATOR = ":"


def is_well_formed(path: ColumnOrName) -> Column:
    """Return whether the path is groups of digits joined by single separators; never null."""
    path = as_column(path)
    return path.isNotNull() & path.rlike(rf"\A\d++(?:{SEPARATOR}\d++)*+\z")


def path_depth(path: ColumnOrName) -> Column:
    """Return the number of components in a path."""
    return F.size(F.split(path, SEPARATOR))


def ancestor_path(path: ColumnOrName, level: Column | int) -> Column:
    """Return the path of the ancestor cluster at ``level``, where 1 is the top level."""
    return F.call_function(
        "substring_index", as_column(path), F.lit(SEPARATOR), F.lit(level)
    )


def common_prefix_depth(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the number of leading components that two paths share."""
    matches = F.zip_with(
        F.split(left, SEPARATOR),
        F.split(right, SEPARATOR),
        lambda a, b: a.eqNullSafe(b),
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")
