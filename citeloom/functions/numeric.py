"""Arithmetic on scalars and on vectors stored as arrays. Sums use double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.columns import ColumnOrName, as_column


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(~F.isnan(number) & (F.abs(number) != float("inf")), number)


def plogp(x: ColumnOrName) -> Column:
    """Return the entropy term ``x * log2(x)``, using its limit of 0 at ``x = 0``."""
    x = as_column(x)
    return F.when(x > 0, x * F.log2(x)).otherwise(0.0)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two vectors."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def l2_norm(vector: ColumnOrName) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def divide_vector(vector: ColumnOrName, divisor: str) -> Column:
    """Divide each element of a vector by the ``divisor`` column."""
    return F.transform(vector, lambda x: x / F.col(divisor))


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale a vector to unit length, leaving zero vectors unchanged."""

    def normalize(sum_sq: Column) -> Column:
        return F.transform(
            vector, lambda x: x / F.when(sum_sq > 0, F.sqrt(sum_sq)).otherwise(1)
        )

    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x, normalize
    )


def vector_mean(vector: str, dimensions: int) -> Column:
    """Aggregate a vector column into its element-wise mean, treating null vectors as zeros.

    One sum per dimension keeps the aggregation in generated code with map-side combining,
    whereas exploding the vectors would multiply the row count by their length.
    """
    means = ", ".join(
        f"coalesce(sum(`{vector}`[{i}]), 0) / count(1)" for i in range(dimensions)
    )
    return F.expr(f"array({means})")


def vector_sum(vector: str, dimensions: int) -> Column:
    """Aggregate a vector column into its element-wise sum."""
    sums = ", ".join(f"sum(`{vector}`[{i}])" for i in range(dimensions))
    return F.expr(f"array({sums})")
