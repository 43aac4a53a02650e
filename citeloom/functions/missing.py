"""Column expressions for missing values: SQL null, the empty string and the string ``NULL``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.columns import ColumnOrName, as_column

NULL_TEXT = "NULL"


def is_present(text: ColumnOrName) -> Column:
    """Return whether a value is present; never null. Whitespace and ``"null"`` count as present."""
    text = as_column(text)
    return text.isNotNull() & ~text.isin("", NULL_TEXT)


def missing_as_null(text: ColumnOrName) -> Column:
    """Normalise all three kinds of missing value to SQL null."""
    return F.when(is_present(text), as_column(text))


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert only empty strings to SQL null, matching how dump fields are read."""
    text = as_column(text)
    return F.when(text != "", text)
