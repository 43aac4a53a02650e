"""Strict string parsers. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = r"\A(?!0000)\d{4}(-\d{2}(-\d{2}( \d{1,2}:\d{2}.*)?)?)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date from ``yyyy``, ``yyyy-mm`` or ``yyyy-mm-dd``.

    A missing month or day defaults to 1, and a time after the day is ignored.
    """
    text = as_column(text)
    return F.when(
        text.rlike(_DATE_PATTERN), F.substring_index(text, " ", 1).try_cast("date")
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a bigint from digits with an optional sign and no surrounding whitespace."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_float(text: ColumnOrName) -> Column:
    """Parse a float from a number with an optional sign, decimal point and exponent."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("float"))
