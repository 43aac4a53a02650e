"""Parsers for delivered TSV files that may be malformed.

The parsers take numbered lines (see ``read_lines`` for files on disk), validate each file's header
independently, and keep each row's file name and line number for tracing errors. A file with an
invalid header is reported instead of failing the delivery. Fields are not trimmed or unescaped.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.missing import empty_as_null
from citeloom.functions.parsing import parse_date, parse_float, parse_integer
from citeloom.plans.joins import lookup_join
from citeloom.plans.scratch import materialize_if_needed
from citeloom.sources.lines import strip_carriage_returns
from citeloom.sources.schemas import CITATION_HEADER, CLUSTER_HEADER, PAPER_HEADER


class ParsedDump(NamedTuple):
    """Rows from accepted files, and ``(file_name, header, lacking_columns)`` for rejected files."""

    rows: DataFrame
    rejected: DataFrame


def _field(name: str) -> Column:
    position = F.array_position("header_names", name).cast("int")
    return empty_as_null(F.try_element_at("fields", position)).alias(name.lower())


def _parse_dump(
    lines: DataFrame, columns: Sequence[str], *, exact_header: bool = False
) -> ParsedDump:
    lines = strip_carriage_returns(lines)
    headers = materialize_if_needed(
        lines.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            F.min_by("line_text", "line_no").alias("header"),
        )
        .withColumn("header_names", F.split("header", "\t"))
        .withColumn(
            "lacking_columns", F.array_except(F.lit(list(columns)), "header_names")
        )
    )
    if exact_header:
        is_valid_header = F.col("header") == "\t".join(columns)
    else:
        is_valid_header = F.size("lacking_columns") == 0
    is_repeated_header = F.col("line_text") == F.col("header")
    rows = (
        lookup_join(
            lines.filter(F.col("line_text") != ""),
            headers.filter(is_valid_header),
            "file_name",
        )
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn("fields", F.split("line_text", "\t"))
        .select(
            "file_name",
            "line_no",
            *map(_field, columns),
            ((F.size("fields") != F.size("header_names")) | is_repeated_header).alias(
                "is_malformed"
            ),
        )
    )
    rejected = headers.filter(~is_valid_header).select(
        "file_name", "header", "lacking_columns"
    )
    return ParsedDump(rows, rejected)


def parse_citation_files(lines: DataFrame) -> ParsedDump:
    """Parse citation rows, resolving columns by name so swapped columns never reverse a citation.

    ``is_malformed`` flags repeated headers and lines with the wrong number of fields.
    """
    return _parse_dump(lines, CITATION_HEADER)


def parse_paper_files(lines: DataFrame) -> ParsedDump:
    """Parse the ``PAPER_HEADER`` columns by name, converting ``pub_date`` to a date."""
    rows, rejected = _parse_dump(lines, PAPER_HEADER)
    return ParsedDump(rows.withColumn("pub_date", parse_date("pub_date")), rejected)


def parse_cluster_files(lines: DataFrame) -> ParsedDump:
    """Parse typed cluster rows from files whose header exactly matches ``CLUSTER_HEADER``."""
    rows, rejected = _parse_dump(lines, CLUSTER_HEADER, exact_header=True)
    numeric_columns = {
        "node_id": parse_integer("node_id"),
        "cl_top": parse_integer("cl_top"),
        "flow": parse_float("flow"),
    }
    return ParsedDump(rows.withColumns(numeric_columns).drop("is_malformed"), rejected)
