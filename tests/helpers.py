"""Helpers for building test inputs and inspecting results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.sources.schemas import CITATION_SCHEMA


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame of known size from tuples or dicts. Omitted fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def citations(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, CITATION_SCHEMA, rows)


def parse_links(text: str) -> list[tuple[str, ...]]:
    """Parse a string such as ``"a>b b>c"`` into ``(citing, cited)`` pairs."""
    return [tuple(pair.split(">")) for pair in text.split()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def write_text_file(path: Path, *lines: str, end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def write_parquet(rows: DataFrame, path: Path) -> str:
    rows.write.parquet(str(path))
    return str(path)


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
