"""Apply Python functions to Arrow batches in small chunks to bound worker memory."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.plans.shipping import ship_library

Columns = Mapping[str, Any]

_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256


def _iter_chunk_slices(columns: Sequence[pa.Array]) -> Iterator[slice]:
    """Return slices of about ``_CHUNK_BYTES`` of text each, plus at most one oversized row."""
    row_sizes = np.full(len(columns[0]), _ROW_BYTES)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(row_sizes.cumsum() // _CHUNK_BYTES, prepend=-1))
    return itertools.starmap(slice, itertools.pairwise([*starts, len(row_sizes)]))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each chunk of about one megabyte of rows to the columns returned by ``func``."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in _iter_chunk_slices(batch.columns)
        )

    return map_partitions(df, process_chunks, schema)


def computed_columns(
    func: Callable[..., Iterable[tuple]], schema: str, *input_cols: Column
) -> dict[str, Column]:
    """Compute columns with a function that takes lists of values and returns one tuple per row."""
    ship_library(SparkSession.active())
    result_schema = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(result_schema))

    @F.arrow_udf(result_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in _iter_chunk_slices(columns):
                values = func(*[column[chunk].to_pylist() for column in columns])
                yield pa.array(list(values), arrow_type)

    result = process_batches(
        F.struct(*[col.alias(f"_{i}") for i, col in enumerate(input_cols)])
    )
    return {name: result[name] for name in result_schema.names}


def as_columns(names: str, rows: Iterable[tuple]) -> Columns:
    """Transpose row tuples into columns keyed by the space-separated ``names``."""
    return dict(itertools.zip_longest(names.split(), zip(*rows), fillvalue=()))


def as_tuples(batch: pa.RecordBatch, names: str) -> Iterator[tuple]:
    """Return row tuples for the columns in the space-separated ``names``."""
    return zip(*[batch[name].to_pylist() for name in names.split()])
