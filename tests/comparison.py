"""Compare a DataFrame with the result of a DuckDB reference query on the same corpus."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples, with timestamps as microseconds."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float | list)])


def _values_match(left: object, right: object, margin: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, 1e-6) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=margin)
    return left == right


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str | Path, sql: str
) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order.

    Cosines and vectors come from single-precision floats, so they use a tolerance of 1e-6.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(folder, sql)
    actual_columns, expected_columns = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    tolerances = [
        1e-6 if name in ("cosine", "coherence") else 1e-14
        for name in actual.column_names
    ]
    for actual_row, expected_row in zip(
        *(sorted(to_tuples(t), key=_row_sort_key) for t in (actual, expected))
    ):
        assert all(
            map(_values_match, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"
