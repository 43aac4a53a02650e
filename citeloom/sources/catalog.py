"""Read table metadata from a source database's JDBC catalog."""

from collections.abc import Iterator, Sequence
from contextlib import closing

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from citeloom.sources.database import Database

# java.sql.Types codes for TINYINT, SMALLINT, INTEGER and BIGINT.
_JDBC_INTEGER_TYPES = (-6, 5, 4, -5)
_COLUMN_METADATA_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "field_name": pa.string(),
        "field_no": pa.int32(),
        "native_type": pa.string(),
        "is_nullable": pa.bool_(),
        "key_kind": pa.string(),
        "default_value": pa.string(),
        "can_split": pa.bool_(),
    }
)


def _rows(result_set: JavaObject, columns: str) -> Iterator[list]:
    with closing(result_set):
        while result_set.next():
            yield [result_set.getObject(name) for name in columns.split()]


def _unquote_default(default: str | None) -> str | None:
    is_quoted = default and len(default) > 1 and default[0] == default[-1] == "'"
    return default[1:-1].replace("''", "'") if is_quoted else default


def _get_key_types(metadata: JavaObject, table_id: tuple) -> dict[str, str]:
    """Map primary key columns to ``PRI`` and other leading index columns to ``UNI`` or ``MUL``."""
    result_columns = "INDEX_NAME COLUMN_NAME ORDINAL_POSITION NON_UNIQUE"
    index_rows = list(
        _rows(metadata.getIndexInfo(*table_id, False, True), result_columns)
    )
    composite_indexes = {index for index, _, position, _ in index_rows if position > 1}
    key_types = {name: "MUL" for _, name, position, _ in index_rows if position == 1}
    key_types |= {
        name: "UNI"
        for index, name, _, non_unique in index_rows
        if not (non_unique or index in composite_indexes)
    }
    return key_types | {
        name: "PRI"
        for [name] in _rows(metadata.getPrimaryKeys(*table_id), "COLUMN_NAME")
    }


def _fields(connection: JavaObject, table_name: str) -> Iterator[tuple]:
    metadata = connection.getMetaData()
    stored_name = (
        table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
    )
    table_id = (connection.getCatalog(), connection.getSchema(), stored_name)
    result_columns = "TABLE_NAME COLUMN_NAME ORDINAL_POSITION TYPE_NAME IS_NULLABLE COLUMN_DEF DATA_TYPE"
    # getColumns treats the name as a LIKE pattern ("_" is a wildcard), so filter to exact matches.
    fields = [
        row[1:]
        for row in _rows(metadata.getColumns(*table_id, "%"), result_columns)
        if row[0] == stored_name
    ]
    if not fields:
        raise LookupError(f"the database has no table {table_name}")
    key_types = _get_key_types(metadata, table_id)
    for field, position, native_type, nullable, default, jdbc_type in fields:
        can_split = field in key_types and jdbc_type in _JDBC_INTEGER_TYPES
        attributes = (
            native_type,
            nullable != "NO",
            key_types.get(field),
            _unquote_default(default),
            can_split,
        )
        yield table_name.lower(), field.lower(), position, *attributes


def describe_tables(
    spark: SparkSession, database: Database, tables: Sequence[str]
) -> DataFrame:
    """Return one row per column with its native type, key type and default value.

    ``can_split`` flags indexed integer columns, which can be used to range-partition an extract.
    """
    with closing(database.connect(spark)) as connection:
        fields = [field for table in tables for field in _fields(connection, table)]
    records = [dict(zip(_COLUMN_METADATA_SCHEMA.names, field)) for field in fields]
    return spark.createDataFrame(pa.Table.from_pylist(records, _COLUMN_METADATA_SCHEMA))
