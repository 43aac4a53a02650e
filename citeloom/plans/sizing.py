"""Estimate whether a DataFrame is small enough to broadcast."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Minimum in-memory row size. Compressed files can hold several rows per byte.
_MIN_ROW_BYTES = 16
_MAX_CACHED_COUNTS = 10_000

# A source's semantic plan hash and its size in bytes.
SourceKey = tuple[int, int]

_row_count_cache: dict[SourceKey, int] = {}


def _iter_plan_sources(df: DataFrame) -> Iterator[tuple[SourceKey, JavaObject]]:
    """Yield each leaf of the analyzed plan with its key. An unknown size exceeds any threshold."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while leaves.hasNext():
        source = leaves.next()
        yield (source.semanticHash(), int(str(source.stats().sizeInBytes()))), source


def _cache_row_count(key: SourceKey, count: int) -> int:
    if len(_row_count_cache) >= _MAX_CACHED_COUNTS:
        _row_count_cache.clear()
    return _row_count_cache.setdefault(key, count)


def register_row_count(table: DataFrame, count: int) -> None:
    """Cache a newly written table's row count so that ``is_broadcastable`` need not count it."""
    [(key, _)] = _iter_plan_sources(table)
    _cache_row_count(key, count)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the sources of ``rows`` fit the session's ``autoBroadcastJoinThreshold``.

    They have to by the size of their files and by the number of their rows, which is counted once
    and only for small files. That bounds any table with about one row per source row, also behind
    joins, where Spark's own estimate multiplies the sizes of both sides. A table that can outgrow
    its sources, such as one of pairs, has to be stored before it is checked.
    """
    spark = df.sparkSession

    def get_row_count(key: SourceKey, source: JavaObject) -> int:
        if (count := _row_count_cache.get(key)) is not None:
            return count
        table = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, source
        )
        return _cache_row_count(key, table.count())

    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    sources = dict(_iter_plan_sources(df))
    if sum(n_bytes for _, n_bytes in sources) > threshold:
        return False
    return (
        sum(map(get_row_count, sources, sources.values())) * _MIN_ROW_BYTES <= threshold
    )
