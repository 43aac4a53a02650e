"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A scratch table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics. Each application has its own folder, which is removed on exit.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citeloom.plans.sizing import is_broadcastable, register_row_count
from citeloom.sources.files import TempFolder

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TempFolder] = {}
_scoped_snapshots: ContextVar[list["Snapshot"] | None] = ContextVar(
    "block_tables", default=None
)
_codec: ContextVar[str | None] = ContextVar("codec", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the warehouse, which executors also share."""
    context = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir():
        return folder
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"{warehouse}/_scratch"


def new_scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    """Return a scratch path that does not exist yet and is cleaned up on application exit."""
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _application_folders:
        folder = _application_folders.setdefault(
            key, TempFolder(spark, scratch_root, "citeloom")
        )
        folder.remove_at_exit()
    return TempFolder(spark, _application_folders[key].path, label)


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that records the row count (``rows``) and the given aggregates.

    Only observe after the last shuffle, where Spark does not double-count retried tasks.
    """
    observation = Observation()
    agg_exprs = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **aggregates}.items()
    ]
    return rows.observe(observation, *agg_exprs), observation


def write_measured(rows: DataFrame, path: str, **aggregates: Column) -> dict[str, Any]:
    """Write Parquet and return the row count (``rows``) and aggregates from the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    rows.write.parquet(path, compression=_codec.get())
    return observation.get


@dataclass(frozen=True)
class Snapshot:
    """A scratch table and the metrics observed while writing it."""

    rows: DataFrame
    figures: dict[str, Any]
    folder: TempFolder

    @property
    def count(self) -> int:
        """The number of rows."""
        return self.figures["rows"]

    def discard(self) -> None:
        """Delete the table's files. ``rows`` must not be read afterwards."""
        self.folder.remove()

    def temporary(self) -> Self:
        """Register the table for cleanup by the enclosing ``temporary_tables`` block, if any."""
        if (snapshots := _scoped_snapshots.get()) is not None:
            snapshots.append(self)
        return self


def create_snapshot(rows: DataFrame, **aggregates: Column) -> Snapshot:
    """Eagerly write ``rows`` to a scratch table, computing the aggregates in the same pass."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "table")
    metrics = write_measured(rows, folder.path, **aggregates)
    logger.debug("stored %s: %s", rows.columns, metrics)
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    register_row_count(materialized, metrics["rows"])
    return Snapshot(materialized, metrics, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it.

    The table is deleted when the enclosing ``temporary_tables`` block or the application exits.
    """
    return create_snapshot(rows).temporary().rows


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough that recomputing is cheaper.

    Materializing also lets a small aggregate of a large table pass the broadcast size check.
    """
    return rows if is_broadcastable(rows) else materialize(rows)


@contextmanager
def compact_tables() -> Iterator[None]:
    """Use Zstandard compression for ``write_measured`` and scratch tables within the block.

    Ids and node numbers have few repeated sequences for Snappy to match, but use few distinct
    byte values, which suits Zstandard's entropy coding.
    """
    token = _codec.set("zstd")
    try:
        yield
    finally:
        _codec.reset(token)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the block's ``materialize`` and ``materialize_if_needed`` tables on exit.

    This keeps loops from accumulating scratch tables. To use a result after the block, save it
    with ``create_snapshot`` or write it to its own output.
    """
    snapshots: list[Snapshot] = []
    token = _scoped_snapshots.set(snapshots)
    try:
        yield
    finally:
        _scoped_snapshots.reset(token)
        for snapshot in snapshots:
            snapshot.discard()
