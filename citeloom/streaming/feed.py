"""Shared streaming utilities: a file source and batch writes that are idempotent across restarts.

No stream uses a watermark, because duplicates and late records must be handled however late they
arrive. State therefore grows with the data, and is stored in RocksDB rather than on the heap.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeloom.plans.scratch import materialize, temporary_tables
from citeloom.sources.files import exists
from citeloom.sources.history import VersionedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_KEYS_PER_PARTITION = 1_000_000
# Each task aggregates its input split in memory, where keys take many times their on-disk size.
_SPLIT_BYTES = 16 * 2**20

BatchWriter = Callable[[DataFrame, int], None]


def deduplicate_stream(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each distinct key once, with aggregates over the batch in which it first appears.

    Streaming ``distinct`` shuffles every row, sending all duplicates of a row to the same task.
    An aggregation combines them map-side first. It emits every key that a batch updates, and a key
    is new if all its rows have the same batch timestamp.
    """
    timestamped = rows.withColumn("batch_time", F.current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        timestamped.groupBy(*keys)
        .agg(is_new, *aggregates)
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _override_stream_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings for one stream, which copies them at startup."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class FileStreamSource:
    """An input directory of Parquet files and the checkpoint of the stream that reads it.

    Without a trigger ``interval`` (e.g. ``"5 minutes"``), it processes available files and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and is fixed at first start.
    ``split_bytes`` is the maximum input size per task and defaults to the session's setting.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None
    split_bytes: int | None = None

    def sized_for(self, n_keys: int) -> Self:
        """Return a copy with enough parallelism to load ``n_keys`` keys into state in one batch."""
        configured = self.state_partitions or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = max(configured, math.ceil(n_keys / _KEYS_PER_PARTITION))
        return replace(
            self,
            state_partitions=n_partitions,
            split_bytes=self.split_bytes or _SPLIT_BYTES,
        )

    def read(self, schema: str) -> DataFrame:
        """Read the input directory as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def read_stored(self, path: str, schema: str) -> DataFrame:
        """Read an existing Parquet table as a stream whose first batch contains all its rows."""
        parent, separator, name = path.rstrip("/").rpartition("/")
        # Use a glob so that the path can also point to a single file.
        return self.spark.readStream.schema(schema).parquet(
            f"{parent}{separator}{{{name}}}"
        )

    def append(
        self, rows: DataFrame, output: VersionedTable, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Start a stream that calls ``write_batch`` to append each batch as an output entry."""
        return self._start(
            rows,
            output,
            lambda batch_df, batch_id: write_batch(materialize(batch_df), batch_id),
        )

    def upsert(
        self,
        rows: DataFrame,
        output: VersionedTable,
        keys: Sequence[str],
        enrich: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start a stream that upserts the aggregate rows updated by each batch."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            output.upsert(
                enrich(materialize(batch_df)) if enrich else batch_df, keys, batch_id
            )

        return self._start(rows, output, write_batch)

    def _settings(self) -> dict[str, str]:
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        if self.split_bytes:
            settings["spark.sql.files.maxPartitionBytes"] = str(self.split_bytes)
        return settings

    def _start(
        self, rows: DataFrame, output: VersionedTable, write_batch: BatchWriter
    ) -> StreamingQuery:
        if output.entries() and not exists(self.spark, f"{self.checkpoint}/offsets"):
            # New batches would be mistaken for replays of the existing entries and dropped.
            raise FileExistsError(
                f"{output.path} was not written with {self.checkpoint}"
            )

        def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if exists(self.spark, output.folder(batch_id)):
                # Spark is replaying this batch after a restart. Run it only to rebuild the state.
                batch_df.write.format("noop").mode("append").save()
                return
            with temporary_tables():
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            rows.writeStream.outputMode("update")
            .foreachBatch(write_idempotently)
            .trigger(**trigger)
        )
        with _override_stream_settings(self.spark, self._settings()):
            return writer.start(checkpointLocation=self.checkpoint)
