"""Versioned tables stored as a sequence of immutable, numbered entries."""

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.sources.files import list_names, published

ENTRY_COLUMN = "entry"
ENTRIES_PER_FULL_SNAPSHOT = 32


def _get_latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, ENTRY_COLUMN)]
    latest_values = F.max_by(F.struct(*value_columns), ENTRY_COLUMN).alias("newest")
    return df.groupBy(*keys).agg(latest_values).select(*keys, "newest.*")


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored as partitions ``entry=000000``, ``entry=000001``, ...

    Entries are committed atomically, so an interrupted write leaves the table readable.
    Entries hold either appended rows (see ``all_rows``) or upserted rows (see ``current_rows``).
    """

    spark: SparkSession
    path: str

    def entries(self) -> list[int]:
        """Return the committed entry numbers in ascending order."""
        names = list_names(self.spark, self.path)
        matches = (re.fullmatch(rf"{ENTRY_COLUMN}=(\d+)", name) for name in names)
        return sorted(int(match[1]) for match in matches if match)

    def folder(self, entry: int) -> str:
        """Return the partition path of an entry."""
        return f"{self.path}/{ENTRY_COLUMN}={entry:06d}"

    def next_entry(self) -> int:
        """Return the last committed entry number plus one, or 0 if there are no entries."""
        return max(self.entries(), default=-1) + 1

    def draft(self, entry: int | None = None) -> AbstractContextManager[str]:
        """Provide a staging path for an entry (the next by default), committed on success."""
        return published(
            self.spark, self.folder(self.next_entry() if entry is None else entry)
        )

    def add(self, df: DataFrame, entry: int | None = None) -> None:
        """Write a DataFrame as an entry (the next by default)."""
        with self.draft(entry) as staging_path:
            df.write.parquet(staging_path)

    def upsert(self, changes: DataFrame, keys: Sequence[str], entry: int) -> None:
        """Upsert rows by key; read the merged result with ``current_rows``.

        A full snapshot is written periodically so that readers can skip all earlier entries.
        """
        if entry % ENTRIES_PER_FULL_SNAPSHOT == 0 and self.entries():
            changes = changes.withColumn(ENTRY_COLUMN, F.lit(entry))
            changes = _get_latest_per_key(
                changes.unionByName(self._since_last_full_table()), keys
            )
        self.add(changes, entry)

    def all_rows(self) -> DataFrame:
        """Read the rows of all entries."""
        return self.spark.read.parquet(self.path).drop(ENTRY_COLUMN)

    def part(self, table_name: str, schema: str) -> DataFrame:
        """Read one table across all entries, when entries store multiple tables in subfolders."""
        folders = [f"{self.folder(entry)}/{table_name}" for entry in self.entries()]
        return self.spark.read.schema(schema).parquet(*folders)

    def current_rows(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest upserted row for each key."""
        return _get_latest_per_key(self._since_last_full_table(), keys)

    def _since_last_full_table(self) -> DataFrame:
        if not (entries := self.entries()):
            raise FileNotFoundError(f"no table has been stored in {self.path}")
        latest_snapshot = max(
            (entry for entry in entries if entry % ENTRIES_PER_FULL_SNAPSHOT == 0),
            default=0,
        )
        folders = [self.folder(entry) for entry in entries if entry >= latest_snapshot]
        return self.spark.read.option("basePath", self.path).parquet(*folders)
