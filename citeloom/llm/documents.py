"""Column expressions and DataFrame helpers shared by the document operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.columns import ColumnOrName, as_column
from citeloom.plans.joins import hash_fraction
from citeloom.plans.ranking import with_row_number
from citeloom.plans.scratch import Snapshot, create_snapshot

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Shuffling text uses as much disk as the corpus, so clean up shuffle files once the output is
# written. Rows are too wide to limit Arrow batches by row count alone, so also cap their bytes.
_TEXT_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def null_as_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def utf8_bytes(text: ColumnOrName = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_as_empty(text).cast("binary")


def split_words(text: ColumnOrName = "text") -> Column:
    """Split text into words without normalizing them; null yields an empty array."""
    return F.regexp_extract_all(null_as_empty(text), F.lit(WORD_PATTERN), 0)


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def remove_white_space(text: ColumnOrName = "text") -> Column:
    """Remove all ASCII whitespace, treating null as an empty string."""
    stripped = null_as_empty(text)
    for character in WHITE_SPACE:
        stripped = F.replace(stripped, F.lit(character), F.lit(""))
    return stripped


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows, selected and ordered by their hash.

    Rows are prefiltered by hash. Otherwise every task would send its own top ``size`` rows.
    """
    row_hash = hash_fraction(*df.columns)
    [n_distinct] = df.agg(F.approx_count_distinct(row_hash)).first()
    return (
        df.filter(row_hash * n_distinct <= 2 * size + 100)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


def checkpoint_rows(df: DataFrame, **aggregates: Column) -> Snapshot:
    """Materialize ``df`` in the shared checkpoint directory and clean up its shuffle files.

    In joins between two materialized tables, skewed keys are split across multiple tasks.
    """
    with _settings(df.sparkSession, _TEXT_STEP_SETTINGS | _SKEW_SETTINGS):
        return create_snapshot(df, **aggregates)


def temporary_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, discarding it when the enclosing ``temporary_tables`` block exits."""
    return checkpoint_rows(df).temporary().rows


@dataclass(frozen=True)
class KeyedDocuments:
    """Documents with a unique row key that increases with ``doc_id``.

    Operators work on narrow tables that expose this key as ``row``, so they do not need to handle
    null or duplicate ids, or carry the other input columns.
    """

    documents: DataFrame
    key: str

    @classmethod
    def of(cls, documents: DataFrame) -> Self:
        """Key by ``doc_id`` if unique and non-null; otherwise number and materialize the rows."""
        key = unique_column_name(documents, "row")
        n_rows, n_ids = documents.agg(F.count("*"), F.count_distinct("doc_id")).first()
        if n_rows == n_ids:
            return cls(documents.withColumn(key, F.col("doc_id").cast("bigint")), key)
        wrapped = documents.select(
            F.struct("*").alias("document"),
            "doc_id",
            F.xxhash64("text").alias("variant"),
        )
        numbered = with_row_number(
            wrapped, [F.asc_nulls_last("doc_id"), "variant"], "row"
        )
        return cls(numbered.select("document.*", F.col("row").alias(key)), key)

    def select(self, *columns: ColumnOrName) -> DataFrame:
        """Select the ``row`` key and the given document columns."""
        return self.documents.select(F.col(self.key).alias("row"), *columns)

    def texts(self) -> DataFrame:
        """Return ``(row, doc_id, text)`` with the text as UTF-8 bytes."""
        return self.select(F.col("doc_id").cast("bigint"), utf8_bytes().alias("text"))

    def annotated(self, annotations: Snapshot) -> DataFrame:
        """Left join the documents to ``annotations``, which has at most one record per ``row``.

        The annotations table grows with the corpus and compresses well, so it is never broadcast.
        It is kept until the caller's ``temporary_tables`` block exits, or else the application.
        """
        annotations_df = annotations.temporary().rows
        added_columns = [name for name in annotations_df.columns if name != "row"]
        annotations_df = annotations_df.withColumnRenamed("row", self.key).hint("merge")
        return (
            self.documents.drop(*added_columns)
            .join(annotations_df, self.key, "left")
            .drop(self.key)
        )
