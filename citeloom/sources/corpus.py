"""Reader for a corpus: a folder of tables from two source databases, plus auxiliary tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.sources.schemas import (
    CITATION_SCHEMA,
    CLUSTER_SCHEMA,
    RECORD_SCHEMA,
    WORD_VECTOR_SCHEMA,
)

SOURCES = ("a", "b")

_LINE_SCHEMA = "file_name string, file_kind string, line_no bigint, line_text string"


@dataclass(frozen=True)
class Corpus:
    """Reads the raw ``NAME.parquet`` tables in a folder without cleaning them."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read all columns of a table, inferring the schema from its files."""
        return self.spark.read.parquet(self.path(table))

    def _read(self, schema: str, *tables: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.path, tables))

    def citations(self, *sources: str) -> DataFrame:
        """Read citation rows from the given sources (both by default)."""
        return self._read(
            CITATION_SCHEMA, *[f"citations_{name}" for name in sources or SOURCES]
        )

    def records(self, *sources: str) -> DataFrame:
        """Read paper records from the given sources (both by default)."""
        return self._read(
            RECORD_SCHEMA, *[f"papers_{name}" for name in sources or SOURCES]
        )

    def author_lists(self) -> DataFrame:
        """Read ``(uid, authors)`` from the paper records of both sources."""
        return self._read(
            "uid string, authors string", *[f"papers_{name}" for name in SOURCES]
        )

    def cluster_rows(self) -> DataFrame:
        """Read the rows of the delivered cluster file."""
        return self._read(CLUSTER_SCHEMA, "paper_clusters")

    def word_vectors(self) -> DataFrame:
        """Read the pretrained word vector for each token."""
        return self._read(WORD_VECTOR_SCHEMA, "word_vectors")

    def delivered_lines(self, file_kind: str) -> DataFrame:
        """Read the raw lines of the delivered files matching ``file_kind``."""
        lines = self._read(_LINE_SCHEMA, "dump_lines")
        return lines.filter(F.col("file_kind") == file_kind).drop("file_kind")
