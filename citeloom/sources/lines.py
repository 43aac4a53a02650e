"""Read text files as DataFrames of numbered lines: ``(file_name, line_no, line_text)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeloom.plans.joins import lookup_join
from citeloom.plans.scratch import materialize_if_needed, materialize


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files, folders or globs, numbering the lines of each file from 1.

    Large files are split into blocks across tasks. Each task numbers its own lines, which are then
    offset by the line counts of the file's preceding blocks. ``file_name`` is the file's full path.
    """
    lines = materialize(
        spark.read.text(list(paths), lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = materialize_if_needed(
        block_stats.withColumn("shift", last_line_no - F.col("last_place"))
    )
    return lookup_join(lines, offsets, ["file_name", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line_text"
    )


def strip_carriage_returns(lines: DataFrame) -> DataFrame:
    """Strip a single trailing carriage return from each line to handle CRLF line endings."""
    return lines.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))
