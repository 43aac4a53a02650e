"""Ingest delivered text files that may be malformed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from citeloom.plans.scratch import temporary_tables, write_measured
from citeloom.sources.deliveries import (
    parse_citation_files,
    parse_cluster_files,
    parse_paper_files,
)
from citeloom.sources.files import published
from citeloom.sources.lines import read_lines
from citeloom.sources.pajek import validate_network_files, parse_network_files

PARSERS = {
    "citations": parse_citation_files,
    "papers": parse_paper_files,
    "clusters": parse_cluster_files,
}


@temporary_tables()
def load_delivery(
    spark: SparkSession, kind: str, inputs: Sequence[str], output: str
) -> dict[str, int]:
    """Parse delivered TSV files of one kind, rejecting those with an invalid header.

    ``OUTPUT/rows`` contains the parsed rows with their source file and line. ``OUTPUT/rejected``
    lists the rejected files and their missing columns.
    """
    with published(spark, output) as staging_dir:
        delivery = PARSERS[kind](read_lines(spark, inputs))
        return {
            "rows": write_measured(delivery.rows, f"{staging_dir}/rows")["rows"],
            "rejected_files": write_measured(
                delivery.rejected, f"{staging_dir}/rejected"
            )["rows"],
        }


@temporary_tables()
def import_pajek(
    spark: SparkSession, inputs: Sequence[str], output: str
) -> dict[str, int]:
    """Convert Pajek network files to a Parquet edge list of paper ids."""
    with published(spark, output) as staging_dir:
        arcs = parse_network_files(read_lines(spark, inputs))
        return {"arcs": write_measured(arcs, staging_dir)["rows"]}


def check_pajek(spark: SparkSession, inputs: Sequence[str]) -> DataFrame:
    """Validate that Pajek network files are complete before an expensive clustering run."""
    return validate_network_files(read_lines(spark, inputs))
