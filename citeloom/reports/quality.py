"""Data quality reports on source completeness and consistency."""

import functools
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.cluster_paths import ancestor_path, is_well_formed
from citeloom.functions.columns import stack_rows, sum_or_zero
from citeloom.functions.missing import NULL_TEXT, empty_as_null, is_present
from citeloom.functions.parsing import parse_date
from citeloom.operators.links import (
    ENDPOINT_COLUMNS,
    filter_complete_citations,
    degrees,
)
from citeloom.operators.papers import filter_valid_uids
from citeloom.plans.joins import lookup_join, with_group_aggregates
from citeloom.plans.scratch import materialize_if_needed
from citeloom.sources.schemas import PAPER_FIELDS

_SOURCE_FIELDS_SCHEMA = pa.schema(
    {
        "source_db": pa.string(),
        "field_name": pa.string(),
        "field_no": pa.int32(),
        "field_type": pa.string(),
        "in_both": pa.bool_(),
        "is_nullable": pa.bool_(),
    }
)


def _union_sources(
    tables: Mapping[str, DataFrame], columns: tuple[str, ...]
) -> DataFrame:
    tagged_tables = [
        table.select(F.lit(source).alias("source_db"), *columns)
        for source, table in tables.items()
    ]
    return functools.reduce(DataFrame.union, tagged_tables)


def describe_source_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each source's columns and types; ``in_both`` flags columns present in every source.

    Only schemas are read, so this also works on ``Database.table``.
    """
    common_columns = set.intersection(
        *[set(map(str.lower, table.columns)) for table in tables.values()]
    )
    fields = [
        {
            "source_db": source,
            "field_name": field.name.lower(),
            "field_no": position,
            "field_type": field.dataType.simpleString(),
            "in_both": field.name.lower() in common_columns,
            "is_nullable": field.nullable,
        }
        for source, table in tables.items()
        for position, field in enumerate(table.schema, start=1)
    ]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(pa.Table.from_pylist(fields, _SOURCE_FIELDS_SCHEMA))


def compute_field_completeness(records: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing, populated and distinct values and invalid dates per source and paper field."""
    fields = ("uid", *PAPER_FIELDS)
    unpivoted = _union_sources(records, fields).unpivot(
        "source_db", fields, "field_name", "value"
    )
    value_counts = unpivoted.groupBy("source_db", "field_name", "value").count()
    # Add zero-count placeholder rows so that empty sources still appear in the report.
    placeholder_rows = unpivoted.sparkSession.range(1, numPartitions=1).select(
        stack_rows(
            *[{"source": F.lit(s), "field": F.lit(f)} for s in records for f in fields]
        ),
        F.lit(None),
        F.lit(0),
    )
    is_populated = is_present("value")
    is_date = F.col("field_name") == "pub_date"
    invalid_date_count = sum_or_zero(
        "count", is_date & is_populated & parse_date("value").isNull()
    )
    return (
        value_counts.union(placeholder_rows)
        .groupBy("source_db", "field_name")
        .agg(
            sum_or_zero("count", empty_as_null("value").isNull()).alias("n_null"),
            sum_or_zero("count", F.col("value") == NULL_TEXT).alias("n_null_text"),
            sum_or_zero("count", is_populated).alias("n_filled"),
            F.count_if(is_populated).alias("n_distinct"),
            F.when(is_date, invalid_date_count).alias("n_bad_dates"),
        )
    )


def find_record_conflicts(records: Mapping[str, DataFrame]) -> DataFrame:
    """Find fields with conflicting values for a paper, flagging conflicts within one source."""
    valid_records = filter_valid_uids(_union_sources(records, ("uid", *PAPER_FIELDS)))
    # Most papers have a single record, so filter those out before the unpivot.
    duplicate_uids = materialize_if_needed(
        valid_records.groupBy("uid").count().filter(F.col("count") > 1).select("uid")
    )
    return (
        lookup_join(valid_records.distinct(), duplicate_uids, "uid", "left_semi")
        .unpivot(["uid", "source_db"], PAPER_FIELDS, "field_name", "value")
        .filter(is_present("value"))
        .groupBy("uid", "field_name", "value")
        .agg(*[F.bool_or(F.col("source_db") == s).alias(f"in_{s}") for s in records])
        .groupBy("uid", "field_name")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.array_max(F.array(*[F.count_if(f"in_{s}") for s in records])) > 1).alias(
                "within_source"
            ),
        )
        .filter(F.col("n_values") > 1)
    )


def find_duplicate_dois(records: DataFrame) -> DataFrame:
    """Find papers that share a DOI after trimming and lowercasing."""
    paper_dois = (
        filter_valid_uids(records)
        .select(F.lower(F.trim("doi")).alias("doi"), "uid")
        .filter(~F.col("doi").isin("", NULL_TEXT.lower()))
        .distinct()
    )
    dois_with_counts = with_group_aggregates(
        paper_dois, "doi", n_papers=F.count("*"), first_uid=F.min("uid")
    )
    return dois_with_counts.filter(F.col("n_papers") > 1)


def find_id_variants(links: DataFrame, papers: DataFrame) -> DataFrame:
    """Find IDs that differ only in case or leading and trailing spaces, with their link counts."""
    link_counts = degrees(links).selectExpr("uid", "in_degree + out_degree AS n_links")
    ids = (
        link_counts.join(
            papers.select("uid", F.lit(True).alias("has_record")), "uid", "full"
        )
        .fillna({"n_links": 0, "has_record": False})
        .withColumn("canonical_uid", F.upper(F.trim("uid")))
    )
    ids_with_counts = with_group_aggregates(
        ids, "canonical_uid", n_spellings=F.count("*")
    )
    return ids_with_counts.filter(F.col("n_spellings") > 1)


def compare_reference_lists(
    citations_a: DataFrame, citations_b: DataFrame
) -> DataFrame:
    """Measure reference list overlap between two sources for each citing paper present in both."""
    citations = _union_sources(
        {
            "a": filter_complete_citations(citations_a),
            "b": filter_complete_citations(citations_b),
        },
        ENDPOINT_COLUMNS,
    )
    in_a, in_b = F.col("in_a"), F.col("in_b")
    return (
        citations.groupBy(*ENDPOINT_COLUMNS)
        .agg(*[F.bool_or(F.col("source_db") == s).alias(f"in_{s}") for s in "ab"])
        .groupBy("uid")
        .agg(
            F.count_if(in_a & in_b).alias("n_both"),
            F.count_if(~in_b).alias("n_only_a"),
            F.count_if(~in_a).alias("n_only_b"),
            (F.count_if(in_a & in_b) / F.count("*")).alias("overlap"),
        )
        .filter(F.col("n_both") + F.least("n_only_a", "n_only_b") > 0)
    )


def audit_cluster_rows(cluster_rows: DataFrame) -> DataFrame:
    """Find nodes with a missing name, duplicate rows, or an invalid path, top cluster or flow."""
    assignment = F.struct("cl", "cl_top")
    has_top_mismatch = is_well_formed("cl") & (
        F.col("cl_top").cast("string") != ancestor_path("cl", 1)
    )
    return (
        cluster_rows.groupBy("node_name")
        .agg(
            F.count("*").alias("n_rows"),
            (F.min(assignment) != F.max(assignment)).alias("is_conflicting"),
            F.bool_or(~is_well_formed("cl")).alias("bad_path"),
            F.bool_or(F.col("cl_top").isNull() | has_top_mismatch).alias("bad_top"),
            F.bool_or(F.col("flow").isNull() | ~F.col("flow").between(0, 1)).alias(
                "bad_flow"
            ),
        )
        .filter(
            F.expr("n_rows > 1 OR bad_path OR bad_top OR bad_flow")
            | ~is_present("node_name")
        )
    )
