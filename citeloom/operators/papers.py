"""Deduplicate and aggregate paper records into one row per paper."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.missing import is_present, missing_as_null
from citeloom.functions.parsing import parse_date
from citeloom.sources.schemas import PAPER_FIELDS

REVIEW_DOC_TYPE = "Review"
SUBJECT_SEPARATOR = ";"


def filter_valid_uids(records: DataFrame) -> DataFrame:
    """Drop records with a missing ``uid``."""
    return records.filter(is_present("uid"))


def aggregate_paper_attributes(records: DataFrame) -> DataFrame:
    """Return one row per paper: ``uid, title, abstract, pub_year, journal, is_review``.

    Conflicts resolve to the minimum string and the earliest valid date, so the result does not
    depend on record order. Catalyst prunes unused columns.
    """
    return (
        filter_valid_uids(records)
        .groupBy("uid")
        .agg(
            F.min(missing_as_null("title")).alias("title"),
            F.min(missing_as_null("abstract")).alias("abstract"),
            F.year(F.min(parse_date("pub_date"))).alias("pub_year"),
            F.min(missing_as_null(F.upper(F.trim("title_source")))).alias("journal"),
            F.bool_or(F.col("doc_type").eqNullSafe(REVIEW_DOC_TYPE)).alias("is_review"),
        )
    )


def collect_paper_subjects(records: DataFrame) -> DataFrame:
    """Return sorted, distinct broad subjects as ``(uid, subjects)``, omitting papers with none."""
    subject = F.explode(F.split("subject_extended", SUBJECT_SEPARATOR)).alias("subject")
    return (
        filter_valid_uids(records)
        .select("uid", subject)
        .withColumn("subject", F.trim("subject"))
        .filter(is_present("subject"))
        .groupBy("uid")
        .agg(F.sort_array(F.collect_set("subject")).alias("subjects"))
    )


def merge_metadata(records: DataFrame) -> DataFrame:
    """Take the minimum non-missing value of each field per paper; drop papers with no values."""
    values = {name: missing_as_null(name) for name in PAPER_FIELDS}
    values["pub_date"] = parse_date("pub_date")
    min_values = [F.min(value).alias(name) for name, value in values.items()]
    papers = filter_valid_uids(records).groupBy("uid").agg(*min_values)
    return papers.dropna(how="all", subset=list(PAPER_FIELDS))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each paper's latest record by ``loaded_at``, with ``pub_date`` parsed as a date.

    Ties resolve to the record with the greatest raw field values. Also supports streaming
    DataFrames, keeping one record of state per paper.
    """
    latest = F.max(F.struct("loaded_at", *PAPER_FIELDS)).alias("newest")
    return (
        filter_valid_uids(records)
        .groupBy("uid")
        .agg(latest)
        .select("uid", *[f"newest.{name}" for name in (*PAPER_FIELDS, "loaded_at")])
        .withColumn("pub_date", parse_date("pub_date"))
    )


def _deduplicate_by_uid(
    df: DataFrame, sort_key: Column, columns: list[str]
) -> DataFrame:
    best = F.min(F.struct(sort_key.alias("preference"), *columns)).alias("best")
    return (
        df.groupBy("uid").agg(best).select("uid", *[f"best.{name}" for name in columns])
    )


def build_paper_table(records: DataFrame, cluster_rows: DataFrame) -> DataFrame:
    """Deduplicate records by ``uid`` and left join one cluster row to each.

    Keeps the most complete record from the lowest ``dump_no`` and prefers cluster rows that have
    a path. Both sides are deduplicated before the join, so duplicate ids cause neither fan-out
    nor skew.
    """
    n_missing = sum((~is_present(name)).cast("int") for name in PAPER_FIELDS)
    papers = _deduplicate_by_uid(
        records, F.struct("dump_no", n_missing), list(PAPER_FIELDS)
    )
    clusters = _deduplicate_by_uid(
        cluster_rows.withColumnRenamed("node_name", "uid"),
        F.struct(F.col("cl").isNull(), ~is_present("cl")),
        ["node_id", "cl", "cl_top", "flow"],
    )
    return papers.withColumn("pub_date", parse_date("pub_date")).join(
        clusters, "uid", "left"
    )
