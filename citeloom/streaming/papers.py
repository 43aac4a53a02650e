"""Streaming jobs over incoming paper records. Each function starts a query and returns it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeloom.functions.missing import is_present
from citeloom.operators.embedding import WordModel
from citeloom.operators.papers import filter_valid_uids, get_latest_records
from citeloom.plans.joins import prefilter_by_keys
from citeloom.plans.scratch import materialize
from citeloom.sources.history import VersionedTable
from citeloom.sources.schemas import RECORD_SCHEMA
from citeloom.streaming.feed import FileStreamSource, deduplicate_stream

_SECONDS_PER_DAY = 86_400


def upsert_latest_records(
    feed: FileStreamSource, members: DataFrame, output: VersionedTable
) -> StreamingQuery:
    """Upsert each paper's latest record, with its cluster from ``members (uid, cl_top)``.

    Each batch writes only the affected papers; a late-arriving older record changes nothing.
    Read the table with ``current_rows(["uid"])``.
    """
    members = materialize(members.select("uid", "cl_top"))

    def with_clusters(papers: DataFrame) -> DataFrame:
        return papers.join(prefilter_by_keys(members, papers, "uid"), "uid", "left")

    return feed.upsert(
        get_latest_records(feed.read(RECORD_SCHEMA)), output, ["uid"], with_clusters
    )


def monitor_weekly_loads(
    feed: FileStreamSource, output: VersionedTable
) -> StreamingQuery:
    """Count records and missing values per load week. Weeks start on Monday in UTC.

    Read the table with ``current_rows(["week_start"])``.
    """
    utc_day = F.floor(F.unix_seconds("loaded_at") / _SECONDS_PER_DAY).cast("int")
    missing_counts = [
        F.count_if(~is_present(name)).alias(f"n_no_{name}")
        for name in ("uid", "title", "doi")
    ]
    weekly_stats = (
        feed.read(RECORD_SCHEMA)
        .filter(F.col("loaded_at").isNotNull())
        .groupBy(F.trunc(F.date_from_unix_date(utc_day), "week").alias("week_start"))
        .agg(
            F.count("*").alias("n_records"),
            *missing_counts,
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    return feed.upsert(weekly_stats, output, ["week_start"])


def append_title_vectors(
    feed: FileStreamSource, model: WordModel, output: VersionedTable
) -> StreamingQuery:
    """Append ``(uid, title, vec)`` for each previously unseen ``(uid, title)`` pair."""
    records = filter_valid_uids(feed.read(RECORD_SCHEMA))
    titles = deduplicate_stream(records.filter(is_present("title")), ["uid", "title"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        vectors = model.embed(batch_df, "title", keys=["uid", "title"])
        output.add(vectors.select("uid", "title", "vec"), batch_id)

    return feed.append(titles, output, write_batch)
