"""Streaming tests that restart each query between two inputs and force a last-batch replay."""

import random
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

import pytest
from citeloom.sources.history import VersionedTable
from citeloom.sources.schemas import RECORD_SCHEMA
from citeloom.streaming import citations as citation_streams
from citeloom.streaming import papers as paper_streams
from citeloom.streaming.feed import FileStreamSource
from tests import brute_force
from tests.helpers import (
    to_multiset,
    citations,
    create_df,
    parse_links,
    settings,
    write_parquet,
)

SUNDAY_NIGHT = datetime(2019, 1, 6, 23, 59, tzinfo=UTC)
MONDAY = datetime(2019, 1, 7, tzinfo=UTC)


@pytest.fixture
def output(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "output"))


@pytest.fixture
def run(spark, tmp_path):
    source = FileStreamSource(
        spark, f"{tmp_path}/arrivals", f"{tmp_path}/checkpoint", state_partitions=2
    )

    def run_with_restart(start_query, first_df, second_df):
        first_df.write.parquet(source.folder)
        start_query(source).awaitTermination()
        # Simulate a crash after the output is written but before the batch is committed.
        for commit in tmp_path.glob("checkpoint/commits/*"):
            commit.unlink()
        second_df.write.mode("append").parquet(source.folder)
        start_query(source).awaitTermination()

    return run_with_restart


@pytest.fixture
def links(spark):
    batches = ["a>b a>b a>c a>d old>d a>NULL", "a>b a>c x>b x>y NULL>c"]
    return [citations(spark, parse_links(text)) for text in batches]


@pytest.fixture
def records(spark):
    batches = [
        [("a", "new", MONDAY), ("b", "old", None), ("NULL", "new", MONDAY)],
        [("a", "old", SUNDAY_NIGHT), ("a", "new", MONDAY), ("b", "", SUNDAY_NIGHT)],
    ]
    columns = ("uid", "title", "loaded_at")
    return [
        create_df(spark, RECORD_SCHEMA, [dict(zip(columns, r)) for r in rows])
        for rows in batches
    ]


@pytest.fixture
def members(spark):
    return create_df(
        spark, "uid string, cl_top bigint", [("a", 1), ("c", 2), ("x", 3), ("y", 3)]
    )


def test_new_links_are_emitted_exactly_once(spark, run, links, output, tmp_path):
    known_path = write_parquet(
        citations(spark, parse_links("old>d x>y")), tmp_path / "known"
    )
    run(
        lambda source: citation_streams.append_new_links(source, known_path, output),
        *links,
    )
    assert to_multiset(output.all_rows()) == to_multiset(parse_links("a>b a>c a>d x>b"))


def test_citer_counts_ignore_duplicate_links(spark, run, links, output):
    original_conf = spark.conf.getAll
    run(lambda source: citation_streams.count_citers(source, output), *links)
    assert dict(output.current_rows(["cited_uid"]).collect()) == {
        "b": 2,
        "c": 1,
        "d": 2,
        "y": 1,
    }
    assert spark.conf.getAll == original_conf


def test_buffered_link_is_emitted_after_restart(run, links, output):
    run(lambda source: citation_streams.grow_pruned_network(source, output), *links)
    expected = [
        ("a", "d", False),
        ("old", "d", False),
        ("a", "b", True),
        ("x", "b", False),
    ]
    assert to_multiset(output.all_rows()) == to_multiset(expected)


def test_micro_batches_read_input_and_update_state_incrementally(spark, tmp_path):
    rng = random.Random(3)
    batches = [
        [(f"w{rng.randrange(60)}", f"w{rng.randrange(90)}") for _ in range(12)]
        for _ in range(8)
    ]
    source = FileStreamSource(
        spark, f"{tmp_path}/arrivals", "", files_per_batch=1, state_partitions=1
    )
    for rows in batches:
        citations(spark, rows).coalesce(1).write.mode("append").parquet(source.folder)
    incoming = {link for rows in batches for link in rows}
    existing = {(f"w{n % 60}", f"w{n // 60}") for n in range(2_000)}
    known_path = write_parquet(citations(spark, existing), tmp_path / "known")
    for name, start_query, expected in [
        (
            "new",
            partial(citation_streams.append_new_links, known=known_path),
            incoming - existing,
        ),
        ("pruned", citation_streams.grow_pruned_network, brute_force.prune(incoming)),
    ]:
        output = VersionedTable(spark, f"{tmp_path}/{name}")
        query = start_query(
            replace(source, checkpoint=f"{tmp_path}/{name} state"), output=output
        )
        query.awaitTermination()
        assert to_multiset(output.all_rows().drop("had_waited")) == to_multiset(
            expected
        )
        assert len(query.recentProgress) == len(batches)
        for progress in query.recentProgress[1:]:
            assert progress.numInputRows <= 2 * 12
            assert all(
                state.numRowsUpdated <= 2 * 12 for state in progress.stateOperators
            )


def test_links_between_members_are_enriched_with_cluster_ids(
    run, links, members, output
):
    run(
        lambda source: citation_streams.append_clustered_links(source, members, output),
        *links,
    )
    assert to_multiset(output.all_rows()) == to_multiset(
        [("a", "c", 1, 2), ("x", "y", 3, 3)]
    )


def test_late_record_does_not_overwrite_newer_record(run, records, members, output):
    run(
        lambda source: paper_streams.upsert_latest_records(source, members, output),
        *records,
    )
    latest_df = output.current_rows(["uid"]).select("uid", "title", "cl_top")
    assert to_multiset(latest_df) == to_multiset([("a", "new", 1), ("b", "", None)])


def test_weekly_counts_use_utc_and_include_late_records(spark, run, records, output):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        run(lambda source: paper_streams.monitor_weekly_loads(source, output), *records)
    weekly_df = output.current_rows(["week_start"]).drop("last_loaded_at")
    assert to_multiset(weekly_df) == to_multiset(
        [(date(2018, 12, 31), 2, 0, 1, 2), (date(2019, 1, 7), 3, 1, 0, 3)]
    )


def test_new_checkpoint_with_existing_output_raises(spark, links, output, tmp_path):
    output.add(links[0])
    source = FileStreamSource(
        spark, write_parquet(links[1], tmp_path / "arrivals"), f"{tmp_path}/fresh"
    )
    with pytest.raises(FileExistsError):
        citation_streams.count_citers(source, output)
