"""Joins, ranking and scratch tables distribute work across partitions and return correct results."""

import os
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from citeloom.operators.links import pruned_links
from citeloom.plans.joins import (
    TILE_KEYS,
    PrepartitionedTable,
    lookup_join,
    assign_tiles,
    exclude_existing_rows,
)
from citeloom.plans.ranking import (
    with_row_number,
    with_group_row_number,
    top_k_per_group,
)
from citeloom.plans.scratch import (
    CHECKPOINT_SETTING,
    create_snapshot,
    materialize,
    temporary_tables,
)
from citeloom.plans.sizing import is_broadcastable
from citeloom.queries.clusters import cluster_coverage
from citeloom.sources.corpus import Corpus
from tests.helpers import (
    to_multiset,
    get_executed_plan,
    create_df,
    settings,
    write_parquet,
)

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(N_ROWS).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))


@pytest.fixture
def many_partitions(spark):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        yield


def get_max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = create_df(
        spark, "key int, value string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    assert to_multiset(lookup_join(skewed, lookup_df, "key", how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("without_broadcasts", "many_partitions")
def test_hot_key_join_is_spread_across_partitions(spark, skewed):
    lookup_df = spark.range(N_ROWS).toDF("key")
    assert get_max_partition_size(lookup_join(skewed, lookup_df, "key")) < N_ROWS / 6
    with PrepartitionedTable(skewed, "key") as partitioned:
        assert get_max_partition_size(partitioned.join(lookup_df)) < N_ROWS / 6


def test_only_tables_known_to_be_small_are_broadcast(spark, skewed):
    small = spark.range(10).toDF("key")
    large = spark.range(N_ROWS).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Broadcast" in get_executed_plan(lookup_join(skewed, small, "key"))
        assert "Broadcast" not in get_executed_plan(lookup_join(skewed, large, "key"))
        assert to_multiset(
            exclude_existing_rows(small.selectExpr("key - 1 AS key"), large, "key")
        ) == to_multiset([(-1,)])
    assert not is_broadcastable(
        spark.sparkContext.parallelize([(1,)]).toDF("of_unknown_size int")
    )


def test_highly_compressed_large_table_is_not_broadcastable(spark, tmp_path):
    df = spark.range(N_ROWS, numPartitions=1).selectExpr("0 AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert not is_broadcastable(
            spark.read.parquet(write_parquet(df, tmp_path / "rows"))
        )
        assert not is_broadcastable(materialize(df)) and is_broadcastable(
            materialize(df.limit(10))
        )


def test_tiles_are_bounded_and_match_each_pair_once(spark):
    left, right = (
        spark.range(200).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    left, right = assign_tiles(left, right, "key", size=50)
    assert left.groupBy(*TILE_KEYS).count().agg(F.max("count")).first()[0] < 75
    matched = left.join(right, ["key", *TILE_KEYS]).select("a", "b")
    assert to_multiset(matched) == to_multiset(
        (a, b) for a in range(200) for b in range(200)
    )


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_consecutive_and_ordered_across_partitions(skewed):
    numbered = with_row_number(skewed, [F.desc("id")], "number", start=5)
    assert len(numbered.inputFiles()) > 8
    assert (
        numbered.filter(F.col("number") == N_ROWS + 4 - F.col("id")).count() == N_ROWS
    )
    numbered_by_key = with_group_row_number(skewed, "key", ["id"], "number")
    assert (
        numbered_by_key.filter("number = if(key = 0, id / 3 + 1, 1)").count() == N_ROWS
    )


def test_task_retries_do_not_affect_counts_or_row_numbers(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    flaky_df = spark.range(N_ROWS, numPartitions=2).mapInArrow(fail_once, "id bigint")
    assert create_snapshot(flaky_df).count == N_ROWS
    numbered = with_row_number(flaky_df, ["id"], "number", start=0)
    assert to_multiset(numbered) == to_multiset((n, n) for n in range(N_ROWS))


def test_top_k_limits_groups_before_shuffle(skewed):
    plan = get_executed_plan(top_k_per_group(skewed, "key", ["id"], 3))
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


@pytest.mark.usefixtures("without_broadcasts")
def test_pruning_shuffles_links_once(spark, odd_corpus):
    plan = get_executed_plan(pruned_links(Corpus(spark, odd_corpus).citations()))
    assert plan.count("FileScan") == 2
    assert "ReusedExchange" in plan


def test_scans_prune_unused_columns(spark, odd_corpus):
    plan = get_executed_plan(cluster_coverage(spark, odd_corpus))
    assert "ReadSchema: struct<uid:string,pub_date:string>" in plan
    assert "ReadSchema: struct<node_name:string,cl:string>" in plan


def test_scratch_tables_persist_in_checkpoint_dir_until_cleanup(spark):
    with temporary_tables():
        scratch_path = urlparse(materialize(spark.range(3)).inputFiles()[0]).path
        snapshot = create_snapshot(spark.range(3), total=F.sum("id"))
        assert scratch_path.startswith(
            spark.conf.get(CHECKPOINT_SETTING)
        ) and os.path.exists(scratch_path)
    assert not os.path.exists(scratch_path)
    assert (snapshot.rows.count(), snapshot.figures) == (3, {"rows": 3, "total": 3})


def test_scratch_tables_fall_back_to_warehouse_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    original_get = spark.conf.get

    def get_conf_without_checkpoint_dir(key, *default):
        return None if key == CHECKPOINT_SETTING else original_get(key, *default)

    monkeypatch.setattr(spark.conf, "get", get_conf_without_checkpoint_dir)
    scratch_path = urlparse(materialize(spark.range(3)).inputFiles()[0]).path
    assert scratch_path.startswith(
        urlparse(original_get("spark.sql.warehouse.dir")).path
    )
