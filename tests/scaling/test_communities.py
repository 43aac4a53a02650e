"""Each community detection iteration shuffles its messages once without materializing them."""

import itertools

import pytest
from pyspark.sql import functions as F
from citeloom.plans.joins import PrepartitionedTable
from tests.helpers import to_multiset, citations, settings


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_sums_are_correct_and_spread_across_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) key", "id div 6 label", "id tie"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}), PrepartitionedTable(
        df, "key"
    ) as partitioned:
        sums = partitioned.sum_and_join(df, "tie", lookup_df)
        assert to_multiset(sums) == to_multiset(
            df.groupBy("key", "label").sum("tie").join(lookup_df, "key")
        )
        assert max(to_multiset(sums.select(F.spark_partition_id())).values()) < 5000
