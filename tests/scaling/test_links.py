"""Links are shuffled as reference lists, with oversized lists split into chunks."""

import pytest
from pyspark.sql import functions as F

from citeloom.operators.links import pruned_links
from tests.helpers import to_multiset, citations, settings
from tests.scaling.networks import DENSE_LINKS


def test_pruning_shuffles_fewer_rows_than_links(spark, shuffled_rows):
    links = pruned_links(citations(spark, sorted(DENSE_LINKS)))
    assert shuffled_rows(links) < len(DENSE_LINKS) / 2
    assert to_multiset(links) == to_multiset(DENSE_LINKS)


@pytest.mark.usefixtures("without_broadcasts")
def test_oversized_reference_list_is_pruned_across_partitions(spark):
    survey_links = spark.range(30_000).selectExpr(
        "'survey' AS uid", "string(id) AS cited_uid"
    )
    other_links = spark.range(0, 30_000, 3).selectExpr("concat('by', id)", "string(id)")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        actual = (
            pruned_links(survey_links.union(other_links))
            .select("*", F.spark_partition_id())
            .collect()
        )
    expected = [
        (uid, str(n)) for n in range(0, 30_000, 3) for uid in ("survey", f"by{n}")
    ]
    assert to_multiset(row[:2] for row in actual) == to_multiset(expected)
    assert max(to_multiset(row[2:] for row in actual).values()) < 6000
