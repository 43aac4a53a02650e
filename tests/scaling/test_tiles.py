"""A tiled join looks up only the skewed keys that need multiple tiles."""

from citeloom.plans.joins import tiled_join
from tests.helpers import to_multiset, settings


def test_non_skewed_keys_are_shuffled_once(spark, shuffled_rows):
    left = spark.range(3000).selectExpr(
        "if(id < 40, id div 20, nullif(id, 50)) key", "id a"
    )
    right = spark.range(3100).selectExpr("if(id < 20, 0, nullif(id, 60)) key", "id b")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        joined = tiled_join(left, right, "key", size=10)
        assert shuffled_rows(joined) < 7000
        assert to_multiset(joined) == to_multiset(left.join(right, "key"))
