"""Tests for column expressions."""

import pytest
from pyspark.sql import functions as F

from citeloom.functions.cluster_paths import common_prefix_depth
from tests.helpers import create_df


def test_common_prefix_depth_matches_whole_path_components(spark):
    expected = {"1:2:3": 3, "1:2": 2, "1:2:3:4": 3, "1:23:3": 1, "2:2:3": 0}
    paths = create_df(spark, "cl string", [(path,) for path in expected])
    assert (
        dict(paths.select("cl", common_prefix_depth("cl", F.lit("1:2:3"))).collect())
        == expected
    )
