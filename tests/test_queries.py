"""Validate every catalog query against its reference SQL or expected invariants."""

import pytest

from citeloom.queries.catalog import QUERIES, get_reference_sql
from tests import expectations
from tests.comparison import assert_matches_sql, to_tuples

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_corpus, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_corpus), sample_corpus, get_reference_sql(name)
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_non_broadcast_plan_matches_sql_on_edge_cases(spark, odd_corpus, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_corpus), odd_corpus, get_reference_sql(name)
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_non_broadcast_plan_meets_expectations_on_edge_cases(spark, odd_corpus, name):
    rows = to_tuples(QUERIES[name](spark, odd_corpus).toArrow())
    getattr(expectations, name)(rows, odd_corpus)


@pytest.mark.parametrize(
    "name",
    [
        "network_profile",
        "cluster_depth_profile",
        "cluster_code_length",
        "paper_field_completeness",
    ],
)
def test_report_preserves_rows_on_empty_corpus(spark, empty_corpus, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_corpus), empty_corpus, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name", ["approx_most_cited", "main_path_weights", "similar_titles"]
)
def test_query_returns_no_rows_on_empty_corpus(spark, empty_corpus, name):
    assert not QUERIES[name](spark, empty_corpus).collect()
