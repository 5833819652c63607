"""Tests that compare each built-in query with its reference SQL."""

import sys

import pytest

from shelfrank.queries import catalog
from tests.support import assert_matches_sql


def get_reference_sql(query):
    return getattr(
        sys.modules.get(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


ALL_QUERY_CASES = [
    pytest.param(query, get_reference_sql(query), id=name)
    for name, query in catalog().items()
    if get_reference_sql(query)
]
CORE_QUERY_CASES = [
    case
    for case in ALL_QUERY_CASES
    if case.id.startswith(("rankings.", "lookups.", "runs."))
]


def test_all_sql_expressible_queries_have_reference_sql():
    without_sql = {
        name for name, query in catalog().items() if not get_reference_sql(query)
    }
    assert {
        name for name in without_sql if not name.startswith(("estimates.", "learned."))
    } == {"lookups.stats_pages"}


@pytest.mark.parametrize(("query", "sql"), ALL_QUERY_CASES)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(("query", "sql"), CORE_QUERY_CASES)
def test_query_matches_sql_on_sample_tables(spark, sample_data, query, sql):
    data_dir = str(sample_data / "sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
