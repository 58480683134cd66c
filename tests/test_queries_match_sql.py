"""Check that each query returns the same rows as its reference SQL, where one exists."""

import sys

import pytest

from cohortrank.queries.index import QUERIES
from tests.builders import session_settings
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, sql in SQL_BY_QUERY.items() if sql]

# These are checked against brute-force results or held-out data in other modules.
QUERIES_WITHOUT_SQL = [
    "approx_distinct_players",
    "approx_percentage_beaten",
    "approx_position_quantiles",
    "candidate_significance",
    "complete_season_weights",
    "fit_run_weights",
    "hitter_archetypes",
    "induction_probability",
    "next_season_forecast",
    "similar_inductees",
    "threshold_confidence",
]


def test_all_queries_are_covered():
    assert sorted(QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL) == sorted(QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_typical_data(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), SQL_BY_QUERY[name], small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_distributed_path_matches_sql_on_edge_case_data(
    spark, odd_dir, as_large_data, name
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_BY_QUERY[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
