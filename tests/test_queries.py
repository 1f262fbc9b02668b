"""Test that each query with a DuckDB SQL reference returns the same rows as that reference."""

import pytest

from stintwise.operators.sizing import GROUP_LIMIT_SETTING
from stintwise.queries import (
    cleaning_sql,
    deliveries_sql,
    feeds_sql,
    merging_sql,
    modelling_sql,
    preparation_sql,
    reports_sql,
    strategy_sql,
)
from stintwise.queries.catalog import QUERIES
from tests.helpers import assert_matches_sql

SQL_MODULES = (
    deliveries_sql,
    merging_sql,
    cleaning_sql,
    preparation_sql,
    strategy_sql,
    reports_sql,
    modelling_sql,
    feeds_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(QUERIES[name](spark, folder), folder, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    ["prepare_all_teams", "rank_stops_by_lap", "stint_length_box_stats", "roc_curve"],
)
def test_splitting_large_groups_does_not_change_results(spark, folder, configure, name):
    configure(GROUP_LIMIT_SETTING, 5)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(QUERIES[name](spark, folder), folder, STATEMENTS[name])


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
