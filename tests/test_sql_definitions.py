"""Check that each query with a reference SQL definition returns the same result as that SQL."""

import pytest

from candlemill.plans.catalog import discover_queries
from tests.support import SQL_DEFINITIONS, assert_same, run_sql

QUERIES = discover_queries()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_same(
        QUERIES[name](spark, str(data_dir)), run_sql(SQL_DEFINITIONS[name], data_dir)
    )


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_on_edge_cases_with_segmented_series(
    spark, awkward_folder, short_segments, name
):
    expected = run_sql(SQL_DEFINITIONS[name], awkward_folder)
    assert expected.num_rows
    assert_same(QUERIES[name](spark, str(awkward_folder)), expected)
