"""Parity tests between Spark and DuckDB for every query that has an SQL statement."""

import pytest

from advertmart.plans.catalogue import QUERIES, get_sql_statement
from tests.support.tables import assert_rows, run_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_query_matches_duckdb_result(spark, data_dir, name):
    expected_columns, expected_rows = run_sql(data_dir, get_sql_statement(name))
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.columns == expected_columns
    assert_rows(result_df, expected_rows)
