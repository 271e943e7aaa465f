"""Test queries end to end against their reference SQL on realistic, edge-case and empty tables."""

import pytest

from streamwatch.catalog import QUERIES
from streamwatch.plans.statements import load_statements
from tests.comparison import assert_same_table, connect_duckdb
from tests.support import submit_queries, write_tables

STATEMENTS = load_statements()


@pytest.fixture(scope="module", params=["stored_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return submit_queries(spark, data_dir, STATEMENTS)


@pytest.fixture(scope="module")
def results_without_input(spark, tmp_path_factory):
    return submit_queries(
        spark, write_tables(tmp_path_factory.mktemp("empty"), {}), QUERIES
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(data_dir, results, name):
    expected = connect_duckdb(data_dir).sql(STATEMENTS[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_input(results_without_input, name):
    assert results_without_input[name].result().num_rows == 0
