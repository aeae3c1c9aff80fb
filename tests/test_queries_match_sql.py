"""Every query with DuckDB reference SQL must return exactly the same rows as that SQL."""

import pytest

from editstream.cli import get_named_queries
from tests.support import assert_same_rows, run_duckdb_sql, get_reference_sql

QUERIES = get_named_queries()
STATEMENTS = {name: get_reference_sql(query) for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [name for name, statement in STATEMENTS.items() if statement]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    expected = run_duckdb_sql(awkward_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_same_rows(
        QUERIES[name](spark, sample_dir), run_duckdb_sql(sample_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_input(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if STATEMENTS[name]:
        assert_same_rows(result_df, run_duckdb_sql(empty_dir, STATEMENTS[name]))
    else:
        assert result_df.collect() == []
