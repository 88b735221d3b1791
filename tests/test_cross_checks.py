"""Compare named queries with their cross-check SQL, where available, run in DuckDB."""

import pytest

from tests.support import assert_same_rows, parametrize_tables, run_sql
from tillflow.plans.cross_checks import load_cross_check_sql
from tillflow.plans.index import get_named_queries

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_cross_check_sql(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@parametrize_tables("typical", "awkward", "empty")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_cross_check_sql(spark, tables_dir, name):
    columns, expected = run_sql(tables_dir, load_cross_check_sql(QUERIES[name]))
    result_df = QUERIES[name](spark, tables_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
    assert not spark.streams.active


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
