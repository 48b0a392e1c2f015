"""Every query that has a SQL statement matches DuckDB's result over the same tables."""

import pytest

from table_rows import assert_same_rows, data_dir, duck_rows, rows_of_spark
from tardyjet.plans import folder_queries
from tardyjet.plans.sql_text import query_sql, queries_with_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", queries_with_sql())
def test_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    got = rows_of_spark(getattr(folder_queries, name)(spark, folder))
    expected = duck_rows(folder, query_sql(name))
    assert_same_rows(got, expected)
