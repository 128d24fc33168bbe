"""Tests for named queries against their reference SQL, where available."""

import pytest

from farelake.plans.catalogue import get_all_queries, get_reference_sql
from tests.comparing import assert_matches_sql

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_preserves_schema_on_empty_input(spark, odd_tables, empty_tables, name):
    full_df, empty_df = (
        QUERIES[name](spark, data_dir) for data_dir in (odd_tables, empty_tables)
    )
    assert empty_df.dtypes == full_df.dtypes
    assert len(empty_df.collect()) <= len(full_df.collect())
