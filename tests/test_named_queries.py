"""Check that named queries return the same rows as their equivalent SQL, where defined."""

import re

import pytest

from tablework.plans import all_queries, equivalent_sql
from tests.helpers import to_multiset, run_duckdb_query, get_executed_plan

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_root, query):
    dataset = data_root / "sf0.01"
    expected = run_duckdb_query(dataset, equivalent_sql(query))
    result_df = query(spark, str(dataset))
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result_df)
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in all_queries().values())
