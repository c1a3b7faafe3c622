"""Test that every built-in query with a SQL equivalent returns the same rows as that SQL."""

import pytest

from quayside.plans.registry import get_all_queries
from tests.support import assert_query_correct_and_scalable, statement_of


@pytest.mark.parametrize(
    "query", list(filter(statement_of, get_all_queries().values()))
)
def test_query_matches_sql(spark, data_dir, query):
    assert_query_correct_and_scalable(query, spark, data_dir)
