"""Test that every named query returns no rows for empty input tables."""

import pytest

from pagetide.plans.catalog import named_queries
from tests.support import rows

QUERIES = named_queries()


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, name):
    assert rows(QUERIES[name](spark, empty_tables)) == []
