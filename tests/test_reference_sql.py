"""Every query that has reference SQL returns the same rows in Spark as in DuckDB."""

import pytest

from tests.compare import assert_same, duckdb_rows
from tradewind.plans import jobs
from tradewind.plans.oracle import oracle_queries

QUERIES = oracle_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    cols, expected = duckdb_rows(sf001, QUERIES[name])
    assert_same(getattr(jobs, name)(spark, sf001), expected, cols)
