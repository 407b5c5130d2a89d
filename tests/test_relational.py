"""Export to an embedded in-memory database private to this process: batched, keyed, repeatable."""

import uuid

from tradewind.plans import jobs
from tradewind.plans.warehouse import TABLES


def test_export_twice_adds_nothing(spark, sf0001):
    url = f"jdbc:derby:memory:export_test_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": jobs.DERBY_DRIVER}
    first = {r["table_name"]: (r["rows_written"], r["rows_read_back"])
             for r in jobs.export_to_relational_store(spark, sf0001, url, props, batch_size=50).collect()}
    assert list(first) == TABLES
    assert all(w == r for w, r in first.values())
    second = {r["table_name"]: (r["rows_written"], r["rows_read_back"])
              for r in jobs.export_to_relational_store(spark, sf0001, url, props).collect()}
    assert second == first
