"""Generic insert, delete, update, lookup and unwind operators on small made-up tables."""

import datetime as dt

from tradewind.operators import mutations


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_insert_with_defaults(spark):
    target = spark.createDataFrame([(1, "a", "x")], "id int, name string, status string")
    new = spark.createDataFrame([(2, "b")], "id int, name string")
    out = mutations.insert_with_defaults(target, new, {"status": "created"})
    assert rows(out, "id", "name", "status") == [(1, "a", "x"), (2, "b", "created")]
    out = mutations.insert_with_defaults(target, new)
    assert rows(out, "id", "status") == [(1, "x"), (2, None)]


def test_insert_ignore_two_unique_keys(spark):
    target = spark.createDataFrame([("c1", "casa")], "id string, name string")
    incoming = spark.createDataFrame(
        [("c2", "moveis", 1), ("c3", "casa", 2), ("c2", "other", 3), ("c4", "audio", 4), ("c5", "audio", 5)],
        "id string, name string, line int",
    )
    out = mutations.insert_ignore(target, incoming, [["id"], ["name"]], "line")
    assert rows(out, "id", "name") == [("c1", "casa"), ("c2", "moveis"), ("c4", "audio")]
    again = mutations.insert_ignore(out, incoming, [["id"], ["name"]], "line")
    assert rows(again, "id", "name") == rows(out, "id", "name")


def test_delete_cascade_and_set_null(spark):
    details = spark.createDataFrame([("p1", "{}"), ("p2", "{}")], "product_id string, attributes string")
    gone = spark.createDataFrame([("p1",)], "id string")
    assert rows(mutations.delete_cascade(details, "product_id", gone), "product_id") == [("p2",)]
    customers = spark.createDataFrame([("c1", "g1"), ("c2", "g2"), ("c3", None)], "id string, geolocation_id string")
    geo_gone = spark.createDataFrame([("g1",), ("g1",)], "id string")
    out = mutations.delete_set_null(customers, "geolocation_id", geo_gone)
    assert rows(out, "id", "geolocation_id") == [("c1", None), ("c2", "g2"), ("c3", None)]


def test_update_touch_stamps_every_match(spark):
    target = spark.createDataFrame(
        [("o1", "shipped", dt.datetime(2018, 1, 1)), ("o2", "shipped", dt.datetime(2018, 1, 2))],
        "order_id string, order_status string, update_at timestamp",
    )
    changes = spark.createDataFrame([("o1", "shipped")], "order_id string, order_status string")
    out = {r["order_id"]: r for r in mutations.update_touch(target, changes, ["order_id"], "2019-01-01 00:00:00").collect()}
    assert out["o1"]["update_at"] == dt.datetime(2019, 1, 1)
    assert out["o2"]["update_at"] == dt.datetime(2018, 1, 2)
