"""Tables in parts: a change rewrites the parts it touches, and no others."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tradewind.operators import load, mutations
from tradewind.plans import jobs
from tradewind.session import scratch_path
from tradewind.sources import parts
from tradewind.sources.raw import RawTables, read_raw

UTC = dt.timezone.utc
SCHEMA = "k int, v string"


def files(spark, path):
    """The data files that readers see."""
    return {os.path.join(folder, name) for folder in parts.part_folders(spark, path).values()
            for name in os.listdir(os.path.join(path.removeprefix("file:"), folder)) if name.endswith(".parquet")}


def test_parts_are_replaced_whole_and_alone(spark):
    path = scratch_path(spark, "parts")
    assert parts.read_parts(spark, path, SCHEMA).collect() == []
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    part = F.when(F.col("k") < 10, "low").otherwise("high")
    parts.publish_parts(frame([(1, "a"), (2, "b"), (11, "c")]), path, part)
    before = files(spark, path)
    parts.publish_parts(frame([(3, "d")]), path, part)
    assert sorted(map(tuple, parts.read_parts(spark, path, SCHEMA).collect())) == [(3, "d"), (11, "c")]
    assert len(before & files(spark, path)) == 1
    assert [tuple(r) for r in parts.read_parts(spark, path, SCHEMA, ["high", "none"]).collect()] == [(11, "c")]
    parts.publish_parts(frame([]), path, part)
    assert parts.read_parts(spark, path, SCHEMA).count() == 2


def test_an_unpublished_change_is_not_seen(spark):
    path = scratch_path(spark, "parts")
    parts.publish_parts(spark.createDataFrame([(1, "a")], SCHEMA), path, F.lit("x"))
    parts.write_parts(spark.createDataFrame([(1, "b")], SCHEMA), path, F.lit("x"))
    assert [r.v for r in parts.read_parts(spark, path, SCHEMA).collect()] == ["a"]
    parts.publish_parts(spark.createDataFrame([(1, "c")], SCHEMA), path, F.lit("x"))
    assert [r.v for r in parts.read_parts(spark, path, SCHEMA).collect()] == ["c"]


@pytest.fixture(scope="module")
def orders(spark, sf0001):
    raw = RawTables(spark, sf0001)
    return load.load_orders(raw["shop_orders"], raw["customers"]).select(*mutations.ORDER_COLUMNS)


def test_one_changed_order_rewrites_one_bucket(spark, orders):
    path = scratch_path(spark, "orders")
    parts.publish_parts(orders, path, parts.bucket("order_id"))
    before = files(spark, path)
    one = orders.orderBy("order_id").limit(1)
    values = [F.lit("returned").alias(c) if c == "order_status" else F.col(c) for c in mutations.ORDER_VALUES]
    change = one.select("order_id", F.struct(*values).alias("c"))
    after = jobs._change_orders(spark, path, change, mutations.apply_order_changes)
    assert len(before) > 10 and len(before & files(spark, path)) == len(before) - 1
    assert after.count() == orders.count()
    assert [r.order_id for r in after.where("order_status = 'returned'").collect()] == [one.first().order_id]


def test_months_equal_a_full_refresh_and_a_second_run_changes_none(spark, sf0001):
    path = scratch_path(spark, "months")
    first = jobs.refresh_changed_months(spark, sf0001, dt.datetime(2018, 6, 1, tzinfo=UTC), path)
    flags = {r.month: r.refreshed for r in first.collect()}
    assert True in flags.values() and False in flags.values()
    stored = files(spark, f"{path}/sales")
    rows = first.drop("refreshed").collect()
    again = jobs.refresh_changed_months(spark, sf0001, dt.datetime(2018, 6, 1, tzinfo=UTC), path)
    assert not again.where("refreshed").count() and files(spark, f"{path}/sales") == stored
    assert_same(again.drop("refreshed"), rows)
    assert {f.split("/")[0] for f in stored} == {"v=1", "v=2"}  # unchanged months still lie where the first version put them
