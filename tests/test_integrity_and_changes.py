"""Planted violations are all found; changes keep the tables consistent and are repeatable."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.raw_rows import DictRaw, raw_tables
from tradewind.operators import integrity, mutations
from tradewind.plans.warehouse import Warehouse
from tradewind.sources.raw import RAW_SCHEMAS


@pytest.fixture(scope="module")
def raw(spark):
    tables = dict(raw_tables(spark))
    tables["catalog_docs"] = spark.createDataFrame([], RAW_SCHEMAS["catalog_docs"])
    tables["review_docs"] = spark.createDataFrame([], RAW_SCHEMAS["review_docs"])
    return DictRaw(tables)


def test_unique_keys(raw):
    got = {(r["table_name"], r["key_value"]): r["occurrences"] for r in integrity.check_unique_keys(raw).collect()}
    assert got == {
        ("customers", "c1"): 2, ("products", "p1"): 2, ("shop_orders", "o1"): 2,
        ("order_items", "o1|1"): 2, ("order_payments", "o1|1"): 2, ("order_reviews", "r1"): 2,
        ("order_reviews", "r2"): 2, ("category_translation", "casa"): 2,
    }


def test_foreign_keys(raw):
    got = {(r["relation"], r["missing_value"]): r["child_rows"] for r in integrity.check_foreign_keys(raw).collect()}
    assert got == {
        ("shop_orders.customer_id->customers.customer_id", "cX"): 1,
        ("order_items.product_id->products.product_id", "pX"): 1,
        ("customers.customer_zip_code_prefix->geolocation.geolocation_zip_code_prefix", "99999"): 1,
        ("products.product_category_name->category_translation.product_category_name", "CASA "): 1,
        ("order_reviews.order_id->shop_orders.order_id", "oZ"): 1,
    }


def test_domains(raw):
    got = sorted((r["table_name"], r["column_name"], r["rule"], r["src_line"])
                 for r in integrity.check_domains(raw).collect())
    assert got == [
        ("order_reviews", "review_score", "score_range", 1),
        ("shop_orders", "order_purchase_timestamp", "bad_timestamp", 2),
    ]


@pytest.fixture(scope="module")
def wh(raw):
    return Warehouse(raw)


def test_insert_ignore_is_idempotent(spark, raw, wh):
    stored = wh.orders.where(F.col("order_id") == "o1")
    once = mutations.orders_insert_ignore(stored, raw["shop_orders"], raw["customers"])
    twice = mutations.orders_insert_ignore(once, raw["shop_orders"], raw["customers"])
    ids = sorted(r["order_id"] for r in once.collect())
    assert ids == ["o1", "o4"]
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_upsert_touches_matched_orders(raw, wh):
    as_of = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    out = {r["order_id"]: r for r in mutations.orders_status_upsert(wh.orders, raw["shop_orders"], as_of).collect()}
    assert out["o1"]["order_status"] == "canceled" and out["o1"]["update_at"] == dt.datetime(2020, 1, 1)
    assert out["o4"]["update_at"] == dt.datetime(2018, 6, 1)
    assert set(out) == {"o1", "o4"}


def test_cascade_leaves_no_orphans(wh):
    tables = {n: wh[n] for n in ["orders", "order_items", "order_payments", "reviews"]}
    doomed = wh.orders.where(F.col("order_id") == "o4").select("order_id")
    new = mutations.delete_orders_cascade(tables, doomed)
    assert new["order_items"].join(new["orders"], "order_id", "left_anti").isEmpty()
    assert new["order_payments"].join(new["orders"], "order_id", "left_anti").isEmpty()
    reviews = {r["review_id"]: r["order_id"] for r in new["reviews"].collect()}
    assert reviews == {"r2": None}
    again = mutations.delete_orders_cascade(new, doomed)
    for name in new:
        assert again[name].exceptAll(new[name]).isEmpty() and new[name].exceptAll(again[name]).isEmpty()


def test_category_delete_and_restrict(spark, wh):
    new = mutations.delete_categories_set_null(wh.categories, wh.products, ["casa"])
    products = {r["product_id"]: r["category_name"] for r in new["products"].collect()}
    assert products == {"p1": None, "p2": "CASA ", "p3": None}
    assert "casa" not in {r["name"] for r in new["categories"].collect()}
    ids = spark.createDataFrame([("s1",), ("s2",), ("s2",), ("sX",)], "id string")
    hits = {r["id"]: r["referencing_rows"] for r in mutations.restrict_references(
        ids, wh.order_items, "seller_id", "seller").collect()}
    assert hits == {"s1": 2, "s2": 1}
