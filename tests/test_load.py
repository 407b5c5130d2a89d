"""Load rules on hand-built odd rows, and laws of the whole load on the sample tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.raw_rows import DictRaw, raw_tables
from tradewind.operators import load
from tradewind.plans.warehouse import TABLES, Warehouse, write_warehouse
from tradewind.session import scratch_path
from tradewind.sources.raw import RawTables


@pytest.fixture(scope="module")
def raw(spark):
    return DictRaw(raw_tables(spark))


@pytest.fixture(scope="module")
def wh(raw):
    return Warehouse(raw)


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_geolocations_first_non_null_per_column(wh):
    geo = by(wh.geolocations, "zip_code_prefix")
    assert set(geo) == {"01310", "30000"}
    assert geo["01310"]["lat"] == Decimal("-23.550000")
    assert geo["01310"]["city"] == "São Paulo"
    assert geo["01310"]["state"] == "SP"


def test_categories_keep_spelling_and_english_rows(wh):
    names = {r["name"] for r in wh.categories.collect()}
    assert names == {"casa", "house", "moveis", "audio", "CASA "}


def test_customers_link_geolocation_or_null(wh):
    c = by(wh.customers, "customer_id")
    assert set(c) == {"c1", "c2", "c3"}
    assert c["c1"]["zip_code_prefix"] == "01310" and c["c1"]["geolocation_id"] is not None
    assert c["c2"]["zip_code_prefix"] is None and c["c2"]["geolocation_id"] is None
    assert c["c1"]["name"] == "Customer_u1aaaaaa"


def test_products_category_link_matches_category_ids(wh):
    p = by(wh.products, "product_id")
    cats = by(wh.categories, "name")
    assert p["p1"]["category_name"] == "casa"
    assert p["p1"]["category_id"] == cats["casa"]["id"]
    assert p["p2"]["category_id"] == cats["CASA "]["id"]
    assert p["p3"]["category_id"] is None and p["p3"]["images"] is None


def test_product_details_pack_measures(wh):
    import json

    d = by(wh.product_details, "product_id")
    assert json.loads(d["p2"]["attributes"]) == {"product_height_cm": 1.0, "product_width_cm": 1.0,
                                                  "product_photos_qty": 2.0}
    assert json.loads(d["p3"]["attributes"]) == {}


def test_orders_first_version_known_customer_valid_time(wh):
    o = by(wh.orders, "order_id")
    assert set(o) == {"o1", "o4"}
    assert o["o1"]["order_status"] == "delivered"
    assert o["o1"]["purchase_timestamp"] == dt.datetime(2017, 3, 1, 10, 0)
    assert o["o1"]["estimated_delivery_date"] is None
    assert o["o1"]["update_at"] == o["o1"]["purchase_timestamp"]


def test_items_payments_reviews(wh):
    items = {(r["order_id"], r["item_sequence"]): r for r in wh.order_items.collect()}
    assert set(items) == {("o1", 1), ("o1", 2), ("o4", 3)}
    assert items[("o1", 1)]["price"] == Decimal("10.00")
    pays = {(r["order_id"], r["payment_sequential"]) for r in wh.order_payments.collect()}
    assert pays == {("o1", 1), ("o1", 2), ("o4", 1)}
    reviews = by(wh.reviews, "review_id")
    assert set(reviews) == {"r2"}  # r1's first copy has score 6, so r1 is lost
    r2 = reviews["r2"]
    assert r2["score"] == 4 and len(r2["comment_title"]) == 200 and r2["comment_message"] == "NA"
    assert r2["creation_date"] == dt.datetime(2018, 11, 1)


def test_rejects_report_counts_every_dropped_row(raw, wh):
    report = {(r["table_name"], r["reason"]): r["rows"] for r in load.load_rejects_report(raw).collect()}
    assert report == {
        ("geolocation", "invalid"): 2,
        ("geolocation", "duplicate"): 1,
        ("customers", "duplicate"): 1,
        ("products", "duplicate"): 1,
        ("shop_orders", "duplicate"): 1,
        ("shop_orders", "invalid"): 1,
        ("shop_orders", "missing_parent"): 1,
        ("order_items", "duplicate"): 1,
        ("order_items", "missing_parent"): 2,
        ("order_items", "invalid"): 1,
        ("order_payments", "duplicate"): 1,
        ("order_payments", "missing_parent"): 1,
        ("order_reviews", "missing_parent"): 2,
        ("order_reviews", "duplicate"): 1,
        ("order_reviews", "invalid"): 1,
    }


def test_rejects_balance_on_sample(spark, sf001):
    raw = RawTables(spark, sf001)
    wh = Warehouse(raw)
    rejected = {}
    for r in load.load_rejects_report(raw).collect():
        rejected[r["table_name"]] = rejected.get(r["table_name"], 0) + r["rows"]
    pairs = {"geolocation": "geolocations", "customers": "customers", "sellers": "sellers",
             "products": "products", "shop_orders": "orders", "order_items": "order_items",
             "order_payments": "order_payments", "order_reviews": "reviews"}
    for source, target in pairs.items():
        assert raw[source].count() - rejected.get(source, 0) == wh[target].count(), source


def test_warehouse_load_is_repeatable(spark, sf0001):
    raw = RawTables(spark, sf0001)
    path = scratch_path(spark, "wh-test")
    first = write_warehouse(spark, raw, path)
    second = write_warehouse(spark, raw, path)
    for name in TABLES:
        a, b = first[name], second[name]
        assert a.count() == b.count()
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    lazy = Warehouse(raw)
    for name in TABLES:
        assert lazy[name].exceptAll(first[name]).isEmpty(), name
    quarantine = spark.read.parquet(f"{path}/v=2/_quarantine")
    assert quarantine.where(F.col("reason").isNull()).isEmpty()


def test_quarantine_holds_every_row_the_report_counts(spark, sf0001):
    from tradewind.plans import jobs

    raw, path = RawTables(spark, sf0001), scratch_path(spark, "wh-quarantine")
    write_warehouse(spark, raw, path)
    reported = {r[0]: r[1] for r in jobs.load_rejects_report(spark, sf0001).groupBy("table_name").agg(F.sum("rows")).collect() if r[1]}
    quarantine = spark.read.parquet(f"{path}/v=1/_quarantine")
    assert {r[0]: r[1] for r in quarantine.groupBy(quarantine.columns[0]).count().collect()} == reported
    for job, source in ((jobs.load_geolocations, "geolocation"), (jobs.load_orders, "shop_orders"), (jobs.load_reviews, "order_reviews"),
                        (jobs.load_order_items, "order_items")):
        one = scratch_path(spark, "one-table")
        assert job(spark, sf0001, path=one).count() > 0
        assert spark.read.parquet(f"{one}/v=1/_quarantine").count() == reported[source]
