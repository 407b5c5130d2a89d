"""Stored copies follow their source, a second run changes nothing, and reports read published tables."""

import datetime as dt

from tests.compare import assert_same, rows_of
from tests.raw_rows import frame, raw_tables
from tradewind.operators import load, sync
from tradewind.operators.analytics import customer_rfm_scores
from tradewind.plans import jobs
from tradewind.session import scratch_path


def test_second_catalog_sync_changes_nothing(spark, sf0001):
    path = scratch_path(spark, "documents")
    once = jobs.incremental_catalog_sync(spark, sf0001, path).collect()
    later = jobs.incremental_catalog_sync(spark, sf0001, path, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    assert_same(later, once)


def test_diff_treats_null_and_nan_alike(spark):
    nan = float("nan")
    before = frame(spark, "products", [(1, "a", "casa", nan, 1.0, 1.0, 1.0, 1.0), (2, "b", None, None, None, None, None, None),
                                       (3, "c", "casa", 1.0, 1.0, 1.0, 1.0, 1.0), (4, "c", "late", 9.0, 9.0, 9.0, 9.0, 9.0)])
    now = frame(spark, "products", [(9, "a", "casa", None, 1.0, 1.0, 1.0, 1.0), (5, "c", "CASA ", 2.0, 1.0, nan, 1.0, 1.0),
                                    (6, "d", None, None, None, None, None, None)])
    found = {r["product_id"]: (r["change"], r["changed_fields"]) for r in sync.catalog_document_diff(before, now).collect()}
    assert found == {"b": ("removed", None), "d": ("added", None),
                     "c": ("changed", ["product_category_name", "product_height_cm", "product_weight_g"])}


def test_replay_recovers_what_waited_for_its_order(spark, sf001):
    replayed = {r["table_name"]: r for r in jobs.replay_quarantine(spark, sf001).collect()}
    raw = jobs.RawTables(spark, sf001)
    cut = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    shop = raw["shop_orders"]
    early = load.load_orders(shop.where(shop.exported_at < cut), raw["customers"])
    orders = jobs.mutations.orders_insert_ignore(early, shop.where(shop.exported_at >= cut), raw["customers"])
    at_once = {"order_items": load.load_order_items(raw["order_items"], orders, raw["products"], raw["sellers"]),
               "order_payments": load.load_order_payments(raw["order_payments"], orders)}
    for table, rows in at_once.items():
        assert replayed[table]["final_rows"] == rows.count()
    assert all(0 < r["recovered_rows"] <= r["quarantined_rows"] for r in replayed.values())


def test_second_replay_adds_nothing(spark):
    raw = raw_tables(spark)
    orders = load.load_orders(raw["shop_orders"], raw["customers"])
    first = sync.load_waiting(raw, orders.where("order_id = 'o1'"))
    once = sync.replay_waiting(first, raw, orders)
    twice = sync.replay_waiting(once, raw, orders)
    for table in sync.WAITING:
        assert once[table].count() > first[table].count()
        assert_same(twice[table], once[table].collect())


def test_published_reports_equal_the_reports_and_outlive_the_exports(spark, sf001, sf0001):
    path = scratch_path(spark, "published")
    published = jobs.published_reports(spark, sf001, path).collect()
    for name, item, value in [("top_categories_recent", "category_name", "revenue"), ("segment_distribution", "segment", "avg_ltv"),
                              ("review_score_by_category", "category", "avg_score"),
                              ("delivery_days_by_seller_state", "seller_state", "avg_delivery_days")]:
        report = getattr(jobs, name)(spark, sf001).selectExpr(item, f"cast({value} as double)")
        assert rows_of(report.collect()) == rows_of([r[1:] for r in published if r["report"] == name])
    assert_same(jobs.published_reports(spark, sf0001, path), published)  # other exports, same publication


def test_scores_without_customers(spark):
    empty = spark.createDataFrame([], "customer_id string, last_purchase timestamp, order_count long, lifetime_value decimal(20,2)")
    assert customer_rfm_scores(empty).count() == 0
