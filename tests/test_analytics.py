"""Approximation bounds, exact rounding and segment thresholds."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tradewind.functions import round_half_away
from tradewind.operators import analytics
from tradewind.plans.warehouse import Warehouse


def test_approx_sales_within_ten_percent(spark, sf001):
    wh = Warehouse.from_raw(spark, sf001)
    exact = analytics.sales_by_category_monthly(wh.orders, wh.order_items, wh.products)
    approx = analytics.approx_sales_by_category_monthly(wh.orders, wh.order_items, wh.products)
    joined = exact.join(approx, ["category_name", "month"], "full")
    assert joined.where(F.col("approx_orders").isNull() | F.col("total_orders").isNull()).isEmpty()
    bad = joined.where(F.abs(F.col("approx_orders") - F.col("total_orders")) > 0.1 * F.col("total_orders"))
    assert bad.isEmpty()
    assert joined.where(exact["total_revenue"] != approx["total_revenue"]).isEmpty()


def test_round_half_away_is_exact(spark):
    cases = [(1, 8), (-1, 8), (5, 100), (-5, 100), (125, 1000), (41249, 10000), (123456789, 86400), (0, 7),
             (2, 3), (-2, 3), (10**20 + 5, 10**21), (10**20 + 4, 10**21)]
    df = spark.createDataFrame([(str(n), str(d)) for n, d in cases], "n string, d string")
    got = [r["r"] for r in df.select(
        round_half_away(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)"), 2, 30).alias("r")
    ).collect()]
    for (n, d), value in zip(cases, got):
        q = Fraction(n, d)
        want = (abs(Decimal(q.numerator) / Decimal(q.denominator))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want = want if q >= 0 else -want
        assert value == want, (n, d, value, want)


def test_segment_thresholds(spark):
    customers = spark.createDataFrame([(f"c{k}", f"Customer_{k}") for k in (2, 3, 9, 10)], "customer_id string, name string")
    order_rows, item_rows = [], []
    for k in (2, 3, 9, 10):
        for i in range(k):
            oid = f"o{k}_{i}"
            order_rows.append((oid, f"c{k}", dt.datetime(2018, 1, 1 + i)))
            item_rows.append((oid, 1, Decimal("10.00")))
            item_rows.append((oid, 2, Decimal("5.50")))  # two lines, still one order
    order_rows.append(("o_empty", "c2", dt.datetime(2019, 1, 1)))  # an order without lines does not count
    orders = spark.createDataFrame(order_rows, "order_id string, customer_id string, purchase_timestamp timestamp")
    items = spark.createDataFrame(item_rows, "order_id string, item_sequence int, price decimal(10,2)")
    out = {r["customer_id"]: r for r in analytics.customer_segments(customers, orders, items).collect()}
    assert {k: (v["order_count"], v["segment"]) for k, v in out.items()} == {
        "c2": (2, "Nuevo"), "c3": (3, "Recurrente"), "c9": (9, "Recurrente"), "c10": (10, "VIP"),
    }
    assert out["c2"]["last_purchase"] == dt.datetime(2018, 1, 2)
    assert out["c10"]["lifetime_value"] == Decimal("155.00")
