"""Small raw export tables built in tests, with the odd rows the loaders must handle.

All ids, names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from tradewind.sources.raw import RAW_SCHEMAS

UTC = dt.timezone.utc


def frame(spark: SparkSession, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def raw_tables(spark: SparkSession) -> dict:
    nan = float("nan")
    geolocation = [
        (1, "1310", None, -46.6, "sao paulo", "SP"),        # no lat: invalid
        (2, "01310", -23.55, -46.63, None, "SP"),          # first valid row of 01310, city null
        (3, "01310 ", -23.56, -46.64, "São Paulo", None),   # city from here, state from row 2
        (4, "20000", nan, -43.2, "rio", "RJ"),             # NaN lat: invalid
        (5, "30000", -19.9, -43.9, "belo horizonte", "mg"),
    ]
    translation = [("casa", "house"), ("casa", "house"), ("moveis", None), ("audio", "audio")]
    customers = [
        (1, "c1", "u1aaaaaaaaaa", "1310", "SP"),
        (2, "c2", "u2bbbbbbbbbb", "99999", None),          # zip without geolocation
        (3, "c1", "u1aaaaaaaaaa", "1310", "SP"),           # repeat of row 1
        (4, "c3", "u3cccccccccc", "30000", "MG"),
    ]
    sellers = [(1, "s1", "30000", "MG"), (2, "s2", "01310", "SP")]
    products = [
        (1, "p1", "casa", 100.0, 10.0, 5.0, 5.0, 1.0),
        (2, "p2", "CASA ", None, nan, 1.0, 1.0, 2.0),
        (3, "p3", None, None, None, None, None, None),
        (4, "p1", "moveis", 1.0, 1.0, 1.0, 1.0, 1.0),       # repeat id: second row ignored
    ]
    t = dt.datetime(2018, 1, 1, tzinfo=UTC)
    orders = [
        (1, "o1", "c1", "delivered", "2017-03-01 10:00:00", None, None, "2017-03-05 10:00:00", "", t),
        (2, "o2", "c2", "Shipped ", "2017-02-30 10:00:00", None, None, None, None, t),   # invalid date
        (3, "o3", "cX", "delivered", "2017-04-01 09:00:00", None, None, None, None, t),  # unknown customer
        (4, "o1", "c1", "canceled", "2017-03-01 10:00:00", None, None, None, None, t),   # later version
        (5, "o4", "c3", "delivered", "2018-06-01 00:00:00", None, None, "2018-06-02 12:00:00", None, t),
    ]
    items = [
        (1, "o1", 1, "p1", "s1", Decimal("10.00"), Decimal("1.00")),
        (2, "o1", 2, "p1", "s1", Decimal("15.50"), Decimal("2.00")),   # same product, second line
        (3, "o1", 1, "p2", "s2", Decimal("99.00"), Decimal("9.00")),   # repeat of line 1: ignored
        (4, "o4", 1, "p2", "s2", None, Decimal("3.00")),               # null price: invalid
        (5, "o4", 2, "pX", "s2", Decimal("5.00"), Decimal("1.00")),    # unknown product
        (6, "o3", 1, "p1", "s1", Decimal("7.00"), Decimal("1.00")),    # order not loaded
        (7, "o4", 3, "p3", "s2", Decimal("8.00"), Decimal("0.50")),
    ]
    payments = [
        (1, "o1", 1, "credit_card", 2, Decimal("20.00")),
        (2, "o1", 1, "credit_card", 2, Decimal("20.00")),              # repeat
        (3, "o1", 2, "voucher", 1, Decimal("5.50")),
        (4, "o3", 1, "boleto", 1, Decimal("7.00")),                    # order not loaded
        (5, "o4", 1, "not_defined", 0, Decimal("0.00")),
    ]
    reviews = [
        (1, "r1", "o1", "6", None, "first copy has a bad score", "2017-03-06 00:00:00"),
        (2, "r1", "o1", "5", None, "second copy is good", "2017-03-06 00:00:00"),
        (3, "r2", "o4", " 4 ", "t" * 250, "NA", ""),
        (4, "r3", "o3", "5", None, None, "2017-04-02 00:00:00"),       # orphan
        (0, "r2", "oZ", "1", None, None, None),                        # orphan copy before the kept one
    ]
    return {
        "geolocation": frame(spark, "geolocation", geolocation),
        "category_translation": frame(spark, "category_translation", translation),
        "customers": frame(spark, "customers", customers),
        "sellers": frame(spark, "sellers", sellers),
        "products": frame(spark, "products", products),
        "shop_orders": frame(spark, "shop_orders", orders),
        "order_items": frame(spark, "order_items", items),
        "order_payments": frame(spark, "order_payments", payments),
        "order_reviews": frame(spark, "order_reviews", reviews),
    }


class DictRaw(dict):
    """A dict of raw DataFrames usable wherever the loaders expect raw tables."""
