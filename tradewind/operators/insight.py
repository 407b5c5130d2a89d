"""Reports that follow orders, baskets, persons and places over time or distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions import parse_utc_timestamp
from tradewind.operators.analytics import EARTH_RADIUS_KM, haversine_km
from tradewind.operators.load import ORDER_TIME_COLUMNS, first_rows
from tradewind.session import checkpointed


def order_version_history(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every exported state of each order, with the period in which it was current.

    A row starts a version if any of its values differs from the order's row before it, by
    export time and line. Orders of unknown customers or without a purchase time are left out.
    """
    values = ["customer_id", "order_status", *ORDER_TIME_COLUMNS]
    known = shop_orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    states = known.select("order_id", "exported_at", "src_line", F.struct(
        "customer_id", F.substring("order_status", 1, 30).alias("order_status"),
        *(parse_utc_timestamp(raw).alias(name) for name, raw in ORDER_TIME_COLUMNS.items())).alias("state"))
    in_order = Window.partitionBy("order_id").orderBy("exported_at", "src_line")
    starts = states.where("state.purchase_timestamp is not null").withColumn("before", F.lag("state").over(in_order)).where(
        ~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(
        "order_id", F.row_number().over(in_order).alias("version"), *(F.col("state")[v].alias(v) for v in values),
        F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(in_order).alias("valid_to"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that some order holds both of, and how much more often than by chance.

    An order's products are paired among themselves only, so the work grows with the pairs that occur.
    """
    baskets = checkpointed(items.select("order_id", "product_id").distinct())
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    a, b = (baskets.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    held = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(held.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    lift = (F.col("orders_together") * F.lit(orders)).cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many persons of each first-purchase month buy again, by months since then."""
    accounts = first_rows(customers.select("customer_id", "customer_unique_id", "src_line"), ["customer_id"])
    active = (orders.join(accounts, "customer_id")
              .select(F.col("customer_unique_id").alias("person"), F.date_trunc("month", "purchase_timestamp").alias("month")).distinct())
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("person")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_persons"))
    # In its first month all of a cohort is active.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_persons").withColumn(
        "retained_share", F.col("active_persons") / F.col("cohort_size"))


def _cell(edge_km: float) -> list[Column]:
    """The cube of a grid through the globe in which a place (lat, lng) lies."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return [F.floor(axis * (EARTH_RADIUS_KM / edge_km)) for axis in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def sellers_near_customers(customers: DataFrame, sellers: DataFrame, geolocations: DataFrame, radius_km: float) -> DataFrame:
    """Every seller within a distance of each zip code that has customers.

    Two places are never further apart in a straight line through the globe than along its
    surface. So with cubes as wide as the radius, all places in reach lie in a place's own cube
    or one next to it; this holds at the poles and across the 180th meridian too.
    """
    edge = radius_km * (1 + 1e-9) + 1e-3
    places = geolocations.select(F.col("id").alias("geolocation_id"), F.col("lat").cast("double").alias("lat"), F.col("lng").cast("double").alias("lng"))
    homes = customers.groupBy("geolocation_id", "zip_code_prefix").agg(F.count("*").alias("customers")).join(places, "geolocation_id")
    shops = sellers.select("geolocation_id").distinct().join(places, "geolocation_id")
    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    near = homes.select("zip_code_prefix", "customers", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"), *(
        c.alias(f"cell_{i}") for i, c in enumerate(_cell(edge))))
    for i in range(3):
        near = near.withColumn("step", F.explode(steps)).withColumn(f"cell_{i}", F.col(f"cell_{i}") + F.col("step")).drop("step")
    shops = shops.select(F.col("geolocation_id"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"), *(
        c.alias(f"cell_{i}") for i, c in enumerate(_cell(edge))))
    found = near.join(shops, [f"cell_{i}" for i in range(3)]).withColumn("distance_km", haversine_km("s_lat", "s_lng", "c_lat", "c_lng"))
    return (found.where(F.col("distance_km") <= radius_km).join(sellers.select("geolocation_id", "seller_id"), "geolocation_id")
            .select("zip_code_prefix", "seller_id", "customers", "distance_km"))
