"""Order, sales, delivery, customer-segment and review analytics over the warehouse.

Every job pre-aggregates the many side (order lines, payments) to the join key before
joining, so joins stay one-to-one where the question allows and distinct counts become
plain counts. Means that are rounded are computed from exact integer sums and divided
once, so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import parse_utc_timestamp, round_half_away
from tradewind.operators.load import VALID_SCORES, as_of_literal, first_rows
from tradewind.operators.profile import values_at_ranks
from tradewind.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0

SEGMENT_VIP = "VIP"
SEGMENT_REPEAT = "Recurrente"
SEGMENT_NEW = "Nuevo"


def customer_orders_paid(orders: DataFrame, payments: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Orders with at least one payment and their total paid, newest first per customer."""
    if customer_id is not None:
        orders = orders.where(F.col("customer_id") == customer_id)
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("total_paid"))
    return (
        orders.select("customer_id", "order_id", "order_status", "purchase_timestamp")
        .join(paid, "order_id")
        .select("customer_id", "order_id", "order_status", "purchase_timestamp", "total_paid")
        .orderBy("customer_id", F.col("purchase_timestamp").desc(), "order_id")
    )


def order_detail(items: DataFrame, products: DataFrame, sellers: DataFrame, order_id: str | None = None) -> DataFrame:
    """Line detail with product name, category, seller and subtotal; uncategorised products drop out."""
    if order_id is not None:
        items = items.where(F.col("order_id") == order_id)
    prods = products.where(F.col("category_name").isNotNull()).select(
        "product_id", F.col("name").alias("product_name"), F.col("category_name").alias("category")
    )
    sells = sellers.select("seller_id", F.col("name").alias("seller"))
    return (
        items.join(prods, "product_id")
        .join(sells, "seller_id")
        .select(
            "order_id",
            "item_sequence",
            "product_name",
            "category",
            "seller",
            "price",
            "freight_value",
            (F.col("price") + F.col("freight_value")).alias("subtotal"),
        )
        .orderBy("order_id", "item_sequence")
    )


def delivery_days_by_seller_state(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, geolocations: DataFrame
) -> DataFrame:
    """Mean purchase-to-delivery days per seller state, weighted by order line."""
    delivered = orders.where(F.col("delivered_customer_date").isNotNull()).select(
        "order_id",
        (F.unix_micros("delivered_customer_date") - F.unix_micros("purchase_timestamp")).alias("micros"),
    )
    seller_state = sellers.where(F.col("geolocation_id").isNotNull()).join(
        geolocations.select(F.col("id").alias("geolocation_id"), F.col("state").alias("seller_state")),
        "geolocation_id",
    ).select("seller_id", "seller_state")
    # Lines per (order, seller) first: the line grain only weights the order's duration.
    lines = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("n"))
    joined = lines.join(delivered, "order_id").join(seller_state, "seller_id")
    agg = joined.groupBy("seller_state").agg(
        F.sum(F.col("micros").cast("decimal(38,0)") * F.col("n")).alias("total_micros"),
        F.sum("n").alias("lines"),
    )
    return agg.select(
        "seller_state",
        round_half_away("total_micros", F.col("lines") * F.lit(86_400_000_000), 1, 6).alias("avg_delivery_days"),
    ).orderBy("avg_delivery_days", "seller_state")


def sales_by_category_monthly(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders, revenue and freight per category and purchase month, all statuses.

    Lines meet their order on ``order_id``; the first aggregation groups by (order,
    category, month), which the join's partitioning on ``order_id`` already satisfies, so
    the distinct order count becomes a plain count with no extra shuffle.
    """
    cats = products.where(F.col("category_name").isNotNull()).select("product_id", "category_name")
    months = orders.select("order_id", F.date_trunc("month", "purchase_timestamp").alias("month"))
    per_order = (
        items.select("order_id", "product_id", "price", "freight_value")
        .join(cats, "product_id")
        .join(months, "order_id")
        .groupBy("order_id", "category_name", "month")
        .agg(F.sum("price").alias("rev"), F.sum("freight_value").alias("fr"))
    )
    return per_order.groupBy("category_name", "month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("rev").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("fr").cast("decimal(20,2)").alias("total_freight"),
    )


def approx_sales_by_category_monthly(
    orders: DataFrame, items: DataFrame, products: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Monthly sales per category with a HyperLogLog++ distinct-order estimate.

    Lines are not pre-grouped by order, so the plan is a single aggregation whose buffers
    are fixed-size sketches: the form to use when the order side is too large to shuffle twice.
    """
    cats = products.where(F.col("category_name").isNotNull()).select("product_id", "category_name")
    months = orders.select("order_id", F.date_trunc("month", "purchase_timestamp").alias("month"))
    return (
        items.select("order_id", "product_id", "price", "freight_value")
        .join(cats, "product_id")
        .join(months, "order_id")
        .groupBy("category_name", "month")
        .agg(
            F.approx_count_distinct("order_id", relative_error).cast("double").alias("approx_orders"),
            F.sum("price").cast("decimal(20,2)").alias("total_revenue"),
            F.sum("freight_value").cast("decimal(20,2)").alias("total_freight"),
        )
    )


def customer_segments(
    customers: DataFrame, orders: DataFrame, items: DataFrame, vip: int = 10, repeat: int = 3
) -> DataFrame:
    """Per customer: orders with lines, last purchase, lifetime value (prices) and segment."""
    order_value = items.groupBy("order_id").agg(F.sum("price").alias("value"))
    per_order = orders.select("order_id", "customer_id", "purchase_timestamp").join(order_value, "order_id")
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.max("purchase_timestamp").alias("last_purchase"),
        F.sum("value").cast("decimal(20,2)").alias("lifetime_value"),
    )
    segment = (
        F.when(F.col("order_count") >= vip, F.lit(SEGMENT_VIP))
        .when(F.col("order_count") >= repeat, F.lit(SEGMENT_REPEAT))
        .otherwise(F.lit(SEGMENT_NEW))
    )
    return (
        customers.select("customer_id", "name")
        .join(per_customer, "customer_id")
        .select("customer_id", "name", "order_count", "last_purchase", "lifetime_value", segment.alias("segment"))
    )


def top_categories_recent(sales_monthly: DataFrame, as_of="2018-10-17 00:00:00", k: int = 5) -> DataFrame:
    """Top categories by revenue from the start of the previous quarter on (no upper bound)."""
    cutoff = F.add_months(F.date_trunc("quarter", as_of_literal(as_of)), -3).cast("timestamp")
    return (
        sales_monthly.where(F.col("month") >= cutoff)
        .groupBy("category_name")
        .agg(F.sum("total_revenue").cast("decimal(30,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc(), "category_name")
        .limit(k)
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers, mean lifetime value and mean order count per segment."""
    return (
        segments.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            (F.sum("lifetime_value") / F.count(F.lit(1))).cast("double").alias("avg_ltv"),
            (F.sum("order_count") / F.count(F.lit(1))).cast("double").alias("avg_orders"),
        )
        .orderBy(F.col("avg_ltv").desc(), "segment")
    )


def review_score_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Mean review score per category at line grain, with the number of joined rows."""
    cats = products.where(F.col("category_name").isNotNull()).select("product_id", "category_name")
    lines = items.select("order_id", "product_id").join(cats, "product_id")
    scored = reviews.where(F.col("order_id").isNotNull()).select("order_id", "score").join(lines, "order_id")
    agg = scored.groupBy("category_name").agg(
        F.sum(F.col("score").cast("long")).alias("score_sum"),
        F.count(F.lit(1)).alias("total_reviews"),
    )
    return agg.select(
        F.col("category_name").alias("category"),
        round_half_away("score_sum", "total_reviews", 2, 3).alias("avg_score"),
        "total_reviews",
    ).orderBy(F.col("avg_score").desc(), "category")


def haversine_km(lat1: str, lng1: str, lat2: str, lng2: str) -> F.Column:
    lat1, lng1, lat2, lng2 = F.col(lat1), F.col(lng1), F.col(lat2), F.col(lng2)
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def seller_customer_distance(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocations: DataFrame
) -> DataFrame:
    """Great-circle kilometres from seller to customer for every order line with both locations."""
    geo = geolocations.select(
        F.col("id").alias("gid"), F.col("lat").cast("double").alias("lat"), F.col("lng").cast("double").alias("lng")
    )
    cust = customers.where(F.col("geolocation_id").isNotNull()).join(
        geo, F.col("geolocation_id") == F.col("gid")
    ).select("customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    sell = sellers.where(F.col("geolocation_id").isNotNull()).join(
        geo, F.col("geolocation_id") == F.col("gid")
    ).select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    order_cust = orders.select("order_id", "customer_id").join(cust, "customer_id")
    return (
        items.select("order_id", "item_sequence", "seller_id")
        .join(sell, "seller_id")
        .join(order_cust, "order_id")
        .select(
            "order_id",
            "item_sequence",
            haversine_km("s_lat", "s_lng", "c_lat", "c_lng").alias("distance_km"),
        )
    )


def sales_by_key(items: DataFrame, key: str) -> DataFrame:
    """Units (lines) and revenue (prices) per product or seller; combined map-side, so hot keys are cheap."""
    return items.groupBy(key).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
    )


def seller_delivery_performance(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, geolocations: DataFrame
) -> DataFrame:
    """Per seller state: delivered lines, how many arrived after the estimate, and the late share.

    Grain is the order line, like the delivery-time report; orders without a delivery or an
    estimate are left out, as are sellers without a location.
    """
    done = orders.where(
        F.col("delivered_customer_date").isNotNull() & F.col("estimated_delivery_date").isNotNull()
    ).select(
        "order_id",
        (F.col("delivered_customer_date") > F.col("estimated_delivery_date")).cast("int").alias("late"),
    )
    seller_state = sellers.where(F.col("geolocation_id").isNotNull()).join(
        geolocations.select(F.col("id").alias("geolocation_id"), F.col("state").alias("seller_state")),
        "geolocation_id",
    ).select("seller_id", "seller_state")
    lines = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("n"))
    agg = (
        lines.join(done, "order_id")
        .join(seller_state, "seller_id")
        .groupBy("seller_state")
        .agg(F.sum("n").alias("delivered_lines"), F.sum(F.col("n") * F.col("late")).alias("late_lines"))
    )
    return agg.select(
        "seller_state",
        "delivered_lines",
        "late_lines",
        round_half_away("late_lines", "delivered_lines", 4, 5).alias("late_share"),
    ).orderBy(F.col("late_share").desc(), "seller_state")


def payment_mix_by_type(payments: DataFrame) -> DataFrame:
    """Per payment type: payments, total value and mean installments over loaded payments."""
    return (
        payments.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment_value").cast("decimal(20,2)").alias("total_value"),
            (F.sum("payment_installments") / F.count(F.lit(1))).cast("double").alias("avg_installments"),
        )
        .orderBy(F.col("total_value").desc(), "payment_type")
    )


def orders_by_status_monthly(orders: DataFrame) -> DataFrame:
    """Loaded orders per purchase month and status, the status trimmed and lower-cased."""
    return (
        orders.groupBy(
            F.date_trunc("month", "purchase_timestamp").alias("month"),
            F.lower(F.trim("order_status")).alias("status"),
        )
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("month", "status")
    )


def review_lag_by_score(order_reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean days from delivery to review per score, over reviews that carry a date of their own."""
    delivered = orders.select("order_id", "delivered_customer_date")
    first = first_rows(order_reviews.join(delivered, "order_id"), ["review_id"])
    lag = F.unix_seconds(parse_utc_timestamp("review_creation_date")) - F.unix_seconds("delivered_customer_date")
    return (
        first.where(F.trim("review_score").isin(VALID_SCORES))
        .select(F.trim("review_score").cast("int").alias("score"), lag.alias("lag"))
        .where(F.col("lag").isNotNull())
        .groupBy("score")
        .agg(F.count(F.lit(1)).alias("reviews"), (F.sum("lag") / F.count(F.lit(1)) / 86400).alias("avg_lag_days"))
    )


def repeat_customers_by_state(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Persons (who may hold several accounts) and the share with two or more orders, per state."""
    accounts = first_rows(customers.select("customer_id", "customer_unique_id", "customer_state", "src_line"), ["customer_id"])
    per_account = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    persons = accounts.join(per_account, "customer_id", "left").groupBy("customer_unique_id").agg(
        F.sum(F.coalesce("n", F.lit(0))).alias("n"),
        F.min(F.when(F.col("customer_state").isNotNull(), F.struct("src_line", "customer_state")))["customer_state"].alias("state"),
    )
    repeat = F.count_if(F.col("n") >= 2)
    return persons.groupBy("state").agg(F.count(F.lit(1)).alias("persons"), repeat.alias("repeat_persons"),
                                        (repeat / F.count(F.lit(1))).alias("repeat_share"))


def reconcile_order_payments(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to the price and freight of their lines."""
    price, freight = F.col("price"), F.coalesce("freight_value", F.lit(0))
    due = items.groupBy("order_id").agg(F.sum(price + freight).alias("due"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    total_due, total_paid = (F.coalesce(c, F.lit(0)).cast("decimal(20,2)") for c in ("due", "paid"))
    return (
        orders.select("order_id").join(due, "order_id", "left").join(paid, "order_id", "left")
        .select("order_id", total_due.alias("total_due"), total_paid.alias("total_paid"))
        .where("total_due != total_paid")
        .withColumn("difference", (F.col("total_paid") - F.col("total_due")).cast("decimal(20,2)"))
    )


def customer_rfm_scores(segments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores of every customer: 1 + floor(5 * share of customers that are worse).

    A customer scores above s when its value exceeds the one at rank ceil(s * n / 5), so four
    order statistics per measure are all that the scores need; equal values score alike.
    """
    values = {"recency_score": F.unix_seconds("last_purchase"), "frequency_score": F.col("order_count"),
              "monetary_score": F.col("lifetime_value")}
    measures = segments.select("customer_id", *[v.cast("double").alias(name) for name, v in values.items()])
    checkpoint_root(segments.sparkSession)
    measures = measures.checkpoint()
    found = values_at_ranks(measures, list(values), lambda n: [-(-s * n // 5) - 1 for s in range(1, 5)])
    scores = []
    for name in values:
        score = F.lit(1)
        for cut in found[name][1]:
            score = score + (F.col(name) > F.lit(cut)).cast("int")
        scores.append(score.alias(name))
    return measures.select("customer_id", *scores)
