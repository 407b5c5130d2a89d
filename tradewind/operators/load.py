"""Conform the raw exports into the ten warehouse tables.

Each loader keeps the first row (least ``src_line``) per natural key with a ``min_by``
aggregate, which Spark combines map-side, so a key that holds a large share of the rows
never reaches one task whole. Parent checks are joins against distinct parent keys.

Loaders that can reject rows come in two forms: ``check_*`` returns the considered rows
with a ``reject_reason`` column (NULL when kept), and ``load_*`` keeps the accepted rows
in the warehouse shape. The same plan serves the table and its quarantine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import first_by_order, pad_zip, parse_utc_timestamp, stable_id

DEFAULT_AS_OF = dt.datetime(2018, 11, 1, tzinfo=dt.timezone.utc)

ORDER_TIME_COLUMNS = {
    "purchase_timestamp": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "delivered_carrier_date": "order_delivered_carrier_date",
    "delivered_customer_date": "order_delivered_customer_date",
    "estimated_delivery_date": "order_estimated_delivery_date",
}


def as_of_literal(as_of) -> F.Column:
    """A timestamp literal for the load time; accepts datetimes or 'yyyy-MM-dd HH:mm:ss' UTC text."""
    if isinstance(as_of, str):
        return parse_utc_timestamp(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def first_rows(df: DataFrame, keys: list[str], order: str = "src_line") -> DataFrame:
    """The whole row with the least ``order`` for every key; ``order`` is unique per row.

    One aggregate, combined before the shuffle: a key holding a third of all rows reaches
    its reducer as one row per task. The result stays partitioned by the keys.
    """
    first = df.groupBy(*(df[k].alias(f"_key_{i}") for i, k in enumerate(keys))).agg(F.min_by(F.struct(*df.columns), order).alias("_first"))
    return first.select("_first.*")


def flag_keys(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


# ---------------------------------------------------------------- geolocations


def load_geolocations(geolocation: DataFrame) -> DataFrame:
    """One row per padded zip with coordinates; city and state each from their first non-null row."""
    valid = geolocation.where(
        F.col("geolocation_lat").isNotNull()
        & F.col("geolocation_lng").isNotNull()
        & ~F.isnan("geolocation_lat")
        & ~F.isnan("geolocation_lng")
    ).withColumn("zip", pad_zip("geolocation_zip_code_prefix"))
    agg = valid.groupBy("zip").agg(
        first_by_order(F.struct("geolocation_lat", "geolocation_lng"), "src_line").alias("ll"),
        first_by_order(
            "geolocation_city", F.when(F.col("geolocation_city").isNotNull(), F.col("src_line"))
        ).alias("city"),
        first_by_order(
            "geolocation_state", F.when(F.col("geolocation_state").isNotNull(), F.col("src_line"))
        ).alias("state"),
    )
    return agg.select(
        stable_id("geolocation", "zip").alias("id"),
        F.col("zip").alias("zip_code_prefix"),
        F.col("ll.geolocation_lat").cast("decimal(9,6)").alias("lat"),
        F.col("ll.geolocation_lng").cast("decimal(9,6)").alias("lng"),
        F.substring("city", 1, 100).alias("city"),
        F.substring("state", 1, 5).alias("state"),
    )


# ---------------------------------------------------------------- categories


def load_categories(category_translation: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct local, English and product category name, exactly as written."""
    names = (
        category_translation.select(F.col("product_category_name").alias("name"))
        .unionByName(category_translation.select(F.col("product_category_name_english").alias("name")))
        .unionByName(products.select(F.col("product_category_name").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return names.select(category_id("name").alias("id"), F.substring("name", 1, 100).alias("name"))


def category_id(name) -> F.Column:
    """The category id of a name; products derive their link from the name alone."""
    col = F.col(name) if isinstance(name, str) else name
    return F.when(col.isNotNull(), stable_id("category", col))


# ---------------------------------------------------------------- customers and sellers


def _with_geolocation(df: DataFrame, geolocations: DataFrame) -> DataFrame:
    geo = geolocations.select(F.col("zip_code_prefix").alias("zip"), F.col("id").alias("geolocation_id"))
    return df.join(geo, "zip", "left")


def load_customers(customers: DataFrame, geolocations: DataFrame) -> DataFrame:
    """One row per customer account, linked to its zip's geolocation when there is one."""
    first = first_rows(customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "src_line"),
                       ["customer_id"])
    first = first.withColumn("zip", pad_zip("customer_zip_code_prefix"))
    return _with_geolocation(first, geolocations).select(
        stable_id("customer", "customer_id").alias("id"),
        "customer_id",
        "geolocation_id",
        F.concat(F.lit("Customer_"), F.substring("customer_unique_id", 1, 8)).alias("name"),
        F.when(F.col("geolocation_id").isNotNull(), F.col("zip")).alias("zip_code_prefix"),
    )


def load_sellers(sellers: DataFrame, geolocations: DataFrame) -> DataFrame:
    """One row per seller, linked to its zip's geolocation when there is one."""
    first = first_rows(sellers.select("seller_id", "seller_zip_code_prefix", "src_line"), ["seller_id"])
    first = first.withColumn("zip", pad_zip("seller_zip_code_prefix"))
    return _with_geolocation(first, geolocations).select(
        stable_id("seller", "seller_id").alias("id"),
        "seller_id",
        "geolocation_id",
        F.concat(F.lit("Seller_"), F.substring("seller_id", 1, 8)).alias("name"),
        F.when(F.col("geolocation_id").isNotNull(), F.col("zip")).alias("zip_code_prefix"),
    )


# ---------------------------------------------------------------- products


def load_products(products: DataFrame) -> DataFrame:
    """One row per product with display name and category link; no images yet."""
    first = first_rows(products.select("product_id", "product_category_name", "src_line"), ["product_id"])
    return first.select(
        stable_id("product", "product_id").alias("id"),
        "product_id",
        category_id("product_category_name").alias("category_id"),
        F.col("product_category_name").alias("category_name"),
        F.concat(F.lit("Product_"), F.substring("product_id", 1, 8)).alias("name"),
        F.lit(None).cast("array<string>").alias("images"),
    )


MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm", "product_photos_qty"]


def load_product_details(products: DataFrame) -> DataFrame:
    """Each product's measures packed as a JSON object; missing or NaN measures are left out."""
    first = first_rows(products.select("product_id", "src_line", *MEASURES), ["product_id"])
    measures = F.struct(*[F.when(~F.isnan(m), F.col(m)).alias(m) for m in MEASURES])
    return first.select(
        "product_id",
        F.to_json(measures).alias("attributes"),
        F.lit(None).cast("string").alias("description"),
    )


# ---------------------------------------------------------------- orders


def check_orders(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """First version of every order with its parsed times and a reject reason (NULL when kept)."""
    first = first_rows(shop_orders.drop("exported_at"), ["order_id"])
    known = flag_keys(customers, "customer_id", "_known_customer")
    checked = first.join(known, "customer_id", "left")
    parsed = [parse_utc_timestamp(raw).alias(name) for name, raw in ORDER_TIME_COLUMNS.items()]
    checked = checked.select("src_line", "order_id", "customer_id", "order_status", "_known_customer", *parsed)
    reason = (
        F.when(F.col("_known_customer").isNull(), F.lit("unknown_customer"))
        .when(F.col("purchase_timestamp").isNull(), F.lit("bad_purchase_time"))
    )
    return checked.withColumn("reject_reason", reason).drop("_known_customer")


def orders_shape(checked: DataFrame) -> DataFrame:
    """Project checked order rows to the warehouse ``orders`` table."""
    return checked.select(
        stable_id("order", "order_id").alias("id"),
        "order_id",
        "customer_id",
        F.substring("order_status", 1, 30).alias("order_status"),
        "purchase_timestamp",
        "approved_at",
        "delivered_carrier_date",
        "delivered_customer_date",
        "estimated_delivery_date",
        F.col("purchase_timestamp").alias("update_at"),
    )


def load_orders(shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose first version has a known customer and a parseable purchase time.

    The accepted rows need no reject reasons, so parent checks are semi joins: the
    parent side is used as is (no distinct) and is broadcast when it is small.
    """
    first = first_rows(shop_orders.drop("exported_at"), ["order_id"])
    parsed = [parse_utc_timestamp(raw).alias(name) for name, raw in ORDER_TIME_COLUMNS.items()]
    kept = (
        first.join(customers.select("customer_id"), "customer_id", "left_semi")
        .select("src_line", "order_id", "customer_id", "order_status", *parsed)
        .where(F.col("purchase_timestamp").isNotNull())
    )
    return orders_shape(kept)


# ---------------------------------------------------------------- order lines


def check_order_items(order_items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """First row per order line with a reject reason: missing order, product or seller, or NULL price."""
    first = first_rows(order_items, ["order_id", "order_item_id"])
    checked = (
        first.join(flag_keys(orders, "order_id", "_o"), "order_id", "left")
        .join(flag_keys(products, "product_id", "_p"), "product_id", "left")
        .join(flag_keys(sellers, "seller_id", "_s"), "seller_id", "left")
    )
    reason = (
        F.when(F.col("_o").isNull(), F.lit("missing_order"))
        .when(F.col("_p").isNull(), F.lit("missing_product"))
        .when(F.col("_s").isNull(), F.lit("missing_seller"))
        .when(F.col("price").isNull(), F.lit("null_price"))
    )
    return checked.withColumn("reject_reason", reason).drop("_o", "_p", "_s")


def load_order_items(order_items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Order lines whose order, product and seller were loaded and whose price is known."""
    first = first_rows(order_items, ["order_id", "order_item_id"])
    kept = (
        first.where(F.col("price").isNotNull())
        .join(orders.select("order_id"), "order_id", "left_semi")
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(sellers.select("seller_id"), "seller_id", "left_semi")
    )
    return order_items_shape(kept)


def load_order_lines_unmatched(order_items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Order lines passing every load check except the one against loaded orders.

    Reports that inner-join lines to loaded orders (or to reviews of loaded orders) apply
    that check through their own join, so they read these lines and skip building the
    order table a second time inside the same plan.
    """
    first = first_rows(order_items, ["order_id", "order_item_id"])
    kept = (
        first.where(F.col("price").isNotNull())
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(sellers.select("seller_id"), "seller_id", "left_semi")
    )
    return order_items_shape(kept)


def order_items_shape(checked: DataFrame) -> DataFrame:
    """Project accepted line rows to the warehouse ``order_items`` table."""
    return checked.select(
        "order_id",
        F.col("order_item_id").alias("item_sequence"),
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    )


# ---------------------------------------------------------------- payments


def check_order_payments(order_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """First row per (order, payment sequence) with a reject reason when its order was not loaded."""
    first = first_rows(order_payments, ["order_id", "payment_sequential"])
    checked = first.join(flag_keys(orders, "order_id", "_o"), "order_id", "left")
    reason = F.when(F.col("_o").isNull(), F.lit("missing_order"))
    return checked.withColumn("reject_reason", reason).drop("_o")


def load_order_payments(order_payments: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Payments of loaded orders, one per sequence, stamped with the load time."""
    first = first_rows(order_payments, ["order_id", "payment_sequential"])
    return order_payments_shape(first.join(orders.select("order_id"), "order_id", "left_semi"), as_of)


def order_payments_shape(checked: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Project accepted payment rows to the warehouse ``order_payments`` table."""
    return checked.select(
        stable_id("payment", "order_id", "payment_sequential").alias("id"),
        "order_id",
        "payment_sequential",
        F.substring("payment_type", 1, 30).alias("payment_type"),
        "payment_installments",
        "payment_value",
        as_of_literal(as_of).alias("update_at"),
    )


# ---------------------------------------------------------------- reviews

VALID_SCORES = ["1", "2", "3", "4", "5"]


def check_reviews(order_reviews: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first copy per review id among non-orphan rows (with a reject reason), and the orphans.

    Orphans (order not loaded) drop before the first copy per review id is chosen, and the
    score is checked after, so a bad first copy loses the review.
    """
    tagged = order_reviews.join(flag_keys(orders, "order_id", "_o"), "order_id", "left")
    orphans = tagged.where(F.col("_o").isNull()).drop("_o").withColumn("reject_reason", F.lit("orphan"))
    kept = tagged.where(F.col("_o").isNotNull()).drop("_o")
    first = first_rows(kept, ["review_id"])
    firsts = first.withColumn(
        "reject_reason",
        F.when(~F.coalesce(F.trim("review_score").isin(VALID_SCORES), F.lit(False)), F.lit("bad_score")),
    )
    return firsts, orphans


def reviews_shape(firsts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Project accepted review rows to the warehouse ``reviews`` table."""
    return firsts.select(
        stable_id("review", "review_id").alias("id"),
        "review_id",
        "order_id",
        F.trim("review_score").cast("int").alias("score"),
        F.substring("review_comment_title", 1, 200).alias("comment_title"),
        F.col("review_comment_message").alias("comment_message"),
        F.coalesce(parse_utc_timestamp("review_creation_date"), as_of_literal(as_of)).alias("creation_date"),
    )


def load_reviews(order_reviews: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reviews of loaded orders: first copy per review id, scores 1-5, missing dates set to ``as_of``."""
    kept = order_reviews.join(orders.select("order_id"), "order_id", "left_semi")
    firsts = first_rows(kept, ["review_id"]).where(F.trim("review_score").isin(VALID_SCORES))
    return reviews_shape(firsts, as_of)


# ---------------------------------------------------------------- rejects


def load_rejects_report(raw, orders: DataFrame | None = None) -> DataFrame:
    """Raw rows the load did not carry, per table and reason, each row counted once.

    A row's reason is the first check it fails in its loader's order. Per table there is
    one aggregate over the raw rows and one over the checked first rows; duplicates are
    raw rows minus first rows, the other reasons are counted from the ``check_*`` plans.
    """
    from functools import reduce

    orders = orders if orders is not None else load_orders(raw["shop_orders"], raw["customers"])

    def counts(table: str, parts: list[tuple[DataFrame, dict]]) -> DataFrame:
        """Sum named counts from several single-row aggregates, then one row per reason."""
        names = sorted({k for _, exprs in parts for k in exprs})
        rows = []
        for df, exprs in parts:
            rows.append(df.agg(*[(exprs[k] if k in exprs else F.lit(0)).cast("bigint").alias(k) for k in names]))
        total = reduce(lambda a, b: a.unionByName(b), rows).agg(*[F.sum(k).alias(k) for k in names])
        return total.selectExpr(f"'{table}' AS table_name", "*")

    def report(df: DataFrame, reasons: dict[str, str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(r).alias("reason"), F.expr(e).alias("rows")) for r, e in reasons.items()])
        return df.select("table_name", F.inline(pairs))

    def n():
        return F.count(F.lit(1))

    def reason_in(*codes):
        return F.count_if(F.col("reject_reason").isin(list(codes)))

    bad_geo = (
        F.col("geolocation_lat").isNull() | F.col("geolocation_lng").isNull()
        | F.isnan("geolocation_lat") | F.isnan("geolocation_lng")
    )
    geo = raw["geolocation"]
    frames = [
        report(counts("geolocation", [(geo, {
            "bad": F.count_if(bad_geo),
            "valid": F.count_if(~bad_geo),
            "zips": F.count_distinct(F.when(~bad_geo, pad_zip("geolocation_zip_code_prefix"))),
        })]), {"invalid": "bad", "duplicate": "valid - zips"}),
    ]
    for table, key in [("customers", "customer_id"), ("sellers", "seller_id"), ("products", "product_id")]:
        df = raw[table]
        frames.append(report(counts(table, [(df, {"rows": n(), "keys": F.count_distinct(key)})]),
                             {"duplicate": "rows - keys"}))

    checked_orders = check_orders(raw["shop_orders"], raw["customers"])
    frames.append(report(counts("shop_orders", [
        (raw["shop_orders"], {"rows": n()}),
        (checked_orders, {"firsts": n(), "parent": reason_in("unknown_customer"),
                          "invalid": reason_in("bad_purchase_time")}),
    ]), {"duplicate": "rows - firsts", "missing_parent": "parent", "invalid": "invalid"}))

    checked_items = check_order_items(raw["order_items"], orders, raw["products"], raw["sellers"])
    frames.append(report(counts("order_items", [
        (raw["order_items"], {"rows": n()}),
        (checked_items, {"firsts": n(), "parent": reason_in("missing_order", "missing_product", "missing_seller"),
                         "invalid": reason_in("null_price")}),
    ]), {"duplicate": "rows - firsts", "missing_parent": "parent", "invalid": "invalid"}))

    checked_pay = check_order_payments(raw["order_payments"], orders)
    frames.append(report(counts("order_payments", [
        (raw["order_payments"], {"rows": n()}),
        (checked_pay, {"firsts": n(), "parent": reason_in("missing_order")}),
    ]), {"duplicate": "rows - firsts", "missing_parent": "parent"}))

    firsts, orphans = check_reviews(raw["order_reviews"], orders)
    frames.append(report(counts("order_reviews", [
        (raw["order_reviews"], {"rows": n()}),
        (orphans, {"orphans": n()}),
        (firsts, {"firsts": n(), "invalid": reason_in("bad_score")}),
    ]), {"missing_parent": "orphans", "duplicate": "rows - orphans - firsts", "invalid": "invalid"}))
    return reduce(lambda a, b: a.unionByName(b), frames).where(F.col("rows") > 0)
