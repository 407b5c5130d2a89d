"""Constraint checks over the raw exports, expressed as set-based jobs that return violations.

Keys are counted with aggregates (combined map-side); foreign keys are checked by
reducing the child to (value, rows) and the parent to distinct keys before an anti
join, so neither a hot child value nor a repeated parent key skews the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import pad_zip, parse_utc_timestamp

# Declared unique keys of the raw exports and collections.
UNIQUE_KEYS = {
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "category_translation": ["product_category_name"],
    "catalog_docs": ["_id"],
    "review_docs": ["_id"],
}

# Columns the warehouse requires, by raw table.
REQUIRED_COLUMNS = {
    "geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state",
    ],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"],
    "order_payments": ["order_id", "payment_type", "payment_installments", "payment_value"],
    "order_reviews": ["review_id", "review_score", "review_creation_date"],
}

# child table, child column, parent table, parent column, compare as zip prefixes
RELATIONS = [
    ("shop_orders", "customer_id", "customers", "customer_id", False),
    ("order_items", "order_id", "shop_orders", "order_id", False),
    ("order_items", "product_id", "products", "product_id", False),
    ("order_items", "seller_id", "sellers", "seller_id", False),
    ("order_payments", "order_id", "shop_orders", "order_id", False),
    ("order_reviews", "order_id", "shop_orders", "order_id", False),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix", True),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix", True),
    ("products", "product_category_name", "category_translation", "product_category_name", False),
    ("review_docs", "product_id", "catalog_docs", "product_id", False),
]

ORDER_TIME_TEXT = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]

# Length limits of the warehouse columns the raw text flows into.
LENGTH_LIMITS = [("shop_orders", "order_status", 30), ("geolocation", "geolocation_city", 100),
                 ("geolocation", "geolocation_state", 5)]


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """Key values held by two or more rows; multi-column keys are shown joined by '|'."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    value = F.concat_ws("|", *[F.col(k).cast("string") for k in key]) if len(key) > 1 else F.col(key[0]).cast("string")
    return (
        keyed.groupBy(value.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")
    )


def check_unique_keys(tables: dict[str, DataFrame], keys: dict[str, list[str]] = UNIQUE_KEYS) -> DataFrame:
    """Repeated key values of every declared key, one union over the tables."""
    return _union([check_unique(tables[t], k, t) for t, k in keys.items()])


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, as_zip: bool,
                      relation: str) -> DataFrame:
    """Non-NULL child values with no parent, and how many child rows hold each."""
    norm = (lambda c: pad_zip(c)) if as_zip else (lambda c: F.col(c))
    values = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(norm(child_col).alias("missing_value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    keys = parent.where(F.col(parent_col).isNotNull()).select(norm(parent_col).alias("missing_value")).distinct()
    return values.join(keys, "missing_value", "left_anti").select(
        F.lit(relation).alias("relation"), "missing_value", "child_rows"
    )


def check_foreign_keys(tables: dict[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Missing parents for every relation, named child->parent."""
    return _union(
        [
            check_foreign_key(tables[c], cc, tables[p], pc, z, f"{c}.{cc}->{p}.{pc}")
            for c, cc, p, pc, z in relations
        ]
    )


def _present(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking score range, timestamp form or length rules; NULL and empty values pass.

    All rules of a table are checked in one scan.
    """
    in_range = F.trim("review_score").isin(["1", "2", "3", "4", "5"])
    rules = [("order_reviews", "review_score", "score_range", ~in_range)]
    for table, columns in (("shop_orders", ORDER_TIME_TEXT), ("order_reviews", ["review_creation_date"])):
        rules += [(table, c, "bad_timestamp", parse_utc_timestamp(c).isNull()) for c in columns]
    rules += [(table, c, "too_long", F.length(c) > limit) for table, c, limit in LENGTH_LIMITS]
    frames = []
    for table in dict.fromkeys(r[0] for r in rules):
        broken = F.array(*(
            F.when(_present(c) & bad, F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule")))
            for t, c, rule, bad in rules if t == table))
        frames.append(tables[table].select("src_line", F.explode(F.array_compact(broken)).alias("b")).select("b.*", "src_line"))
    return _union(frames)
