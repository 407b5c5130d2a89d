"""Keep stored copies in step with their source: document sync, comparison and late replays.

Each operator compares two sides by key with one join, after reducing each side to one row
per key, so repeated rows never multiply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import stable_id
from tradewind.operators import load
from tradewind.operators.documents import build_catalog_documents
from tradewind.operators.load import MEASURES, as_of_literal
from tradewind.operators.mutations import insert_with_defaults

SOURCE_COLUMNS = sorted(["product_category_name", *MEASURES])


def catalog_document_diff(before: DataFrame, now: DataFrame) -> DataFrame:
    """Products added, removed or changed between two exports, with the columns that differ.

    A product is its row with the least ``src_line``. NULL and NaN measures are both absent.
    """

    def state(products: DataFrame, name: str) -> DataFrame:
        values = [F.nanvl(c, F.lit(None).cast("double")).alias(c) if c in MEASURES else F.col(c) for c in SOURCE_COLUMNS]
        return load.first_rows(products, ["product_id"]).select("product_id", F.struct(*values).alias(name))

    both = state(before, "old").join(state(now, "new"), "product_id", "full")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in SOURCE_COLUMNS]),
        lambda name: name.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    return both.select("product_id", change.alias("change"), F.when(change == "changed", differing).alias("changed_fields")).where(
        F.col("change").isNotNull())


def sync_catalog_documents(stored: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """The stored product documents brought up to date with a product export.

    Documents whose category and attributes still equal their source stay as they are, dates
    included, so a second run changes nothing. Documents of products no longer exported go.
    """
    fresh = build_catalog_documents(load.load_products(products), load.load_product_details(products), as_of)
    old, new = F.col("old"), F.col("new")
    same = old["category"].eqNullSafe(new["category"]) & old["attributes"].eqNullSafe(new["attributes"])
    taken = {"category", "attributes", "updated_at"}
    updated = F.struct(*[(new if c in taken else old)[c].alias(c) for c in fresh.columns])
    return (
        fresh.select("product_id", F.struct(*fresh.columns).alias("new"))
        .join(stored.select("product_id", F.struct(*fresh.columns).alias("old")), "product_id", "left")
        .select(F.when(old.isNull(), new).when(same, old).otherwise(updated).alias("document"))
        .select("document.*")
    )


def reconcile_review_documents(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """(review, product) pairs whose stored document is missing, unexpected, repeated or outdated."""
    keys = ["review_id", "product_id"]
    content = F.struct("order_id", "score", F.col("comment.title").alias("title"), F.col("comment.message").alias("message"))
    have = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("stored_documents"), F.min(content).alias("have"))
    both = expected.select(*keys, content.alias("want")).join(have, keys, "full")
    problem = (
        F.when(F.col("have").isNull(), "missing").when(F.col("want").isNull(), "unexpected")
        .when(F.col("stored_documents") > 1, "repeated").when(~F.col("want").eqNullSafe(F.col("have")), "outdated")
    )
    return both.select(*keys, F.coalesce("stored_documents", F.lit(0)).cast("long").alias("stored_documents"),
                       problem.alias("problem")).where(F.col("problem").isNotNull())


def insert_document_reviews(reviews: DataFrame, orders: DataFrame, docs: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """The reviews table with the reviews it lacks from the document store, and the rejected documents.

    Documents give no creation date, so it takes its default, the time of the insert. Per review
    the document with the least ``_id`` counts.
    """
    given = docs.select("_id", "review_id", "order_id", "score", F.substring("comment.title", 1, 200).alias("comment_title"),
                        F.col("comment.message").alias("comment_message"))
    checked = (
        load.first_rows(given, ["review_id"], "_id")
        .join(load.flag_keys(reviews, "review_id", "_stored"), "review_id", "left")
        .join(load.flag_keys(orders, "order_id", "_order"), "order_id", "left")
        .withColumn("reason", F.when(F.col("_stored"), "already_stored").when(F.col("_order").isNull(), "missing_order")
                    .when(~F.coalesce(F.col("score").between(1, 5), F.lit(False)), "bad_score"))
    )
    rows = checked.where(F.col("reason").isNull()).select(
        stable_id("review", "review_id").alias("id"), "review_id", "order_id", "score", "comment_title", "comment_message")
    rejected = checked.where(F.col("reason").isNotNull()).select("_id", "review_id", "order_id", "reason")
    return insert_with_defaults(reviews, rows, {"creation_date": as_of_literal(as_of)}), rejected


# ---------------------------------------------------------------- late orders

# Tables that wait for their order: the raw export, and the export's and the table's name of each key column.
WAITING = {
    "order_items": ("order_items", {"order_id": "order_id", "order_item_id": "item_sequence"}),
    "order_payments": ("order_payments", {"order_id": "order_id", "payment_sequential": "payment_sequential"}),
    "reviews": ("order_reviews", {"review_id": "review_id"}),
}
SHAPES = {"order_items": load.order_items_shape, "order_payments": load.order_payments_shape, "reviews": load.reviews_shape}
NO_ORDER = ["missing_order", "orphan"]


def _checked(table: str, rows: DataFrame, orders: DataFrame, raw) -> DataFrame:
    """Raw rows considered by a table's load, with the reason why they are rejected (NULL: accepted)."""
    if table == "order_items":
        return load.check_order_items(rows, orders, raw["products"], raw["sellers"])
    if table == "order_payments":
        return load.check_order_payments(rows, orders)
    return reduce(DataFrame.unionByName, load.check_reviews(rows, orders))


def load_waiting(raw, orders: DataFrame) -> dict[str, DataFrame]:
    """Lines, payments and reviews of the loaded orders, each with a quarantine of rows whose order is not loaded."""
    out = {}
    for table, (export, _) in WAITING.items():
        checked = _checked(table, raw[export], orders, raw)
        out[table] = SHAPES[table](checked.where("reject_reason is null"))
        out[f"{table}_quarantine"] = checked.where(F.col("reject_reason").isin(NO_ORDER))
    return out


def replay_waiting(tables: dict[str, DataFrame], raw, orders: DataFrame) -> dict[str, DataFrame]:
    """Load the quarantined rows alone against the orders known now.

    Rows whose key is already stored are skipped; rows that still fail stay, with their new reason.
    """
    out = {}
    for table, (_, key) in WAITING.items():
        checked = _checked(table, tables[f"{table}_quarantine"].drop("reject_reason"), orders, raw)
        stored = tables[table].select(*[F.col(name).alias(raw_name) for raw_name, name in key.items()])
        fresh = checked.where("reject_reason is null").join(stored, list(key), "left_anti")
        out[table] = tables[table].unionByName(SHAPES[table](fresh))
        out[f"{table}_quarantine"] = checked.where("reject_reason is not null")
    return out
