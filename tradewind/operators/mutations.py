"""Changes to warehouse tables: conflict-skipping appends, upserts and referential deletes.

Parquet files are immutable, so each change returns the new table versions as
DataFrames; the caller publishes them as one snapshot. Every change is a join against
the changed keys, never a row-by-row loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators import load
from tradewind.operators.load import ORDER_TIME_COLUMNS, as_of_literal
from tradewind.functions import parse_utc_timestamp

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "purchase_timestamp", "approved_at",
    "delivered_carrier_date", "delivered_customer_date", "estimated_delivery_date", "update_at",
]
ORDER_VALUES = ["customer_id", "order_status", *ORDER_TIME_COLUMNS]
ORDERS_SCHEMA = ", ".join(
    f"{c} {'string' if c in ('order_id', 'customer_id', 'order_status') else 'timestamp'}" for c in ORDER_COLUMNS)


def new_orders(stored: DataFrame, batch: DataFrame, customers: DataFrame) -> DataFrame:
    """The orders of a batch that are not stored yet: each one's first row that passes the load checks."""
    known = customers.select("customer_id").distinct()
    parsed = [parse_utc_timestamp(raw).alias(name) for name, raw in ORDER_TIME_COLUMNS.items()]
    candidates = (
        batch.join(known, "customer_id", "left_semi")
        .select("src_line", "order_id", "customer_id", "order_status", *parsed)
        .where(F.col("purchase_timestamp").isNotNull())
    )
    first = load.first_rows(candidates, ["order_id"])
    return load.orders_shape(first.join(stored.select("order_id"), "order_id", "left_anti")).select(*ORDER_COLUMNS)


def orders_insert_ignore(stored: DataFrame, batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored orders unchanged, plus the new ones of a batch."""
    return stored.select(*ORDER_COLUMNS).unionByName(new_orders(stored, batch, customers))


def order_changes(shop_orders: DataFrame) -> DataFrame:
    """(order_id, c): the latest version of every order that was exported again after its first row."""
    firsts = shop_orders.groupBy("order_id").agg(F.min("src_line").alias("_first"))
    parsed = [parse_utc_timestamp(raw).alias(name) for name, raw in ORDER_TIME_COLUMNS.items()]
    changes = (
        shop_orders.join(firsts, "order_id")
        .where(F.col("src_line") != F.col("_first"))
        .select("order_id", "customer_id", "order_status", "exported_at", "src_line", *parsed)
        .where(F.col("purchase_timestamp").isNotNull())
    )
    return changes.groupBy("order_id").agg(
        F.max_by(F.struct(*ORDER_VALUES), F.struct("exported_at", "src_line")).alias("c")
    )


def apply_order_changes(target: DataFrame, latest: DataFrame, as_of=load.DEFAULT_AS_OF) -> DataFrame:
    """The orders with their latest versions' values, and ``update_at`` touched where there is one."""
    joined = target.join(latest, "order_id", "left")
    hit = F.col("c").isNotNull()
    cols = [F.col("order_id")]
    for c in ORDER_VALUES:
        new = F.substring("c.order_status", 1, 30) if c == "order_status" else F.col(f"c.{c}")
        cols.append(F.when(hit, new).otherwise(F.col(c)).alias(c))
    cols.append(F.when(hit, as_of_literal(as_of)).otherwise(F.col("update_at")).alias("update_at"))
    return joined.select(*cols)


def orders_status_upsert(target: DataFrame, shop_orders: DataFrame, as_of=load.DEFAULT_AS_OF) -> DataFrame:
    """Apply each order's latest re-exported version (not its first row) and touch ``update_at``."""
    return apply_order_changes(target, order_changes(shop_orders), as_of)


def delete_orders_cascade(tables: dict[str, DataFrame], doomed: DataFrame) -> dict[str, DataFrame]:
    """Remove orders with their lines and payments; clear the order link of their reviews."""
    keys = doomed.select("order_id").distinct()
    reviews = tables["reviews"]
    hit = reviews.join(keys.withColumn("_hit", F.lit(True)), "order_id", "left")
    order_id = F.when(F.col("_hit"), F.lit(None).cast("string")).otherwise(F.col("order_id"))
    return {
        "orders": tables["orders"].join(keys, "order_id", "left_anti"),
        "order_items": tables["order_items"].join(keys, "order_id", "left_anti"),
        "order_payments": tables["order_payments"].join(keys, "order_id", "left_anti"),
        "reviews": hit.select(*[order_id.alias(c) if c == "order_id" else F.col(c) for c in reviews.columns]),
    }


def delete_categories_set_null(categories: DataFrame, products: DataFrame, names: list[str]) -> dict[str, DataFrame]:
    """Remove categories by exact name and clear the category of the products that named them."""
    doomed = F.col("category_name").isin(names)
    cleared = F.coalesce(doomed, F.lit(False))
    return {
        "categories": categories.where(~F.col("name").isin(names)),
        "products": products.withColumns(
            {
                "category_name": F.when(cleared, F.lit(None).cast("string")).otherwise(F.col("category_name")),
                "category_id": F.when(cleared, F.lit(None).cast("string")).otherwise(F.col("category_id")),
            }
        ),
    }


def restrict_references(ids: DataFrame, referencing: DataFrame, ref_col: str, entity: str) -> DataFrame:
    """Requested ids still referenced, with the number of referencing rows."""
    wanted = ids.select(F.col("id")).where(F.col("id").isNotNull()).distinct()
    counts = referencing.groupBy(F.col(ref_col).alias("id")).agg(F.count(F.lit(1)).alias("referencing_rows"))
    return counts.join(wanted, "id", "left_semi").select(F.lit(entity).alias("entity"), "id", "referencing_rows")


# ---------------------------------------------------------------- generic forms


def insert_with_defaults(target: DataFrame, rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Append ``rows`` to ``target`` by column name; omitted columns take their default or NULL.

    ``defaults`` maps a column to a Column or a literal value. Columns of ``rows`` that
    the target lacks are an error, as in an INSERT naming an unknown column.
    """
    extra = set(rows.columns) - set(target.columns)
    if extra:
        raise ValueError(f"unknown columns: {sorted(extra)}")
    cols = []
    for field in target.schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType))
        else:
            value = (defaults or {}).get(field.name)
            value = value if isinstance(value, F.Column) else F.lit(value)
            cols.append(value.cast(field.dataType).alias(field.name))
    return target.unionByName(rows.select(*cols))


def insert_ignore(target: DataFrame, rows: DataFrame, unique_keys: list[list[str]], order: str) -> DataFrame:
    """Append incoming rows unless they collide with a stored row on any unique key.

    Stored rows win; among incoming rows, the first by ``order`` wins per key. Keys are
    applied one after another, so a chain of collisions across two keys can drop more
    rows than a row-by-row insert would.
    """
    fresh = rows
    for key in unique_keys:
        fresh = load.first_rows(fresh, key, order).join(target.select(*key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def delete_cascade(child: DataFrame, fk: str, deleted_keys: DataFrame) -> DataFrame:
    """Child rows that survive deleting the parents in ``deleted_keys`` (a one-column frame)."""
    keys = deleted_keys.select(F.col(deleted_keys.columns[0]).alias(fk)).distinct()
    return child.join(keys, fk, "left_anti")


def delete_set_null(child: DataFrame, fk: str, deleted_keys: DataFrame) -> DataFrame:
    """Child rows with ``fk`` cleared where it named a deleted parent; nothing else changes."""
    keys = deleted_keys.select(F.col(deleted_keys.columns[0]).alias(fk)).distinct().withColumn("_gone", F.lit(True))
    joined = child.join(keys, fk, "left")
    fk_type = child.schema[fk].dataType
    return joined.select(
        *[
            F.when(F.col("_gone"), F.lit(None).cast(fk_type)).otherwise(F.col(c)).alias(c) if c == fk else F.col(c)
            for c in child.columns
        ]
    )


def update_touch(target: DataFrame, changes: DataFrame, key: list[str], as_of) -> DataFrame:
    """Apply changed values by key and stamp ``update_at`` on every matched row, changed or not."""
    value_cols = [c for c in changes.columns if c not in key and c != "update_at"]
    renamed = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in value_cols]).withColumn("_hit", F.lit(True))
    joined = target.join(renamed, key, "left")
    cols = []
    for c in target.columns:
        if c in value_cols:
            cols.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "update_at":
            cols.append(F.when(F.col("_hit"), as_of_literal(as_of)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
