"""Maintain monthly sales by category while orders and order lines stream in, late rows included.

Both exports are unioned into one stream of events keyed by ``order_id``. A streaming
aggregation keeps every order's events, each with the time of the micro-batch that brought
it. For the orders that a batch touches, the sink takes the first version of the order and
the first row of each line (least ``src_line``, whatever the arrival order) twice: among all
events, and among those of earlier batches. The difference is the change of the order's
(category, month) groups; the changes are summed and folded into the published aggregate,
which is small (categories x months).

No month is ever closed: state is kept per order without a watermark, so a line that
arrives a year after its order still updates the order's month. The work per batch is
proportional to the orders touched, not to the table. Each batch publishes one
version named after the batch id, so a replayed batch is not applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.functions import parse_utc_timestamp
from tradewind.operators.load import first_rows
from tradewind.session import state_on_disk
from tradewind.streaming.common import current_or_empty, publish_batch, read_export_stream, require_own_table

TABLE_SCHEMA = (
    "category_name string, month timestamp, total_orders bigint, total_revenue decimal(20,2), "
    "total_freight decimal(20,2)"
)


def monthly_changes(touched: DataFrame) -> DataFrame:
    """What a micro-batch changes in each (category, month).

    ``touched`` has per order its ``events`` so far and the time of the batch, ``now``.
    """
    events = touched.repartition("order_id").select("order_id", "now", F.explode("events").alias("e"))
    row = F.struct("e.src_line", "e.ok", "e.label", "e.price", "e.freight")
    firsts = events.groupBy("order_id", F.col("e.is_line").alias("is_line"), F.col("e.item_id").alias("item_id")).agg(
        F.min(row).alias("after"), F.min(F.when(F.col("e.arrived") != F.col("now"), row)).alias("before")
    )
    order = Window.partitionBy("order_id")
    sides = [
        F.struct(
            F.lit(sign).alias("sign"), F.col(side).alias("line"),
            F.max(F.when(~F.col("is_line"), F.col(side))).over(order).alias("order"),
        )
        for side, sign in (("after", 1), ("before", -1))
    ]
    per_order = (
        firsts.select("order_id", "is_line", F.array(*sides).alias("sides"))
        .where("is_line")
        .select("order_id", F.explode("sides").alias("s"))
        .where("s.line.ok and s.order.ok and s.line.label is not null and s.order.label is not null")
        .groupBy("order_id", F.col("s.line.label").alias("category_name"), F.col("s.order.label").alias("month"))
        .agg(
            (F.max(F.greatest("s.sign", F.lit(0))) + F.min(F.least("s.sign", F.lit(0)))).alias("d_orders"),
            F.sum(F.col("s.sign") * F.col("s.line.price")).alias("d_revenue"),
            F.sum(F.col("s.sign") * F.coalesce("s.line.freight", F.lit(0))).alias("d_freight"),
        )
    )
    return per_order.groupBy("category_name", "month").agg(
        F.sum("d_orders").alias("d_orders"), F.sum("d_revenue").alias("d_revenue"), F.sum("d_freight").alias("d_freight")
    ).select(
        "category_name",
        parse_utc_timestamp(F.concat("month", F.lit("-01 00:00:00"))).alias("month"),
        "d_orders", "d_revenue", "d_freight",
    )


def order_events(spark: SparkSession, orders_source: str, items_source: str, customers: DataFrame,
                 products: DataFrame, sellers: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of order and line events, each already checked against the static tables.

    ``label`` is the month of an order and the category of a line.
    """
    known_c = customers.select("customer_id").distinct().withColumn("_kc", F.lit(True))
    prods = first_rows(products.select("product_id", "product_category_name", "src_line"), ["product_id"]).select(
        "product_id", F.col("product_category_name").alias("category"), F.lit(True).alias("_kp")
    )
    known_s = sellers.select("seller_id").distinct().withColumn("_ks", F.lit(True))
    purchase = parse_utc_timestamp("order_purchase_timestamp")
    orders = read_export_stream(spark, orders_source, "shop_orders", max_files_per_trigger).join(
        known_c, "customer_id", "left"
    ).select(
        "order_id", F.lit(False).alias("is_line"), "src_line",
        (F.col("_kc").isNotNull() & purchase.isNotNull()).alias("ok"),
        F.date_format(purchase, "yyyy-MM").alias("label"),
        F.lit(None).cast("int").alias("item_id"),
        F.lit(None).cast("decimal(10,2)").alias("price"),
        F.lit(None).cast("decimal(10,2)").alias("freight"),
    )
    items = (
        read_export_stream(spark, items_source, "order_items", max_files_per_trigger)
        .join(prods, "product_id", "left")
        .join(known_s, "seller_id", "left")
        .select(
            "order_id", F.lit(True).alias("is_line"), "src_line",
            (F.col("_kp").isNotNull() & F.col("_ks").isNotNull() & F.col("price").isNotNull()).alias("ok"),
            F.col("category").alias("label"),
            F.col("order_item_id").alias("item_id"),
            "price",
            F.col("freight_value").alias("freight"),
        )
    )
    return orders.unionByName(items)


def streaming_sales_by_category_monthly(spark: SparkSession, orders_source: str, items_source: str,
                                        customers: DataFrame, products: DataFrame, sellers: DataFrame,
                                        table_path: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the incremental aggregate; returns the StreamingQuery."""
    events = order_events(spark, orders_source, items_source, customers, products, sellers, max_files_per_trigger)
    # Within a micro-batch, also a replayed one, the current time stays the same.
    event = F.struct("arrived", "is_line", "item_id", "src_line", "ok", "label", "price", "freight")
    touched = (
        events.withColumn("arrived", F.current_timestamp())
        .groupBy("order_id").agg(F.collect_list(event).alias("events"))
        .withColumn("now", F.current_timestamp())
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        require_own_table(bs, table_path, checkpoint)
        change = monthly_changes(batch)
        current = current_or_empty(bs, table_path, TABLE_SCHEMA)
        merged = current.join(change, ["category_name", "month"], "full").select(
            "category_name",
            "month",
            (F.coalesce("total_orders", F.lit(0)) + F.coalesce("d_orders", F.lit(0))).cast("bigint").alias(
                "total_orders"
            ),
            (F.coalesce("total_revenue", F.lit(0)) + F.coalesce("d_revenue", F.lit(0))).cast("decimal(20,2)").alias(
                "total_revenue"
            ),
            (F.coalesce("total_freight", F.lit(0)) + F.coalesce("d_freight", F.lit(0))).cast("decimal(20,2)").alias(
                "total_freight"
            ),
        ).where(F.col("total_orders") > 0)
        publish_batch(bs, merged, table_path, checkpoint, batch_id)

    with state_on_disk(spark):
        return (
            touched.writeStream.outputMode("update").foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def read_sales_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The published monthly sales aggregate."""
    return current_or_empty(spark, table_path, TABLE_SCHEMA)
