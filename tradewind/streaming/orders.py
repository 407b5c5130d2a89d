"""Stream the order export into an orders table keyed by order id, latest version wins.

The merge is "keep the row with the greatest (exported_at, src_line)" per order: an
idempotent, order-insensitive operation, so the table after all rows have arrived does
not depend on micro-batch boundaries, arrival order or restarts. The table lies in hash
buckets; each micro-batch publishes one version, which rewrites the buckets of its orders. A
replayed batch is skipped. Rows with an unknown customer or an unparseable purchase time are
quarantined per stream and batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions import parse_utc_timestamp
from tradewind.operators.load import ORDER_TIME_COLUMNS
from tradewind.sources import parts
from tradewind.streaming.common import publish_batch, read_export_stream, stream_id

VALUE_COLUMNS = ["customer_id", "order_status", *ORDER_TIME_COLUMNS.keys(), "update_at"]
TABLE_SCHEMA = (
    "order_id string, customer_id string, order_status string, purchase_timestamp timestamp, "
    "approved_at timestamp, delivered_carrier_date timestamp, delivered_customer_date timestamp, "
    "estimated_delivery_date timestamp, update_at timestamp, _exported_at timestamp, _src_line bigint"
)


def _latest(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("order_id").agg(
        F.max_by(F.struct(*VALUE_COLUMNS, "_exported_at", "_src_line"), F.struct("_exported_at", "_src_line")).alias("r")
    )
    return merged.select("order_id", "r.*")


def orders_stream_ingest(spark: SparkSession, source: str, customers: DataFrame, table_path: str,
                         quarantine_path: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the ingest; returns the StreamingQuery (run it with an available-now trigger)."""
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    stream = read_export_stream(spark, source, "shop_orders", max_files_per_trigger)
    parsed = [parse_utc_timestamp(raw).alias(name) for name, raw in ORDER_TIME_COLUMNS.items()]
    checked = stream.join(known, "customer_id", "left").select(
        "order_id", "customer_id", F.substring("order_status", 1, 30).alias("order_status"), *parsed,
        F.col("exported_at").alias("update_at"), F.col("exported_at").alias("_exported_at"),
        F.col("src_line").alias("_src_line"),
        F.when(F.col("_known").isNull(), F.lit("unknown_customer"))
        .when(parse_utc_timestamp("order_purchase_timestamp").isNull(), F.lit("bad_purchase_time"))
        .alias("reject_reason"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        bs = batch.sparkSession
        batch.persist()
        # Batch numbers start anew with every checkpoint, so the stream is part of the folder's name.
        batch.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
            f"{quarantine_path}/stream={stream_id(bs, checkpoint)}/batch={batch_id}"
        )
        fresh = batch.where(F.col("reject_reason").isNull()).drop("reject_reason")
        current = parts.read_parts(bs, table_path, TABLE_SCHEMA, parts.touched(fresh, parts.bucket("order_id")))
        publish_batch(bs, _latest(current.unionByName(fresh)), table_path, checkpoint, batch_id, parts.bucket("order_id"))
        batch.unpersist()

    return (
        checked.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_orders_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested orders without bookkeeping columns."""
    return parts.read_parts(spark, table_path, TABLE_SCHEMA).select("order_id", *VALUE_COLUMNS)
