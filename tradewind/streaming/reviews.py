"""Keep per-product review statistics current while review documents stream in.

Per-product sums and counts live in Spark's checkpointed state store (a streaming
aggregation in update mode), so a restart resumes from the last committed batch and
neither loses nor double-counts reviews. Each micro-batch joins the products whose
counts changed with the static catalog side and replaces their rows in the published
statistics table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.catalog import one_per_id
from tradewind.operators.documents import recommendation_levels
from tradewind.streaming.common import current_or_empty, publish_batch, read_export_stream, require_own_table

STATS_SCHEMA = (
    "product_id string, product_name string, category string, avg_score double, total_reviews bigint, "
    "score_rounded double, recommendation_level string"
)


def catalog_side(docs: DataFrame) -> DataFrame:
    """Per product: a name and category (from its least ``_id``) and the number of documents."""
    return (
        one_per_id(docs, "product_id", "name", "category")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min_by(F.struct("name", "category"), "_id").alias("d"), F.count(F.lit(1)).alias("n_docs"))
        .select("product_id", F.col("d.name").alias("product_name"), F.col("d.category").alias("category"), "n_docs")
    )


def streaming_product_review_stats(spark: SparkSession, source: str, docs: DataFrame, table_path: str,
                                   checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the statistics stream; returns the StreamingQuery."""
    reviews = read_export_stream(spark, source, "review_docs", max_files_per_trigger)
    counts = (
        reviews.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum(F.col("score").cast("long")).alias("score_sum"),
            F.count("score").alias("scored"),
            F.count(F.lit(1)).alias("n_reviews"),
        )
    )
    side = catalog_side(docs)

    def merge(changed: DataFrame, batch_id: int) -> None:
        bs = changed.sparkSession
        require_own_table(bs, table_path, checkpoint)
        stats = changed.join(side, "product_id").select(
            "product_id", "product_name", "category",
            F.when(F.col("scored") > 0, F.col("score_sum") / F.col("scored")).alias("avg_score"),
            (F.col("n_docs") * F.col("n_reviews")).alias("total_reviews"),
        )
        fresh = recommendation_levels(stats).select(*[c.split(" ")[0] for c in STATS_SCHEMA.split(", ")])
        current = current_or_empty(bs, table_path, STATS_SCHEMA)
        kept = current.join(fresh.select("product_id"), "product_id", "left_anti")
        publish_batch(bs, kept.unionByName(fresh), table_path, checkpoint, batch_id)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_stats_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The published review statistics."""
    return current_or_empty(spark, table_path, STATS_SCHEMA)
