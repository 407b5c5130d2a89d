"""Connected components of a link table, found by Spark jobs that never gather a component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.session import checkpoint_root, scratch_path


def kept(df: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder so that later steps don't recompute them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers at most BATCH_ROWS at a time; a lower setting of the session stays.

    Spark's default of 10,000 suits numbers; as many whole texts fill tens of MB outside the heap in every task.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def measured(df: DataFrame) -> DataFrame:
    """The rows, written as a table in the shared folder: Spark knows its size, and chooses by it how to join."""
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


MAPS = 2048  # bitmaps of 4 KB each in a filter of keys, so at most 8 MB


def _marked(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add `_marked`: false only for rows whose key is certainly not among `keys`; a filter of fixed size tells."""
    place = F.pmod(F.xxhash64(key), F.lit(MAPS * 32768))
    of_map, bit = F.shiftright(place, 15).alias("_map"), place.bitwiseAND(F.lit(32767))
    maps = keys.select(of_map, bit.alias("bit")).groupBy("_map").agg(F.bitmap_construct_agg("bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return df.select("*", of_map).join(F.broadcast(maps), "_map", "left").select(*df.columns, F.coalesce(is_set, F.lit(False)).alias("_marked"))


def among(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that may have one of the keys: all that do, and few others. They stay where they are."""
    return _marked(df, keys, key).where("_marked").drop("_marked")


def without(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows that have none of the keys; only those that may have one are moved to find out."""
    marked = _marked(df, keys, key)
    return marked.where("not _marked").drop("_marked").unionByName(marked.where("_marked").drop("_marked").join(keys, key, "left_anti"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the least node it can reach.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    least one, then its smaller neighbours too. The number of rounds grows with the logarithm
    of the longest chain, and each step is a minimum per node joined back to the links.
    """
    links = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while (now := links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = kept(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        larger = kept(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = kept(larger.groupBy("a").agg(F.min("b").alias("least")))
        smaller = larger.join(least, "a")
        links = kept(smaller.select("a", F.col("least").alias("b"))
                     .unionByName(smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
