"""Exact deduplication of documents as they arrive, with state that never expires.

Arriving rows are appended to a log. A streaming aggregation keeps, on disk (RocksDB), one
entry per text digest: how often it came, and the id and log position of the copy that stays.
A digest that came before is only a hint: the full text at that position is compared, and
texts that merely share a digest are told apart by their content.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.components import among, kept, measured, without
from tradewind.session import scratch_path, state_on_disk


def folded(text: Column) -> Column:
    """The text as it is compared: A-Z lower-cased, NULL as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _remember(log: DataFrame, store: str) -> None:
    """Run the new part of the log through the keyed state; each batch writes the entries it changed."""
    spark = log.sparkSession
    entries = (spark.readStream.schema(log.schema).parquet(f"{store}/log").groupBy("digest")
               .agg(F.count("*").alias("copies"), F.max(F.struct("doc_id", "place")).alias("stays")))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/entries/batch={number}")

    with state_on_disk(spark):
        (entries.writeStream.outputMode("update").option("checkpointLocation", f"{store}/state")
         .trigger(availableNow=True).foreachBatch(write).start().awaitTermination())


def _decide(docs: DataFrame, store: str | None, doc_id: str, text: str, digest) -> tuple[DataFrame, DataFrame]:
    """Add `docs` to the store; returns its log, and for each place in it keep_id, group_size and kept."""
    spark = docs.sparkSession
    store = store or scratch_path(spark, "copies")
    place = F.concat(F.lit(uuid.uuid4().hex[:12]), F.lit("-"), F.monotonically_increasing_id())
    (docs.select(F.struct("*").alias("document"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
     .select("document", "doc_id", digest(folded(F.col("text"))).alias("digest"), place.alias("place"))
     .write.mode("append").parquet(f"{store}/log"))
    log = spark.read.parquet(f"{store}/log")
    _remember(log, store)
    # Counts and ids only grow, so the greatest of an entry's versions is the latest.
    entries = kept(spark.read.parquet(f"{store}/entries").groupBy("digest")
                   .agg(F.max("copies").alias("group_size"), F.max("stays").alias("stays")))
    rows = kept(log.select("doc_id", "digest", "place"))
    decided = rows.join(entries, "digest")

    hits = kept(decided.where("place != stays.place").select("digest", "place", F.col("stays.place").alias("first")))
    firsts = measured(hits.select(F.col("first").alias("place")).distinct())
    wanted = measured(hits.select("place", "digest", "first"))
    # Texts are moved only where they are compared.
    texts = log.select("place", folded(F.col("document").getField(text)).alias("text"))
    first_texts = among(texts, firsts, "place").join(firsts, "place").toDF("first", "first_text")
    compared = among(texts, wanted, "place").join(wanted, "place").join(first_texts, "first")
    mistaken = kept(compared.where("text != first_text").select("digest").distinct())
    if not mistaken.isEmpty():
        doubtful = kept(log.join(mistaken, "digest", "left_semi").select("place", "doc_id", folded(F.col("document").getField(text)).alias("text")))
        by_text = doubtful.groupBy("text").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "place")).alias("stays"))
        told_apart = doubtful.join(kept(by_text), "text").select("place", "group_size", "stays")
        decided = decided.join(mistaken, "digest", "left_anti").unionByName(rows.join(told_apart, "place"))
    decided = decided.select("place", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("place") == F.col("stays.place")).alias("kept"))
    return log, kept(decided)


def mark_copies(docs: DataFrame, store: str | None = None, doc_id: str = "doc_id", text: str = "text", digest=sha256) -> DataFrame:
    """Add `docs` to the store and decide about every row it has seen.

    Of rows whose texts are equal but for the case of A-Z, the one with the largest id stays
    (of equal ids, one; NULL ids are the smallest). Returns per row: document (the input row as
    a struct), doc_id, keep_id (of the row that stays), group_size, kept and digest. `store` is
    a lasting folder that later calls extend; without it the call stands alone.
    """
    log, decided = _decide(docs, store, doc_id, text, digest)
    return log.join(decided, "place").drop("place")


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows that stay, one of each group of equal texts, with their columns as they were."""
    log, decided = _decide(docs, None, doc_id, text, sha256)
    return without(log, measured(decided.where("not kept").select("place")), "place").select("document.*")
