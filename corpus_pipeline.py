"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes (spark, docs, root) and decides over all rows that the stage before it kept;
its result is written as Parquet and read back as the next stage's documents. All but the last
return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.components import measured, without
from tradewind.llm.exact_duplicates import without_copies
from tradewind.llm.packing import pack_documents
from tradewind.llm.queries import WORD_VOCABULARY
from tradewind.llm.repeated_substrings import drop_repeated_substrings
from tradewind.llm.simhash import near_duplicates
from tradewind.llm.toxicity import score_documents
from tradewind.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier chain, fitted on `labels`, does not reject as toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return score_documents(docs, labels, ["quality", "toxic"]).where("not rejected").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each SimHash group, one with the least id; rows without an id come last.

    Ids may be missing or repeat, so every row is written down with a place of its own.
    """
    log = f"{scratch_path(spark, 'near_copies')}/log"
    docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("place")).write.parquet(log)
    rows = spark.read.parquet(log)
    doc_id = F.col("document.doc_id")
    keyed = rows.select(F.struct(doc_id.isNull().alias("unset"), doc_id.alias("doc_id"), "place").alias("doc_id"), F.col("document.text").alias("text"))
    others = near_duplicates(keyed).where("doc_id.place != component_id.place").select("doc_id.place")
    return without(rows, measured(others), "place").select("document.*")


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the 200-byte strings that occur more than once.

    Characters that a removed string cuts in two go as well. Every row stays, also one left empty.
    """
    # The operator hands back each text's bytes, so the text itself needn't travel along.
    flagged = docs.withColumn("_has_text", F.when(F.col("text").isNotNull(), True))
    kept = drop_repeated_substrings(flagged, carry=[c for c in flagged.columns if c != "text"], whole_characters=True)
    text = F.when(F.col("row._has_text"), F.col("kept").cast("string"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.length(text))}
    return kept.select(*((changed[c] if c in changed else F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in sequences of at most 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's `documents`."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
