"""Corpus operators applied to the tables of one folder; each takes (spark, root).

The folder holds `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic), `pages`
(page_id, url, html) and `benchmark` (item_id, text). Vocabulary files are read from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.byte_pairs import codec
from tradewind.llm.exact_duplicates import mark_copies
from tradewind.llm.language_model import backoff_scores
from tradewind.llm.main_text import extract_main_text
from tradewind.llm.manifest import audit
from tradewind.llm.order_minhash import edit_likeness
from tradewind.llm.packing import pack_documents
from tradewind.llm.ranked_search import rank_documents
from tradewind.llm.repeated_passages import drop_repeated_passages
from tradewind.llm.repeated_substrings import drop_repeated_substrings
from tradewind.llm.simhash import near_duplicates
from tradewind.llm.token_counts import count_tokens
from tradewind.llm.toxicity import score_documents

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Trigram backoff score of every document against the rest of the corpus."""
    return backoff_scores(_documents(spark, root))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order MinHash of every document, and how near it is to an edited form and to the next document."""
    return edit_likeness(_documents(spark, root))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    return drop_repeated_substrings(_documents(spark, root)).drop("kept")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its copies stays and how many there are."""
    return mark_copies(_documents(spark, root)).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    encode, decode = codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    coded = _documents(spark, root).select("doc_id", encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", "ids", decode(F.col("ids")).alias("decoded")).select(
        "doc_id", F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    packed = pack_documents(_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return near_duplicates(_documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document is toxic, with the probabilities of good quality and of toxicity."""
    scored = score_documents(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"), ["quality", "toxic"])
    return scored.select("doc_id", F.col("rejected").alias("toxic"), F.col("chances")[1].alias("toxic_probability"),
                         F.col("chances")[0].alias("quality_probability"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 13-word passages that an earlier document has."""
    return drop_repeated_passages(_documents(spark, root)).drop("kept_text")


def token_counts(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context of `limit` tokens."""
    counted = count_tokens(spark, _documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the corpus manifest, and whether a partly altered copy still agrees with it."""
    return audit(_documents(spark, root))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), k=50)
