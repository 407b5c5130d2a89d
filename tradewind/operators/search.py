"""Fuzzy (trigram), substring and any-term text search over catalog names and reviews.

Single-term searches compare each row with the term's trigram set as a column
expression: a scan with no shuffle, finished by a top-k that keeps only k rows per task.

Many-term search deals terms and documents into blocks and lets every pair of blocks meet
in one task. The task counts the trigrams that each term shares with each document and
returns only the term's best documents, so what is moved and stored grows with the inputs
and not with the similar pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tradewind.functions import fold_accents, jaccard, search_tokens, trigrams
from tradewind.operators.catalog import one_per_id
from tradewind.session import checkpoint_root


def _term_trigrams(spark: SparkSession, term: str) -> list[str]:
    row = spark.range(1).select(trigrams(F.lit(term)).alias("t")).first()
    return list(row["t"])


def fuzzy_search(docs: DataFrame, term: str, threshold: float = 0.3, k: int = 5) -> DataFrame:
    """Top ``k`` documents by trigram similarity of ``name`` to ``term``, at least ``threshold``."""
    spark = docs.sparkSession
    term_set = F.array(*[F.lit(t) for t in _term_trigrams(spark, term)]).cast("array<string>")
    scored = one_per_id(docs, "name").select("_id", "name", jaccard(trigrams("name"), term_set).alias("score"))
    return scored.where(F.col("score") >= threshold).orderBy(F.col("score").desc(), "_id").limit(k)


def substring_search(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` after lower-casing both; % and _ are literal."""
    return df.where(F.coalesce(F.contains(F.lower(column), F.lower(F.lit(text))), F.lit(False)))


def trigram_postings(docs: DataFrame) -> DataFrame:
    """(trigram, _id, n_trigrams) for every distinct trigram of every document name."""
    grams = one_per_id(docs, "name").select("_id", trigrams("name").alias("g"))
    return grams.select(
        F.explode("g").alias("trigram"), "_id", F.size("g").cast("int").alias("n_trigrams")
    )


def search_postings(postings: DataFrame, term: str, threshold: float = 0.3, k: int = 5) -> DataFrame:
    """Similarity of one term to every document, computed from trigram postings alone."""
    spark = postings.sparkSession
    grams = _term_trigrams(spark, term)
    if not grams:
        return spark.createDataFrame([], "_id string, score double")
    shared = (
        postings.where(F.col("trigram").isin(grams))
        .groupBy("_id", "n_trigrams")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    score = F.col("shared") / (F.col("n_trigrams") + F.lit(len(grams)) - F.col("shared"))
    return (
        shared.select("_id", score.alias("score"))
        .where(F.col("score") >= threshold)
        .orderBy(F.col("score").desc(), "_id")
        .limit(k)
    )


def text_search(docs: DataFrame, query: str) -> DataFrame:
    """Documents whose name or description shares any folded, stop-word-free token with ``query``."""
    spark = docs.sparkSession
    q = spark.range(1).select(search_tokens(F.lit(query)).alias("q")).first()["q"]
    if not q:
        return one_per_id(docs, "name").where(F.lit(False))
    # A token is a maximal run of letters and digits, so a document holds a query token
    # exactly when the token occurs in its folded text with no letter or digit on either
    # side: one regular-expression pass per text, no token arrays.
    pattern = r"(?<![\p{L}\p{N}])(" + "|".join(sorted(q)) + r")(?![\p{L}\p{N}])"

    def folded(c):
        return fold_accents(F.lower(F.coalesce(F.col(c), F.lit(""))))

    hit = folded("name").rlike(pattern) | folded("description").rlike(pattern)
    return one_per_id(docs, "name", "description").where(hit).select("_id", "name")


def term_postings(docs: DataFrame) -> DataFrame:
    """(term, _id) for every distinct token of every document's name and description."""
    tokens = F.array_union(search_tokens("name"), search_tokens("description"))
    return one_per_id(docs, "name", "description").select(F.explode(tokens).alias("term"), "_id").distinct()


def text_search_postings(postings: DataFrame, query: str) -> DataFrame:
    """Document ids holding any query token, answered from term postings."""
    spark = postings.sparkSession
    q = spark.range(1).select(search_tokens(F.lit(query)).alias("q")).first()["q"]
    return postings.where(F.col("term").isin(list(q))).select("_id").distinct()


# ---------------------------------------------------------------- many terms at once


def name_terms(docs: DataFrame) -> DataFrame:
    """Misspelled search terms built from names: first three words, last character dropped."""
    words = F.split(F.col("name"), " ")
    third = F.element_at(words, 3)
    term = F.concat_ws(
        " ", F.element_at(words, 1), F.element_at(words, 2), F.substring(third, 1, F.length(third) - 1)
    )
    return (
        one_per_id(docs, "name")
        .where(F.col("name").isNotNull() & (F.size(words) >= 3))
        .select(term.alias("term"))
        .distinct()
    )


# Documents and terms that one task compares: its tables fit in memory at any input size.
DOCS_PER_BLOCK = 65536
TERMS_PER_BLOCK = 8192


def make_matcher(threshold: float, k: int):
    """Build the function that finds each term's ``k`` best documents within one pair of blocks.

    It is created here so that it is shipped to Python workers by value: they need numpy and
    PyArrow, not this package.
    """

    def codes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Every trigram as one number, row after row, and the trigrams of each row."""
        sizes = pc.utf8_length(column).to_numpy() // 3
        points = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64).reshape(-1, 3)
        return (points[:, 0] << 42) | (points[:, 1] << 21) | points[:, 2], sizes

    def match(terms: pa.Table, docs: pa.Table) -> pa.Table:
        docs = docs.sort_by("_id")
        (asked, term_sizes), (held, sizes) = codes(terms["grams"]), codes(docs["grams"])
        n = len(sizes)
        # Per trigram the documents that hold it: their positions, or one flag per document if they are many.
        order = np.argsort(held, kind="stable")
        rows = np.repeat(np.arange(n), sizes)[order]
        known, starts = np.unique(held[order], return_index=True)
        small = np.min_scalar_type(int(sizes.max(initial=0)))
        holders = []
        for part in np.split(rows, starts[1:]):
            if len(part) * 32 > n:
                flags = np.zeros(n, small)
                flags[part] = 1
                part = flags
            holders.append(part)
        found = np.searchsorted(known, asked)
        found[known[np.minimum(found, len(known) - 1)] != asked] = -1
        hits, places, scores, at = [], [], [], 0
        for i, size in enumerate(term_sizes.tolist()):
            shared = np.zeros(n, small)
            for g in found[at:at + size].tolist():
                if g >= 0 and len(holders[g]) == n and holders[g].dtype == small:
                    shared += holders[g]
                elif g >= 0:
                    shared[holders[g]] += 1
            at += size
            # A document that reaches a score shares at least that part of the term's trigrams. Mostly
            # enough documents reach a high score, and then the many others need not be scored.
            for least in (max(threshold, 0.6), threshold):
                place = np.flatnonzero(shared >= max(1, math.ceil(least * size - 1e-9)))
                both = shared[place].astype(np.int64)
                score = both / (size + sizes[place] - both)
                place, score = place[score >= least], score[score >= least]
                if len(place) >= k:
                    break
            best = np.lexsort((place, -score))[:k]
            hits.append(np.full(len(best), i))
            places.append(place[best])
            scores.append(score[best])
        return pa.table({
            "term": terms["term"].take(pa.array(np.concatenate(hits))),
            "_id": docs["_id"].take(pa.array(np.concatenate(places))),
            "score": np.concatenate(scores),
        })

    def matcher(terms: pa.Table, docs: pa.Table) -> pa.Table:
        if terms.num_rows and docs.num_rows:
            return match(terms, docs)
        return pa.table({"term": pa.array([], pa.string()), "_id": pa.array([], pa.string()), "score": pa.array([], pa.float64())})

    return matcher


def batch_fuzzy_search(
    terms: DataFrame, docs: DataFrame, threshold: float = 0.3, k: int = 5
) -> DataFrame:
    """For each term, its top ``k`` documents by name trigram similarity at least ``threshold``.

    Exact: every block of terms meets every block of documents in one task, which counts shared
    trigrams and returns only each term's ``k`` best; the best of all blocks are the result. Of
    documents with equal names, only the ``k`` least ids can be among them.
    """
    if threshold <= 0:
        raise ValueError("the similarity search needs a positive threshold")
    spark = terms.sparkSession
    same_name = Window.partitionBy("name").orderBy("_id")
    named = (
        one_per_id(docs, "name")
        .withColumn("_rank", F.row_number().over(same_name))
        .where(F.col("_rank") <= k)
        # Every trigram has three characters, so the joined text still tells them apart.
        .select("_id", F.array_join(trigrams("name"), "").alias("grams"))
        .where(F.col("grams") != "")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    asked = (
        terms.select("term").distinct()
        .select("term", F.array_join(trigrams("term"), "").alias("grams"))
        .where(F.col("grams") != "")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # The comparison takes far longer than its small inputs suggest; an explicit partition
    # count keeps adaptive execution from putting them into a few tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    try:
        n_docs, n_terms = -(-named.count() // DOCS_PER_BLOCK) or 1, -(-asked.count() // TERMS_PER_BLOCK) or 1

        def dealt(df: DataFrame, key: str, own: int, other: int, cell) -> DataFrame:
            """Each row once for every block of the other side, under the number of the pair of blocks."""
            block = F.pmod(F.xxhash64(key), F.lit(own))
            others = F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("_other")
            return df.select("*", block.alias("_own"), others).select(
                cell(F.col("_own"), F.col("_other")).cast("long").alias("cell"), key, "grams").repartition(parts, "cell")

        pairs = dealt(asked, "term", n_terms, n_docs, lambda own, other: own * n_docs + other).groupBy("cell").cogroup(
            dealt(named, "_id", n_docs, n_terms, lambda own, other: other * n_docs + own).groupBy("cell"))
        best = pairs.applyInArrow(make_matcher(threshold, k), "term string, _id string, score double")
        w = Window.partitionBy("term").orderBy(F.col("score").desc(), "_id")
        result = best.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")
        return result.checkpoint(eager=True)
    finally:
        named.unpersist()
        asked.unpersist()
