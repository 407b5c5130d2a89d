"""Rank all documents for many text queries, over an index stratified by document length.

A term counts for less in a longer document. Documents whose length normaliser is equal form a
stratum, so there a term's impact follows from how often it occurs alone, and is computed once
per frequency. A stratum's postings stand in the order of that frequency; their last ones bound
what any of its documents can score. Each query visits the strata with the highest bounds first,
then only those that could still improve its result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.llm.components import kept
from tradewind.llm.pieces import gathered
from tradewind.llm.windows import IS_SIGN, words

QUERY_BYTES = 1 << 20  # of query texts answered together; more are answered in several passes
BLOCK_DOCUMENTS = 20_000  # of a stratum in one task; a larger stratum is split
FIRST_VISITS = 16  # blocks that each query visits before it leaves any out
LENGTH_SHARE = 50  # per cent of a normaliser that depend on the length
INDEX = "m long, shard long, ids array<long>, terms binary, starts binary, places binary, impacts binary, bounds array<long>"
FOUND = "item int, item_id long, doc_id long, score long"


def terms_of(text: bytes) -> np.ndarray:
    """Hashes of a text's terms, repeats included: runs of letters, digits and non-ASCII signs, with A-Z as a-z."""
    return words(text, fold_case=True, breaks=IS_SIGN)[2]


@dataclass
class Queries:
    """Items and their distinct terms: item i asks for terms[starts[i] : starts[i + 1]], numbers in `asked`."""

    items: list[int | None]
    asked: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    weights: np.ndarray | None = None


def read_queries(queries: DataFrame, item_id: str, text: str) -> Queries:
    """The queries that have a term; only the hashes of their terms reach the driver."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(terms_of(t)).tobytes() for t in batch["data"].to_pylist()]
            yield pa.record_batch([batch["item_id"], pa.array(found, pa.binary())], ["item_id", "terms"])

    rows = (queries.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).cast("binary").alias("data")).dropna(subset=["data"])
            .mapInArrow(read, "item_id long, terms binary").where(F.octet_length("terms") > 0).collect())
    each = [np.frombuffer(r["terms"], np.uint64) for r in rows]
    asked, terms = np.unique(np.concatenate([np.empty(0, np.uint64), *each]), return_inverse=True)
    return Queries([r["item_id"] for r in rows], asked, terms, np.cumsum([0, *map(len, each)]))


def count_terms(docs: DataFrame, asked: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """(doc_id, n, terms, times): every document with terms, how many it has, and how often each one asked for."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for t in batch["data"]:
                found = terms_of(t.as_py())
                at = np.searchsorted(asked, found).clip(max=len(asked) - 1)
                each, often = np.unique(at[asked[at] == found], return_counts=True)
                sizes.append(len(found))
                terms.append(each)
                times.append(often)
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int64())),
                                   pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "times"])

    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("data")).dropna(subset=["data"])
    return plain.mapInArrow(count, "doc_id long, n long, terms array<long>, times array<long>").where("n > 0")


def build_index(counted: DataFrame, queries: Queries, documents: int, length: int) -> DataFrame:
    """One row per block of a stratum: its postings by term and frequency, and the bound of every query's scores."""

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        m = key[0].as_py()
        terms, times = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]) for name in ("terms", "times"))
        places = np.repeat(np.arange(len(table)), table["terms"].combine_chunks().value_lengths().to_numpy())
        order = np.lexsort((times, terms))
        frequencies, kind = np.unique(times[order], return_inverse=True)
        impacts = ((10**9 * frequencies) // (1000 * frequencies + 20 * m))[kind]
        present, starts = np.unique(terms[order], return_index=True)
        starts = np.append(starts, len(terms))
        most = np.zeros(len(queries.asked), np.int64)
        most[present] = impacts[starts[1:] - 1]
        bounds = np.add.reduceat(queries.weights * most[queries.terms], queries.starts[:-1])
        row = {"m": m, "shard": key[1].as_py(), "ids": table["doc_id"].to_pylist(), "terms": present.tobytes(), "starts": starts.tobytes(),
               "places": places[order].astype(np.int32).tobytes(), "impacts": impacts.astype(np.int32).tobytes(), "bounds": bounds}
        return pa.Table.from_pylist([row], pa.schema([("m", pa.int64()), ("shard", pa.int64()), ("ids", pa.list_(pa.int64())), *(
            (c, pa.binary()) for c in ("terms", "starts", "places", "impacts")), ("bounds", pa.list_(pa.int64()))]))

    stratum = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {documents}L) div {length}L")
    placed = counted.where(F.size("terms") > 0).select("doc_id", "terms", "times", stratum.alias("m"), F.monotonically_increasing_id().alias("place"))
    sizes = placed.groupBy("m").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("shards"))
    dealt = placed.join(sizes, "m").select("m", F.expr("place % shards").alias("shard"), "doc_id", "terms", "times")
    return kept(_spread(dealt).groupBy("m", "shard").applyInArrow(build, INDEX))


def _spread(blocks: DataFrame) -> DataFrame:
    """Blocks over as many tasks as a shuffle has; they are few bytes for the work they take, so Spark would merge them."""
    return blocks.repartition(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), "m", "shard")


def visit(index: DataFrame, visits: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The best k documents of each block for the queries that visit it (item, m, shard), above the query's `floor`."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                terms, starts = (np.frombuffer(row[c], np.int64) for c in ("terms", "starts"))
                places, impacts = (np.frombuffer(row[c], np.int32) for c in ("places", "impacts"))
                ids = np.array([-(2**63) if i is None else i for i in row["ids"]], np.int64)
                found = []
                for item, floor in ((v["item"], v["floor"]) for v in row["visitors"]):
                    asked = slice(queries.starts[item], queries.starts[item + 1])
                    at = np.searchsorted(terms, queries.terms[asked]).clip(max=len(terms) - 1)
                    here = terms[at] == queries.terms[asked]
                    first, size = starts[at[here]], np.diff(starts)[at[here]]
                    parts = gathered(impacts, first, size) * np.repeat(queries.weights[asked][here], size)
                    total = np.bincount(gathered(places, first, size), parts, minlength=len(ids))  # whole numbers below 2**53
                    good = np.flatnonzero(total >= max(floor, 1))
                    best = good[np.lexsort((ids[good], -total[good]))[:k]]
                    found += [(item, queries.items[item], row["ids"][b], int(total[b])) for b in best.tolist()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True) if found else [[]] * 4, (
                    pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], ["item", "item_id", "doc_id", "score"])

    visitors = visits.groupBy("m", "shard").agg(F.collect_list(F.struct("item", "floor")).alias("visitors"))
    return _spread(index.drop("bounds")).join(visitors, ["m", "shard"]).drop("m", "shard").mapInArrow(score, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _answer(docs: DataFrame, queries: Queries, k: int, doc_id: str, text: str) -> DataFrame:
    counted = kept(count_terms(docs, queries.asked, doc_id, text))
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(queries.asked), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    queries.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holding.tolist()], np.int64)[queries.terms]
    index = build_index(counted, queries, documents, max(length, 1))

    bounds = kept(index.select("m", "shard", F.posexplode("bounds").alias("item", "bound")).where("bound > 0")
                  .withColumn("visit", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound"), "m", "shard"))))
    first = kept(_ranked(visit(index, bounds.where(F.col("visit") <= FIRST_VISITS).withColumn("floor", F.lit(1)), queries, k), k))
    floors = first.where(F.col("rank") == k).select("item", F.col("score").alias("floor"))
    later = bounds.where(F.col("visit") > FIRST_VISITS).join(floors, "item", "left").withColumn("floor", F.coalesce("floor", F.lit(1)))
    rest = visit(index, later.where("bound >= floor"), queries, k)
    return _ranked(first.drop("rank").unionByName(rest), k).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The k documents that score highest for each query, as (item_id, rank, doc_id, score).

    A document's score sums, over the query's distinct terms, the term's rarity times its
    impact there; documents without any of them are not ranked. Of equal scores the smaller
    doc_id comes first, a NULL one before all. A NULL or empty text has no terms: such a query
    has no result. Repeated documents are ranked, and repeated queries answered, each on its own.
    Terms are told apart by 64-bit hashes. Only terms that are asked for enter the index.
    """
    size = queries.agg(F.coalesce(F.sum(F.octet_length(query_text)), F.lit(0))).first()[0]
    passes, answers = size // QUERY_BYTES + 1, []
    for number in range(passes):
        some = read_queries(queries.where(F.pmod(F.xxhash64(item_id, query_text), F.lit(passes)) == number), item_id, query_text)
        if some.items:
            answers.append(_answer(docs, some, k, doc_id, text))
    if not answers:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = answers[0]
    for more in answers[1:]:
        result = result.unionByName(more)
    return result
