"""Count the subword tokens of whole texts without encoding every word again.

No token of the vocabulary runs on over a blank, so a text's count is the sum over its pieces,
each a word with the blanks before it. The counts of the corpus' most frequent pieces are
broadcast in a small table; workers encode the rest and remember them. No piece is shuffled.
"""

from __future__ import annotations

import re

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FREQUENT = 10_000  # pieces in the broadcast table, at most
TRACKED = 16_384  # pieces that a frequency sketch follows
LONGEST = 32  # characters of a piece that is worth remembering
MOST_REMEMBERED = 1_000_000  # pieces per worker; beyond that its store starts anew
BLANK = "▁"  # how the vocabulary writes a blank; in a text it means the same
PIECE = re.compile(f"[ {BLANK}]*[^ {BLANK}]+|[ {BLANK}]+")


class PieceCounts(dict):
    """Token counts by piece; one that is not held is encoded when it is asked for."""

    def __init__(self, model_file: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def __missing__(self, piece: str) -> int:
        # The library puts one blank before what it encodes, so the piece's own first one is left out.
        count = len(self.model.encode(piece[1:])) if len(piece) > 1 else 1
        if len(piece) <= LONGEST:
            self[piece] = count
        return count

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, PIECE.findall(" " + text))) if text else 0


def check_model(model: sentencepiece.SentencePieceProcessor) -> None:
    """Raise for a vocabulary that joins words, or that rewrites texts before it encodes them."""
    joins = next((p for p in map(model.id_to_piece, range(model.get_piece_size())) if BLANK in p.lstrip(BLANK)), None)
    if joins or model.normalize("ﬁ  A ") != f"{BLANK}ﬁ{BLANK}{BLANK}A{BLANK}":
        raise ValueError(f"texts can't be counted word by word with this vocabulary: {joins or 'it rewrites them'}")


def frequent_words(docs: DataFrame, text: str = "text", most: int = FREQUENT) -> list[str]:
    """The words most frequent over all documents, estimated.

    Every task keeps a sketch of fixed size; sketches are merged in groups, then the groups.
    """
    words = docs.select(F.explode(F.split(text, " ")).alias("word")).where(F.length("word").between(1, LONGEST - 1))
    sketches = words.groupBy(F.pmod(F.spark_partition_id(), F.lit(1024)).alias("group")).agg(
        F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED}), {most})").alias("top"))
    return [r["item"] for r in merged.select(F.inline("top")).collect() if BLANK not in r["item"]]


_stores: dict[str, PieceCounts] = {}


def _store(name: str, table: Broadcast) -> PieceCounts:
    """This worker's store for a vocabulary; it begins with the broadcast table, also after it grew too large."""
    store = _stores.get(name)
    if store is None or len(store) > MOST_REMEMBERED:
        _stores[name] = store = PieceCounts(SparkFiles.get(name))
        words, found = table.value
        store.update(zip((" " + w for w in words.split(" ")), found, strict=False))
    return store


def count_tokens(spark: SparkSession, docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: doc_id, n_bytes (of the text in UTF-8) and n_tokens.

    Counts are those of the sentencepiece library for the whole text, without begin and end
    tokens; strings such as `<s>` are ordinary text. A NULL text counts as empty, with no token.
    """
    counts = PieceCounts(model_file)
    check_model(counts.model)
    spark.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]
    words = frequent_words(docs, text)
    table = spark.sparkContext.broadcast((" ".join(words), bytes(counts[" " + w] for w in words)))

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        store = _store(name, table)
        return pa.array([store.of(t.as_py() or "") for t in texts], pa.int64())

    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(whole).cast("long").alias("n_bytes"), tokens(whole).alias("n_tokens"))
