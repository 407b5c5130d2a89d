"""Group near duplicates whose SimHash fingerprints differ in few bits.

A fingerprint is embedded as the bit counts of its sixteen 4-bit segments. The Manhattan
distance of two embeddings never exceeds the number of differing bits, so a range join on the
grid of embeddings finds every link; the candidates' real bit distance is then checked.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.components import components, kept, small_batches

SEGMENTS = range(0, 64, 4)


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """64-bit SimHash of a text's word shingles, repeats included; zero for a text without words.

    Words are runs of bytes other than ASCII white space, with A-Z as a-z. A bit is set if more
    than half of the shingles' XXH64 values have it; a text of fewer words is one shingle.
    """
    digest = partial(xxhash.xxh64_intdigest, seed=seed)

    def of(data: bytes | None) -> int:
        words = (data or b"").lower().split()
        if not words:
            return 0
        runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.fromiter(map(digest, map(b" ".join, runs)), np.uint64)
        set_in = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        return int(np.packbits(2 * set_in > len(hashes)).view(np.int64)[0])

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([of(t.as_py()) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _segment_counts(value: Column) -> Column:
    """The bit count of each 4-bit segment, in that segment's place."""
    first_bits = F.lit(0x1111111111111111)
    return reduce(Column.__add__, (F.shiftrightunsigned(value, i).bitwiseAND(first_bits) for i in range(4)))


def _neighbours(cell: Column) -> Column:
    """The cell and those at Manhattan distance one: a segment's count one lower or higher, within 0 to 4."""
    steps = [F.array(cell)]
    for at in SEGMENTS:
        count = F.shiftrightunsigned(cell, at).bitwiseAND(F.lit(15))
        one = F.shiftleft(F.lit(1).cast("long"), at)
        steps.append(F.when(count > 0, F.array(cell - one)).otherwise(F.array().cast("array<bigint>")))
        steps.append(F.when(count < 4, F.array(cell + one)).otherwise(F.array().cast("array<bigint>")))
    return F.concat(*steps)


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct values of column `print` that differ in at most `max_bits` bits.

    Embeddings at distance d meet in a cell at most ceil(d / 2) steps from each, so every value
    is entered in the cells within that many steps.
    """
    cells = F.array(_segment_counts(F.col("print")))
    for _ in range(-(-max_bits // 2)):
        cells = F.array_distinct(F.flatten(F.transform(cells, _neighbours)))
    entered = prints.select("print", F.explode(cells).alias("cell"))
    other = entered.select(F.col("print").alias("b"), "cell")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return entered.withColumnRenamed("print", "a").join(other, "cell").where(close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's doc_id, fingerprint (16 hex digits) and component_id.

    Rows are linked if their fingerprints differ in at most `max_bits` bits; component_id is
    the least doc_id among all rows reachable over links, the row itself included (NULL ids
    count only where there is no other). A NULL text has no words; texts without words share
    the zero fingerprint and are linked like any others.
    """
    small_batches(docs.sparkSession)
    rows = kept(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("print")))
    prints = kept(rows.groupBy("print").agg(F.min("doc_id").alias("least_id")))
    roots = components(links(prints, max_bits))
    prints = kept(prints.join(roots, prints["print"] == roots["node"], "left")
                  .select("print", "least_id", F.coalesce("root", "print").alias("root")))
    groups = kept(prints.groupBy("root").agg(F.min("least_id").alias("component_id")))
    named = kept(prints.join(groups, "root").select("print", "component_id"))
    return rows.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
