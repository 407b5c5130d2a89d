"""Corpus-wide lookups of window keys, shuffled as packed sorted arrays instead of rows.

Documents are dealt into blocks of bounded size. A block sends each of its distinct keys
once, sorted, cut into key ranges (buckets) and compressed; a bucket combines the values
that all blocks hold for a key and answers every block in the order of its keys. A key that
fills a third of the corpus therefore reaches its bucket as one entry per block, and a key
costs a few bytes of shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.components import small_batches

BLOCK_BYTES = 8 << 20
PACKED = "block long, bucket long, level int, keys binary, held binary"
ANSWER = "block long, bucket long, level int, answer binary"


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers; equal bytes of all values stand together, which packs small numbers well."""
    planes = values.view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(blob: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def in_blocks(docs: DataFrame, doc_id: str, text: str, block_bytes: int = BLOCK_BYTES,
              carry: list[str] | None = None) -> tuple[DataFrame, int]:
    """The documents as (block, doc_id, data), and the number of blocks; `carry` adds these columns as `row`.

    Blocks hold about `block_bytes` of text. A document's block follows from its id and text,
    so a recomputed task deals it out as before, and copies of one text are spread.
    """
    small_batches(docs.sparkSession)
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data"),
                        *([F.struct(*carry).alias("row")] if carry else []))
    total = plain.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    blocks = total // block_bytes + 1
    return plain.select(F.pmod(F.xxhash64("doc_id", "data"), F.lit(blocks)).alias("block"), "*"), blocks


def even_edges(buckets: int) -> np.ndarray:
    """Bounds that split uniformly spread keys into so many buckets."""
    return np.array([i * 2**64 // buckets for i in range(1, buckets)], np.uint64)


def sent(block: int, level: int, keys: np.ndarray, held: np.ndarray, edges: np.ndarray) -> pa.Table:
    """A block's distinct sorted keys and the value it holds for each, as one row per bucket."""
    cuts = [0, *np.searchsorted(keys, edges), len(keys)]
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    return pa.table({
        "block": pa.array([block] * len(rows), pa.int64()),
        "bucket": pa.array([i for i, _, _ in rows], pa.int64()),
        "level": pa.array([level] * len(rows), pa.int32()),
        "keys": pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
        "held": pa.array([pack(held[a:b].astype(np.int64)) for _, a, b in rows], pa.binary()),
    })


def in_groups(keys: np.ndarray, rest: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and where in it each distinct one begins; with `rest`, the pairs (key, rest)."""
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order]) != 0
    if rest is not None and (~new & (np.diff(rest[order]) != 0)).any():  # so rare that other keys need no second sort
        order = np.lexsort((rest, keys))
        new = (np.diff(keys[order]) != 0) | (np.diff(rest[order]) != 0)
    return order, np.flatnonzero(np.concatenate([[True], new])[: len(keys)])


def combined(packed: DataFrame, how: Callable, rest_bits: int = 0) -> DataFrame:
    """Answer every block with the combination (np.add, np.minimum) of all blocks' values for its keys.

    With `rest_bits`, so many low bits of each value sent belong to its key.
    """

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        held = np.concatenate([unpack(v) for v in table["held"].to_pylist()])
        ends = np.cumsum([len(k) for k in keys])[:-1]
        keys = np.concatenate(keys)
        order, first = in_groups(keys, held & ((1 << rest_bits) - 1) if rest_bits else None)
        held >>= rest_bits
        total = how.reduceat(held[order], first)
        held[order] = np.repeat(total, np.diff(np.append(first, len(keys))))
        return pa.table({
            "block": table["block"], "bucket": table["bucket"], "level": table["level"],
            "answer": pa.array([pack(part) for part in np.split(held, ends)], pa.binary()),
        })

    return packed.groupBy("bucket").applyInArrow(answer, ANSWER)


def answers(table: pa.Table, level: int) -> np.ndarray:
    """A block's answers of one level, in the order of the keys it sent."""
    rows = sorted((b, a) for b, l, a in zip(*(table[c].to_pylist() for c in ("bucket", "level", "answer")), strict=True) if l == level)
    return np.concatenate([np.empty(0, np.int64), *(unpack(a) for _, a in rows)])
