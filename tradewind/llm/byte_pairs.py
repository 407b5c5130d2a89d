"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

The leaves of a piece's tree are its byte positions, each with the rank of the pair that
begins there; the root is the leftmost pair of least rank. A merge changes the pairs of the
merged token and its live neighbours only, so it updates three leaves and their ancestors.
Trees of one size are kept side by side in arrays and take their merges together.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.pieces import PieceStore, batches, gathered

# How texts are cut before merging: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.iinfo(np.int64).max
TREE_BYTES = 1 << 15  # merged side by side; few enough for the arrays to stay in a core's cache
SHIFT = 32  # a node holds rank << SHIFT | position


class BytePairs:
    """A vocabulary of token bytes and their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:i]] << SHIFT) + ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << SHIFT) + right
        at = np.searchsorted(self.pairs, pair).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_PAIR >> SHIFT)

    def merge(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """The ids of pieces of at most `width` bytes, a power of two."""
        count, size = len(pieces), np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        ids = self.byte_ids[data]
        place = np.arange(width)
        after = np.tile(place + 1, (count, 1))  # next live position; from the piece's size on there is none
        before = np.tile(place - 1, (count, 1))
        live = place < size[:, None]
        tree = np.full((count, 2 * width), NO_PAIR)
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        paired = live[:, 1:] & (ranks != NO_PAIR >> SHIFT)
        tree[:, width : 2 * width - 1][paired] = ((ranks << SHIFT) + place[:-1])[paired]
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        ids, live, tree = ids.ravel(), live.ravel(), tree.ravel()
        after, before = after.ravel(), before.ravel()

        def update(rows: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
            root, node = rows * (2 * width), at + width
            tree[root + node] = value
            while node[0] > 1:
                node = node >> 1
                pair = root + 2 * node
                tree[root + node] = np.minimum(tree[pair], tree[pair + 1])

        def ranked(rows: np.ndarray, at: np.ndarray, exists: np.ndarray) -> np.ndarray:
            """The leaf value of the pair that begins at each position, if there is one."""
            left = rows * width + at
            rank = self.pair_ranks(ids[left], ids[np.where(exists, rows * width + after[left], left)])
            return np.where(exists & (rank != NO_PAIR >> SHIFT), (rank << SHIFT) + at, NO_PAIR)

        rows = np.arange(count)
        while len(rows := rows[tree[rows * (2 * width) + 1] != NO_PAIR]):
            least, start = tree[rows * (2 * width) + 1], rows * width
            at = least & ((1 << SHIFT) - 1)
            gone = after[start + at]
            following = after[start + gone]
            ids[start + at] = least >> SHIFT
            live[start + gone] = False
            after[start + at] = following
            has_next = following < size[rows]
            before[(start + following)[has_next]] = at[has_next]
            update(rows, gone, NO_PAIR)
            update(rows, at, ranked(rows, at, has_next))
            has_last = before[start + at] >= 0
            if has_last.any():
                left, last = rows[has_last], before[start + at][has_last]
                update(left, last, ranked(left, last, np.full(len(left), True)))
        return np.split(ids[live], np.cumsum(size)[:-1] - np.cumsum(size - live.reshape(count, width).sum(axis=1))[:-1])

    def encode(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each piece: its own rank if the whole piece is a token, else its merges."""
        found: dict[int, np.ndarray] = {}
        by_width: dict[int, list[tuple[int, bytes]]] = {}
        for i, piece in enumerate(pieces):
            data = piece.encode()
            if data in self.ranks:
                found[i] = np.array([self.ranks[data]])
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append((i, data))
        for width, group in by_width.items():
            step = max(1, TREE_BYTES // width)
            for part in (group[i : i + step] for i in range(0, len(group), step)):
                found.update(zip((i for i, _ in part), self.merge([d for _, d in part], width), strict=True))
        return [found[i] for i in range(len(pieces))]

    def decode(self, ids: np.ndarray) -> bytes:
        return gathered(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _loaded(name: str) -> tuple[BytePairs, PieceStore]:
    """One vocabulary and store of pieces per worker process."""
    pairs = BytePairs(read_ranks(SparkFiles.get(name)))
    return pairs, PieceStore(pairs.encode)


def codec(spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
    """(encode, decode) as column functions for the vocabulary in `rank_file`, sent to all workers.

    encode: text to ids, packed as little-endian unsigned 32-bit integers; special tokens in a
    text are ordinary text, and NULL counts as empty. decode: such ids back to the text's bytes.
    """
    spark.sparkContext.addFile(rank_file)
    name = rank_file.rsplit("/", 1)[-1]

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        split, store = regex.compile(pattern), _loaded(name)[1]
        rows = (t.as_py() or "" for t in texts)
        return pa.array([ids.astype("<u4").tobytes() for part in batches(rows)
                         for ids in store.ids(split.findall(t) for t in part)], pa.binary())

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        pairs = _loaded(name)[0]
        return pa.array([pairs.decode(np.frombuffer(x.as_py() or b"", "<u4").astype(np.int64)) for x in ids], pa.binary())

    def encode(text: Column) -> Column:
        return encoded(text)

    def decode(ids: Column) -> Column:
        return decoded(ids)

    return encode, decode
