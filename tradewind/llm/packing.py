"""Pack tokenised documents into training sequences with sum-of-squares bin packing.

Partly filled sequences are known by their fill level, and a level array counts them. Each
document goes, as it comes, to the level that leaves the least sum of squared counts, which
keeps any one gap from piling up. Every partition packs its own documents, without a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.llm.components import small_batches
from tradewind.llm.pieces import PieceStore, batches

RESULT = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
BATCH_ROWS = 200  # pieces handed back at once, of up to 16 KB each
ENCODED_AT_ONCE = 1000  # pieces; the tokeniser's result for one takes about a KB until its ids are read

Piece = tuple  # (doc_id, start in the document, ids, tokens of the document)


class SumOfSquares:
    """Open sequences by fill level; `add` returns a sequence once it is full."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def add(self, piece: Piece) -> list[Piece] | None:
        size = len(piece[2])
        levels = np.concatenate([[0], np.flatnonzero(self.counts[1 : self.capacity - size + 1]) + 1])
        # Moving a sequence from level h to h + size changes the sum of squares by twice
        # counts[h + size] - counts[h] + 1; a new sequence leaves no level, a full one enters none.
        change = 2 * self.counts[levels + size] + 1 - np.where(levels > 0, 2 * self.counts[levels] - 1, 0)
        change[levels + size == self.capacity] -= 1
        level = int(levels[len(levels) - 1 - np.argmin(change[::-1])])
        sequence = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        sequence.append(piece)
        if level + size == self.capacity:
            return sequence
        self.counts[level + size] += 1
        self.open[level + size].append(sequence)
        return None

    def rest(self) -> list[list[Piece]]:
        """All sequences still open, the fullest first."""
        return [sequence for level in reversed(self.open) for sequence in level]


def closed(sequences: list[list[Piece]], capacity: int) -> Iterator[list[Piece]]:
    """The fullest sequences, filled up with the pieces of the others, cut to fit the gaps.

    As many stay as the ids can fill, so only about the sum of their gaps is moved. What is
    left over goes end to end into sequences whose length is a power of two.
    """
    held = [sum(len(p[2]) for p in sequence) for sequence in sequences]
    full, over = divmod(sum(held), capacity)
    gaps = [(sequence, capacity - n) for sequence, n in zip(sequences[:full], held, strict=False)]
    room = iter(gaps + [([], 1 << b) for b in reversed(range(capacity.bit_length())) if over >> b & 1])
    sequence, left = next(room, ([], 0))
    for doc, start, ids, tokens in chain.from_iterable(sequences[full:]):
        while len(ids):
            sequence.append((doc, start, ids[:left], tokens))
            start, ids, left = start + len(sequence[-1][2]), ids[left:], left - len(sequence[-1][2])
            if not left:
                yield sequence
                sequence, left = next(room, ([], 0))


def packed(documents: Iterator[tuple[int, np.ndarray]], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of pieces that hold every id of the documents (id, token ids) once."""
    bins = SumOfSquares(capacity)
    for doc, ids in documents:
        for start in range(0, len(ids), capacity):
            if sequence := bins.add((doc, start, ids[start : start + capacity], len(ids))):
                yield sequence
    yield from closed(bins.rest(), capacity)


def _pieces(text: str) -> list[bytes]:
    """The text cut at blanks and line ends, with A-Z lower-cased as the tokeniser does, but for texts that may hold special tokens."""
    data = text.encode()
    return (data if b"<|" in data else data.lower()).replace(b"\n", b" ").split(b" ")


@cache
def _loaded(name: str) -> PieceStore:
    """One tokeniser and store of pieces per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(name))

    def encode(pieces: list[bytes]) -> list[np.ndarray]:
        parts = (pieces[i : i + ENCODED_AT_ONCE] for i in range(0, len(pieces), ENCODED_AT_ONCE))
        return [np.array(e.ids, np.uint32) for part in parts
                for e in tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False)]

    return PieceStore(encode)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all rows into sequences of at most `capacity` token ids, each document closed by `end_id`.

    Documents longer than a sequence fill whole ones first. Of the sequences still open at the
    end of a partition the least filled are taken apart to fill up the others, with a remainder
    in sequences whose length is a power of two, so nothing needs padding. Returns per piece: doc_id, start (ids of its document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the
    sequence. A NULL text is empty and gives `end_id` alone; repeated rows are packed again.

    The tokeniser must lower-case texts and never merge across white space.
    """
    small_batches(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]

    def pack(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
        store, end = _loaded(name), np.array([end_id], np.uint32)

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in table:
                doc_ids = iter(batch["doc_id"].to_pylist())
                for part in batches(t or "" for t in batch["text"].to_pylist()):
                    for ids in store.ids(map(_pieces, part)):
                        yield next(doc_ids), np.concatenate([ids, end])

        rows, number = [], TaskContext.get().partitionId() << 33
        for sequence in packed(documents(), capacity):
            offset = 0
            for doc, start, ids, tokens in sequence:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), tokens, number, offset))
                offset += len(ids)
            number += 1
            if len(rows) >= BATCH_ROWS:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, RESULT)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
