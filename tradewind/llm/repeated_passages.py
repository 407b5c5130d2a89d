"""Cut benchmark-sized word passages that an earlier document already has.

Level-wise doubling: windows of 7 words are counted over the whole corpus first, and only
where two of them that repeat cover a window of 13 words is that window itself looked up.
Each level at most doubles the window, and its candidates are those the level below left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradewind.llm.packed_keys import BLOCK_BYTES, PACKED, answers, combined, even_edges, in_blocks, sent
from tradewind.llm.windows import covered, window_hashes, words

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def level_lengths(window: int, least: int = 5) -> list[int]:
    """Window lengths from the shortest counted one up to `window`, each at most twice the last."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= least:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _keys(hashes: list[np.ndarray], lengths: list[int], known: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Each document's candidate starts at the level after those known, and the candidates' hashes.

    known: for each level done, whether its distinct sorted keys repeat. A window stays a
    candidate if the two shorter windows at its start and its end both repeat.
    """
    starts = [np.arange(max(0, len(h) - lengths[0] + 1)) for h in hashes]
    found = [window_hashes(h, lengths[0]) for h in hashes]
    for level, repeats in enumerate(known):
        keys = np.unique(np.concatenate([np.empty(0, np.uint64), *found]))
        step = lengths[level + 1] - lengths[level]
        for i, h in enumerate(hashes):
            again = np.zeros(len(h) + 1, bool)
            again[starts[i][repeats[np.searchsorted(keys, found[i])]]] = True
            n = max(0, len(h) - lengths[level + 1] + 1)
            starts[i] = np.flatnonzero(again[:n] & again[step : step + n])
            found[i] = window_hashes(h, lengths[level + 1])[starts[i]]
    return starts, np.concatenate([np.empty(0, np.uint64), *found])


def drop_repeated_passages(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text",
                           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove each word of a `window`-word passage that also starts in a document with a smaller id.

    Words are runs of bytes other than ASCII white space. Passages are judged on the input.
    Returns per input row: doc_id, n_words, n_removed, kept_sha256 and kept_text (the words
    left, joined by one space). A NULL text has no words; a NULL id counts as larger than all
    others; rows that share an id never remove each other's words.
    """
    blocks, n = in_blocks(docs, doc_id, text, block_bytes)
    lengths, edges = level_lengths(window), even_edges(n)
    last = len(lengths) - 1
    none = np.iinfo(np.int64).max

    def read(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
        return table["doc_id"].fill_null(none).to_numpy(), table["data"].to_pylist()

    def send(block: int, ids: np.ndarray, texts: list[bytes], known: list[np.ndarray]) -> pa.Table:
        starts, found = _keys([words(t)[2] for t in texts], lengths, known)
        if len(known) < last:
            keys, held = np.unique(found, return_counts=True)
        else:
            keys, at = np.unique(found, return_inverse=True)
            held = np.full(len(keys), none)
            np.minimum.at(held, at, np.repeat(ids, [len(s) for s in starts]))
        return sent(block, len(known), keys, held, edges)

    def repeats(table: pa.Table, levels: int) -> list[np.ndarray]:
        return [answers(table, level) > 1 for level in range(levels)]

    def first_level(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return send(key[0].as_py(), *read(table), [])

    def next_level(level: int):
        def emit(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table) -> pa.Table:
            return send(key[0].as_py(), *read(table), repeats(told, level))

        return emit

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table) -> pa.Table:
        ids, texts = read(table)
        found = [words(t) for t in texts]
        starts, hashes = _keys([w[2] for w in found], lengths, repeats(told, last))
        keys, at = np.unique(hashes, return_inverse=True)
        owner = answers(told, last)[at] if len(keys) else np.empty(0, np.int64)
        ends = np.cumsum([len(s) for s in starts])[:-1]
        rows = []
        for i, data, (a, b, h), s, o in zip(ids, texts, found, starts, np.split(owner, ends), strict=True):
            gone = covered(s[o < i], window, len(h))
            kept = b" ".join([data[x:y] for x, y in zip(a[~gone].tolist(), b[~gone].tolist(), strict=True)])
            rows.append((len(h), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
        n_words, removed, digest, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
        return pa.table({
            "doc_id": table["doc_id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "kept_sha256": pa.array(digest, pa.string()), "kept_text": pa.array(kept, pa.string()),
        })

    told = combined(blocks.groupBy("block").applyInArrow(first_level, PACKED), np.add if last else np.minimum)
    for level in range(1, last + 1):
        packed = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(next_level(level), PACKED)
        told = told.unionByName(combined(packed, np.add if level < last else np.minimum))
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(cut, RESULT)
