"""Score documents by the n-gram counts of the rest of the corpus, with stupid backoff.

Count tables of all n-grams up to `order` words are partitioned by n-gram hash; each block of
documents is joined to the counts of its own n-grams, and scores are summed per document.
A document's own occurrences are taken off first, since a text always agrees with itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradewind.llm.packed_keys import BLOCK_BYTES, PACKED, answers, combined, even_edges, in_blocks, sent
from tradewind.llm.windows import window_hashes, words

RESULT = "doc_id long, n_words long, log_score double, mean_log_score double"
DROPPED_BITS = np.uint64(16)  # n-grams are told apart by the other 48 bits of their hash
ALL_WORDS = np.zeros(1, np.uint64)  # the key under which the corpus size is counted


def _grams(table: pa.Table, order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Per n-gram length, the n-grams' hashes and last words' positions; and each word's document."""
    hashes = [words(t, fold_case=True)[2] for t in table["data"].to_pylist()]
    owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    run = np.concatenate([np.empty(0, np.uint64), *hashes])
    grams, ends = [], []
    for n in range(1, order + 1):
        whole = np.flatnonzero(owner[n - 1 :] == owner[: len(owner) - n + 1]) if len(owner) >= n else np.empty(0, np.int64)
        grams.append(window_hashes(run, n)[whole] >> DROPPED_BITS)
        ends.append(whole + n - 1)
    return grams, ends, owner


def backoff_scores(docs: DataFrame, order: int = 3, backoff: float = 0.4, doc_id: str = "doc_id", text: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Natural-log stupid-backoff score of every document against all other rows.

    A word scores count(n-gram) / count(its context) at the longest n-gram that other rows
    have, times `backoff` for each length given up; a word that no other row has counts as
    seen once. Words are runs of bytes other than ASCII white space, with A-Z as a-z.
    Returns per input row: doc_id, n_words, log_score (sum over words; 0 without words) and
    mean_log_score (NULL without words). A NULL text has no words; a repeated row counts as
    another document, so its copy supports it.
    """
    blocks, n = in_blocks(docs, doc_id, text, block_bytes)
    edges = even_edges(n) >> DROPPED_BITS

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        grams, _, owner = _grams(table, order)
        keys, held = np.unique(np.concatenate(grams), return_counts=True)
        return sent(key[0].as_py(), 0, np.concatenate([ALL_WORDS, keys]), np.concatenate([[len(owner)], held]), edges)

    def score(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table) -> pa.Table:
        grams, ends, owner = _grams(table, order)
        corpus, totals = np.split(answers(told, 0), [1])
        size = np.bincount(owner, minlength=len(table))
        keys, docs_of = np.concatenate(grams), np.concatenate([owner[e] for e in ends])
        by_key = np.argsort(keys, kind="stable")  # and by document within a key
        new_key = np.diff(keys[by_key], prepend=ALL_WORDS) != 0
        new_run = np.flatnonzero(new_key | (np.diff(docs_of[by_key], prepend=-1) != 0))
        own = np.diff(np.append(new_run, len(keys)))
        others = np.empty(len(keys), np.int64)
        others[by_key] = np.repeat(totals[np.cumsum(new_key)[new_run] - 1] - own, own)
        counts = np.split(others, np.cumsum([len(g) for g in grams])[:-1])

        context = (corpus - size)[owner].clip(1)
        longest = np.ones(len(owner), np.int64)
        chance = 1 / context
        for length, (seen, last) in enumerate(zip(counts, ends, strict=True), 1):
            at = last[seen > 0]
            chance[at] = seen[seen > 0] / context[at]
            longest[at] = length
            context = np.ones(len(owner) + 1, np.int64)  # of the next length: the n-gram that ends one word earlier
            context[last + 1] = seen
        possible = np.minimum(np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + 1, order)
        logs = np.log(chance) + np.log(backoff) * (possible - longest)
        total = np.bincount(owner, logs, minlength=len(table))
        mean = pa.array(total / size.clip(1), pa.float64(), mask=size == 0)
        return pa.table({"doc_id": table["doc_id"], "n_words": size, "log_score": total, "mean_log_score": mean})

    told = combined(blocks.groupBy("block").applyInArrow(count, PACKED), np.add)
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(score, RESULT)
