"""Cut every byte string of a given length that also starts anywhere else in the corpus.

The suffixes that can matter are sorted as in a suffix array: splitters sampled from the
corpus range-partition them by their leading bytes, each bucket sorts its own by (leading
bytes, 64-bit digest of the first `length` bytes), and equal neighbours are repeats. Splitters
hold more than the leading bytes, and equal suffixes never lie on two sides of one.

Most suffixes are settled before the sort. Each window of `length` bytes has an anchor, its
least-hashed short gram; equal windows have equal anchors, so a window whose anchor occurs
once in the corpus cannot repeat and is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradewind.llm.packed_keys import BLOCK_BYTES, PACKED, answers, combined, even_edges, in_blocks, in_groups, sent
from tradewind.llm.windows import BYTE_VALUES, SEGMENT, covered, least_in_windows, window_hashes

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
REST_BITS = 16  # of a digest, which its sort key has no room for
SAMPLED_DOCUMENTS = 1000
SAMPLED_SUFFIXES = 100  # of each sampled document


def _parts(data: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """The text in overlapping parts that share no window start, each with its offset."""
    whole = np.frombuffer(data, np.uint8)
    for start in range(0, len(whole) - length + 1, SEGMENT):
        yield start, whole[start : start + SEGMENT + length - 1]


def _sort_keys(part: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix with `length` bytes: its two leading bytes, then 48 bits of those bytes' digest; and the digest's other bits."""
    lead = part[: len(part) - length + 1].astype(np.uint64) << np.uint64(56)
    lead |= part[1 : len(part) - length + 2].astype(np.uint64) << np.uint64(48)
    digest = window_hashes(BYTE_VALUES[part], length)
    return lead | (digest >> np.uint64(REST_BITS)), digest.astype(np.uint16)


def _whole_characters(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The marked bytes and all others of the same UTF-8 characters."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    starts = starts if len(starts) and starts[0] == 0 else np.append(0, starts)
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(np.append(starts, len(data))))


def _anchors(part: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchors in text order, and how many consecutive window starts share each."""
    grams = window_hashes(BYTE_VALUES[part], gram)
    least = least_in_windows(grams, length - gram + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return grams[least[first]], np.diff(np.append(first, len(least)))


def _splitters(blocks: DataFrame, buckets: int, length: int) -> np.ndarray:
    """Bounds between buckets: quantiles of the sort keys of suffixes sampled from about SAMPLED_DOCUMENTS texts."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.empty(0, np.uint64)]
            for data in batch["data"].to_pylist():
                for _, part in _parts(data, length):
                    found, _ = _sort_keys(part, length)
                    keys.append(found[:: len(found) // SAMPLED_SUFFIXES + 1])
            yield pa.record_batch({"key": np.concatenate(keys).view(np.int64)})

    share = min(1.0, SAMPLED_DOCUMENTS / max(1, blocks.count()))
    rows = blocks.sample(share, seed=17).select("data").mapInArrow(sample, "key long").toPandas()
    keys = np.sort(rows["key"].to_numpy(np.int64).view(np.uint64))
    return keys[[i * len(keys) // buckets for i in range(1, buckets)]] if len(keys) else even_edges(buckets)


def drop_repeated_substrings(docs: DataFrame, length: int = 200, gram: int = 64, doc_id: str = "doc_id",
                             text: str = "text", block_bytes: int = BLOCK_BYTES, carry: list[str] | None = None,
                             whole_characters: bool = False) -> DataFrame:
    """Remove each UTF-8 byte covered by a `length`-byte string that also starts anywhere else.

    The other start may lie in the same document and may overlap; strings never cross
    documents and are judged on the input. Returns per input row: doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256 and kept (the bytes left, which may begin or
    end inside a character), and with `carry` these input columns as the struct `row`.
    With `whole_characters`, kept also lacks the other bytes of characters cut in two.
    A NULL text counts as empty; repeated rows are copies of each other.
    """
    blocks, n = in_blocks(docs, doc_id, text, block_bytes, carry)
    edges = _splitters(blocks, n, length)
    schema = f"{RESULT}, row {blocks.schema['row'].dataType.simpleString()}" if carry else RESULT
    nothing = np.empty(0, np.uint64)

    def send_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = [_anchors(part, length, gram)[0] for data in table["data"].to_pylist() for _, part in _parts(data, length)]
        return sent(key[0].as_py(), 0, *np.unique(np.concatenate([nothing, *found]), return_counts=True), even_edges(n))

    def candidates(table: pa.Table, told: pa.Table) -> tuple[list[tuple[int, np.ndarray]], np.ndarray, np.ndarray]:
        """(row, starts) of the windows whose anchor repeats, their sort keys and the other bits of their digests."""
        parts = [(i, at, part) for i, data in enumerate(table["data"].to_pylist()) for at, part in _parts(data, length)]
        anchors = [_anchors(part, length, gram) for _, _, part in parts]
        keys, repeats = np.unique(np.concatenate([nothing, *(a for a, _ in anchors)])), answers(told, 0) > 1
        starts, found, rest = [], [nothing], [np.empty(0, np.uint16)]
        for (i, at, part), (hashes, shared_by) in zip(parts, anchors, strict=True):
            again = repeats[np.searchsorted(keys, hashes)]
            if again.any():
                inside = np.flatnonzero(np.repeat(again, shared_by))
                starts.append((i, inside + at))
                for kept, all_ in zip((found, rest), _sort_keys(part, length), strict=True):
                    kept.append(all_[inside])
        return starts, np.concatenate(found), np.concatenate(rest)

    def send_suffixes(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table) -> pa.Table:
        _, found, rest = candidates(table, told)
        order, first = in_groups(found, rest)
        counts = np.diff(np.append(first, len(found)))
        return sent(key[0].as_py(), 1, found[order[first]], counts << REST_BITS | rest[order[first]], edges)

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table) -> pa.Table:
        starts, found, rest = candidates(table, told)
        order, first = in_groups(found, rest)
        repeats = np.empty(len(found), bool)
        repeats[order] = np.repeat(answers(told, 1) > 1, np.diff(np.append(first, len(found))))
        again = np.split(repeats, np.cumsum([len(s) for _, s in starts])[:-1])
        repeated: dict[int, list[np.ndarray]] = {}
        for (i, s), flags in zip(starts, again, strict=False):
            repeated.setdefault(i, []).append(s[flags])
        rows = []
        for i, data in enumerate(table["data"].to_pylist()):
            size, removed, spans = len(data), 0, 0
            if i in repeated:
                gone = covered(np.concatenate(repeated[i]), length, len(data))
                removed, spans = int(gone.sum()), int(np.diff(gone, prepend=False).sum() + gone[-1]) // 2
                values = np.frombuffer(data, np.uint8)
                data = values[~(_whole_characters(gone, values) if whole_characters else gone)].tobytes()
            rows.append((size, removed, spans, hashlib.sha256(data).hexdigest(), data))
        size, removed, spans, digest, kept = zip(*rows, strict=True) if rows else ((),) * 5
        return pa.table({
            "doc_id": table["doc_id"], "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digest, pa.string()),
            "kept": pa.array(kept, pa.binary()), **({"row": table["row"]} if carry else {}),
        })

    told = combined(blocks.groupBy("block").applyInArrow(send_anchors, PACKED), np.add)
    suffixes = blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(send_suffixes, PACKED)
    told = told.unionByName(combined(suffixes, np.add, REST_BITS))
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(cut, schema)
