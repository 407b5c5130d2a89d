"""Passage and substring removal against brute force over small made-up texts."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tradewind.llm.repeated_passages import drop_repeated_passages, level_lengths
from tradewind.llm.repeated_substrings import drop_repeated_substrings
from tradewind.llm.windows import least_in_windows, window_hashes, words


def made_up_texts(seed: int) -> list:
    """Texts that share passages, repeat themselves, are copies, constant runs, empty or NULL."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "é", "Is", "day off", "zebra", "running", "x" * 30] + [f"w{i}" for i in range(60)]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 60))) for _ in range(6)]
    texts = [None, "", " \n\t ", "a" * 700, "ab" * 150, "- " * 200]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=rng.randint(1, 40)))
                 for _ in range(rng.randint(1, 4))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[8:12] * 3 + [texts[20]] * 20


def passages_by_brute_force(rows, window):
    first = {}
    split = {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(split):
        for p in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][p : p + window]), i)
    out = {}
    for i, w in split.items():
        gone = set()
        for p in range(len(w) - window + 1):
            if first[tuple(w[p : p + window])] < i:
                gone.update(range(p, p + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def substrings_by_brute_force(rows, length):
    seen = defaultdict(int)
    data = {i: (t or "").encode() for i, t in rows}
    for b in data.values():
        for p in range(len(b) - length + 1):
            seen[b[p : p + length]] += 1
    out = {}
    for i, b in data.items():
        gone = set()
        for p in range(len(b) - length + 1):
            if seen[b[p : p + length]] > 1:
                gone.update(range(p, p + length))
        kept = bytes(x for k, x in enumerate(b) if k not in gone)
        out[i] = (len(b), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.fixture(scope="module")
def rows():
    return [(i * 3 + 1, t) for i, t in enumerate(made_up_texts(5))]


def test_passages_equal_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for window, block_bytes in ((13, 2000), (13, 1 << 20), (4, 5000)):
        got = drop_repeated_passages(docs, window, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == passages_by_brute_force(rows, window)
        assert len(got) == len(rows)


def test_substrings_equal_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for length, gram, block_bytes in ((200, 64, 3000), (50, 20, 1 << 20)):
        got = drop_repeated_substrings(docs, length, gram, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == substrings_by_brute_force(rows, length)


def test_texts_whose_digests_agree_in_part_are_no_repeats(spark):
    # Made-up texts: in each pair the leading two bytes and the upper 48 bits of the digests are equal.
    pairs = ["abhqjbqfyoud abowhexhaysj", "abncickayfda abkcuubsnsvv", "abcmxmhglvsn abcwotrqyujk", "abngwkvubdew aboqsppwpyyj"]
    texts = [t for pair in pairs for t in pair.split()]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    for block_bytes in (10, 1 << 20):
        got = {r.doc_id: r.n_removed for r in drop_repeated_substrings(docs, 12, 1, block_bytes=block_bytes).collect()}
        assert got == {i: 12 * (i in (0, 8)) for i in range(9)}


def test_empty_tables_null_ids_repeated_rows_and_clashing_columns(spark):
    schema = "doc_id long, text string, block string, data string, row int"
    empty = spark.createDataFrame([], schema)
    assert drop_repeated_passages(empty).collect() == []
    assert drop_repeated_substrings(empty).collect() == []
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text, "b", "d", 1), (7, text, "b", "d", 2), (7, text, "b", "d", 2)], schema)
    assert sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(docs).collect()) == [(0, 50), (7, 0), (7, 0)]
    got = drop_repeated_substrings(docs, carry=["block", "row"]).collect()
    assert all(r.n_removed == r.n_bytes and r.n_spans == 1 and r.row.block == "b" for r in got) and len(got) == 3


def test_window_hashes_follow_content_across_segments(monkeypatch):
    monkeypatch.setattr("tradewind.llm.windows.SEGMENT", 64)
    rng = np.random.default_rng(3)
    values = rng.integers(1, 5, 1000, dtype=np.uint64)
    hashes = window_hashes(values, 7)
    seen = defaultdict(set)
    for i, h in enumerate(hashes.tolist()):
        seen[tuple(values[i : i + 7].tolist())].add(h)
    assert len(hashes) == 994 and all(len(x) == 1 for x in seen.values()) and len(set.union(*seen.values())) == len(seen)
    text = b"one  two\x0bthree " * 40 + b"x" * 500
    starts, ends, h = words(text)
    assert [text[a:b] for a, b in zip(starts, ends, strict=True)] == text.split()
    assert len(set(h.tolist())) == 4


def test_least_in_windows_and_levels():
    values = np.random.default_rng(4).integers(0, 2**64, 500, dtype=np.uint64)
    values[100:140] = values[100]
    got = least_in_windows(values, 9)
    upper = values >> np.uint64(31)
    assert got.tolist() == [i + int(np.argmin(upper[i : i + 9])) for i in range(492)]
    assert level_lengths(13) == [7, 13] and level_lengths(4) == [4]
