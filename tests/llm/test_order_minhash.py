"""Fingerprints against a direct computation of the edited texts, and how likeness behaves."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tradewind.llm.order_minhash import edit_likeness, likeness, signature


def test_edited_texts_follow_descending_ids_and_wrap_around(spark):
    rng = random.Random(1)
    texts = [None, "", "x", "é😀ab"] + [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randint(1, 300))) for _ in range(30)]
    for ids in (range(len(texts)), rng.sample(range(-500, 500), len(texts))):
        rows = sorted(zip(ids, texts, strict=True), reverse=True)
        got = {r.doc_id: r for r in edit_likeness(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
        assert len(got) == len(rows)
        for (i, text), (after, following) in zip(rows, rows[1:] + rows[:1], strict=True):
            text, half = text or "", len(text or "") // 2
            edited = text[: len(text) - half] + (following or "")[:half]
            assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert 0 <= got[i].near_edited <= 1 and (got[i].near_next == 1) == (got[i].fingerprint == got[after].fingerprint)
            assert (edited == text) <= (got[i].near_edited == 1)


def test_repeated_and_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string, id int, next int"
    docs = spark.createDataFrame([(None, "a b c d", 1, 1), (3, "x y", 1, 1), (3, "x y", 1, 1), (9, "long text", 1, 1)], schema)
    assert sorted(r.doc_id or 0 for r in edit_likeness(docs).collect()) == [0, 3, 3, 9]
    assert edit_likeness(docs.limit(0)).collect() == []


def test_likeness_falls_with_edits_and_with_moved_text(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(400)}" for _ in range(1500)] + ["again and again and"] * 100
    edited = [w if rng.random() > 0.02 else "new" for w in words]
    moved = [w for i in range(0, len(words), 8) for w in reversed(words[i : i + 8])]
    df = spark.createDataFrame([(" ".join(words), " ".join(edited), " ".join(moved), "other " * 900)], "a string, b string, c string, d string")
    same, near, shuffled, other = df.select(*(likeness(signature(F.col("a")), signature(F.col(c))) for c in "abcd")).first()
    assert same == pytest.approx(1) and 0.4 < near < 1 and shuffled < near and other < 0.1


def test_short_texts_tell_moved_words_and_texts_without_blanks_their_edits(spark):
    rng = random.Random(3)
    rows = []
    for n in [30, 60, 100] * 8:
        words = [f"w{rng.randrange(4000)}" for _ in range(n)]
        moved = [w for i in reversed(range(0, n, 10)) for w in words[i : i + 10]]
        rows.append((n, " ".join(words), " ".join(moved)))
    near = likeness(signature(F.col("a")), signature(F.col("b")))
    got = spark.createDataFrame(rows, "n int, a string, b string").groupBy("n").agg(F.avg(near)).collect()
    assert len(got) == 3 and all(share < 0.2 for _, share in got)

    signs = "".join(chr(0x3042 + rng.randrange(80)) for _ in range(400))
    pairs = [(signs, signs[:200] + "x" + signs[200:]), ("one two", "one two"), ("", None), ("a", "b")]
    edited, same, empty, other = (r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(near).collect())
    assert 0.7 < edited < 1 and same == empty == 1 and other == 0
