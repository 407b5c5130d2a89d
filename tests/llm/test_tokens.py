"""Encoding against the public tokeniser libraries, exact round trips, and packing."""

import os
import random
import time
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewind.llm.byte_pairs import SPLIT_PATTERN, codec, read_ranks
from tradewind.llm.packing import SumOfSquares, pack_documents, packed
from tradewind.llm.pieces import PieceStore

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    """Sample documents and made-up odd ones: long runs, mixed scripts, special-token strings, control characters."""
    rng = random.Random(1)
    odd = [None, "", " ", "\n\n  x", "a" * 3000, "=" * 777, "<|endoftext|> I'll I'LL don't 12345 x\x1c!y\x85z q", "日本語のテキスト 😀😀 Ωσς ΟΔΟΣ",
           "é ́a  İstanbul ǅ ﬁ", "\x00\x01", "".join(chr(rng.randrange(32, 0xD7FF)) for _ in range(500))]
    return odd + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    encode, decode = codec(spark, RANKS)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = docs.withColumn("ids", encode(F.col("text"))).withColumn("back", decode(F.col("ids"))).collect()
    assert len(got) == len(texts)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.back == (r.text or "").encode()


def test_packing_holds_each_id_once_in_gapless_sequences(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    library = Tokenizer.from_file(WORDS)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, WORDS, capacity=1024).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [x for _, ids, _ in sorted(pieces[i]) for x in ids] == expected
        assert {n for _, _, n in pieces[i]} == {len(expected)}
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 1024 and total.bit_count() == 1
    assert pack_documents(docs.limit(0), WORDS).collect() == []


def test_each_document_takes_the_level_of_least_squares():
    rng, bins = random.Random(2), SumOfSquares(20)
    for _ in range(300):
        size = rng.randint(1, 20)
        before = bins.counts.copy()

        def squares(level, size=size, before=before):
            after = before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 20
            return int((after**2).sum())

        best = min(squares(h) for h in range(21 - size) if h == 0 or before[h])
        bins.add((0, 0, [0] * size, size))
        assert int((bins.counts**2).sum()) == best


def test_sequences_open_at_the_end_keep_their_documents():
    rng, bins = random.Random(3), SumOfSquares(1024)
    docs = [(i, np.full(rng.randint(20, 600), i, np.uint32)) for i in range(500)]
    for i, ids in docs:
        bins.add((i, 0, ids, len(ids)))
    left_open = [[p[0] for p in s] for level in bins.open for s in level]
    assert len(left_open) > 20
    sequences = [[p[0] for p in s if len(p[2]) == p[3]] for s in packed(iter(docs), 1024)]
    stayed = [s for s in left_open if any(s == t[: len(s)] for t in sequences)]
    assert len(stayed) >= 0.9 * len(left_open)


def test_unused_pieces_are_dropped():
    store = PieceStore(lambda pieces: [np.array([len(p)], np.uint32) for p in pieces], idle_seconds=0.2)
    assert [ids.tolist() for ids in store.ids([["a", "bcd"], ["bcd"]])] == [[1, 3], [3]] and len(store.places) == 2
    until = time.monotonic() + 20
    while store.places and time.monotonic() < until:
        time.sleep(0.05)
    assert not store.places and not len(store.flat)
    assert [ids.tolist() for ids in store.ids([["bcd"]])] == [[3]]


def test_a_full_store_keeps_the_pieces_that_recur():
    asked = []

    def encode(pieces):
        asked.extend(pieces)
        return [np.frombuffer(p.encode(), np.uint8).astype(np.uint32) for p in pieces]

    store = PieceStore(encode, most=100)
    for i in range(50):
        text = ["the", f"once{i}", "of", *(f"w{i}x{j}" for j in range(20)), "the"]
        assert store.ids([text, []])[0].tobytes() == "".join(text).encode("utf-32-le")
        assert len(store.places) <= 100 + len(text)
    assert asked.count("the") == 1 and asked.count("once3") == 1
