"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tradewind.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_brute_force(docs, queries, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(d, c) for d, c in counts if c]
    n, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    for item_id, text in queries:
        scored = []
        for doc_id, c in counts:
            m = 50 + (50 * c.total() * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, doc_id, -score


def made_up(rng, n, longest):
    vocabulary = ["the", "The", "of", "é", "É", "a1", "x_y", "né-e", "日本"] + [f"w{i}" for i in range(60)]
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, weights=[30] * 3 + [5] * 6 + [1] * 60, k=rng.randint(1, longest))) for _ in range(n)]


@pytest.mark.parametrize(("visits", "block", "query_bytes"), [(16, 20_000, 1 << 20), (1, 7, 400)])
def test_equals_scoring_every_document(spark, monkeypatch, visits, block, query_bytes):
    for name, value in (("FIRST_VISITS", visits), ("BLOCK_DOCUMENTS", block), ("QUERY_BYTES", query_bytes)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(visits)
    texts = made_up(rng, 400, 60)
    docs = list(enumerate([*texts, *texts[:20], None, "", "...", "lonely", "the " * 3000])) + [(None, "w1 w2"), (5, texts[0])]
    queries = [*enumerate(made_up(rng, 25, 12)), (30, None), (31, ""), (32, "nowhere"), (33, "lonely"), (None, "w1")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(5)
    got = ranked_search.rank_documents(frame, spark.createDataFrame(queries, "item_id long, text string"), k=10).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, by_brute_force(docs, queries, 10)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, queries.limit(0)).collect() == []
    assert ranked_search.rank_documents(docs.limit(0), queries).collect() == []
