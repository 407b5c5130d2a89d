"""Backoff scores against a direct count over small made-up texts."""

import math
import random
from collections import Counter

import pytest

from tradewind.llm.language_model import backoff_scores


def by_brute_force(texts, order, backoff):
    split = [(t or "").lower().split() for t in texts]
    grams = [Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in split]
    total = sum(grams, Counter())
    words = sum(map(len, split))
    out = []
    for w, own in zip(split, grams, strict=True):
        score = 0.0
        for i in range(len(w)):
            for n in range(min(order, i + 1), 0, -1):
                gram = tuple(w[i - n + 1 : i + 1])
                seen = total[gram] - own[gram]
                context = total[gram[:-1]] - own[gram[:-1]] if n > 1 else max(1, words - len(w))
                if seen or n == 1:
                    score += math.log(max(seen, 1) / context) + math.log(backoff) * (min(order, i + 1) - n)
                    break
        out.append((len(w), score))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_direct_count(spark, order):
    rng = random.Random(order)
    texts = [None, "", " ", "Lonely", "the The the"] + [
        " ".join(rng.choices(["the", "of", "Is", "é", "on", "cat"] + [f"w{i}" for i in range(30)], k=rng.randint(1, 30)))
        for _ in range(60)]
    texts += texts[10:13]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in backoff_scores(docs, order, block_bytes=600).collect()}
    assert len(got) == len(texts)
    for i, (n, score) in enumerate(by_brute_force(texts, order, 0.4)):
        assert got[i].n_words == n and got[i].log_score == pytest.approx(score, abs=1e-9)
        assert got[i].mean_log_score == (pytest.approx(score / n) if n else None)


def test_empty_table(spark):
    assert backoff_scores(spark.createDataFrame([], "doc_id long, text string, block int")).collect() == []
