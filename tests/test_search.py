"""Search semantics, postings laws and the many-term search against a brute-force version."""

import os
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.docs_rows import catalog
from tradewind.functions import jaccard, search_tokens, trigrams
from tradewind.operators import search
from tradewind.sources.raw import read_raw


def py_trigrams(text):
    grams = set()
    for word in re.findall(r"[^\W_]+", (text or "").lower()):
        p = "  " + word + " "
        grams.update(p[i:i + 3] for i in range(len(p) - 2))
    return grams


def py_similarity(a, b):
    ta, tb = py_trigrams(a), py_trigrams(b)
    union = ta | tb
    return len(ta & tb) / len(union) if union else 0.0


def test_trigram_definition(spark):
    row = spark.range(1).select(
        jaccard(trigrams(F.lit("word")), trigrams(F.lit("two words"))).alias("s"),
        F.size(trigrams(F.lit("!!!"))).alias("empty"),
        F.size(trigrams(F.lit(None).cast("string"))).alias("null"),
        jaccard(trigrams(F.lit("")), trigrams(F.lit(""))).alias("zero"),
    ).first()
    assert row["s"] == pytest.approx(4 / 11) and row["empty"] == 0 and row["null"] == 0 and row["zero"] == 0.0


def test_fuzzy_search_matches_python(spark, sf001):
    docs = read_raw(spark, sf001, "catalog_docs")
    names = {r["_id"]: r["name"] for r in docs.select("_id", "name").distinct().collect()}
    for term, t, k in [("wireles gadgt", 0.3, 5), ("aurvik widgt lamp", 0.3, 10), ("gizmo stnd", 0.2, 7)]:
        got = [(r["_id"], round(r["score"], 12)) for r in search.fuzzy_search(docs, term, t, k).collect()]
        scored = [(i, py_similarity(n, term)) for i, n in names.items()]
        want = sorted([(i, s) for i, s in scored if s >= t], key=lambda x: (-x[1], x[0]))[:k]
        assert got == [(i, round(s, 12)) for i, s in want], term


def test_postings_law(spark, sf001):
    docs = read_raw(spark, sf001, "catalog_docs")
    postings = search.trigram_postings(docs)
    assert postings.groupBy("trigram", "_id").count().where("count > 1").isEmpty()
    for term in ["wireles gadgt", "aurvik widgt lamp", "gizmo"]:
        a = [(r["_id"], round(r["score"], 12)) for r in search.search_postings(postings, term, 0.1, 50).collect()]
        b = [(r["_id"], round(r["score"], 12)) for r in search.fuzzy_search(docs, term, 0.1, 50).collect()]
        assert a == b


def test_batch_fuzzy_equals_brute_force(spark, sf001):
    docs = read_raw(spark, sf001, "catalog_docs")
    got = {(r["term"], r["_id"]): r["score"] for r in search.batch_fuzzy_search(search.name_terms(docs), docs).collect()}
    names = {r["_id"]: r["name"] for r in docs.select("_id", "name").distinct().collect()}
    terms = set()
    for n in names.values():
        words = n.split(" ")
        if len(words) >= 3:
            terms.add(" ".join(words[:2] + [words[2][:-1]]))
    want = {}
    for term in terms:
        scored = sorted(((py_similarity(n, term), i) for i, n in names.items()), key=lambda x: (-x[0], x[1]))
        for s, i in [x for x in scored if x[0] >= 0.3][:5]:
            want[(term, i)] = s
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_batch_fuzzy_on_odd_names(spark):
    docs = catalog(spark)
    terms = spark.createDataFrame([("alpha gizmo stan",), ("!!!",), ("zzz",)], "term string")
    rows = [(r["term"], r["_id"]) for r in search.batch_fuzzy_search(terms, docs, 0.3, 5).collect()]
    assert ("alpha gizmo stan", "d1") in rows and all(t == "alpha gizmo stan" for t, _ in rows)


def test_batch_fuzzy_stores_little_for_many_similar_names(spark):
    names = [(f"d{i:04d}", f"alpha gizmo stand {i:04d}") for i in range(1500)]
    docs = spark.createDataFrame(names, "_id string, name string")
    terms = docs.select(F.concat("name", F.lit("x")).alias("term"))
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def stored():
        return sum(os.path.getsize(os.path.join(d, f)) for top in folders for d, _, files in os.walk(str(top)) for f in files)

    before = stored()
    rows = search.batch_fuzzy_search(terms, docs, 0.3, 2).collect()
    assert stored() - before < 2_000_000  # 2.25 million pairs are similar
    assert len(rows) == 3000 and {r["_id"] for r in rows if r["term"] == "alpha gizmo stand 0042x"} >= {"d0042"}


def test_batch_fuzzy_over_several_blocks(spark, sf001, monkeypatch):
    docs = read_raw(spark, sf001, "catalog_docs")
    whole = search.batch_fuzzy_search(search.name_terms(docs), docs).collect()
    monkeypatch.setattr(search, "DOCS_PER_BLOCK", 100)
    monkeypatch.setattr(search, "TERMS_PER_BLOCK", 70)
    assert sorted(search.batch_fuzzy_search(search.name_terms(docs), docs).collect()) == sorted(whole) != []


def fold(text):
    nfd = unicodedata.normalize("NFD", text.lower())
    return "".join(c for c in nfd if not unicodedata.combining(c))


def test_tokens_fold_accents_and_drop_stop_words(spark):
    row = spark.range(1).select(
        search_tokens(F.lit("Diseño, the Résumé AND ÅNGSTRÖM of 42")).alias("t"),
        search_tokens(F.lit("the and of")).alias("stop"),
    ).first()
    assert sorted(row["t"]) == sorted(["diseno", "resume", "angstrom", "42"])
    assert row["stop"] == []


def test_text_search_and_term_postings_agree(spark, sf001):
    docs = read_raw(spark, sf001, "catalog_docs")
    postings = search.term_postings(docs)
    for query in ["diseño lamp", "DISENO", "the", "Résumé cable"]:
        scan = sorted(r["_id"] for r in search.text_search(docs, query).collect())
        via = sorted(r["_id"] for r in search.text_search_postings(postings, query).collect())
        assert scan == via, query
    rows = docs.select("_id", "name", "description").distinct().collect()
    stop = {"a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or",
            "the", "to", "with"}

    def toks(t):
        return {w for w in re.findall(r"[^\W_]+", fold(t or "")) if w not in stop}

    q = toks("diseño lamp")
    want = sorted(r["_id"] for r in rows if (toks(r["name"]) | toks(r["description"])) & q)
    assert sorted(r["_id"] for r in search.text_search(docs, "diseño lamp").collect()) == want
    assert search.text_search(docs, "the of").count() == 0


def test_substring_search_is_literal(spark):
    docs = catalog(spark)
    got = sorted(r["_id"] for r in search.substring_search(docs.distinct(), "name", "100%").collect())
    assert got == ["d5"]
    got = sorted(r["_id"] for r in search.substring_search(docs.distinct(), "name", "GIZMO").collect())
    assert got == ["d1", "d3", "d5", "d6"]
    assert search.substring_search(docs, "name", "100_").count() == 0  # "_" is not a wildcard
    assert search.substring_search(docs, "name", "o_x").count() == 1
