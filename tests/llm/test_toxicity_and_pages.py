"""Held-out accuracy of the classifier chain, and page texts against what the pages were built from."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from tradewind.llm import toxicity
from tradewind.llm.main_text import extract_main_text, main_text
from tradewind.llm.toxicity import Chain, fit, fit_chain, score_documents, vocabulary


def labelled(n: int, seed: int):
    """Made-up rows (doc_id, text, rude, toxic): toxic texts hold one of few insults, mostly among rude ones."""
    rng = random.Random(seed)
    for i in range(n):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(5, 300))]
        rude = rng.random() < 0.3
        toxic = rude and rng.random() < 0.6
        words[0] = "Damn!" if rude else "well,"
        if toxic:
            words[-1] = rng.choice(["badword1", "BADWORD2.", "(badword3)"])
        yield i, " ".join(words), int(rude), int(toxic)


def test_held_out_accuracy(spark):
    rows = list(labelled(3000, 1))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "x"), (9001, None), (9002, "")], "doc_id long, text string").withColumn("chance", F.lit(1))
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in rows[:2000]] + [(None, 1, 1), (5000, 1, 1), (3, None, 1)], "doc_id long, rude int, toxic int")
    got = {r.doc_id: r for r in score_documents(docs, labels, ["rude", "toxic"]).collect()}
    assert len(got) == 3003 and not got[9001].rejected and not got[9002].rejected
    held_out = rows[2000:]
    assert sum(got[i].rejected for i, _, _, toxic in held_out if toxic) >= 0.95 * sum(r[3] for r in held_out)
    assert sum(got[i].rejected for i, _, _, toxic in held_out if not toxic) <= 5
    assert all(len(r.chances) == 2 for r in got.values())


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.rejected for r in score_documents(docs, labels, ["toxic"]).collect()] == [False, False]


def test_later_models_learn_from_predictions_about_unseen_documents(monkeypatch):
    rows = list(labelled(1500, 2))
    documents, labels, fold = [vocabulary(r[1].encode()) for r in rows], np.array([r[2:] for r in rows], float), np.arange(len(rows)) % 3
    seen = []

    def spy(rows, columns, n_words, earlier, labels, **options):
        seen.append(earlier)
        return fit(rows, columns, n_words, earlier, labels, **options)

    monkeypatch.setattr(toxicity, "fit", spy)
    Chain(["rude", "toxic"]).fit(documents, labels, fold)
    before = seen[-1]
    labels[fold == 0, 0] = 1 - labels[fold == 0, 0]
    Chain(["rude", "toxic"]).fit(documents, labels, fold)
    assert before.shape == (len(rows), 1)
    assert (before[fold == 0] == seen[-1][fold == 0]).all()  # a document's own label doesn't reach what is said about it
    assert (before[fold == 1] != seen[-1][fold == 1]).any()


def test_only_telling_words_reach_the_driver(spark, monkeypatch):
    rows = list(labelled(2000, 3))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], *r[2:]) for r in rows], "doc_id long, rude int, toxic int")
    received = []
    monkeypatch.setattr(Chain, "fit", lambda self, documents, *rest: received.extend(documents) or self)
    fit_chain(docs, labels, ["rude", "toxic"])
    telling = {h for word in ("damn", "well", "badword1", "badword2", "badword3") for h in vocabulary(word.encode()).tolist()}
    found = {h for d in received for h in d.tolist()}
    assert len(received) == 2000 and telling <= found and len(found) < 20


def test_clashing_column_names(spark):
    docs = spark.createDataFrame([(1, "a", True, 2.0, "x")], "doc_id long, text string, rejected boolean, chances double, document string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    [row] = score_documents(docs, labels, ["toxic"]).collect()
    assert row.document.rejected and row.document.chances == 2.0 and not row.rejected


PROSE = "The cat sat on the mat and it was not for the dog to say that this is the end of a day."


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_page_parts_that_are_no_article_go():
    html = page(
        f"<header><p>{PROSE}</p></header><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='cookie-notice'><p>{PROSE}</p></div>"
        f"<article><h1>A  title</h1><script>var a = '<p>';</script><p>{PROSE}<p>Short &amp; sweet.</p><p>One<br>two <b>th</b>ree</p>"
        f"<p class=ad>{PROSE}<p>{PROSE}</p><p><a href='x'>Read more here</a></p></article>"
        f"<section id='comments'><p>{PROSE}</p></section><aside>{PROSE}</aside><form><label>{PROSE}</label></form><footer>{PROSE}</footer>")
    assert main_text(html) == f"A title\n{PROSE}\nShort & sweet.\nOne two three\n{PROSE}"


def test_pages_without_an_article_element():
    html = page(f"<div><a href='/'>Home</a> <a href='/b'>News</a></div><h2>Title</h2><div>{PROSE}</div><div>Short.</div><div>{PROSE}</div><div><a href='/'>Top</a></div>")
    assert main_text(html) == f"Title\n{PROSE}\nShort.\n{PROSE}"
    assert main_text("Just text") == "Just text"


def test_pages_that_leave_out_the_end_of_the_head():
    start = "<!DOCTYPE html><html><head class=nav><meta charset=utf-8><title>T</title><style>p{}</style><script>var a = 1</script>"
    assert main_text(f"{start}<body><article><p>{PROSE}</article>") == PROSE
    assert main_text(f"{start}<p>{PROSE}") == PROSE


def test_graphics_without_content_end_where_they_begin():
    assert main_text(page(f"<article><svg class='i'/><p>{PROSE}</p><math/><p>After.</p><svg><path d='M0'/><text>x</text></svg></article>")) == f"{PROSE}\nAfter."


def test_wrappers_named_like_a_menu_keep_the_article():
    article = f"<article><p>{PROSE}</p><div class='related'><p>{PROSE} x</p></div></article>"
    rest = f"<div class='comments'><p>{PROSE} y</p></div>"
    for wrapper in ("class='page with-sidebar nav'", "id='search-page'"):
        assert main_text(page(f"<div {wrapper}><div class='menu'>Home</div>{article}{rest}</div>{rest}")) == PROSE
        assert main_text(page(f"<div {wrapper}><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></div>{rest}")) == f"Title\n{PROSE}\n{PROSE}"


def test_prose_in_other_languages():
    prose = "Кот сидел на окне и долго смотрел, как во дворе медленно падает первый снег этой зимы."  # made up
    links = "".join(f"<li><a href='/{i}'>Раздел сайта номер {i}</a></li>" for i in range(9))
    assert main_text(page(f"<ul>{links}</ul><h1>Кот</h1><div>{prose}</div><div>{prose}</div><ul>{links}</ul>")) == f"Кот\n{prose}\n{prose}"


def test_malformed_pages_take_linear_time():
    start = time.process_time()
    for unit in ("<a ", "<a b=\"", "<!", "<a b='>", "<div class=ad>", "<svg", "<p class=ad>x"):
        main_text(unit * (1_000_000 // len(unit)))
    assert time.process_time() - start < 20
    start = time.process_time()
    assert main_text("<a " * 333_333).startswith("<a <a")
    assert time.process_time() - start < 1


def test_quotes_that_never_end():
    assert main_text(page(f"<article><p title=\"x>{PROSE}</p><p>It's {PROSE}</p></article>")) == f"{PROSE}\nIt's {PROSE}"


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "<!-- open", "<script>never closed", "&nbsp;", "</div></p>", "<p>" * 2000 + "deep"]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r.t for r in df.select(extract_main_text(F.col("html")).alias("t")).collect()] == ["", "", "<", "<p", "", "", "", "", "deep"]


def test_sample_pages_give_exactly_their_article(spark, sf0001):
    for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect():
        article = r.html[r.html.index("<article>") : r.html.index("</article>")]
        for tag in ("<article>", "<h1>", "</h1>", "<p>", "</p>", "<br>"):
            article = article.replace(tag, "\n")
        article = article.replace("<b>", "").replace("&amp;", "&").replace("&quot;", '"')
        assert main_text(r.html) == "\n".join(" ".join(line.split()) for line in article.split("\n") if line.strip())
