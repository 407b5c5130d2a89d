"""The corpus pipeline over small made-up documents, stage by stage."""

import corpus_pipeline


def test_each_stage_takes_effect_and_leaves_other_documents_alone(spark, tmp_path):
    def prose(seed: int, n: int = 120) -> str:
        return " ".join(f"w{(seed * 7919 + i * i) % 99991}" for i in range(n))

    shared = " ".join(f"shared{i}" for i in range(40))
    texts = [prose(i) for i in range(40)] + [prose(i) + " badword" for i in range(40, 60)]  # toxic: made-up insult
    texts += [prose(3).upper(), prose(70) + " " + shared, shared + " " + prose(71), None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 40)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    ids = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        kept = spark.read.parquet(f"{tmp_path}/{number}")
        assert kept.dtypes == docs.dtypes
        docs = kept
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    toxic = set(range(40, 60))
    assert ids[0] == set(range(len(texts))) - toxic
    assert ids[0] - ids[1] == {3, 63}  # of equal texts the one with the largest id stays
    assert ids[2] == ids[3] == ids[1]
    left = {r.doc_id: r for r in docs.collect()}
    assert left[0].text == texts[0] and "shared20" not in left[61].text + left[62].text
    assert all(r.n_chars == len(r.text or "") for r in left.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids[3]


def test_near_copies_go_by_row_where_ids_repeat_or_are_missing(spark):
    text = " ".join(f"w{i * i % 997}" for i in range(300))
    other = " ".join(f"other{i}" for i in range(50))
    last = " ".join(f"last{i}" for i in range(50))
    rows = [(1, text), (1, text), (2, text), (2, other), (None, text), (None, last), (None, last)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, last), (1, text), (2, other)]


def test_only_characters_cut_by_a_removed_string_go_with_it(spark):
    # Made-up damaged text: U+FFFD stands in the input. The repeat begins and ends inside a character in both texts.
    shared = "".join(f"{i:03}" for i in range(100))
    texts = [f"a\ufffdb \u00e9{shared}\u00e9 c\ufffd", f"x \u0129{shared}\u00e3 y"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeats(spark, docs, "").collect()}
    assert got == {0: ("a\ufffdb  c\ufffd", 7), 1: ("x  y", 4)}
