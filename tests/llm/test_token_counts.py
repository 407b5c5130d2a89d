"""Token counts against the library's own encoding of whole texts."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tradewind.llm.token_counts import PieceCounts, check_model, count_tokens, frequent_words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def whole():
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    return lambda text: len(model.encode(text or ""))


def test_odd_texts(spark, whole):
    # Made-up texts: runs of blanks, special strings, control characters, scripts without blanks.
    texts = [None, "", " ", "   ", "a", " a", "a ", "a  b   c", "<s> </s> <unk> <0x0A>", "▁x ▁▁ y", "a\n\n b\t c\r\n", "a\0b",
             "日本語のテキスト です", "👩‍👩‍👧 é é ﬁ", "x" * 5000, "word " * 3000, "\n" * 200, "1 2  3 45 678"]
    rng = random.Random(1)
    texts += ["".join(rng.choices(" ▁ab\né.,", k=rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    got = sorted(tuple(r) for r in count_tokens(spark, docs, MODEL).collect())
    assert got == sorted((i // 2, len((t or "").encode()), whole(t)) for i, t in enumerate(texts))


def test_sample_documents(spark, whole, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    expected = {r.doc_id: whole(r.text) for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(spark, docs, MODEL).collect()} == expected


def test_no_piece_is_shuffled(spark, sf0001):
    plan = count_tokens(spark, spark.read.parquet(f"{sf0001}/documents.parquet"), MODEL)._jdf.queryExecution().toString()
    assert "Exchange" not in plan


def test_frequent_words_cover_all_documents(spark):
    docs = spark.range(400).select(F.when(F.col("id") % 2 == 0, "the  cat").otherwise(F.concat(F.lit("the w"), "id")).alias("text"))
    found = frequent_words(docs.repartition(7), most=2)
    assert found == ["the", "cat"]


def test_empty_table(spark):
    assert count_tokens(spark, spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []


def test_vocabularies_that_join_words_are_refused():
    class Joins:
        def get_piece_size(self):
            return 1

        def id_to_piece(self, i):
            return "▁of▁the"

    check_model(PieceCounts(MODEL).model)
    with pytest.raises(ValueError, match="word by word"):
        check_model(Joins())
