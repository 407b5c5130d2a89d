"""Predict document labels such as toxicity with a chain of linear classifiers.

Categories are predicted one after the other; each model sees which words a document has and
what the models before it said. In training, those earlier probabilities come from folds that
had not seen the document, so a later model learns how far to trust them on new documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.components import kept, small_batches
from tradewind.llm.pieces import batches
from tradewind.llm.windows import IS_SIGN, words

SAMPLE_ROWS = 20_000  # labelled documents that a chain is fitted on at most
LEAST_DOCUMENTS = 5  # of the sample, that a word must occur in to count
LEAST_DEVIATIONS = 5.0  # by which a word must differ from chance to tell a category


def vocabulary(text: bytes) -> np.ndarray:
    """Hashes of a text's distinct words, letters and digits only, with A-Z as a-z."""
    return np.unique(words(text, fold_case=True, breaks=IS_SIGN)[2])


@dataclass
class Linear:
    """Weights of the known words, of the earlier categories' log odds, and a constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _is_telling(seen, hits, share):
    """Whether words that `seen` documents have, `hits` of them labelled, differ from a label's share among all."""
    off = hits - seen * share
    return off * off > LEAST_DEVIATIONS**2 * share * (1 - share) * seen


def telling(rows: np.ndarray, columns: np.ndarray, n_words: int, labels: np.ndarray) -> np.ndarray:
    """Words whose share of labelled documents is at least LEAST_DEVIATIONS from the share among all."""
    share = labels.mean() if len(labels) else 0.0
    seen, hits = np.bincount(columns, minlength=n_words), np.bincount(columns, labels[rows], minlength=n_words)
    return np.flatnonzero(_is_telling(seen, hits, share))


def fit(rows: np.ndarray, columns: np.ndarray, n_words: int, earlier: np.ndarray, labels: np.ndarray,
        penalty: float = 1e-5, steps: int = 300) -> Linear:
    """Logistic regression over word presence (pairs of row and column) and earlier log odds, by Adam.

    Only telling words get a weight, so that documents aren't learnt by heart from their rare words.
    """
    (n, k), used = earlier.shape, telling(rows, columns, n_words, labels)
    place = np.full(n_words, -1)
    place[used] = np.arange(len(used))
    rows, columns = rows[place[columns] >= 0], place[columns][place[columns] >= 0]
    weights = np.zeros(len(used) + k + 1)
    weights[-1] = log_odds((labels.sum() + 0.5) / (n + 2))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], minlength=n) + earlier @ weights[len(used) : -1] + weights[-1]
        error = (1 / (1 + np.exp(-score.clip(-30, 30))) - labels) / max(n, 1)
        slope = np.concatenate([np.bincount(columns, error[rows], minlength=len(used)), error @ earlier, [error.sum()]])
        slope[:-1] += penalty * weights[:-1]
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    by_word = np.zeros(n_words)
    by_word[used] = weights[: len(used)]
    return Linear(by_word, weights[len(used) : -1], float(weights[-1]))


class Chain:
    """One linear model per category, in the order of prediction."""

    def __init__(self, categories: list[str], folds: int = 3):
        self.categories, self.folds = categories, folds
        self.known, self.models = np.empty(0, np.uint64), []

    def _columns(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(row, column) of every known word of the documents."""
        rows = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        found = np.concatenate([np.empty(0, np.uint64), *documents])
        if not len(self.known):
            return rows[:0], rows[:0]
        at = np.searchsorted(self.known, found).clip(max=len(self.known) - 1)
        known = self.known[at] == found
        return rows[known], at[known]

    def _predict(self, model: Linear, rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        score = np.bincount(rows, model.words[columns], minlength=len(earlier)) + earlier @ model.earlier + model.constant
        return 1 / (1 + np.exp(-score.clip(-30, 30)))

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, fold: np.ndarray) -> Chain:
        """documents: their vocabularies; labels: 0 or 1 per document and category; fold: each document's, from 0."""
        seen, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *documents]), return_counts=True)
        self.known = seen[counts >= LEAST_DOCUMENTS]
        rows, columns = self._columns(documents)
        earlier = np.empty((len(documents), 0))
        for i in range(len(self.categories)):
            self.models.append(fit(rows, columns, len(self.known), earlier, labels[:, i]))
            if i + 1 == len(self.categories):
                break
            unseen = np.zeros(len(documents))
            for f in range(self.folds):
                inside, place = fold != f, np.cumsum(fold != f) - 1
                use = inside[rows]
                model = fit(place[rows[use]], columns[use], len(self.known), earlier[inside], labels[inside, i])
                unseen[~inside] = self._predict(model, rows, columns, earlier)[~inside]
            earlier = np.column_stack([earlier, log_odds(unseen)])
        return self

    def predict(self, documents: list[np.ndarray]) -> np.ndarray:
        """Probability of every category per document."""
        rows, columns = self._columns(documents)
        chances, earlier = np.empty((len(documents), 0)), np.empty((len(documents), 0))
        for model in self.models:
            chance = self._predict(model, rows, columns, earlier)
            chances, earlier = np.column_stack([chances, chance]), np.column_stack([earlier, log_odds(chance)])
        return chances


def _telling_words(sample: DataFrame, n_labels: int, folds: int) -> np.ndarray:
    """Hashes of the words that tell a category in the whole sample, or in what is left of it without one fold.

    These are all the words that any model of a chain gives a weight to. Spark counts them.
    """
    groups = [F.lit(True), *(F.col("fold") != f for f in range(folds))]
    labels = [F.col("labels")[i] for i in range(n_labels)]

    def sums() -> list:
        return [F.sum(F.when(g, v).otherwise(0)).alias(f"{'seen' if i == 0 else 'hits'}_{j}_{i}")
                for j, g in enumerate(groups) for i, v in enumerate([F.lit(1), *labels])]

    totals = sample.agg(*sums()).first()
    by_word = sample.select("fold", "labels", F.explode("words").alias("word")).groupBy("word").agg(*sums())
    tells = F.lit(False)
    for j in range(len(groups)):
        for i in range(1, n_labels + 1):
            share = (totals[f"hits_{j}_{i}"] or 0) / max(totals[f"seen_{j}_0"] or 0, 1)
            tells |= _is_telling(F.col(f"seen_{j}_0"), F.col(f"hits_{j}_{i}"), share)
    found = by_word.where((F.col("seen_0_0") >= LEAST_DOCUMENTS) & tells).select("word").toPandas()
    return np.sort(found["word"].to_numpy(np.int64))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = SAMPLE_ROWS,
              doc_id: str = "doc_id", text: str = "text") -> Chain:
    """Fit a chain on at most `sample_rows` labelled documents, chosen by a hash of their id.

    Rows with a NULL id or label are not used. Only the words that tell a category reach the driver.
    """
    chain = Chain(categories)
    wanted = (labels.select(F.col(doc_id).alias("id"), *(F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories)))
              .dropna().orderBy(F.xxhash64("id"), "id").limit(sample_rows)
              .select("id", F.array(*(f"label_{i}" for i in range(len(categories)))).alias("labels")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vocabulary(t.as_py() or b"").view(np.int64) for t in batch["data"]]
            yield pa.record_batch([batch["id"], batch["labels"], batch["fold"], pa.array(found, pa.list_(pa.int64()))], ["id", "labels", "fold", "words"])

    sample = kept(docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("data")).join(F.broadcast(wanted), "id")
                  .select("id", "labels", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(chain.folds)).alias("fold"), "data")
                  .mapInArrow(read, "id long, labels array<int>, fold long, words array<long>"))
    known = _telling_words(sample, len(categories), chain.folds)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.intersect1d(w.values.to_numpy(), known).tobytes() for w in batch["words"]]
            yield pa.record_batch([batch["id"], batch["labels"], batch["fold"], pa.array(found, pa.binary())], ["id", "labels", "fold", "words"])

    rows = sample.mapInArrow(reduce, "id long, labels array<int>, fold long, words binary").toPandas().sort_values(["id", "words"])
    labels_of = np.array(rows["labels"].tolist(), float).reshape(len(rows), len(categories))
    return chain.fit([np.sort(np.frombuffer(w, np.uint64)) for w in rows["words"]], labels_of, rows["fold"].to_numpy(np.int64))


def probabilities(chain: Chain, text: Column) -> Column:
    """The chain's probabilities for a text, in the order of its categories; NULL counts as empty."""

    @F.arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = batches((t.as_py() or b"" for t in texts), most_chars=1 << 20)
        found = [row for part in parts for row in chain.predict([vocabulary(t) for t in part]).tolist()]
        return pa.array(found, pa.list_(pa.float64()))

    return predict(text.cast("binary"))


def score_documents(docs: DataFrame, labels: DataFrame, categories: list[str], threshold: float = 0.5,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: document (the row as a struct), doc_id, chances (per category) and rejected.

    `rejected` holds where the probability of the last category of the chain reaches `threshold`.
    Without usable labels nothing is rejected.
    """
    small_batches(docs.sparkSession)
    chain = fit_chain(docs, labels, categories, doc_id=doc_id, text=text)
    scored = docs.select(F.struct("*").alias("document"), F.col(doc_id).alias("doc_id"), probabilities(chain, F.col(text)).alias("chances"))
    return scored.withColumn("rejected", F.element_at("chances", -1) >= threshold)
