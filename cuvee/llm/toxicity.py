"""Score toxicity with a chain of linear classifiers.

Categories are predicted one after the other; each model also sees the
probabilities of the categories before it. For training, those probabilities
come from models that had not seen the row (out-of-fold), so that later models
learn to trust them as far as they deserve.

Features are words and word beginnings, which also cover the inflected forms
of a stem. They are chosen by how well they tell the labels apart in the
training sample.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from sys import getsizeof

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.bpe_codec import MEMO_LENGTH, Memo
from cuvee.llm.tables import free_name, read, text_or_empty

# Label columns in the order of the chain.
CATEGORIES = ("quality", "toxic")
# At most about this many labelled documents train the models.
TRAINING_ROWS = 20_000
FEATURES_PER_CATEGORY = 128
STEM_LENGTHS = (4, 5)
FOLDS = 3
MAX_TOXIC = 0.5

_WORDS = re.compile(r"[^\W\d_]+")


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression; the last is the unpenalised intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _logistic(x @ w)
        slope = x.T @ (p - y) + ridge * w
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        w -= move
        if np.abs(move).max() < 1e-4:
            break
    return w


class ClassifierChain:
    """Logistic models over 0/1 features, each also fed the probabilities of the models before it."""

    def __init__(self, x: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> None:
        self.weights, earlier = [], np.zeros((len(x), 0))
        fold = np.arange(len(x)) % folds
        for y in labels.T:
            seen = np.hstack([x, earlier])
            held_out = np.zeros(len(x))
            for k in range(folds):
                own = fold == k
                held_out[own] = self._apply(seen[own], fit_logistic(seen[~own], y[~own]))
            self.weights.append(fit_logistic(seen, y))
            earlier = np.hstack([earlier, held_out[:, None]])

    @staticmethod
    def _apply(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        return _logistic(x @ w[:-1] + w[-1])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """One column of probabilities per category."""
        for w in self.weights:
            x = np.hstack([x, self._apply(x, w)[:, None]])
        return x[:, -len(self.weights) :]


def _terms(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [word + "$", *(word[:n] for n in STEM_LENGTHS if len(word) > n)]


class SizedMemo(Memo):
    """A memo limited in bytes, so that it leaves room for what a worker does after this."""

    def __init__(self, make: Callable, size: int) -> None:
        super().__init__(make, size)
        self.used = 0

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= MEMO_LENGTH:
            # Besides both objects, the dictionary keeps their addresses and a hash, with room to spare.
            cost = getsizeof(key) + getsizeof(value) + 48
            if self.used + cost > self.size:
                self.clear()
                self.used = 0
            self[key] = value
            self.used += cost
        return value


class TermFeatures:
    """Marks which of a fixed list of terms occur in a text."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = {t: i for i, t in enumerate(terms)}
        self._start()

    def _start(self) -> None:
        self.known = SizedMemo(self._find, 48 << 20)

    def __getstate__(self) -> dict:
        return {"terms": self.terms}

    def __setstate__(self, state: dict) -> None:
        self.terms = state["terms"]
        self._start()

    def _find(self, chunk: str) -> tuple[int, ...]:
        return tuple({self.terms[t] for w in _WORDS.findall(chunk.lower()) for t in _terms(w) if t in self.terms})

    def matrix(self, texts: Sequence[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.terms)))
        for row, text in zip(x, texts):
            row[list(set().union(*map(self.known.__getitem__, set(text.split()))))] = 1
        return x


def _training_rows(docs: DataFrame, labels: DataFrame, categories: Sequence[str], key: str, text: str, rows: int) -> DataFrame:
    """``(doc_id, text, categories)`` of a fixed random sample of the fully labelled documents.

    The number of labels sets the share that is kept, so its size stays near ``rows``.
    """
    marks = labels.select(F.col(key).alias("doc_id"), *[F.col(c).cast("double").alias(c) for c in categories]).dropna()
    keep = rows / max(marks.count(), rows)
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(keep * (1 << 20)))
    # The sample is bounded, so it can be sent to the documents.
    return docs.select(F.col(key).alias("doc_id"), text_or_empty(text).alias("text")).join(F.broadcast(chosen), "doc_id")


def _telling_terms(sample: DataFrame, categories: Sequence[str], limit: int) -> list[str]:
    """For each category the terms whose presence tells most about it, by the chi-squared statistic."""

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted({t for w in set(_WORDS.findall(text.lower())) for t in _terms(w)}) for text in batch["text"]]
            yield batch.drop(columns="text").assign(term=found)

    schema = "".join(f"`{c}` double, " for c in categories)
    spelled = sample.select("text", *categories).mapInPandas(spell, schema + "term array<string>")
    sums = [F.sum(c).alias(c) for c in categories]
    total = sample.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    counts = spelled.withColumn("term", F.explode("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), *sums).where("n >= 3").persist()
    terms: dict[str, None] = {}
    for c in categories:
        all_rows, positive = float(total["n"]), float(total[c] or 0)
        gap = F.col(c) * all_rows - F.col("n") * positive
        spread = F.col("n") * (all_rows - F.col("n")) * positive * (all_rows - positive)
        best = counts.where(spread > 0).orderBy(F.desc(gap * gap / spread), "term").limit(limit)
        terms |= dict.fromkeys(r["term"] for r in best.select("term").collect())
    counts.unpersist()
    return list(terms)


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    key: str = "doc_id",
    text: str = "text",
    rows: int = TRAINING_ROWS,
) -> tuple[TermFeatures, ClassifierChain] | None:
    """Fit the chain on at most about ``rows`` labelled documents; None if there are none."""
    sample = _training_rows(docs, labels, categories, key, text, rows).persist()
    features = TermFeatures(_telling_terms(sample, categories, FEATURES_PER_CATEGORY))
    shared = docs.sparkSession.sparkContext.broadcast(features)

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(shared.value.matrix([t])[0]).astype(np.int32) for t in texts])

    found = sample.select("doc_id", *categories, present("text").alias("terms")).toPandas()
    sample.unpersist()
    if found.empty:
        return None
    found = found.sort_values("doc_id", kind="stable")
    x = np.zeros((len(found), len(features.terms)))
    for row, terms in zip(x, found["terms"]):
        row[np.asarray(terms, dtype=int)] = 1
    return features, ClassifierChain(x, found[list(categories)].to_numpy())


def probabilities(model: tuple[TermFeatures, ClassifierChain] | None, text: Column, spark: SparkSession, categories: Sequence[str] = CATEGORIES) -> Column:
    """A struct with one probability per category; all 0 without a model."""
    if model is None:
        return F.struct(*[F.lit(0.0).alias(c) for c in categories])
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in categories))
    def score(texts: pd.Series) -> pd.DataFrame:
        features, chain = shared.value
        parts = [chain.predict(features.matrix(texts.iloc[i : i + 512].tolist())) for i in range(0, len(texts), 512)]
        return pd.DataFrame(np.concatenate(parts) if parts else np.zeros((0, len(categories))), columns=list(categories))

    return score(text_or_empty(text))


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, quality, toxicity, toxic)`` for every row: both probabilities and the decision.

    A null text counts as empty. Repeated rows score alike and are all kept.
    """
    p = probabilities(train(docs, labels, key=key, text=text), F.col(text), docs.sparkSession)
    scored = docs.select(F.col(key), p.alias("p"))
    return scored.select(key, "p.quality", F.col("p.toxic").alias("toxicity"), (F.col("p.toxic") >= MAX_TOXIC).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns."""
    name = free_name(docs, "toxicity")
    p = probabilities(train(docs, labels, key=key, text=text), F.col(text), docs.sparkSession)
    return docs.withColumn(name, p).where(F.col(name)["toxic"] < MAX_TOXIC).drop(name)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return score_toxicity(read(spark, root, "documents"), read(spark, root, "labels"))
