"""Linear text classifiers over n-gram indicators scaled by naive Bayes log-count ratios.

An indicator's value is its log-count ratio, so that n-grams which tell nothing
about the label weigh nothing; rows are scaled to length one. The weights come
from dual coordinate descent on the hinge loss, and a logistic curve fitted on
rows kept out of that fit turns margins into scores from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.llm.ngrams import Distinct, buckets_of, character_ngrams, log_count_ratios, text_buckets
from tagweave.llm.words import batches, number_words


@dataclass(frozen=True)
class Indicators:
    """Which n-grams of a text count: characters of its words, and optionally word pairs.

    ``repeats`` adds one indicator for a word that follows itself and one for
    each pair of words that occurs again in the text, whatever the words are.
    """

    sizes: tuple[int, ...]
    bits: int = 18
    lower_case: bool = True
    repeats: bool = False

    def _split(self, text: str) -> list[str]:
        return (text.lower() if self.lower_case else text).split()

    def _repeated(self, words: np.ndarray) -> np.ndarray:
        """Marks for repetition: the same word twice running, and the share of repeated pairs by size."""
        if len(words) < 2:
            return np.zeros(0, np.int32)
        pairs = words[:-1].astype(np.int64) << 32 | words[1:]
        again = 1 - len(np.unique(pairs)) / len(pairs)
        marks = [1] * bool((words[:-1] == words[1:]).any()) + [2 + k for k in range(4) if again > 0.1 * 2 ** k]
        return buckets_of(np.array(marks, np.uint64), self.bits)

    def of(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The distinct buckets of every text; a null or empty text has none."""
        distinct = Distinct(self.bits)
        for part in batches(texts):
            numbers, rows = number_words(texts[part], self._split)
            buckets, lengths = character_ngrams(list(numbers), self.sizes, self.bits)
            starts = np.cumsum(lengths) - lengths
            for words in rows:
                found = text_buckets(words, starts, lengths, buckets, distinct)
                yield distinct(np.concatenate([found, self._repeated(words)])) if self.repeats else found


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier; small enough (a few MB at 18 bits) to send to every task."""

    indicators: Indicators
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Likelihood of label 1 for every text, from 0 to 1."""
        margins = np.array([_margin(row, self.ratios, self.weights, self.bias)
                            for row in self.indicators.of(texts)], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def _margin(row: np.ndarray, ratios: np.ndarray, weights: np.ndarray, bias: float) -> float:
    values = ratios[row]
    return float(weights[row] @ values) / np.sqrt(values @ values + 1e-9) + bias


def dual_coordinate_descent(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray,
                            cost: float = 1.0, passes: int = 10) -> tuple[np.ndarray, float]:
    """Weights and bias with the least hinge loss plus half the squared weights.

    Each step solves the dual problem for one row exactly and keeps its
    multiplier between 0 and ``cost``.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    signs = np.where(labels > 0, 1.0, -1.0)
    multipliers = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            values = ratios[rows[i]]
            values = values / np.sqrt(values @ values + 1e-9)
            slack = 1 - signs[i] * (weights[rows[i]] @ values + bias)
            # A row of length one and its bias term have a squared length of two.
            new = min(max(multipliers[i] + slack / 2, 0.0), cost)
            if new != multipliers[i]:
                step = (new - multipliers[i]) * signs[i]
                weights[rows[i]] += step * values
                bias += step
                multipliers[i] = new
    return weights, bias


def _logistic_curve(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method.

    Targets are moved slightly from 0 and 1, which keeps the curve finite where
    the margins separate the labels.
    """
    ones = labels.sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    curve = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * curve
        curve -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), slope)
    return float(curve[0]), float(curve[1])


def fit_classifier(texts: list[str | None], labels: np.ndarray, indicators: Indicators) -> TextClassifier:
    """Fit on labelled texts. With fewer than two texts of a label, every score is the share of label 1."""
    labels = np.asarray(labels, int)
    rows = list(indicators.of(texts))
    if min(np.bincount(labels, minlength=2)) < 2:
        nothing = np.zeros(1 << indicators.bits, np.float32)
        share = (labels.sum() + 1) / (len(labels) + 2)
        return TextClassifier(indicators, nothing, nothing, 0.0, 0.0, float(np.log(share / (1 - share))))
    # Every fifth text of each label gives the curve its margins.
    rank = np.zeros(len(labels), int)
    for label in (0, 1):
        rank[labels == label] = np.arange((labels == label).sum())
    kept_out = rank % 5 == 1

    def fit(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        own = [rows[i] for i in np.flatnonzero(chosen)]
        ratios = log_count_ratios(own, labels[chosen], indicators.bits)
        return ratios, *dual_coordinate_descent(own, labels[chosen], ratios)

    first = fit(~kept_out)
    margins = np.array([_margin(rows[i], *first) for i in np.flatnonzero(kept_out)])
    slope, offset = _logistic_curve(margins, labels[kept_out])
    ratios, weights, bias = fit(np.ones(len(rows), bool))
    return TextClassifier(indicators, ratios.astype(np.float32), weights.astype(np.float32), bias, slope, offset)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[list, np.ndarray]:
    """Texts and 0/1 labels of at most ``limit`` documents, chosen by a hash of their ids.

    Rows without a label are never chosen. Only ids are compared to choose;
    the chosen ones, bounded by ``limit``, are broadcast to pick their texts. A repeated
    id counts once, with its first text in string order.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("_id"), (F.col(label) > 0).cast("int").alias("_label")).distinct()
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(limit))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .groupBy("doc_id", "_label").agg(F.min("text").alias("text")).toPandas().sort_values(["doc_id", "_label"]))
    return rows["text"].tolist(), rows["_label"].to_numpy(int)


def score_texts(docs: DataFrame, classifier: TextClassifier, threshold: float) -> DataFrame:
    """``doc_id`` of every document with its ``score`` and ``predicted`` (1 from ``threshold`` up)."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()))

    return (docs.select("doc_id", score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
