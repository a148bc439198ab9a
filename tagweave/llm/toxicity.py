"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.llm.linear import Indicators, TextClassifier, fit_classifier, labelled_sample, score_texts
from tagweave.llm.tables import fold, read_corpus_table

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 6000
THRESHOLD = 0.7
#: Insults are told by their spelling, inflected or glued to other words as they may be.
INDICATORS = Indicators(sizes=(3, 4, 5))


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> TextClassifier:
    """Fit on the documents that ``labels`` marks in its column ``toxic`` (0 or 1)."""
    return fit_classifier(*labelled_sample(docs, labels, "toxic", limit), INDICATORS)


def score_toxicity(docs: DataFrame, classifier: TextClassifier, threshold: float = THRESHOLD) -> DataFrame:
    """How likely every document is toxic: ``doc_id``, ``score`` and ``predicted``.

    A null or empty text has no n-gram and gets the score of the bias alone.
    Repeated rows are scored alike, each on its own; other columns are ignored.
    """
    return score_texts(docs, classifier, threshold)


def toxicity_job(spark: SparkSession, data_dir: str, limit: int = SAMPLE, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document; one fold in three of the labels is held out from the fit."""
    docs, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = fold(labels["doc_id"], 3) == 1
    classifier = fit_toxicity(docs, labels.where(~held_out), limit)
    scored = score_toxicity(docs, classifier, threshold)
    return scored.select("doc_id", (fold(scored["doc_id"], 3) == 1).alias("held_out"), "score", "predicted")
