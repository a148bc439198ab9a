"""Text quality: support vectors over n-gram indicators scaled by class log-count ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.llm.linear import Indicators, TextClassifier, fit_classifier, labelled_sample, score_texts
from tagweave.llm.tables import fold, read_corpus_table

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 6000
THRESHOLD = 0.3
#: Case, punctuation and repetition tell boilerplate and junk from prose, so words keep theirs.
INDICATORS = Indicators(sizes=(2, 3, 4), lower_case=False, repeats=True)


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> TextClassifier:
    """Fit on the documents that ``labels`` marks in its column ``quality`` (1 is good)."""
    return fit_classifier(*labelled_sample(docs, labels, "quality", limit), INDICATORS)


def score_quality(docs: DataFrame, classifier: TextClassifier, threshold: float = THRESHOLD) -> DataFrame:
    """How likely every document is good: ``doc_id``, ``score`` and ``predicted``.

    A null or empty text has no n-gram and gets the score of the bias alone.
    Repeated rows are scored alike, each on its own; other columns are ignored.
    """
    return score_texts(docs, classifier, threshold)


def quality_job(spark: SparkSession, data_dir: str, limit: int = SAMPLE, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document; one fold in five of the labels is held out from the fit."""
    docs, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = fold(labels["doc_id"], 5) == 0
    classifier = fit_quality(docs, labels.where(~held_out), limit)
    scored = score_quality(docs, classifier, threshold)
    return scored.select("doc_id", (fold(scored["doc_id"], 5) == 0).alias("held_out"), "score", "predicted")
