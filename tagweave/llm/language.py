"""Language of every text by a linear-chain conditional random field over its words.

Each word gets a label: affixes, character n-grams and a lexicon of frequent
words speak for its language, learned transitions for staying in the language
of its neighbours in the sentence, so code-switched text is labelled word by word. The
forward-backward algorithm gives every word's label probabilities; a text's
language is the label with the largest sum of them.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.llm.ngrams import buckets_of, character_ngrams
from tagweave.llm.tables import fold, read_corpus_table
from tagweave.llm.words import WordNumbers, batches, number_words, spread

#: Documents of each language that the field is fitted on, at most.
SAMPLE_PER_LANGUAGE = 300
UNDETERMINED = "und"
#: Least share of words in one language for a text to count as written in it.
MIN_SCORE = 0.4

_PARTS = 64  # into which the ids of a language are dealt while a sample is chosen
_BITS = 16
_SIZES = (2, 3, 4)
_LEXICON = 2000  # frequent words of the sample that count as whole words
_CHAIN, _CHAINS, _BATCH = 64, 3000, 128  # words of a training chain, chains, chains of a step
#: Letters with their vowel signs and accents. Fractions and raised digits are no letters.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*+")
_LONGEST = 256  # words of a chain in text without sentence ends
_BREAKS = ("\n", ".", "!", "?")
_WORD_OR_BREAK = regex.compile(r"\p{L}[\p{L}\p{M}]*+|[\n.!?]")


def _word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of each word, word after word, and their number per word.

    Word edges count as characters, so the n-grams at the edges are the affixes.
    """
    grams, counts = character_ngrams(words, _SIZES, _BITS)
    known = [(i, lexicon[word]) for i, word in enumerate(words) if word in lexicon]
    if known:
        at, entries = np.array(known).T
        grams = np.insert(grams, (np.cumsum(counts) - counts)[at], buckets_of(entries.astype(np.uint64), _BITS))
        counts[at] += 1
    return grams, counts


def _word_scores(buckets: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the feature weights of every word, one column per label."""
    if not len(counts):
        return np.zeros((0, weights.shape[1]))
    # Every word has at least its n-grams, so no run is empty.
    return np.add.reduceat(weights[buckets], np.cumsum(counts) - counts, axis=0)


def _cut(lengths: np.ndarray, most: int) -> np.ndarray:
    """Lengths of the same chains, in order, with longer ones cut after every ``most`` words."""
    rest = lengths % most
    parts = lengths // most + (rest > 0)
    out = np.full(int(parts.sum()), most)
    ends = np.cumsum(parts) - 1
    out[ends[rest > 0]] = rest[rest > 0]
    return out


def _messages(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each word hears from the words before it and from itself on, one column per label.

    All chains advance together, the longest first, so a step touches only
    chains that have a word there. Messages are scaled to sum to one.
    """
    chance = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(moves)
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    before, after = np.ones_like(chance), chance.copy()
    for t in range(1, len(alive)):
        at = starts[:alive[t]] + t
        now = (before[at - 1] * chance[at - 1]) @ step
        before[at] = now / now.sum(1, keepdims=True)
    for t in range(len(alive) - 2, -1, -1):
        at = starts[:alive[t + 1]] + t
        now = (after[at + 1] @ step.T) * chance[at]
        after[at] = now / now.sum(1, keepdims=True)
    return before, after


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Label probabilities of every word.

    ``scores`` has the words of all chains one after the other, ``lengths`` the
    chains' lengths, ``moves`` the score of each label after each other one.
    """
    before, after = _messages(scores, lengths, moves)
    both = before * after
    return both / both.sum(1, keepdims=True)


@dataclass(frozen=True)
class LanguageField:
    """Fitted weights of the random field; a few MB whatever the corpus."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def label_words(self, texts: list[str | None]) -> tuple[list[str], list[np.ndarray], list[np.ndarray]]:
        """Distinct words, each text's words as their numbers, and each text's label probabilities by word."""
        breaks = WordNumbers({mark: i for i, mark in enumerate(_BREAKS)})
        numbers, rows = number_words(texts, lambda text: _WORD_OR_BREAK.findall(text.lower()), breaks)
        words = list(numbers)[len(_BREAKS):]
        scores = _word_scores(*_word_features(words, self.lexicon), self.weights)
        every = np.concatenate(rows) - len(_BREAKS)
        text = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        is_word = every >= 0
        # Each sentence of each text is a chain of its own; a longer run of words is several.
        chain = (np.cumsum(~is_word) + text)[is_word]
        found = forward_backward(scores[every[is_word]], _cut(np.bincount(chain), _LONGEST), self.moves)
        ends = np.cumsum(np.bincount(text[is_word], minlength=len(rows)))[:-1]
        return words, np.split(every[is_word], ends), np.split(found, ends)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text; ``und`` and 0 for a text without a letter."""
        names, scores = [], []
        for part in batches(texts):
            for found in self.label_words(texts[part])[2] if self.languages else [()] * len(texts[part]):
                mean = found.mean(0) if len(found) else None
                names.append(UNDETERMINED if mean is None else self.languages[int(mean.argmax())])
                scores.append(0.0 if mean is None else min(1.0, float(mean.max())))
        return names, scores


def _chains(rows: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Training chains: half from one text, half code-switched, joined from runs of several texts."""
    words, marks = np.zeros((_CHAINS, _CHAIN), np.int64), np.zeros((_CHAINS, _CHAIN), np.int64)
    usable = [i for i, row in enumerate(rows) if len(row)]
    for k in range(_CHAINS):
        at = 0
        while at < _CHAIN:
            row = rows[i := usable[rng.integers(len(usable))]]
            run = _CHAIN if k % 2 else int(rng.integers(4, 40))
            start = int(rng.integers(max(1, len(row) - run)))
            run = min(run, _CHAIN - at, len(row) - start)
            words[k, at:at + run], marks[k, at:at + run] = row[start:start + run], labels[i]
            at += run
    return words, marks


def fit_language_field(texts: list[str], languages: list[str], passes: int = 4, rate: float = 0.3) -> LanguageField:
    """Fit on texts with known languages, by adaptive gradient steps on the labels' likelihood."""
    names = sorted(set(languages))
    labels = np.array([names.index(x) for x in languages], int)
    numbers, rows = number_words(texts, lambda text: _WORD.findall(text.lower()))
    words, k = list(numbers), len(names)
    if not words:
        return LanguageField([], {}, np.zeros((1 << _BITS, 0), np.float32), np.zeros((0, 0)))
    seen = Counter()
    for row in rows:
        seen.update(np.unique(row).tolist())
    lexicon = {words[i]: rank for rank, (i, n) in enumerate(seen.most_common(_LEXICON)) if n > 1}
    buckets, counts = _word_features(words, lexicon)
    starts = np.cumsum(counts) - counts
    rng = np.random.default_rng(0)
    chains, marks = _chains(rows, labels, rng)
    weights, moves = np.zeros((1 << _BITS, k)), np.zeros((k, k))
    squares, move_squares = np.full(weights.shape, 1e-6), np.full(moves.shape, 1e-6)
    for _ in range(passes):
        for batch in np.array_split(rng.permutation(len(chains)), max(1, len(chains) // _BATCH)):
            own, place = np.unique(chains[batch], return_inverse=True)
            own_buckets = buckets[spread(starts[own], counts[own])]
            scores = _word_scores(own_buckets, counts[own], weights)[place.ravel()]
            before, after = _messages(scores, np.full(len(batch), _CHAIN), moves)
            found = before * after
            found /= found.sum(1, keepdims=True)
            gold = np.eye(k)[marks[batch].ravel()]
            by_word = np.stack([np.bincount(place.ravel(), (gold - found)[:, j], len(own)) for j in range(k)], 1)
            each = np.repeat(by_word, counts[own], axis=0)
            slope = np.stack([np.bincount(own_buckets, each[:, j], 1 << _BITS) for j in range(k)], 1) / len(batch)
            slope -= 1e-5 * weights
            squares += slope ** 2
            weights += rate * slope / np.sqrt(squares)
            # A pair of neighbouring words meets between what each hears from its own side.
            inner = np.arange(len(scores)).reshape(len(batch), _CHAIN)[:, :-1].ravel()
            from_left = before[inner] * np.exp(scores[inner] - scores[inner].max(1, keepdims=True))
            pairs = from_left[:, :, None] * np.exp(moves) * after[inner + 1][:, None, :]
            expected = (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
            slope = (gold[inner].T @ gold[inner + 1] - expected) / len(batch)
            move_squares += slope ** 2
            moves += rate * slope / np.sqrt(move_squares)
    return LanguageField(names, lexicon, weights.astype(np.float32), moves.astype(np.float32))


def identify_languages(docs: DataFrame, field: LanguageField) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.

    The score is the mean probability of the predicted language over the words.
    A null text, or one without a letter, is ``und`` with score 0. Repeated rows
    are predicted alike, each on its own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, field: LanguageField, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text has a language.

    Texts without a letter go, and those of which no language has ``min_score`` of the words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("boolean")
    def identified(texts: pd.Series) -> pd.Series:
        names, scores = shared.value.predict(texts.tolist())
        return pd.Series([name != UNDETERMINED and score >= min_score for name, score in zip(names, scores)], dtype=bool)

    return docs.where(identified("text"))


def fit_on_documents(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageField:
    """Fit on at most ``per_language`` documents of each language that ``docs`` names in ``lang``.

    Documents are chosen by a hash of their ids, and a repeated id counts once in a language,
    with its first text in string order. Without any labelled text every prediction is ``und``.
    """
    ids = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang").distinct()
    # First within parts of a language, so that no task sees all of a large one.
    for part in (F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(_PARTS)), F.lit(0)):
        by_hash = Window.partitionBy("lang", "_part").orderBy(F.xxhash64("doc_id"), "doc_id")
        ids = (ids.withColumn("_part", part).withColumn("_rank", F.row_number().over(by_hash))
               .where(F.col("_rank") <= per_language))
    chosen = (ids
              .select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")))
    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
            .join(F.broadcast(chosen), (F.col("doc_id") == F.col("_id")) & (F.col("lang") == F.col("_lang")))
            .groupBy("doc_id", "lang").agg(F.min("text").alias("text")).toPandas().sort_values(["doc_id", "lang"]))
    return fit_language_field(rows["text"].tolist(), rows["lang"].tolist())


def language_job(spark: SparkSession, data_dir: str, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predict every document's language; one fold in four is held out from the fit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    field = fit_on_documents(docs.where(fold(docs["doc_id"], 4) != 2), per_language)
    found = identify_languages(docs, field)
    return found.select("doc_id", (fold(found["doc_id"], 4) == 2).alias("held_out"), "lang_pred", "score")
