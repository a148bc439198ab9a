"""Hashed n-gram indicators of texts and their log-count ratios.

An n-gram is a bucket number below ``2 ** bits``. A text's features are the
distinct buckets that it has, so a repeated n-gram counts once.
"""

from __future__ import annotations

import numpy as np

from tagweave.llm.words import spread

_EDGE = 10  # a newline stands for the edge of a word, which holds no white space
_STEP, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def buckets_of(values: np.ndarray, bits: int) -> np.ndarray:
    """64-bit values as bucket numbers below ``2 ** bits``."""
    mixed = (values ^ (values >> np.uint64(29))) * _MIX
    return (mixed >> np.uint64(64 - bits)).astype(np.int32)


def character_ngrams(words: list[str], sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of each word, its two edges counting as characters.

    Returns all buckets, word after word, and the number of buckets of each word.
    """
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    text = "\n" + "\n".join(words) + "\n"
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    edge = chars == _EDGE
    word = np.cumsum(edge) - 1
    found, owner = [], []
    for size in sizes:
        if len(chars) < size:
            continue
        n = len(chars) - size + 1
        value = np.full(n, size, np.uint64)
        whole = np.ones(n, bool)
        for j in range(size):
            value = value * _STEP + chars[j:j + n]
            if 0 < j < size - 1:
                whole &= ~edge[j:j + n]
        at = np.flatnonzero(whole & ~(edge[:n] & edge[size - 1:]))
        found.append(buckets_of(value[at], bits))
        owner.append(word[at])
    if not found:
        return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
    owners = np.concatenate(owner)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order], np.bincount(owners, minlength=len(words))[:len(words)]


class Distinct:
    """Drops repeated buckets of a text in time linear to their number."""

    def __init__(self, bits: int):
        self._last = np.zeros(1 << bits, np.int64)

    def __call__(self, buckets: np.ndarray) -> np.ndarray:
        places = np.arange(len(buckets))
        self._last[buckets] = places
        return buckets[self._last[buckets] == places]


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, bits: int, smoothing: float = 1.0) -> np.ndarray:
    """Naive Bayes log-count ratio of every bucket: how much likelier label 1 makes it."""
    counts = np.full((2, 1 << bits), smoothing)
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    shares = counts / (np.bincount(labels.astype(int), minlength=2)[:, None] + 2 * smoothing)
    return np.log(shares[1] / shares[0])


def text_buckets(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray,
                 distinct: Distinct) -> np.ndarray:
    """Distinct buckets of a text, given its word numbers and each word's run of buckets."""
    own = np.unique(words)
    return distinct(buckets[spread(starts[own], lengths[own])])
