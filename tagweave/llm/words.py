"""Words as numbers: every distinct word of a batch of texts is handled once.

A corpus repeats its words, so per-word work (features, tokens, scores) is done
for the distinct words of a batch and spread over the texts with numpy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Characters of text that one batch of word work holds at most, unless one text is longer.
BATCH_CHARS = 1 << 22
#: Bytes of text that one batch of Arrow work holds at most, unless one text is longer.
BATCH_BYTES = 1 << 24
#: Longer texts are cut into words piece by piece, so that no list holds all their words.
PIECE_CHARS = 1 << 20
_CUT = re.compile(r"(?<=\S)[ \n](?=\S)")


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word):
        number = self[word] = len(self)
        return number


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters.

    A piece ends before a single space or newline that a word follows, so that
    splitting the pieces gives the same words as splitting the text. A text
    without such a place is one piece.
    """
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def number_words(texts: Iterable[str | None], split: Callable[[str], list],
                 numbers: WordNumbers | None = None) -> tuple[WordNumbers, list[np.ndarray]]:
    """The distinct words of ``texts`` and, for every text, its words as numbers.

    ``split`` cuts a text into words. A null text has no words.
    """
    numbers = WordNumbers() if numbers is None else numbers
    look_up = numbers.__getitem__
    out = []
    for text in texts:
        parts = []
        for piece in pieces(text or ""):
            words = split(piece)
            parts.append(np.fromiter(map(look_up, words), np.int32, len(words)))
        out.append(parts[0] if len(parts) == 1 else np.concatenate(parts))
    return numbers, out


def batches(texts: list[str | None], limit: int = BATCH_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` with at most ``limit`` characters each, or one text."""
    start = held = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > start and held + size > limit:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(texts):
        yield slice(start, len(texts))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the runs ``starts[i] .. starts[i] + lengths[i]``, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``strings``, one after the other, and where each starts and the last ends.

    A null has no bytes.
    """
    if strings.null_count:
        strings = strings.fill_null(b"" if pa.types.is_binary(strings.type) else "")
    _, edges, data = strings.buffers()
    edges = np.frombuffer(edges, np.int32)[strings.offset:strings.offset + len(strings) + 1] if len(strings) else np.zeros(1, int)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[edges[0]:edges[-1]], edges.astype(np.int64) - edges[0]


def slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """``texts`` in slices of at most ``limit`` bytes each, or one text."""
    _, edges = string_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(edges, edges[start] + limit, side="right")) - 1)
        yield texts.slice(start, end - start)
        start = end
