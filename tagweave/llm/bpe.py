"""Byte-pair encoding by speculation, and decoding.

A word's tokens are first proposed by taking the longest known token again and
again. A sequence of tokens is the encoding if and only if every adjacent pair in it
is: if no merge across their border would have come before the merges that built
the two tokens. numpy tests that for all distinct pairs of a batch at once, and
only words with a failing pair are merged step by step, side by side.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.tables import read_corpus_table
from tagweave.llm.words import slices, spread, string_bytes

VOCABULARY = "byte_bpe_50k.json"

#: The split pattern of byte-level vocabularies: contractions, letters, numbers, other signs, white space.
_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_NEVER = np.iinfo(np.int64).max
#: Words of more bytes are merged one by one with a heap, others together with numpy.
_LONG = 128
#: A byte that no UTF-8 text has.
_BETWEEN = 0xFF

# Kinds of bytes. _OTHER is whatever is not ASCII and no white space: letters, digits or signs.
_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _OTHER, _SPACE, _BREAK = range(7)


def _kinds() -> np.ndarray:
    """The kind of every byte."""
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[:128] = [_LETTER if c.isalpha() else _DIGIT if c.isdigit() else _SIGN for c in map(chr, range(128))]
    kinds[9:14], kinds[32], kinds[39] = _BREAK, _SPACE, _APOSTROPHE
    return kinds


def _borders() -> np.ndarray:
    """Whether the split pattern always cuts between two kinds of bytes, at 8 times the first plus the second.

    White space ends what stands before it. A space belongs to what follows, other white space does not.
    """
    cuts = np.zeros((8, 8), bool)
    cuts[:_SPACE, _SPACE:_BREAK + 1] = True
    cuts[_BREAK, :_SPACE] = True
    cuts[_LETTER, [_DIGIT, _SIGN, _APOSTROPHE]] = cuts[_DIGIT, [_LETTER, _SIGN, _APOSTROPHE]] = True
    cuts[_SIGN, [_LETTER, _DIGIT]] = True
    return cuts.ravel()


_KINDS, _BORDERS = _kinds(), _borders()
#: White space outside ASCII, as UTF-8.
_WIDE_SPACES = re.compile("|".join(c for c in map(chr, range(128, 0x3001)) if c.isspace()).encode())


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it is
    printable in Latin-1, else the next free one from 256 up."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class BytePairEncoder:
    """A byte-level vocabulary."""

    tokens: list[bytes]
    merges: np.ndarray  # left token, right token, merged token, in merge order
    special: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        n = len(self.tokens)
        left, right, merged = self.merges.T
        if len(np.unique(merged)) < len(merged):
            raise ValueError("a token of the vocabulary is the result of two merges")
        self._built, self._left, self._right = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
        self._built[merged], self._left[merged], self._right[merged] = np.arange(len(merged)), left, right
        # A last key that no pair has, so that every search ends at a key.
        keys = np.append(left << 32 | right, _NEVER)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        # A token is proposed only if its own bytes are encoded as that token.
        sound = np.ones(n, bool)
        sound[merged] = self.adjacent(left, right, np.arange(len(merged)))
        for a, b, c in self.merges.tolist():
            sound[c] &= sound[a] & sound[b]
        sizes = np.array([len(t) for t in self.tokens])
        specials = np.isin(np.arange(n), list(self.special.values()))
        self._longest = ahocorasick.Automaton()
        self._bytes = np.full(256, -1)
        for i in np.flatnonzero(sound & ((self._built >= 0) | (sizes == 1)) & ~specials).tolist():
            self._longest.add_word(self.tokens[i].decode("latin-1"), i)
            if sizes[i] == 1:
                self._bytes[self.tokens[i][0]] = i
        if (self._bytes < 0).any():
            raise ValueError(f"the vocabulary lacks byte {int(self._bytes.argmin())}")
        self._longest.make_automaton()
        self._special = re.compile(b"|".join(re.escape(s.encode()) for s in sorted(self.special, key=len, reverse=True)) or b"(?!)")
        self._spelt = pa.array(self.tokens, pa.binary())

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        """Read a vocabulary in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        vocabulary, letters = parts["model"]["vocab"], byte_letters()
        special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        tokens = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, number in vocabulary.items():
            tokens[number] = bytes(letters[c] for c in token)
        for token, number in special.items():
            tokens[number] = token.encode()
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in parts["model"]["merges"]]
        return cls(tokens, np.array(merges, np.int64).reshape(-1, 3), special)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of the merge that joins each two tokens; the number of merges if there is none."""
        keys = left << 32 | right
        place = np.searchsorted(self._keys, keys)
        return np.where(self._keys[place] == keys, self._order[place], len(self.merges))

    def adjacent(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether each two tokens stay apart when only merges earlier than ``before`` are made.

        Both tokens are taken apart from their last merge back. At each stage the
        parts at the border must not merge before either is built into more; of
        two equal merges, the left one comes first.
        """
        apart = np.ones(len(left), bool)
        at, a, b = np.arange(len(left)), np.array(left), np.array(right)
        a_ends = np.broadcast_to(np.asarray(before, np.int64), a.shape).copy()
        b_ends = a_ends - 1
        while len(at):
            merge = self._merge_of(a, b)
            joined = (merge < len(self.merges)) & (merge < a_ends) & (merge <= b_ends)
            apart[at[joined]] = False
            going = ~joined & ((self._built[a] >= 0) | (self._built[b] >= 0))
            at, a, b, a_ends, b_ends = at[going], a[going], b[going], a_ends[going], b_ends[going]
            take_a = self._built[a] > self._built[b]
            a_ends, b_ends = np.where(take_a, self._built[a], a_ends), np.where(take_a, b_ends, self._built[b])
            a, b = np.where(take_a, self._right[a], a), np.where(take_a, b, self._left[b])
        return apart

    def _propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words and each one's word, by taking the longest known token again and again."""
        text = bytes([_BETWEEN]).join(words).decode("latin-1")
        tokens = np.fromiter((token for _, token in self._longest.iter_long(text)), np.int64)
        between = tokens == self._bytes[_BETWEEN]
        return tokens[~between], np.cumsum(between)[~between]

    @cached_property
    def _merges_of_pairs(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {(a, b): (i, c) for i, (a, b, c) in enumerate(self.merges.tolist())}

    def _merge_long_word(self, word: bytes) -> list[int]:
        """The word's tokens by making its earliest merge, the leftmost first, until none is left."""
        parts = self._bytes[np.frombuffer(word, np.uint8)].tolist()
        merge_of = self._merges_of_pairs
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        # Merges wait as one number each: merge, then place.
        waiting = [merge_of[pair][0] << 40 | i for i, pair in enumerate(zip(parts, parts[1:])) if pair in merge_of]
        heapq.heapify(waiting)
        while waiting:
            merge, i = divmod(heapq.heappop(waiting), 1 << 40)
            j = after[i]
            # The pair may have changed since.
            found = merge_of.get((parts[i], parts[j])) if j < len(parts) and parts[i] is not None else None
            if found is None or found[0] != merge:
                continue
            parts[i], parts[j] = found[1], None
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(parts) and (pair := (parts[left], parts[after[left]])) in merge_of:
                    heapq.heappush(waiting, merge_of[pair][0] << 40 | left)
        return [part for part in parts if part is not None]

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, one word after the other, and each one's word, by making the merges in their order.

        Every step makes the earliest merge of every word, the leftmost of equal ones.
        """
        sizes = np.fromiter(map(len, words), np.int64)
        long = np.flatnonzero(sizes > _LONG)
        by_hand = [self._merge_long_word(words[i]) for i in long.tolist()]
        done = [np.fromiter(chain.from_iterable(by_hand), np.int64)]
        done_owner = [np.repeat(long, [len(x) for x in by_hand])]
        short = np.flatnonzero(sizes <= _LONG)
        owner = np.repeat(short, sizes[short])
        parts = self._bytes[np.frombuffer(b"".join(words[i] for i in short.tolist()), np.uint8)]
        none = len(self.merges)
        merges = np.full(len(parts), none)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        merges[inside] = self._merge_of(parts[inside], parts[inside + 1])
        while len(parts):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            first = np.minimum.reduceat(merges * len(parts) + np.arange(len(parts)), starts)
            going = first < none * len(parts)
            rest = np.repeat(going, np.diff(starts, append=len(parts)))
            done.append(parts[~rest])
            done_owner.append(owner[~rest])
            # Merge, and close the gaps: of finished words, and of the right part of every merge.
            at = first[going] % len(parts)
            parts[at] = self.merges[merges[at], 2]
            rest[at + 1] = False
            at = np.cumsum(rest)[at] - 1
            parts, owner, merges = parts[rest], owner[rest], merges[rest]
            for left in (at, at[at > 0] - 1):
                left = left[left < len(parts) - 1]
                merges[left] = np.where(owner[left] == owner[left + 1], self._merge_of(parts[left], parts[left + 1]), none)
            if len(at) and at[-1] == len(parts) - 1:
                merges[-1] = none
        tokens, owner = np.concatenate(done), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, one word after the other, and each one's word."""
        raw = [word.encode("utf-8", "surrogatepass") for word in words]
        tokens, owner = self._propose(raw)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        pairs, place = np.unique(tokens[inside] << 32 | tokens[inside + 1], return_inverse=True)
        apart = self.adjacent(pairs >> 32, pairs & 0xFFFFFFFF)[place]
        wrong = np.unique(owner[inside[~apart]])
        merged, merged_owner = self.merge_words([raw[i] for i in wrong.tolist()])
        right = ~np.isin(owner, wrong)
        tokens, owner = np.append(tokens[right], merged), np.append(owner[right], wrong[merged_owner])
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def _cut(self, texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Stretches of all texts between which the split pattern cuts, and their number in each text.

        A special token is a stretch of its own.
        """
        data, edges = string_bytes(texts)
        kinds = _KINDS[data]
        for found in _WIDE_SPACES.finditer(data):
            kinds[found.start():found.end()] = _BREAK
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = _BORDERS[kinds[:-1] << 3 | kinds[1:]]
        # The last of several white spaces stands apart from the others if something follows that it does not belong to.
        last = np.flatnonzero((kinds[1:-1] == _BREAK) & (kinds[:-2] >= _SPACE) & (kinds[2:] < _SPACE)) + 1
        last = last[~np.isin(last + 1, edges)]
        narrow = data[last] < 128
        cuts[last[narrow]], cuts[last[~narrow] + 1] = True, False
        cuts[edges] = True
        for special in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, special)).tolist():
                for found in self._special.finditer(data[edges[i]:edges[i + 1]]):
                    cuts[edges[i] + found.start():edges[i] + found.end()] = False
                    cuts[[edges[i] + found.start(), edges[i] + found.end()]] = True
        places = np.flatnonzero(cuts).astype(np.int32)
        stretches = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data))
        return stretches.dictionary_encode(), np.diff(np.searchsorted(places, edges))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one text after the other, and their number in each text.

        A null text has none. Special tokens in a text keep their id.
        """
        all_ids, all_lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for part in slices(texts):
            stretches, counts = self._cut(part)
            words = [_SPLIT.findall(stretch) for stretch in stretches.dictionary.to_pylist()]
            tokens, word = self.encode_words(list(chain.from_iterable(words)))
            lengths = np.bincount(np.repeat(np.arange(len(words)), [len(x) for x in words])[word], minlength=len(words))
            starts = np.cumsum(lengths) - lengths
            for special, number in self.special.items():
                i = stretches.dictionary.index(special).as_py()
                if i >= 0:
                    starts[i], lengths[i], tokens = len(tokens), 1, np.append(tokens, number)
            codes = stretches.indices.to_numpy()
            lengths = lengths[codes]
            all_ids.append(tokens.astype(np.uint32)[spread(starts[codes], lengths)])
            ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
            all_lengths.append(np.diff(ends))
        return np.concatenate(all_ids), np.concatenate(all_lengths)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """The texts of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        data, edges = string_bytes(self._spelt.take(pa.array(ids)))
        edges = np.ascontiguousarray(edges[np.append(0, np.cumsum(lengths))], np.int32)
        raw = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in raw.to_pylist()], pa.string())


_ENCODERS: dict[str, BytePairEncoder] = {}


def _encoder(vocabulary: str) -> BytePairEncoder:
    """The vocabulary's encoder in this process; read once for all tasks that it runs."""
    if vocabulary not in _ENCODERS:
        _ENCODERS[vocabulary] = BytePairEncoder.from_file(vocabulary)
    return _ENCODERS[vocabulary]


def id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """``ids`` cut into rows of the given lengths, each as little-endian unsigned 32-bit integers."""
    edges = np.append(0, np.cumsum(lengths) * 4).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids as little-endian unsigned 32-bit integers.

    A null or empty text has none. Repeated rows are encoded alike, each on its own;
    other columns are ignored. ``vocabulary`` is a file that every executor can read.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(*_encoder(vocabulary).encode(texts))

    return docs.select("doc_id", encode("text").alias("ids"))


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with the text of its ``ids`` in a column ``decoded``; null ids decode to an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        data, edges = string_bytes(rows)
        return _encoder(vocabulary).decode(data.view("<u4"), np.diff(edges) // 4)

    return encoded.withColumn("decoded", decode("ids"))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text; number of tokens and SHA-256 of the ids and of the decoded text."""
    both = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encoding_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode all documents. The vocabulary defaults to the byte-level one in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encoding_digests(read_corpus_table(spark, data_dir, "documents"), vocabulary)
