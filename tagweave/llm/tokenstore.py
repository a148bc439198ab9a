"""Token ids in compact binary files: a static range asymmetric numeral system.

A segment file holds the ids of consecutive documents. All its blocks share one
table of symbol frequencies; each block has whole documents, its own checksum and
its own interleaved lanes, so blocks decode independently. Every lane has
checkpoints, its coder state and stream position at regular steps, and all
stretches between checkpoints decode side by side.

A segment is a NumPy archive with these arrays: ``doc_ids`` and ``doc_tokens`` (ids per
document), ``symbols`` and ``shares`` (the frequency table, summing to a power of two),
``block_tokens`` and ``block_crc32``, ``states`` and ``places`` (a row of checkpoints for
each lane) and ``words`` (the lanes' 32-bit words, lane after lane).
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import WhitespaceSplit

from tagweave.llm.bpe import byte_letters, id_lists
from tagweave.llm.tables import read_corpus_table, stored
from tagweave.llm.words import slices, spread
from tagweave.session import checkpoint_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SEGMENT_TOKENS, BLOCK_TOKENS = 1 << 20, 1 << 16
_LANES, _CHECKPOINT_STEPS = 64, 512
_LOWEST_STATE = 1 << 31


def _share_out(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Frequencies scaled to sum to ``2 ** bits``, each at least one, and ``bits``."""
    bits = max(12, int(len(counts)).bit_length() + 3)
    shares = 1 + counts * ((1 << bits) - len(counts)) // counts.sum()
    shares[counts.argmax()] += (1 << bits) - shares.sum()
    return shares.astype(np.uint64), bits


def _lane_layout(block_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token and number of tokens of every lane; a block's lanes take its tokens in turn."""
    first = np.cumsum(block_tokens) - block_tokens
    lane = np.arange(_LANES)
    return ((first[:, None] + lane).ravel(),
            np.maximum(0, (block_tokens[:, None] - lane + _LANES - 1) // _LANES).ravel())


def encode_segment(doc_ids: np.ndarray, doc_tokens: np.ndarray, ids: np.ndarray) -> bytes:
    """A segment file with the ``ids`` of documents, one document after the other."""
    symbols, dense, counts = np.unique(ids, return_inverse=True, return_counts=True)
    ends = np.cumsum(doc_tokens)
    # A block ends with the document that fills it.
    block = (ends - 1) // BLOCK_TOKENS
    last = np.flatnonzero(np.append(block[1:] != block[:-1], True)) if len(ends) else np.zeros(0, int)
    block_tokens = np.diff(ends[last], prepend=0)
    first, lengths = _lane_layout(block_tokens)
    checkpoints = int(-(-max(lengths, default=0) // _CHECKPOINT_STEPS))
    shares, bits = _share_out(counts) if len(symbols) else (np.zeros(0, np.uint64), 0)
    below = np.cumsum(shares) - shares
    order = np.argsort(-lengths, kind="stable")
    first, lengths = first[order], lengths[order]
    state = np.full(len(order), _LOWEST_STATE, np.uint64)
    steps = int(lengths[0]) if len(lengths) else 0
    alive = np.searchsorted(-lengths, -np.arange(steps), side="left")
    words, place = np.zeros((len(order), steps + 1), np.uint32), np.full(len(order), steps + 1)
    states, places = np.zeros((len(order), checkpoints), np.uint64), np.zeros((len(order), checkpoints), np.int32)
    for step in range(steps - 1, -1, -1):
        n = alive[step]
        symbol = dense[first[:n] + step * _LANES]
        share, now = shares[symbol], state[:n]
        full = np.flatnonzero(now >= share << np.uint64(63 - bits))
        place[full] -= 1
        words[full, place[full]] = now[full] & np.uint64(0xFFFFFFFF)
        now[full] >>= np.uint64(32)
        whole, rest = np.divmod(now, share)
        state[:n] = (whole << np.uint64(bits)) + rest + below[symbol]
        if step % _CHECKPOINT_STEPS == 0:
            states[:n, step // _CHECKPOINT_STEPS], places[:n, step // _CHECKPOINT_STEPS] = state[:n], place[:n]
    # Lanes go back to their own order; their words follow each other without gaps.
    back = np.argsort(order)
    used = (steps + 1 - place)[back]
    flat = spread(back * (steps + 1) + place[back], used)
    places = places[back] - place[back][:, None]
    crc = [zlib.crc32(part.astype("<u4").tobytes()) for part in np.split(ids, np.cumsum(block_tokens)[:-1])]
    out = io.BytesIO()
    np.savez(out, doc_ids=doc_ids, doc_tokens=doc_tokens, symbols=symbols.astype(np.uint32),
             shares=shares.astype(np.uint32), block_tokens=block_tokens, states=states[back], places=places,
             block_crc32=np.array(crc[:len(block_tokens)], np.uint32), words=words.ravel()[flat], used=used)
    return out.getvalue()


def decode_segment(file: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, tokens per document and all token ids of a segment file.

    Raises ``ValueError`` if a block does not have the checksum that it was written with.
    """
    parts = np.load(io.BytesIO(file))
    block_tokens, symbols, shares = parts["block_tokens"], parts["symbols"], parts["shares"].astype(np.uint64)
    ids = np.zeros(int(block_tokens.sum()), np.uint32)
    if len(ids):
        bits = int(shares.sum()).bit_length() - 1
        below = np.cumsum(shares) - shares
        slots = np.repeat(np.arange(len(shares)), shares.astype(np.int64))
        first, lengths = _lane_layout(block_tokens)
        states, words = parts["states"], np.append(parts["words"], np.uint32(0))
        lane_words = np.cumsum(parts["used"]) - parts["used"]
        # Each stretch between two checkpoints of a lane is decoded as if it were a lane.
        begin = np.arange(states.shape[1]) * _CHECKPOINT_STEPS
        left = np.clip(lengths[:, None] - begin, 0, _CHECKPOINT_STEPS).ravel()
        order = np.argsort(-left, kind="stable")
        left = left[order]
        at = (first[:, None] + begin * _LANES).ravel()[order]
        place = (lane_words[:, None] + parts["places"]).ravel()[order]
        state = states.ravel()[order]
        alive = np.searchsorted(-left, -np.arange(left[0]), side="left")
        for step, n in enumerate(alive):
            slot = state[:n] & np.uint64((1 << bits) - 1)
            symbol = slots[slot.astype(np.int64)]
            ids[at[:n] + step * _LANES] = symbols[symbol]
            now = shares[symbol] * (state[:n] >> np.uint64(bits)) + slot - below[symbol]
            low = np.flatnonzero(now < _LOWEST_STATE)
            now[low] = now[low] << np.uint64(32) | words[place[low]]
            place[low] += 1
            state[:n] = now
    for i, part in enumerate(np.split(ids, np.cumsum(block_tokens)[:-1]) if len(block_tokens) else []):
        if zlib.crc32(part.astype("<u4").tobytes()) != parts["block_crc32"][i]:
            raise ValueError(f"block {i} of the segment is damaged")
    return parts["doc_ids"], parts["doc_tokens"], ids


class WordTokenizer:
    """The tokenizers library, asked once for each distinct word of a batch of texts.

    That needs a vocabulary of byte letters and word ends, for which white space only
    separates words and case does not count. For any other, whole texts are encoded.
    """

    #: Latin and Cyrillic letters that stay one letter in lower case, then signs that no pattern joins to letters before them.
    _LETTERS_AND_SIGNS = (r"^(?P<letters>[a-zÀ-ÖØ-öø-įı-ɏЀ-ҁҊ-ԯ]+)"
                          r"(?P<signs>(?:[!-&(-/:;=?@\[-`{}~][!-/:;=?@\[-`{}~]*)?)$")
    _WORDS_AT_ONCE = 500

    def __init__(self, path: str):
        # Spark runs a task on every core, so threads of the tokenizers library would only wait for one.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content.lower() for token in self._tokenizer.get_added_tokens_decoder().values()]
        suffix = self._tokenizer.model.end_of_word_suffix if isinstance(self._tokenizer.model, BPE) else None
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(1 + max(vocabulary.values()), bool)
        self._ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # For words of letters alone, which need no normalising and no splitting but at white space.
        self._plain = Tokenizer(self._tokenizer.model)
        self._plain.pre_tokenizer = WhitespaceSplit()
        self._letters = {byte: letter for letter, byte in byte_letters().items() if byte != ord(" ")}
        sample = pa.array([" It IS\n.  sO Él, Ты"])
        self._by_word = bool(suffix) and self._by_words(sample)[0].tolist() == self._whole(sample)[0].tolist()

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self._tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words that have nothing but letters, and their number in each word."""
        words, parts = words.to_pylist(), []
        for i in range(0, len(words), self._WORDS_AT_ONCE):
            text = " ".join(words[i:i + self._WORDS_AT_ONCE]).lower().encode().decode("latin-1").translate(self._letters)
            parts.append(self._plain.encode_batch_fast([text], add_special_tokens=False)[0].ids)
        ids = np.fromiter(chain.from_iterable(parts), np.uint32)
        return ids, np.diff(np.flatnonzero(self._ends[ids]), prepend=-1)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = words.flatten().dictionary_encode()
        cut = pc.extract_regex(coded.dictionary, self._LETTERS_AND_SIGNS)
        plain = np.flatnonzero(cut.is_valid())
        letters, signs = (cut.field(i).take(pa.array(plain)).dictionary_encode() for i in range(2))
        other = np.flatnonzero(cut.is_null())
        # The distinct parts of words, one after the other, and the one or two parts of each word.
        found = [self._plain_words(letters.dictionary), self._whole(signs.dictionary), self._whole(coded.dictionary.take(pa.array(other)))]
        ids, lengths = np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])
        nothing = len(lengths)
        lengths = np.append(lengths, 0)
        starts = np.cumsum(lengths) - lengths
        parts = np.full((len(coded.dictionary), 2), nothing)
        parts[plain, 0] = letters.indices.to_numpy()
        parts[plain, 1] = signs.indices.to_numpy() + len(letters.dictionary)
        parts[other, 0] = np.arange(len(other)) + len(letters.dictionary) + len(signs.dictionary)
        ids, lengths = ids[spread(starts[parts.ravel()], lengths[parts.ravel()])], lengths[parts].sum(1)
        starts = np.cumsum(lengths) - lengths
        codes = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(lengths[codes]))[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return ids[spread(starts[codes], lengths[codes])], np.diff(ends)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of a slice of ``texts`` after the other, and their number in each text.

        Every text ends with ``end_id``; a null or empty text has only that.
        """
        for part in slices(texts.fill_null("")):
            ids, lengths = self._encode(part)
            yield np.insert(ids, np.cumsum(lengths), np.uint32(end_id)), lengths + 1

    def _encode(self, part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_word:
            # The library looks for special tokens in the text as it is, so texts that may have one are encoded whole.
            lowered = pc.ascii_lower(part)
            special = np.zeros(len(part), bool)
            for token in self._special:
                special |= pc.match_substring(lowered, token).to_numpy(zero_copy_only=False)
            if not special.any():
                return self._by_words(part)
            ids, lengths = self._by_words(pc.if_else(pa.array(special), "", part))
            rows = np.split(ids, np.cumsum(lengths)[:-1])
            whole, sizes = self._whole(part.filter(pa.array(special)))
            for i, row in zip(np.flatnonzero(special).tolist(), np.split(whole, np.cumsum(sizes)[:-1])):
                rows[i] = row
            return np.concatenate(rows), np.fromiter(map(len, rows), np.int64, len(rows))
        return self._whole(part)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """The vocabulary's tokenizer in this process; read once for all tasks that it runs."""
    if vocabulary not in _TOKENIZERS:
        _TOKENIZERS[vocabulary] = WordTokenizer(vocabulary)
    return _TOKENIZERS[vocabulary]


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID) -> None:
    """Encode all texts and write their ids to ``path`` as segment files, in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text has only that. Repeated rows
    are written one after the other; a row without ``doc_id`` has no place in the order and
    is left out. Segments are written by Spark as rows of a Parquet table (``part``, ``segment``,
    ``n_tokens``, ``file``), so a task that fails or runs twice leaves no partial file behind.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for ids, lengths in word_tokenizer(vocabulary).encode(batch["text"], end_id):
                own, doc_ids = doc_ids[:len(lengths)], doc_ids[len(lengths):]
                ends = np.cumsum(lengths)
                # A segment ends with the document that fills it.
                cuts = np.flatnonzero(np.diff((ends - 1) // SEGMENT_TOKENS)) + 1
                for docs, sizes, tokens in zip(np.split(own, cuts), np.split(lengths, cuts), np.split(ids, ends[cuts - 1])):
                    file = encode_segment(docs, sizes, tokens)
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                        "n_tokens": [len(tokens)], "file": pa.array([file], pa.binary())})
                    segment += 1

    (docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "part int, segment int, n_tokens bigint, file binary").write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    files = spark.read.parquet(path)
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote files.
    across = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(across), F.lit(0)).alias("part_start")))
    # Stored, so that Spark knows how small it is and need not shuffle the ids to join it.
    starts = stored(files.select("part", "segment",
                                 F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("segment_start"))
                    .join(parts, "part"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, file in zip(*[batch[c].to_pylist() for c in ("part", "segment", "file")]):
                doc_ids, lengths, ids = decode_segment(file)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(np.full(len(doc_ids), part, np.int32)),
                    "segment": pa.array(np.full(len(doc_ids), segment, np.int32)), "doc_id": doc_ids,
                    "before": np.cumsum(lengths) - lengths, "n_tokens": lengths, "ids": id_lists(ids, lengths)})

    documents = files.select("part", "segment", "file").mapInArrow(
        decode, "part int, segment int, doc_id bigint, before bigint, n_tokens bigint, ids binary")
    return documents.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("part_start") + F.col("segment_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_files_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None, path: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back and give each document's place and checksum.

    The vocabulary defaults to the one with word ends in ``TOKENIZER_DIR``, the path to a new folder in
    the shared checkpoint folder.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    path = path or f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_corpus_table(spark, data_dir, "documents"), vocabulary, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
