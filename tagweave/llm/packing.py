"""Documents packed into training sequences by best fit.

Documents are cut into pieces no longer than a sequence. Each piece goes where it leaves
the least space among a fixed number of open sequences, which a set of bits finds by their free
space. When too many are open, the fullest closes. Pieces only pass by, so a task's memory
does not depend on their number.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.bpe import id_lists
from tagweave.llm.tables import read_corpus_table, stored
from tagweave.llm.tokenstore import VOCABULARY, word_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Sequences that a task keeps open.
OPEN_SEQUENCES = 1 << 15
#: Pieces that one task packs; with many, the sequences left open at its end count for little.
TASK_PIECES = 1 << 16


class OpenSequences:
    """Open sequences by free space: bit ``f`` of ``free`` is set if one has room for exactly ``f`` tokens."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free, self.open, self.started = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of the next piece, which is not longer than a sequence."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.started
            self.started += 1
        if space > length:
            self.by_space[space - length].append(sequence)
            self.free |= 1 << space - length
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.size - space

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        self.open -= 1
        if not self.by_space[space]:
            self.free ^= 1 << space
        return sequence


def cut_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of all texts: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``.

    A document is its token ids and ``end_id``; a null or empty text has only that. One that is longer than
    ``size`` is cut into pieces of that length, the last of which may be shorter. ``start`` counts the document's
    ids before the piece. Repeated rows are documents of their own, also those without ``doc_id``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for ids, lengths in word_tokenizer(vocabulary).encode(batch["text"], end_id):
                pieces = -(-lengths // size)
                doc = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sizes = np.minimum(lengths[doc] - piece * size, size)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.take(pa.array(doc)), "piece": pa.array(piece, pa.int32()), "start": piece * size,
                    "length": sizes, "ids": id_lists(ids, sizes)})
                doc_ids = doc_ids.slice(len(lengths))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence that each goes to, and its place there.

    ``pieces`` has a column ``length`` of 1 to ``size``; all other columns are kept. Sequences have no gaps. The pieces
    are stored first, as their number says how many tasks pack them.
    """
    pieces = stored(pieces)
    tasks = -(-pieces.count() // TASK_PIECES) or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(size, OPEN_SEQUENCES), TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = np.array([sequences.place(length) for length in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            yield (batch.append_column("sequence_id", pa.array(placed[:, 0] + first))
                   .append_column("offset", pa.array(placed[:, 1])))

    schema = pieces.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")).schema
    return pieces.repartition(tasks).sortWithinPartitions(F.desc("length")).mapInArrow(place, schema)


def packed_sequences_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents, and give each piece's place and the checksum of its ids.

    The vocabulary defaults to the one with word ends in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = cut_documents(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
