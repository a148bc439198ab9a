"""Periodic stretches of a text: the same words again and again.

The dictionary of basic factors names every stretch of 1, 2, 4, ... words so that equal
stretches have equal names. Where a stretch comes again within its own length, the
distance is a possible period; such places in a row with one distance are an arithmetic
progression of occurrences and span a run. A stretch that occurs once is part of no longer
one that occurs twice, so each step only looks at what the last one found repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.llm.words import slices

#: A run repeats its period at least so often, and has at least so many words.
MIN_REPEATS, MIN_WORDS = 4, 6
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def find_runs(words: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, length and period of every run in ``words``, ordered by start, then period.

    A run is a stretch whose words ``period`` apart are equal, for no smaller period, and
    that no neighbouring word extends. ``words`` holds numbers of 0 or more; ``min_repeats`` is at least 4, from which
    on the first repetition of a stretch as long as the period lies one period further on.
    """
    if min_repeats < 4:
        raise ValueError("min_repeats is at least 4")
    names, at, size = words.astype(np.int64), np.arange(len(words)), 1
    found = [np.zeros((0, 3), np.int64)]
    while len(at):
        by_name = at[np.argsort(names[at], kind="stable")]
        same = names[by_name[1:]] == names[by_name[:-1]]
        step = np.diff(by_name)
        # Longer distances belong to longer stretches, shorter ones to shorter ones.
        near = same & (step <= size) & (2 * step > size)
        order = np.argsort(by_name[:-1][near])
        place, period = by_name[:-1][near][order], step[near][order]
        first = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(period) != 0))) if len(place) else place
        last = np.append(first[1:], len(place))[:len(first)] - 1
        # Equality with the word one period on reaches to the end of the last stretch.
        length = place[last] - place[first] + size + period[first]
        runs = np.stack([place[first], length, period[first]], 1)
        found.append(runs[length >= np.maximum(min_words, min_repeats * period[first])])
        repeated = np.append(same, False) | np.append(False, same)
        at = np.sort(by_name[repeated])
        known = np.zeros(len(words) + size, bool)
        known[at] = True
        at = at[known[at + size]]
        _, new = np.unique(names[at] << 32 | names[at + size], return_inverse=True)
        names = np.zeros(len(words), np.int64)
        names[at] = new
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_and_rest(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and its words without their repetitions."""
    words = pc.ascii_split_whitespace(texts)
    flat = words.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(real))[words.offsets.to_numpy() - words.offsets[0].as_py()]
    flat = flat.filter(pa.array(real))
    # Words of different texts get different numbers, so no run goes from one text into the next.
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    _, numbers = np.unique(text << 32 | flat.dictionary_encode().indices.to_numpy(), return_inverse=True)
    start, length, period = find_runs(numbers).T
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    left = np.append(0, np.cumsum(kept))[ends]
    rest = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(kept))), " ")
    owner = text[start]
    runs = pa.StructArray.from_arrays([pa.array(start - ends[owner]), pa.array(length), pa.array(period)],
                                      ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), runs), rest


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    ``runs`` has start, length and period, in words from 0, of all stretches that repeat a sequence of words
    four times or more, by start and period. ``collapsed`` is the text without the repetitions, its words joined by
    one space. Words are what white space of ASCII separates. A null or empty text has no runs and an
    empty rest. Repeated rows are searched alike, each on its own; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in slices(batch["text"].fill_null("")):
                runs, rest = _runs_and_rest(texts)
                yield pa.RecordBatch.from_arrays([doc_ids.slice(0, len(texts)), runs, rest], ["doc_id", "runs", "collapsed"])
                doc_ids = doc_ids.slice(len(texts))

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The most repeated run of every document, and checksums of all its runs and of its text without repetitions.

    The run with the most repetitions is the one with the greatest length by its period; the first of equal ones. A document
    without runs has null there. All runs are spelt as lines ``start,length,period``.
    """
    found = periodic_runs(docs)
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"),
                       lambda best, run: F.when(best.isNull() | more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
