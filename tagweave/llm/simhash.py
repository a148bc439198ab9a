"""Near duplicates by SimHash fingerprints.

Fingerprints that differ in few bits also differ little in how many bits are set
in each segment. Those counts place a fingerprint in a grid, where a range join
under Manhattan distance, a lower bound of the bit distance, finds the cells in
which two fingerprints can meet. Within such a cell they are verified exactly: two
fingerprints differ in at most two bits if and only if one changed bit in each
leads to the same value. At most 65 fingerprints share such a value, so a cluster
of any size is linked without listing its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.tables import read_corpus_table, stored
from tagweave.operators.components import connected_components
from tagweave.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_SEGMENTS, _SEGMENT_BITS = 16, 4
_COUNT_BITS = 3  # holds 0 to 4 set bits of a segment
_PART = 1 << 16  # hashes whose bits are counted at a time


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number.

    A-Z is lower-cased and words end at ASCII white space. A bit is set if it is set
    in over half of the hashes of all runs of ``shingle_words`` words; a shorter text
    is one run, and a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts = (ends - lengths)[:len(words) - size + 1].tolist()
    runs = zip(starts, (ends[size - 1:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in runs), np.uint64, len(starts))
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _PART):
        part = hashes[i:i + _PART].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    majority = np.packbits(2 * set_bits > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint) of every document."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("bits"))


def _meetings(bits: Column) -> Column:
    """Grid cells within distance one of a fingerprint's own, as structs of the cell,
    the segment whose count differs (-1: none) and whether it is higher there."""
    counts = [F.bit_count(F.shiftrightunsigned(bits, _SEGMENT_BITS * i).bitwiseAND(F.lit(15)))
              for i in range(_SEGMENTS)]
    own = sum((F.shiftleft(c.cast("bigint"), _COUNT_BITS * i) for i, c in enumerate(counts)), F.lit(0).cast("bigint"))
    cells = [F.struct(own.alias("cell"), F.lit(-1).alias("segment"), F.lit(False).alias("higher"))]
    for i, count in enumerate(counts):
        one = F.lit(1 << _COUNT_BITS * i).cast("bigint")
        for higher, step, room in ((True, own + one, count < _SEGMENT_BITS), (False, own - one, count > 0)):
            cells.append(F.when(room, F.struct(step.alias("cell"), F.lit(i).alias("segment"),
                                               F.lit(higher).alias("higher"))))
    return F.filter(F.array(*cells), lambda x: x.isNotNull())


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (``bits``, ``other``) that join all fingerprints within two bits of each other.

    ``distinct`` has every fingerprint once, in ``bits``. Each set of fingerprints
    around one value is linked to its smallest member instead of pair by pair.
    """
    placed = distinct.select("bits", F.explode_outer(_meetings(F.col("bits"))).alias("at")).select("bits", "at.*")
    shared = (placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("cell"))
    met = placed.join(shared, "cell", "left_semi")
    # Values of the cell that are one changed bit away: a bit of that segment is set or cleared.
    changed = F.transform(
        F.sequence(F.lit(0), F.lit(_SEGMENT_BITS - 1)),
        lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("segment") * _SEGMENT_BITS + i))
    fitting = F.filter(changed, lambda bit: (F.col("bits").bitwiseAND(bit) == 0) == F.col("higher"))
    values = F.when(F.col("segment") < 0, F.array("bits")).otherwise(
        F.transform(fitting, lambda bit: F.col("bits").bitwiseXOR(bit)))
    around = (met.select("bits", F.explode_outer(values).alias("value"))
              .groupBy("value").agg(F.min("bits").alias("other"), F.collect_list("bits").alias("all"))
              .where(F.size("all") > 1))
    return around.select(F.explode("all").alias("bits"), "other").where("bits != other").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most two bits are linked; the
    component is named by the smallest ``doc_id`` in reach. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows each keep their
    row; a row without ``doc_id`` belongs to its component but cannot name one.
    Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    marked = stored(fingerprints(docs, shingle_words))
    first = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(link_fingerprints(first.select("bits")), "bits", "other")
    placed = (first.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
              .select("bits", "first_id", F.coalesce("component", "bits").alias("component")))
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_bits = placed.join(named, "component").select("bits", "component_id")
    return marked.join(by_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near duplicates of all documents."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))
