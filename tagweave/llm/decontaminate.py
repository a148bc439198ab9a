"""Benchmark passages in documents, exact or slightly changed.

Wherever a document shares a run of five words with a benchmark item, a window of the
item's size is laid over the document so that the shared runs coincide; a window
that shares no run cannot be similar. Windows and items get SimHash fingerprints, cut
into one more block than the bits in which two may differ: fingerprints within that
radius agree in a whole block at least, so an equality join on blocks finds them all.
The similarity of those candidates is then computed exactly, every run counting as often
as it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.tables import read_corpus_table, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Fingerprints of texts with similarity 0.8 differ in ten bits on average, and hardly ever in over 20.
MAX_BITS = 20


def _shingled(table: DataFrame, key: str) -> DataFrame:
    """``key`` and the hashes of all runs of five words (``shingles``), lower-cased, in order."""
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+", -1), lambda w: w != "")
    hashed = table.select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("_words"))
    later = lambda i: [F.get("_words", i + j) for j in range(1, SHINGLE_WORDS)]
    starts = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.lit(0)))
    return hashed.select(key, F.transform(starts, lambda w, i: F.xxhash64(w, *later(i))).alias("shingles"))


def _simhash(shingles: str) -> Column:
    """The bits that are set in over half of the hashes."""
    def bit(i: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0).cast("bigint"),
                           lambda n, x: n + F.call_function("shiftright", x, i).bitwiseAND(F.lit(1)))
        return F.call_function("shiftleft", (2 * ones > F.size(shingles)).cast("bigint"), i)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda out, i: out.bitwiseOR(bit(i)))


def _blocks(bits: str) -> Column:
    """The fingerprint's blocks, each with its number."""
    edges = [64 * i // (MAX_BITS + 1) for i in range(MAX_BITS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << b - a) - 1))
                              .alias("value")) for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def _similarity(a: str, b: str) -> Column:
    """Shared runs over all runs of two texts, each run counting as often as it occurs."""
    times = lambda x, texts: F.size(F.filter(texts, lambda y: y == x))
    counted = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(x, a), times(x, b)))
    # If one text repeats no run, neither do the shared ones, and nothing needs counting.
    once = lambda text: F.size(F.array_distinct(text)) == F.size(text)
    shared = F.when(once(a) | once(b), F.size(F.array_intersect(a, b))).otherwise(counted)
    return shared / (F.size(a) + F.size(b) - shared)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` and ``similarity`` of every passage like a benchmark item.

    ``start`` is the passage's first word, counted from 0. Null texts and items of under
    five words match nothing. Repeated rows of either table give each passage once;
    rows without an id are left out and other columns ignored.
    """
    items = stored(_shingled(benchmark.where("item_id IS NOT NULL"), "item_id").distinct())
    items = stored(items.where(F.size("shingles") > 0).select(
        "item_id", "shingles", F.size("shingles").alias("size"), _simhash("shingles").alias("bits")))
    runs = items.select("item_id", "size", F.posexplode("shingles").alias("offset", "shingle"))
    shingled = _shingled(docs.where("doc_id IS NOT NULL"), "doc_id")
    # The join keeps the few runs that an item has; the benchmark's side is the small one. The outer
    # form of explode spares a filter on the array, for which Spark would compute it once more.
    places = stored(shingled.select("doc_id", F.posexplode_outer("shingles").alias("place", "shingle"))
                    .join(runs, "shingle")
                    .select("doc_id", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start"), "size", "item_id")
                    .distinct())
    touched = docs.join(places.select("doc_id").distinct(), "doc_id", "left_semi")
    windows = (_shingled(touched, "doc_id").join(places.drop("item_id").distinct(), "doc_id")
               .select("doc_id", "start", "size", F.slice("shingles", F.col("start") + 1, F.col("size")).alias("window")))
    marked = stored(windows.distinct().withColumn("found", _simhash("window")))
    blocks = items.select("item_id", "bits", F.explode(_blocks("bits")).alias("at"))
    # A window only meets items that it shares a run with at the same place; no other can be similar.
    pairs = (marked.join(places, ["doc_id", "start", "size"])
             .select("doc_id", "start", "item_id", "found", "window", F.explode(_blocks("found")).alias("at"))
             .join(blocks, ["item_id", "at"]).where(F.bit_count(F.col("found").bitwiseXOR(F.col("bits"))) <= MAX_BITS)
             .select("doc_id", "start", "window", "item_id").distinct())
    return (pairs.join(items.select("item_id", "shingles"), "item_id")
            .select("doc_id", "item_id", "start", _similarity("window", "shingles").alias("similarity"))
            .where(F.col("similarity") >= min_similarity).distinct())


def leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages of all benchmark items in all documents."""
    return find_leaks(*(read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")))
