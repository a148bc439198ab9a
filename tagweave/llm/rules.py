"""Quality rules whose thresholds follow each language and source.

Symbols, repeated lines, repeated phrases and word length are measured for every
document. Quantile sketches of those measures, one per language and source and
merged per language and over all, give each group its own limits, which are joined
to its documents. A group without enough documents takes the limits of its
language, and that of all documents if that has too few as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.tables import read_corpus_table, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents that a group needs for limits of its own.
MIN_GROUP = 200
#: A measure is far out if it is over the upper quartile by so many times the quartiles' distance.
FENCE = 3.0
#: Measures, each with the distance from the quartile that is always tolerated.
MEASURES = {"symbol_share": 0.05, "dup_line_share": 0.3, "repeat_share": 0.35, "word_length": 2.0}

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def measure_texts(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and phrase counts of every document, with its ``lang`` and ``source``.

    ``n_repeat_words`` counts the words that lie in a run of three words found twice or
    more in the text. Runs are compared by whole 64-bit hashes, sorted with their places. A
    null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    length = F.length("text").cast("bigint")
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", "lang", "source", text.alias("text")).select(
        "doc_id", "lang", "source",
        F.transform(F.filter(F.split("text", r"[\x20\x09-\x0D]+", -1), lambda w: w != ""), lambda w: F.xxhash64(w)).alias("words"),
        F.length(F.translate("text", _SPACE, "")).cast("bigint").alias("word_chars"),
        (length - F.length(F.translate("text", _SYMBOLS, ""))).alias("n_symbols"), lines.alias("lines"))
    counted = split.select(
        "doc_id", "lang", "source", "words", "word_chars", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"))
    word = lambda i: F.get("words", i)
    runs = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, word(i + 1), word(i + 2)).alias("run"), i.alias("place")))
    ordered = counted.withColumn("words", F.sort_array(runs))
    same = lambda x, i: F.coalesce(x["run"] == F.get("words", i)["run"], F.lit(False))
    twice = F.filter("words", lambda x, i: same(x, i - 1) | same(x, i + 1))
    placed = ordered.withColumn("words", F.sort_array(F.transform(twice, lambda x: x["place"].cast("bigint"))))
    # Each run covers its words up to the start of the next one.
    covered = F.transform("words", lambda x, i: F.least(F.lit(3).cast("bigint"), F.get("words", i + 1) - x))
    return placed.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_repeat_words"),
                         "n_lines")


def _limits(sketches: DataFrame, keys: list[str], merge: bool, name: str) -> DataFrame:
    """Upper limit of each measure by ``keys``, as a struct ``name``, for groups of ``MIN_GROUP`` documents."""
    if merge:
        merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
        sketches = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *merged)
    least = MIN_GROUP if keys else 1
    quartile = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
    limits = [(quartile(m, 0.75) + F.greatest(F.lit(slack), FENCE * (quartile(m, 0.75) - quartile(m, 0.25)))).alias(m)
              for m, slack in MEASURES.items()]
    return sketches.where(F.col("n") >= least).select(*[F.col(k).alias(f"{name}_{k}") for k in keys],
                                                      F.struct(*limits).alias(name))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts of every document, ``base_failed`` and ``kept``.

    A document fails the base rules with under 50 words or with over half of its words
    in repeated runs; null and empty texts fail. Of the others, those are kept that stay
    within every limit of their group; null languages and sources are groups like any
    other. Repeated rows are judged alike, each on its own; other columns are ignored.
    """
    n = F.col("n_words")
    measured = stored(measure_texts(docs).withColumn(
        "base_failed", (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)))
    shares = (measured.withColumn("symbol_share", F.try_divide("n_symbols", "word_chars"))
              .withColumn("dup_line_share", F.try_divide("n_dup_lines", "n_lines"))
              .withColumn("repeat_share", F.try_divide("n_repeat_words", "n_words"))
              .withColumn("word_length", F.try_divide("word_chars", "n_words")))
    sketches = stored(shares.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]))
    own = _limits(sketches, ["lang", "source"], False, "own")
    by_lang = _limits(sketches, ["lang"], True, "by_lang")
    overall = _limits(sketches, [], True, "overall")
    judged = (shares
              .join(own, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")),
                    "left")
              .join(by_lang, F.col("lang").eqNullSafe(F.col("by_lang_lang")), "left")
              .join(F.broadcast(overall), F.lit(True), "left")  # one row
              .withColumn("limits", F.coalesce("own", "by_lang", "overall")))
    within = F.lit(True)
    for measure in MEASURES:
        within &= F.col(measure) <= F.col("limits")[measure]
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))


def rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the rules."""
    return apply_rules(read_corpus_table(spark, data_dir, "documents"))
