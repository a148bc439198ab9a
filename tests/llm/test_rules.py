import random
import re

from pyspark.sql import functions as F

from tagweave.llm.rules import apply_rules, measure_texts


def plain_counts(text):
    """The counts by their definitions, one text at a time."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_equal_their_definitions_and_junk_is_dropped(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" + rng.choice(["", "", "", "\n"]) for _ in range(n))
    texts = [None, "", " \n \n", "é ü\x0bx\x85y", "a b c a b c a b", "x\nx\n x\n\nx", "a a a a", "<|x|> 日本 # $"]
    texts += [" ".join(rng.choice("abc") for _ in range(n)) for n in range(1, 40)]
    texts += [prose(120) for _ in range(300)] + ["a b c " * 4000]
    junk = [" ".join(f"w{rng.randrange(10 ** 6)}###" for _ in range(100)) for _ in range(5)]
    rows = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, "x") for i, t in enumerate(texts + junk)]
    rows.append(rows[60])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, kept string")
    got = apply_rules(docs).collect()
    assert len(got) == len(rows)
    text_of = {r[0]: r[1] for r in rows}
    for row in got:
        expected = plain_counts(text_of[row.doc_id]) if row.doc_id != len(texts) - 1 else (12000, 12000, 0, 0, 12000)
        assert tuple(row)[1:6] == expected, text_of[row.doc_id]
        n, repeated = expected[0], expected[4]
        assert row.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert row.kept == (not row.base_failed and row.doc_id < len(texts))
    assert apply_rules(docs.limit(0)).count() == 0


def test_different_words_of_a_very_long_text_are_not_repeated(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("s").alias("source"),
                                 F.array_join(F.sequence(F.lit(1), F.lit(2_000_000)), " ").alias("text"))
    assert measure_texts(docs).first().n_repeat_words == 0
