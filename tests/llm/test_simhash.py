import random

import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from tagweave.llm.simhash import fingerprint, link_fingerprints, near_duplicates


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, near):
    """Smallest reachable index of each value, by comparing all pairs."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if near(a, b) and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


@pytest.mark.parametrize("text", [None, "", " \n\t ", "One", "One two", "A b c d  e\x0bf\x0cG a b c", "É\xa0x y É z",
                                  " ".join(str(i % 97) for i in range(5000))])
def test_fingerprint_counts_the_bits_of_every_shingle(text):
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_links_reach_exactly_the_fingerprints_within_two_bits(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "bits bigint")).collect()
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)
    near = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    linked = components(values, lambda a, b: (a, b) in near)
    wanted = components(values, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    assert linked == wanted
    assert len(set(wanted)) > 5


def test_near_duplicates_of_odd_rows(spark):
    long_text = " ".join(f"w{i % 5000}" for i in range(40000))
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(7, base), (3, base.upper()), (9, base + " word1"), (1, None), (5, ""), (4, " \n"), (8, "lone text"),
            (8, "lone text"), (20, long_text), (21, long_text + " end"), (None, base)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("fingerprint", F.lit("x"))
    got = near_duplicates(docs).collect()
    bits = [plain_fingerprint(t) for _, t in rows]
    expected = []
    roots = components(bits, lambda a, b: (a ^ b).bit_count() <= 2)
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if roots[j] == roots[i] and rows[j][0] is not None]
        expected.append((doc_id, f"{bits[i]:016x}", min(ids)))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(50)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b"), (2, "c"), (None, "c"), (3, "c"), (3, "d")]
    docs = spark.createDataFrame([(i, texts[name], name) for i, name in rows], "doc_id bigint, text string, name string")
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.name, r.doc_id) for r in kept.collect()) == [("a", 1), ("b", None), ("c", 2), ("d", 3)]
