import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagweave.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, root string, tree int"
RNG = random.Random(13)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node the digests beside its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(beside, at):
            way += nodes[i ^ 1:(i ^ 1) + 1]
        nodes, at = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], beside


def plain_manifest(rows):
    leaf = lambda row: digest(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]])
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0], leaf(row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [(sorted(groups[name]), *plain_tree([x[2] for x in sorted(groups[name])])) for name in names]
    root, above = plain_tree([tree[1] for tree in trees])
    return sorted((str(x[1]), x[2], subroot, root, tuple(way + up)) for (nodes, subroot, ways), up in zip(trees, above)
                  for x, way in zip(nodes, ways))


@pytest.mark.parametrize("bits,sizes", [(4, {"en": 70, None: 1, "": 17, "é": 2}), (1, {"en": 70, "de": 64, "fr": 9, "z": 8, "zz": 1}),
                                        (1, {"en": 1}), (1, {str(i): 1 for i in range(11)})])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, bits, sizes):
    # With digits of one bit a block holds eight rows, so there are blocks of blocks.
    monkeypatch.setattr(manifest, "DIGIT_BITS", bits)
    monkeypatch.setattr(manifest, "BLOCK_BITS", bits * manifest.DIGITS)
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(None if i == 5 else i - i % 9 // 8, RNG.choice([None, "web"]), lang, RNG.choice([None, 7]), RNG.choice([None, "", "ß\n"]), "x", 1)
            for i, lang in enumerate(langs)]
    rows += rows[3:4]
    RNG.shuffle(rows)
    found = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = found.withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, tuple(s.digest for s in r.proof if s.digest)) for r in found) == plain_manifest(rows)
    assert all(r.folded == r.root for r in found)


def test_manifest_of_no_rows_and_of_a_very_long_text(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (1, "web", "en", 9, "long " * 1_000_000, "x", 1)
    found = manifest.build_manifest(spark.createDataFrame([row], SCHEMA)).first()
    assert (found.leaf, found.subroot, found.root) == (plain_manifest([row])[0][1],) * 3 and found.proof == []
