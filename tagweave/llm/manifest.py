"""A Merkle manifest of a table: one root digest, and for every row a proof that it is part of it.

Rows are numbered within each group, and numbers are cut into digits. Grouping one digit away after the
other nests the nodes under their parent, up to a block of bounded size. Unfolding a block gives each row the
digests beside its way up, so no row is joined with its siblings. The tops of blocks, few as they are, are
the rows of the next tree, and the groups' roots those of the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagweave.llm.tables import stored

#: Columns that a row's digest covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
#: A digit of a row's number spans so many levels of the tree, and a block so many digits.
DIGIT_BITS, DIGITS = 4, 3
BLOCK_BITS = DIGIT_BITS * DIGITS


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values: each ``-`` if null, else its length in bytes, a colon and its text."""
    spelt = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(s).cast("string"), F.lit(":"), s), F.lit("-"))
                             for s in spelt]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(
        F.when(beside["left"], F.concat(beside["digest"], node)).otherwise(
            F.concat(node, F.coalesce(beside["digest"], F.lit("")))), 256))


def _height(n: Column) -> Column:
    """Levels above ``n`` nodes of which each two become one."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``rank`` within ``tree``, from 0, and ``height`` of the tree.

    Rows are sorted over all tasks, so a large tree is no task of its own. Only the number of rows
    of each tree in each task is summed up.
    """
    part = F.shiftright("_place", 33)
    placed = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_place", F.monotonically_increasing_id())).withColumn("_part", part)
    counts = placed.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("n"), F.min("_place").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    counts = stored(counts.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                                  _height(F.sum("n").over(tree)).alias("height")))
    return (placed.join(counts, ["tree", "_part"]).withColumn("rank", F.col("_place") + F.col("_shift"))
            .drop("_place", "_part", "_shift"))


def _levels(nodes: Column, levels: Column) -> Column:
    """The nodes and so many levels above them. The last node of a level may have no other beside it."""
    parents = lambda below: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int")),
        lambda i: F.sha2(F.concat(F.get(below, 2 * i), F.coalesce(F.get(below, 2 * i + 1), F.lit(""))), 256))
    return F.aggregate(_below(levels), F.array(nodes), lambda found, _: F.concat(
        found, F.array(parents(F.element_at(found, -1)))))


def _below(levels: Column) -> Column:
    return F.filter(F.array(*[F.lit(i) for i in range(DIGIT_BITS)]), lambda i: i < levels)


def _digit_levels(digit: int) -> Column:
    """Levels of the tree that a digit spans; a low tree ends before the highest digits."""
    return F.least(F.lit(DIGIT_BITS), F.greatest(F.lit(0), F.col("height") - DIGIT_BITS * digit))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block of nodes, with all of them nested under its ``node``."""
    digits = [f"digit{i}" for i in range(DIGITS)]
    number = lambda i: F.shiftright("rank", DIGIT_BITS * i).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")
    rows = nodes.select("tree", "height", F.shiftright("rank", BLOCK_BITS).alias("block"), "node", "kept",
                        *[number(i).alias(digit) for i, digit in enumerate(digits)]).repartition("tree", "block")
    inner = ["kept"]
    for i, digit in enumerate(digits):
        child = F.struct(F.col(digit).alias("digit"), "node", *inner)
        rows = (rows.groupBy("tree", "block", "height", *digits[i + 1:]).agg(F.collect_list(child).alias("children"))
                .withColumn("children", F.array_sort("children"))
                .withColumn("levels", _levels(F.col("children.node"), _digit_levels(i)))
                .withColumn("node", F.element_at("levels", -1)[0]))
        inner = ["children", "levels"]
    return rows


def _unfolded(blocks: DataFrame) -> DataFrame:
    """The nodes of all blocks, each with its ``proof`` up to the block's ``top``."""
    rows = blocks.select("tree", "block", "height", F.col("node").alias("top"), "children", "levels",
                         F.array().cast("array<struct<digest:string,left:boolean>>").alias("proof"))
    for i in reversed(range(DIGITS)):
        place = lambda level: F.call_function("shiftright", F.col("child.digit"), level)
        beside = F.transform(_below(_digit_levels(i)), lambda level: F.struct(
            F.get(F.get("levels", level), place(level).bitwiseXOR(F.lit(1))).alias("digest"),
            (place(level) % 2 == 1).alias("left")))
        inner = ["child.children", "child.levels"] if i else ["child.kept", F.col("child.node").alias("node")]
        rows = (rows.select("tree", "block", "height", "top", "levels", "proof", F.explode("children").alias("child"))
                .select("tree", "block", "height", "top", F.concat(beside, "proof").alias("proof"), *inner))
    return rows


def _trees(nodes: DataFrame, tallest: int) -> tuple[DataFrame, DataFrame]:
    """``tree``, ``kept``, ``node``, ``proof`` and ``root`` of all nodes, and the ``root`` of each tree.

    ``nodes`` has ``tree``, ``rank``, ``height``, ``node`` and ``kept``.
    """
    blocks = stored(_blocks(nodes))
    leaves = _unfolded(blocks).withColumnRenamed("top", "root")
    if tallest <= BLOCK_BITS:
        return leaves.drop("block", "height"), blocks.select("tree", F.col("node").alias("root"))
    tops = blocks.select("tree", F.col("block").alias("rank"), "node", F.col("block").alias("kept"),
                         F.greatest(F.lit(0), F.col("height") - BLOCK_BITS).alias("height"))
    upper, roots = _trees(tops, tallest - BLOCK_BITS)
    upper = stored(upper.select("tree", F.col("kept").alias("block"), F.col("proof").alias("above"), "root"))
    return (leaves.drop("root", "height").join(upper, ["tree", "block"])
            .select("tree", "kept", "node", F.concat("proof", "above").alias("proof"), "root"), roots)


def build_manifest(docs: DataFrame, kept: tuple[str, ...] = ("doc_id",), by: str = "lang", order: str = "doc_id") -> DataFrame:
    """The columns ``kept`` of every row, with its ``leaf``, the ``subroot`` of its group, the ``root`` and its ``proof``.

    The rows of each ``by`` (null is one as well) are the leaves of a tree, ascending by ``order``, nulls first; repeated
    values follow each other by their digests. Each two consecutive nodes become the digest of their digests, a last single one
    that of its own, until one is left. The groups' roots, in order, do the same. ``proof`` has the digest ``beside`` the
    way at every level, null where there is none, and whether it is on the left. An empty table has no rows.
    """
    value = F.col(by).cast("string")
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), value), F.lit("")).alias("tree"), F.col(order).alias("_order"),
                         leaf_digest([docs[c] for c in COVERED]).alias("node"), F.struct(*kept).alias("kept"))
    numbered = _numbered(leaves, ["_order", "node"])
    tallest = lambda nodes: nodes.agg(F.max("height")).first()[0] or 0
    rows, subroots = _trees(numbered, tallest(numbered))
    tops = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("kept"), F.col("root").alias("node")), ["kept"])
    upper, _ = _trees(tops, tallest(tops))
    upper = stored(upper.select(F.col("kept").alias("tree"), F.col("proof").alias("above"), F.col("root").alias("_root")))
    return rows.join(upper, "tree").select("kept.*", F.col("node").alias("leaf"), F.col("root").alias("subroot"),
                                           F.col("_root").alias("root"), F.concat("proof", "above").alias("proof"))
