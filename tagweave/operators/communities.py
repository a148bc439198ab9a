"""Genres in the tag graph: groups of tags that go together far more than chance.

A division is judged by its modularity: the share of the pair weight inside
communities, less the share that chance would put there. Tags first move one
by one to the community that raises it most, then whole communities do, and
this is repeated until neither helps. Communities that have come apart are
split into their connected parts, which always raises it. Every step is
written and read back, so that plans stay as short as that of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.operators.components import connected_components
from tagweave.sources import stored

# A step must raise the modularity by more than this.
MIN_GAIN = 5e-7
# Up to this many useful moves, those that share no community are tried first.
FEW_MOVES = 16


def _best_moves(links: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Each node's most useful move: ``target`` (NULL: a community of its own) and its ``gain``.

    ``links`` names every link from both ends, and every node's link to itself;
    ``total`` is the sum of the weights. ``inside`` is the node's weight within
    its community, the link to itself included.
    """
    sizes = nodes.groupBy("community").agg(F.sum("degree").alias("size"))
    nodes = nodes.select("node", "degree", "community").join(sizes, "community")
    there = nodes.select(F.col("node").alias("other"), F.col("community").alias("target"), F.col("size").alias("room"))
    here = ["node", "degree", "community", "size"]
    # There are far more links than nodes. They are shuffled, as a broadcast would pass them through Spark's driver at every step.
    towards = (links.join(there.hint("shuffle_hash"), "other").join(nodes.hint("shuffle_hash"), "node").groupBy(*here, "target", "room")
               .agg(F.sum("weight").alias("all"),
                    F.sum(F.when(F.col("node") != F.col("other"), F.col("weight")).otherwise(0)).alias("weight")))
    own = F.col("target") == F.col("community")
    # What the links to a community exceed chance by, the node itself left out.
    excess = F.col("weight") - F.col("degree") * (
        F.col("room") - F.when(own, F.col("degree")).otherwise(0)) / F.lit(float(total))
    best = towards.groupBy(*here).agg(F.max(F.when(~own, F.struct(excess.alias("excess"), "target"))).alias("best"),
                                      F.max(F.when(own, excess)).alias("stay"),
                                      F.max(F.when(own, F.col("all"))).alias("inside"))
    joins = F.coalesce(F.col("best.excess") >= 0, F.lit(False))
    return best.select(*here, "inside", F.when(joins, F.col("best.target")).alias("target"),
                       ((F.when(joins, F.col("best.excess")).otherwise(0.0) - F.col("stay")) * 2
                        / F.lit(float(total))).alias("gain"))


def _modularity_and_moves(moves: DataFrame, total: int) -> tuple[int, int]:
    """Modularity times ``total`` squared, as an exact whole number, and the number of useful moves."""
    whole = "decimal(19,0)"
    row = moves.agg(F.sum("inside"), F.sum(F.col("degree").cast(whole) * F.col("size").cast(whole)),
                    F.count_if(F.col("gain") > MIN_GAIN)).first()
    return int(row[0]) * total - int(row[1]), row[2]


def _apart(moves: DataFrame) -> DataFrame:
    """Useful moves that share no community, so that their gains add up; the best one is among them."""
    useful = moves.where(F.col("gain") > MIN_GAIN)
    rank = F.struct("gain", "node")
    touched = useful.select("node", rank.alias("rank"), F.explode(F.array_compact(
        F.array("community", "target"))).alias("touched"))
    first = touched.groupBy("touched").agg(F.max("rank").alias("first"))
    return (touched.join(first, "touched").groupBy("node")
            .agg(F.bool_and(F.col("rank") == F.col("first")).alias("goes")).where("goes").select("node"))


def _settle(links: DataFrame, nodes: DataFrame, total: int, tag: str) -> tuple[DataFrame, int, bool]:
    """Move nodes until no single move helps; returns nodes, modularity (see above) and whether any moved.

    While there are many useful moves, half of them are made at once. If they
    hinder each other and the modularity does not rise, they are taken back and
    only moves that share no community are made, which always raises it.
    """
    moves = stored(_best_moves(links, nodes, total))
    value, useful = _modularity_and_moves(moves, total)
    moved, step = False, 0
    while useful:
        step += 1
        alone = F.concat(F.lit(f"{tag}{step}:"), "node")
        half = (F.col("gain") > MIN_GAIN) & (F.pmod(F.xxhash64("node", F.lit(step)), F.lit(2)) == 0)
        ways = [moves.join(_apart(moves).withColumn("goes", F.lit(True)), "node", "left")]
        if useful > FEW_MOVES:
            ways.insert(0, moves.withColumn("goes", half))
        for goes in ways:
            after = goes.select("node", "degree", F.when(F.col("goes"), F.coalesce("target", alone))
                                .otherwise(F.col("community")).alias("community"))
            tried = stored(_best_moves(links, after, total))
            new_value, new_useful = _modularity_and_moves(tried, total)
            if new_value > value:
                break
        else:  # gains below what a double can tell
            break
        moves, value, useful, moved = tried, new_value, new_useful, True
    return moves.select("node", "degree", "community"), value, moved


def _with_degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("community", F.col("node"))


def _between(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The same graph with each community as one node, linked to itself by what is inside it."""
    a = nodes.select("node", F.col("community").alias("a"))
    b = nodes.select(F.col("node").alias("other"), F.col("community").alias("b"))
    return stored(links.join(a, "node").join(b, "other").groupBy(F.col("a").alias("node"), F.col("b").alias("other"))
                  .agg(F.sum("weight").alias("weight")))


def _connected_parts(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Communities split into connected parts, each named after its smallest tag."""
    a = nodes.select("node", F.col("community").alias("a"))
    b = nodes.select(F.col("node").alias("other"), F.col("community").alias("b"))
    inside = links.join(a, "node").join(b, "other").where("a = b AND node < other").select("node", "other")
    parts = connected_components(inside, "node", "other")
    return stored(nodes.drop("community").join(parts, "node", "left")
                  .withColumn("community", F.coalesce("component", "node")).drop("component"))


def genre_communities(pairs: DataFrame) -> DataFrame:
    """The community of every tag in the pair graph, with its size and the modularity of the division.

    Pairs weigh as much as the artists that carry both tags. No single step
    improves the result by more than one millionth: neither moving one tag nor
    merging two communities. All sums that decide are exact and ties are broken
    by name, so a repeated run gives the same division. The Spark driver sees
    three numbers a step. An empty pair table gives no rows.
    """
    ends = F.array(F.struct(F.col("tag_a").alias("node"), F.col("tag_b").alias("other")),
                   F.struct(F.col("tag_b").alias("node"), F.col("tag_a").alias("other")))
    links = pairs.select(F.explode(ends).alias("e"), F.col("artist_count").alias("weight")).select("e.*", "weight")
    itself = links.select("node", F.col("node").alias("other"), F.lit(0).cast("bigint").alias("weight")).distinct()
    links = stored(links.unionByName(itself))
    total = links.agg(F.sum("weight")).first()[0]
    if not total:
        return pairs.sparkSession.createDataFrame(
            [], "tag string, community string, community_size bigint, modularity double")
    nodes, turn = _with_degrees(links), 0
    while True:
        turn += 1
        nodes, value, tags_moved = _settle(links, nodes, total, f"{turn}t")
        groups = _between(links, nodes)
        merged, value, groups_moved = _settle(groups, _with_degrees(groups), total, f"{turn}g")
        if groups_moved:
            names = merged.select(F.col("node").alias("community"), F.col("community").alias("into"))
            nodes = stored(nodes.join(names, "community").select("node", "degree", F.col("into").alias("community")))
        if tags_moved or groups_moved:
            continue
        parts = _connected_parts(links, nodes)
        count = F.count_distinct("community")
        if parts.agg(count).first() == nodes.agg(count).first():
            break
        nodes = parts
    sizes = parts.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return parts.join(sizes, "community").select(
        F.col("node").alias("tag"), "community", "community_size", F.lit(value / total ** 2).alias("modularity"))
