"""Connected groups of an undirected graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 100


def connected_components(links: DataFrame, a: str, b: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of every node with a link.

    Every round hangs a node's larger neighbours on its smallest neighbour, then
    its smaller neighbours and itself on the smallest of them, until each group
    is a star around its smallest node. The number of links never grows, and the
    rounds grow with the logarithm of the longest path. A hub's links are joined
    with a single row, which Spark can split when they are many. The Spark driver
    sees two numbers a round.
    """
    stars = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint())
    before = None
    for _ in range(max_rounds):
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = (both.join(least, "node").where(F.col("root") > F.col("node"))
                  .select(F.col("root").alias("node"), F.col("least").alias("root"))
                  .unionByName(least.where(F.col("least") < F.col("node"))
                               .select("node", F.col("least").alias("root"))).distinct())
        # `larger` names each link once, from the larger node to the smaller one.
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        stars = (larger.join(least, "node").where(F.col("root") != F.col("least"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .unionByName(least.select("node", F.col("least").alias("root"))).distinct().checkpoint())
        state = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
        if state == before:
            return stars.select("node", F.col("root").alias("component")).unionByName(
                stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct())
        before = state
    raise RuntimeError(f"no stable groups after {max_rounds} rounds")
