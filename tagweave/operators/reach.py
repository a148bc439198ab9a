"""How many artists tags reach, alone or together, over any runs, from small stored summaries.

A summary is a theta sketch of the artists seen with one tag in one run. Sketches merge, so
those of any runs and tags answer for all of them, and they intersect, which counts of artists cannot.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagweave.operators.catalog import tag_observations
from tagweave.sources import stored

#: Entries of a sketch, as a power of two. Estimates of unions then are off by 0.8% on average.
SKETCH_BITS = 14
#: Tags whose sketches, of 128 KB at most, are held in memory together with those of as many others.
BLOCK_TAGS = 64


def tag_summaries(raw: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """One sketch of upper-cased artist names for each tag and run. Rows without a run time are left out."""
    seen = tag_observations(raw.filter(F.col("run_ts").isNotNull()), ["run_id", "run_ts"])
    return seen.groupBy("run_id", "run_ts", "tag").agg(F.theta_sketch_agg("name_key", bits).alias("artists"))


def merged_by(summaries: DataFrame, *keys: Column, bits: int = SKETCH_BITS) -> DataFrame:
    """One sketch for each tag and value of ``keys``, such as the year of ``run_ts``."""
    return summaries.groupBy("tag", *keys).agg(F.theta_union_agg("artists", bits).alias("artists"))


def reach_together(sketches: list[Column], bits: int = SKETCH_BITS) -> tuple[Column, Column]:
    """Estimated artists seen with any of the tags that ``sketches`` stand for, and with all of them."""
    either = F.theta_sketch_estimate(reduce(lambda a, b: F.theta_union(a, b, bits), sketches)).cast("double")
    both = F.theta_sketch_estimate(reduce(F.theta_intersection, sketches)).cast("double")
    return either, F.least(either, both)


def pairs_in_blocks(pairs: DataFrame, blocks: int) -> DataFrame:
    """``pairs`` with the blocks that their tags are hashed into."""
    block = lambda tag: F.pmod(F.xxhash64(tag), F.lit(blocks))
    return pairs.select("tag_a", "tag_b", block("tag_a").alias("block_a"), block("tag_b").alias("block_b"))


def blocks_of_sketches(summaries: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sketches of each year, by tag, that answer for the ``pairs`` between two blocks."""
    wanted = pairs.select("block_a", "block_b", F.explode(F.array("tag_a", "tag_b")).alias("tag")).distinct()
    return (merged_by(summaries, F.year("run_ts").alias("year")).join(wanted, "tag").groupBy("block_a", "block_b", "year")
            .agg(F.map_from_entries(F.collect_list(F.struct("tag", "artists"))).alias("sketches")))


def tag_set_reach(summaries: DataFrame, pairs: DataFrame, block_tags: int = BLOCK_TAGS) -> DataFrame:
    """For each pair of tags and each year in which both were seen, the artists seen with either and with both.

    Tags are hashed into blocks of about ``block_tags``, and the sketches of two blocks meet in one row that answers for
    all pairs between them. So a sketch is copied once for each block that its tag has pairs with, not for each pair.
    """
    tags = summaries.agg(F.count_distinct("tag")).first()[0]
    pairs = stored(pairs_in_blocks(pairs, max(1, math.ceil(tags / block_tags))))
    asked = pairs.groupBy("block_a", "block_b").agg(F.collect_list(F.struct("tag_a", "tag_b")).alias("pairs"))
    sketch = lambda tag: F.col("sketches")[tag]

    def answer(pair: Column) -> Column:
        either, both = reach_together([sketch(pair["tag_a"]), sketch(pair["tag_b"])])
        return F.struct(pair["tag_a"].alias("tag_a"), pair["tag_b"].alias("tag_b"),
                        either.alias("either_estimate"), both.alias("both_estimate"))

    seen = F.filter("pairs", lambda pair: F.map_contains_key("sketches", pair["tag_a"]) & F.map_contains_key("sketches", pair["tag_b"]))
    return (blocks_of_sketches(summaries, pairs).join(asked, ["block_a", "block_b"])
            .select("year", F.explode(F.transform(seen, answer)).alias("pair"))
            .select("pair.tag_a", "pair.tag_b", "year", "pair.either_estimate", "pair.both_estimate"))
