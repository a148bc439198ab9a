"""Seed tags for a crawl: few tags that together reach every tagged artist."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.sources import stored

MARGIN_PCT = 90


def seed_tag_cover(clean: DataFrame, margin_pct: int = MARGIN_PCT) -> DataFrame:
    """Tags in the order in which a crawl should use them, until every tagged artist is reached.

    Every tag adds at least one artist, and at least ``margin_pct`` per cent of
    what the best tag not yet chosen would add. Tags are chosen in rounds, many
    at a time. A round lines the tags up by the artists they would add (ties by
    tag) and gives each artist to the first of its tags. A tag that keeps too
    few of its artists waits for another round. A tag is taken if it keeps
    enough of its own artists and of those of the largest waiting tag: what a
    tag would add only falls while others are chosen, so it is then within the
    margin of all tags behind it and of all that wait. The first tag in line is
    always taken. The rounds follow the logarithm of the largest tag, not the
    number of tags.

    Artists without a tag are left out; NULL and empty tags do not count.
    """
    named = F.filter("tags", lambda t: t.isNotNull() & (t != ""))
    left = stored(clean.select("artist_name", F.explode(F.array_distinct(named)).alias("tag")))
    rounds = []
    place = F.struct((-F.col("reach")).alias("less"), "tag").alias("place")
    while True:
        reach = left.groupBy("tag").agg(F.count(F.lit(1)).alias("reach"))
        kept = (left.join(reach, "tag").groupBy("artist_name").agg(F.min(place).alias("place"))
                .groupBy("place.tag").agg(F.count(F.lit(1)).alias("kept")))
        line = reach.join(kept, "tag", "left").select("tag", "reach", F.coalesce("kept", F.lit(0)).alias("kept"))
        line = stored(line)
        enough = F.col("kept") * 100
        waits = F.when(enough < F.col("reach") * margin_pct, F.col("reach")).otherwise(0)
        waiting = line.agg(F.max(waits)).first()[0]
        if waiting is None:  # no artist is left
            break
        taken = line.where(enough >= F.greatest("reach", F.lit(waiting)) * margin_pct).select("tag", "reach")
        reached = left.join(taken, "tag").groupBy("artist_name").agg(F.min(place).alias("place"))
        marked = stored(left.join(reached, "artist_name", "left"))
        rounds.append(marked.where(F.col("tag") == F.col("place.tag"))
                      .select(F.lit(len(rounds)).alias("round"), "place"))
        left = marked.where("place IS NULL").select("artist_name", "tag")
    if not rounds:
        return clean.sparkSession.createDataFrame([], "tag string, position bigint, new_artists bigint, covered bigint")
    chosen = stored(reduce(DataFrame.unionByName, rounds).groupBy("round", "place")
                    .agg(F.count(F.lit(1)).alias("new_artists")))
    # One row a round: what was chosen and reached before it.
    earlier = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    before = (chosen.groupBy("round").agg(F.count(F.lit(1)).alias("n"), F.sum("new_artists").alias("artists"))
              .select("round", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("tags_before"),
                      F.coalesce(F.sum("artists").over(earlier), F.lit(0)).alias("artists_before")))
    inside = Window.partitionBy("round").orderBy("place")
    return (chosen.withColumns({"n": F.row_number().over(inside),
                                "sum": F.sum("new_artists").over(inside)}).join(before, "round")
            .select("place.tag", (F.col("tags_before") + F.col("n")).cast("bigint").alias("position"), "new_artists",
                    (F.col("artists_before") + F.col("sum")).cast("bigint").alias("covered")))
