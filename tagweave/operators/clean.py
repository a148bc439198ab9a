"""The clean artist table: one current row per case-folded artist name.

Eligible rows (at least ``min_listeners`` listeners, a non-blank name) are
reduced to one winner per upper-cased name: the latest run, then the crawl
source over refresh over chart seed, then the latest arrival. The winner is
found with a keyed ``max_by`` aggregate, which Spark combines map-side, so a
very popular artist that fills a large share of the log never lands whole in
one task. Only winners have their tag JSON parsed. A winner that is neither
a chart seed nor tagged removes the artist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions import is_blank, parse_json_array, popularity_tier, upper_key
from tagweave.operators.sqltext import sql_is_blank, sql_json_array, sql_tier, sql_upper

MIN_LISTENERS = 100
SEED_SOURCE = "chart_seed"
# Tie-break between rows of the same run: crawl rows first, then refresh, then seeds.
SOURCE_RANK = {"snowball": 3, "refresh": 2, "chart_seed": 1}

RAW_COLUMNS = ["run_id", "run_ts", "artist_name", "mbid", "listeners", "playcount",
               "tags", "bio_summary", "source", "discovery_tag", "row_seq"]
CLEAN_COLUMNS = ["artist_name", "mbid", "listeners", "playcount", "bio_summary", "source",
                 "discovery_tag", "run_id", "run_ts", "tags", "tag_count", "popularity_tier"]


def source_rank(col="source"):
    """Tie-break rank of a row source within one run (higher wins)."""
    c = F.col(col)
    expr = None
    for name, rank in SOURCE_RANK.items():
        expr = F.when(c == name, rank) if expr is None else expr.when(c == name, rank)
    return expr.otherwise(0)


def winner_order():
    """Ordering struct of the winner rule; the greatest value wins."""
    return F.struct(
        F.col("run_ts").isNotNull().alias("has_ts"),
        F.col("run_ts").alias("ts"),
        source_rank().alias("src"),
        F.col("row_seq").alias("seq"),
    )


def eligible_rows(raw: DataFrame, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    """Rows that may win: listeners known and at the floor or above, name not blank."""
    return raw.filter(F.col("listeners").isNotNull()
                      & (F.col("listeners") >= min_listeners)
                      & ~is_blank("artist_name"))


def latest_eligible(raw: DataFrame, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    """Winner row per upper-cased name, before the tag filter.

    Returns ``name_key`` plus the raw columns. This is also the state kept by
    the streaming maintenance of the clean table.
    """
    payload = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    return (eligible_rows(raw, min_listeners)
            .groupBy(upper_key("artist_name").alias("name_key"))
            .agg(F.max_by(payload, winner_order()).alias("w"))
            .select("name_key", "w.*"))


def finish_clean(winners: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse the winners' tags, drop untagged non-seeds, add count and tier; ``keep`` names further columns to return."""
    parsed = winners.withColumn("tags", parse_json_array("tags"))
    parsed = parsed.withColumn("tag_count", F.array_size("tags").cast("bigint"))
    kept = parsed.filter((F.col("source") == SEED_SOURCE) | (F.col("tag_count") > 0))
    return kept.withColumn("popularity_tier", popularity_tier("listeners")).select(*(keep or []), *CLEAN_COLUMNS)


def clean_artists(raw: DataFrame, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    """Deduplicated current artist table from the snapshot log."""
    return finish_clean(latest_eligible(raw, min_listeners))


def clean_changes(old: DataFrame, added: DataFrame, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    """What the rows ``added`` to the log ``old`` change in the clean table.

    ``change`` is ``added``, ``changed`` or ``removed``; other columns hold the new row, and NULL for a removed one. Only
    names that ``added`` has can change, and only their old winners are looked at.
    """
    newer = latest_eligible(added, min_listeners)
    names = newer.select("name_key")
    # The filter comes before the winners are found, so artists without new rows cost no shuffle.
    touched = old.join(names, upper_key("artist_name") == F.col("name_key"), "left_semi")
    before = latest_eligible(touched, min_listeners)
    after = latest_eligible(before.drop("name_key").unionByName(newer.drop("name_key")), min_listeners)
    row = F.struct(*CLEAN_COLUMNS)
    both = (finish_clean(before, ["name_key"]).select("name_key", row.alias("old"))
            .join(finish_clean(after, ["name_key"]).select("name_key", row.alias("new")), "name_key", "full"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select("name_key", change.alias("change"), "new.*")


CLEAN_ARTISTS_SQL = f"""
SELECT * REPLACE (CAST(tag_count AS BIGINT) AS tag_count) FROM (
  SELECT newest.artist_name, newest.mbid, newest.listeners, newest.playcount, newest.bio_summary,
         newest.source, newest.discovery_tag, newest.run_id, newest.run_ts,
         {sql_json_array('newest.tags')} AS tags, len({sql_json_array('newest.tags')}) AS tag_count,
         {sql_tier('newest.listeners')} AS popularity_tier
  FROM (SELECT arg_max(log, {{'time': coalesce(run_ts, TIMESTAMPTZ '0001-01-01 00:00:00+00'),
                             'source': list_position(['chart_seed', 'refresh', 'snowball'], source),
                             'seq': row_seq}}) AS newest
        FROM artists_raw AS log
        WHERE listeners >= 100 AND NOT {sql_is_blank('artist_name')}
        GROUP BY {sql_upper('artist_name')}))
WHERE tag_count > 0 OR source = 'chart_seed'
"""
