"""Analytics over the snapshot log and the clean table: tiers, spellings,
crawl yield, tag reach, listener growth and change history.

Per-artist work is written so that one artist holding a large share of the
log is never processed whole in one task: aggregates use keyed ``max_by`` /
``min_by`` with map-side partial aggregation, and the change history orders
each artist's rows one bounded bucket (run time, block of arrival numbers)
at a time and hands each bucket the last row of the bucket before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.functions import drifted, is_blank, lower_key, parse_json_array, upper_key
from tagweave.operators.clean import CLEAN_ARTISTS_SQL
from tagweave.operators.sqltext import sql_is_blank, sql_json_array, sql_lower, sql_upper

DRIFT = 0.10
REACH_RSD = 0.01
# Tags whose sketch estimate is at most this many artists are counted exactly.
REACH_EXACT_LIMIT = 1000


def tier_distribution(clean: DataFrame) -> DataFrame:
    """Count and share of clean artists per popularity tier."""
    counts = clean.groupBy("popularity_tier").agg(F.count(F.lit(1)).alias("artists"))
    # At most four rows reach this window.
    total = F.sum("artists").over(Window.partitionBy())
    return counts.select("popularity_tier", "artists",
                         (F.lit(100.0) * F.col("artists") / total).alias("share_pct"))


def name_variants(raw: DataFrame) -> DataFrame:
    """Identity keys seen under more than one exact spelling."""
    spellings = (raw.filter(~is_blank("artist_name"))
                 .groupBy(upper_key("artist_name").alias("name_key"), "artist_name")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (spellings.groupBy("name_key")
            .agg(F.array_sort(F.collect_list("artist_name")).alias("spellings"),
                 F.sum("n").cast("bigint").alias("rows"))
            .filter(F.size("spellings") >= 2))


def discovery_tag_yield(clean: DataFrame) -> DataFrame:
    """Clean artists brought in by each discovery tag of the crawl."""
    return (clean.filter(F.col("source") == "snowball")
            .groupBy("discovery_tag")
            .agg(F.count(F.lit(1)).alias("artists"),
                 F.sum("listeners").cast("bigint").alias("total_listeners")))


def tag_observations(raw: DataFrame, kept: list[str] | None = None) -> DataFrame:
    """``name_key`` and ``tag`` of every tag on every row with a name; ``kept`` names further columns."""
    return (raw.filter(~is_blank("artist_name"))
            .select(*(kept or []), upper_key("artist_name").alias("name_key"),
                    F.explode(parse_json_array("tags")).alias("tag"))
            .filter(F.col("tag").isNotNull()))


def approx_tag_reach(raw: DataFrame, rsd: float = REACH_RSD,
                     exact_limit: int = REACH_EXACT_LIMIT) -> DataFrame:
    """Approximate distinct artists ever observed with each tag.

    Every tag gets a HyperLogLog++ sketch (merged map-side, so a tag on a
    large share of rows costs one small sketch per task). Tags whose estimate
    is at most ``exact_limit`` are then counted exactly from their own rows,
    so small counts are exact and only large ones are estimates. The sketch
    table (one row per tag) is checkpointed, so the log is scanned twice.
    """
    obs = tag_observations(raw)
    sketch = (obs.groupBy("tag").agg(F.approx_count_distinct("name_key", rsd).alias("est"))
              .checkpoint())
    small = sketch.filter(F.col("est") <= exact_limit).select("tag")
    exact = (obs.join(small, "tag", "left_semi").distinct()
             .groupBy("tag").agg(F.count(F.lit(1)).alias("exact")))
    return (sketch.join(exact, "tag", "left")
            .select("tag", F.coalesce(F.col("exact"), F.col("est")).cast("double")
                    .alias("artists_estimate")))


def listener_growth(raw: DataFrame, min_listeners: int = 100) -> DataFrame:
    """Listeners at the first and last eligible observation of each artist."""
    rows = (raw.filter(F.col("listeners").isNotNull() & (F.col("listeners") >= min_listeners)
                       & ~is_blank("artist_name") & F.col("run_ts").isNotNull())
            .dropDuplicates(["row_seq"]))
    order = F.struct("run_ts", "row_seq")
    g = (rows.groupBy(upper_key("artist_name").alias("name_key"))
         .agg(F.count(F.lit(1)).alias("observations"),
              F.min_by("listeners", order).alias("first_listeners"),
              F.max_by("listeners", order).alias("last_listeners")))
    return g.withColumn(
        "growth_pct",
        (F.lit(100.0) * (F.col("last_listeners") - F.col("first_listeners"))
         / F.col("first_listeners")).cast("double"))


SEQ_BLOCK = 100_000


def previous_in_key(rows: DataFrame, key: str, carried: list[str],
                    seq_block: int = SEQ_BLOCK) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: the previous row of the same key
    in (run_ts, row_seq) order. ``carried`` must start with ``row_seq``, which
    must be unique.

    Rows of a key are grouped into buckets (run_ts, row_seq div ``seq_block``),
    which are contiguous in that order and hold at most ``seq_block`` rows, so
    each bucket is one bounded sorted array. A window over a key's buckets
    hands every bucket the last row of the bucket before it, and each row is
    then paired with its predecessor by array position: one pass over the
    rows, no join, and no task sorts more than one bucket of one key.
    """
    bucket = F.struct(F.col("run_ts").alias("ts"),
                      F.floor(F.col("row_seq") / F.lit(seq_block)).alias("blk"))
    grouped = (rows.groupBy(key, bucket.alias("_bucket"))
               .agg(F.array_sort(F.collect_list(F.struct(*carried))).alias("_rows")))
    w = Window.partitionBy(key).orderBy("_bucket")
    grouped = grouped.withColumn("_prev_last", F.lag(F.element_at("_rows", -1)).over(w))
    paired = F.transform(
        "_rows",
        lambda x, i: F.struct(x.alias("cur"),
                              F.when(i == 0, F.col("_prev_last"))
                              .otherwise(F.col("_rows")[i - 1]).alias("prev")))
    exploded = grouped.select(key, F.explode(paired).alias("_p"))
    return exploded.select(key, *[F.col(f"_p.cur.{c}").alias(c) for c in carried],
                           *[F.col(f"_p.prev.{c}").alias(f"prev_{c}") for c in carried])


def history_changes(raw: DataFrame, drift: float = DRIFT, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """Listener drift and tag changes between consecutive observations of an artist.

    Repeated writes of one row are collapsed first; the de-duplication is an
    aggregate on ``row_seq`` that Spark combines map-side, so even a row
    written a very large number of times never reaches one window whole.
    """
    rows = (raw.filter(~is_blank("artist_name") & F.col("run_ts").isNotNull()
                       & F.col("listeners").isNotNull() & (F.col("source") != "chart_seed"))
            .dropDuplicates(["row_seq"])
            .select(lower_key("artist_name").alias("name_key"), "run_ts", "row_seq",
                    "listeners", parse_json_array("tags").alias("tags")))
    paired = previous_in_key(rows, "name_key", ["row_seq", "listeners", "tags"], seq_block)
    paired = paired.filter(F.col("prev_row_seq").isNotNull())
    tags_changed = F.coalesce(
        F.when(F.col("tags").isNotNull() & F.col("prev_tags").isNotNull(),
               F.sort_array("tags") != F.sort_array("prev_tags")), F.lit(False))
    out = paired.select("name_key", "row_seq", "prev_row_seq", "listeners", "prev_listeners",
                        drifted("prev_listeners", "listeners", drift).alias("drifted"),
                        tags_changed.alias("tags_changed"))
    return out.filter(F.col("drifted") | F.col("tags_changed"))


TIER_DISTRIBUTION_SQL = f"""
WITH clean_artists AS ({CLEAN_ARTISTS_SQL})
SELECT popularity_tier, count(*) AS artists,
       CAST(100.0 * count(*) / sum(count(*)) OVER () AS DOUBLE) AS share_pct
FROM clean_artists GROUP BY popularity_tier
"""

NAME_VARIANTS_SQL = f"""
SELECT {sql_upper('artist_name')} AS name_key,
       list_sort(list(DISTINCT artist_name)) AS spellings,
       count(*) AS rows
FROM artists_raw
WHERE NOT {sql_is_blank('artist_name')}
GROUP BY 1
HAVING count(DISTINCT artist_name) >= 2
"""

DISCOVERY_TAG_YIELD_SQL = f"""
WITH clean_artists AS ({CLEAN_ARTISTS_SQL})
SELECT discovery_tag, count(*) AS artists, CAST(sum(listeners) AS BIGINT) AS total_listeners
FROM clean_artists WHERE source = 'snowball' GROUP BY discovery_tag
"""

APPROX_TAG_REACH_SQL = f"""
SELECT tag, CAST(count(DISTINCT name_key) AS DOUBLE) AS artists_estimate FROM (
  SELECT {sql_upper('artist_name')} AS name_key, unnest({sql_json_array('tags')}) AS tag
  FROM artists_raw WHERE NOT {sql_is_blank('artist_name')}
) WHERE tag IS NOT NULL GROUP BY tag
"""

LISTENER_GROWTH_SQL = f"""
WITH rows AS (
  SELECT DISTINCT * FROM artists_raw
  WHERE listeners IS NOT NULL AND listeners >= 100 AND NOT {sql_is_blank('artist_name')}
    AND run_ts IS NOT NULL
)
SELECT {sql_upper('artist_name')} AS name_key, count(*) AS observations,
       arg_min(listeners, (run_ts, row_seq)) AS first_listeners,
       arg_max(listeners, (run_ts, row_seq)) AS last_listeners,
       CAST(100.0 * (arg_max(listeners, (run_ts, row_seq)) - arg_min(listeners, (run_ts, row_seq)))
         / arg_min(listeners, (run_ts, row_seq)) AS DOUBLE) AS growth_pct
FROM rows GROUP BY 1
"""

HISTORY_CHANGES_SQL = f"""
WITH rows AS (
  SELECT DISTINCT {sql_lower('artist_name')} AS name_key, run_ts, row_seq, listeners,
         {sql_json_array('tags')} AS tags
  FROM artists_raw
  WHERE NOT {sql_is_blank('artist_name')} AND run_ts IS NOT NULL AND listeners IS NOT NULL
    AND source <> 'chart_seed'
), paired AS (
  SELECT *, lag(row_seq) OVER w AS prev_row_seq, lag(listeners) OVER w AS prev_listeners,
         lag(tags) OVER w AS prev_tags
  FROM rows WINDOW w AS (PARTITION BY name_key ORDER BY run_ts, row_seq)
), flagged AS (
  SELECT name_key, row_seq, prev_row_seq, listeners, prev_listeners,
         abs(listeners - prev_listeners) / greatest(prev_listeners, 1) > 0.10 AS drifted,
         coalesce(CASE WHEN tags IS NOT NULL AND prev_tags IS NOT NULL
                       THEN list_sort(tags) <> list_sort(prev_tags) END, false) AS tags_changed
  FROM paired WHERE prev_row_seq IS NOT NULL
)
SELECT * FROM flagged WHERE drifted OR tags_changed
"""


def tag_trends(raw: DataFrame, min_listeners: int = 100) -> DataFrame:
    """Per calendar month and tag: distinct artists observed with the tag, the
    number of observations and the listeners summed over observations.

    Uses eligible rows (listener floor, non-blank name) with a run time, each
    repeated write once; a tag repeated in one row counts once for that row.
    """
    rows = (raw.filter(F.col("listeners").isNotNull() & (F.col("listeners") >= min_listeners)
                       & ~is_blank("artist_name") & F.col("run_ts").isNotNull())
            .dropDuplicates(["row_seq"])
            .select(F.trunc(F.to_date("run_ts"), "month").alias("month"),
                    upper_key("artist_name").alias("name_key"), "listeners",
                    F.explode(F.array_distinct(F.filter(parse_json_array("tags"),
                                                        lambda x: x.isNotNull()))).alias("tag")))
    return (rows.groupBy("month", "tag")
            .agg(F.count_distinct("name_key").alias("artists"),
                 F.count(F.lit(1)).alias("observations"),
                 F.sum("listeners").cast("bigint").alias("total_listeners")))


TAG_TRENDS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT * FROM artists_raw
  WHERE listeners IS NOT NULL AND listeners >= 100 AND NOT {sql_is_blank('artist_name')}
    AND run_ts IS NOT NULL
), tagged AS (
  SELECT CAST(date_trunc('month', run_ts) AS DATE) AS month, {sql_upper('artist_name')} AS name_key,
         listeners, row_seq, unnest(list_distinct({sql_json_array('tags')})) AS tag
  FROM rows
)
SELECT month, tag, count(DISTINCT name_key) AS artists, count(*) AS observations,
       CAST(sum(listeners) AS BIGINT) AS total_listeners
FROM tagged WHERE tag IS NOT NULL GROUP BY month, tag
"""


def catalogue_growth(raw: DataFrame, min_listeners: int = 100) -> DataFrame:
    """Per run, eligible rows and artists (upper-cased names) observed for the first
    time in that run, by run time then arrival order.

    The first observation per name is a keyed ``min_by`` with map-side partial
    results, so a name on a large share of the log costs one row per task.
    """
    eligible = raw.filter(F.col("listeners").isNotNull() & (F.col("listeners") >= min_listeners)
                          & ~is_blank("artist_name") & F.col("run_ts").isNotNull())
    first = (eligible.groupBy(upper_key("artist_name").alias("name_key"))
             .agg(F.min_by("run_id", F.struct("run_ts", "row_seq")).alias("run_id")))
    new = first.groupBy("run_id").agg(F.count(F.lit(1)).alias("new_artists"))
    per_run = (eligible.dropDuplicates(["row_seq"]).groupBy("run_id")
               .agg(F.min("run_ts").alias("run_ts"), F.count(F.lit(1)).alias("eligible_rows")))
    return (per_run.join(new, "run_id", "left")
            .select("run_id", "run_ts", "eligible_rows",
                    F.coalesce(F.col("new_artists"), F.lit(0)).cast("bigint").alias("new_artists")))


CATALOGUE_GROWTH_SQL = f"""
WITH eligible AS (
  SELECT DISTINCT * FROM artists_raw
  WHERE listeners IS NOT NULL AND listeners >= 100 AND NOT {sql_is_blank('artist_name')}
    AND run_ts IS NOT NULL
), first AS (
  SELECT {sql_upper('artist_name')} AS name_key, arg_min(run_id, (run_ts, row_seq)) AS run_id
  FROM eligible GROUP BY 1
), new AS (SELECT run_id, count(*) AS new_artists FROM first GROUP BY run_id)
SELECT e.run_id, min(e.run_ts) AS run_ts, count(*) AS eligible_rows,
       CAST(coalesce(any_value(n.new_artists), 0) AS BIGINT) AS new_artists
FROM eligible e LEFT JOIN new n ON e.run_id = n.run_id
GROUP BY e.run_id
"""
