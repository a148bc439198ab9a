"""The tag graph: co-occurrence pairs, the pair visibility policy, per-tag
rankings and connected tag groups.

Pairs are generated inside each clean artist's row rather than by a
self-join: a clean table has one row per artist, so the artist's tags are
reduced to (tag, multiplicity), every ordered pair of distinct tags
``a < b`` gets weight ``m_a * m_b`` (its number of pairings), and one
grouped aggregate with map-side partial sums gives the distinct artist
count (one row per artist and pair), the listener total over pairings and
the mean per pairing. This needs one shuffle and no distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.operators.clean import CLEAN_ARTISTS_SQL
from tagweave.operators.components import connected_components

MIN_ARTISTS = 3
PRIVILEGED_ROLES = ("ACCOUNTADMIN", "DSS_ROLE")
PUBLIC_MIN_ARTISTS = 10
DEFAULT_ROLE = "PUBLIC"
TOP_PARTNERS = 10


def _counted_tags(tags_col: str = "tags"):
    """One row's distinct tags in order, each with how often it occurs; NULL elements are left out.

    In a sorted list a tag's copies stand together, so each distinct tag is
    counted by its first place and the next tag's.
    """
    tags = F.array_sort(F.filter(F.col(tags_col), lambda x: x.isNotNull()))
    starts = F.transform(F.array_distinct(tags), lambda t: F.struct(
        t.alias("tag"), (F.array_position(tags, t) - 1).alias("at")))
    return F.struct(starts.alias("starts"), F.size(tags).cast("bigint").alias("n"))


def tag_pairs(rows: DataFrame, *keep: str) -> DataFrame:
    """Every pair ``tag_a < tag_b`` of each row's ``tags`` with its number of pairings ``w``.

    The list is counted once, then its first tags are exploded and after them
    the partners that follow, so a list of n tags costs its n(n-1)/2 pairs.
    """
    counted = rows.select(*keep, _counted_tags().alias("c")).select(
        *keep, F.transform("c.starts", lambda s, i: F.struct(
            s["tag"].alias("tag"),
            (F.coalesce(F.get("c.starts", i + 1)["at"], F.col("c.n")) - s["at"]).alias("m"))).alias("all"))
    first = counted.select(*keep, "all", F.posexplode_outer("all").alias("i", "a")).where("a IS NOT NULL")
    later = F.slice("all", F.col("i") + 2, F.size("all"))
    return (first.select(*keep, "a", F.explode_outer(later).alias("b")).where("b IS NOT NULL")
            .select(*keep, F.col("a.tag").alias("tag_a"), F.col("b.tag").alias("tag_b"),
                    (F.col("a.m") * F.col("b.m")).cast("bigint").alias("w")))


def pair_counts(clean: DataFrame) -> DataFrame:
    """All tag pairs with artist count, listener total and number of pairings."""
    return (tag_pairs(clean, "listeners").groupBy("tag_a", "tag_b")
            .agg(F.count(F.lit(1)).alias("artist_count"),
                 F.sum(F.col("listeners") * F.col("w")).alias("total_listeners"),
                 F.sum("w").alias("pairings")))


def finish_pairs(counts: DataFrame, min_artists: int = MIN_ARTISTS) -> DataFrame:
    """Apply the support threshold to pair counts and add the mean listeners per pairing."""
    return (counts.filter(F.col("artist_count") >= min_artists)
            .select("tag_a", "tag_b",
                    F.col("artist_count").cast("bigint").alias("artist_count"),
                    F.col("total_listeners").cast("bigint").alias("total_listeners"),
                    (F.col("total_listeners") / F.col("pairings")).cast("double")
                    .alias("avg_listeners")))


def tag_co_occurrence(clean: DataFrame, min_artists: int = MIN_ARTISTS) -> DataFrame:
    """Tag pairs occurring together on at least ``min_artists`` clean artists."""
    return finish_pairs(pair_counts(clean), min_artists)


def visible_pairs(pairs: DataFrame, role: str = DEFAULT_ROLE,
                  privileged: tuple[str, ...] = PRIVILEGED_ROLES,
                  min_count: int = PUBLIC_MIN_ARTISTS) -> DataFrame:
    """Rows of the pair table that ``role`` may see.

    Privileged roles see every row; any other role sees rows with at least
    ``min_count`` artists. This is a read filter, not access control: anyone
    who can read the stored files sees every row.
    """
    if role in privileged:
        return pairs
    return pairs.filter(F.col("artist_count") >= min_count)


def register_pair_policy(spark, name: str = "pair_visible",
                         privileged: tuple[str, ...] = PRIVILEGED_ROLES,
                         min_count: int = PUBLIC_MIN_ARTISTS) -> str:
    """Register the visibility rule as a SQL function ``name(role, artist_count)``."""
    roles = ", ".join("'" + r.replace("'", "''") + "'" for r in privileged)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(role STRING, artist_count BIGINT) "
              f"RETURNS BOOLEAN RETURN role IN ({roles}) OR artist_count >= {int(min_count)}")
    return name


def top_pairs_per_tag(pairs: DataFrame, k: int = TOP_PARTNERS) -> DataFrame:
    """For every tag in the pair table, its ``k`` most frequent partners.

    Spark limits each window group to ``k`` rows before the shuffle, so a hub
    tag with many partners is cut down map-side.
    """
    cols = [F.col("artist_count"), F.col("total_listeners")]
    # Both directions of every pair from one pass over the pair table.
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("tag_a").alias("tag"), F.col("tag_b").alias("partner"), *cols),
        F.struct(F.col("tag_b").alias("tag"), F.col("tag_a").alias("partner"), *cols))).alias("e")
    ).select("e.*")
    w = Window.partitionBy("tag").orderBy(F.col("artist_count").desc(),
                                          F.col("total_listeners").desc(),
                                          F.col("partner").asc())
    return (both.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("tag", "partner", F.col("rank").cast("int"), "artist_count",
                    "total_listeners"))


def tag_artist_counts(clean: DataFrame) -> DataFrame:
    """Clean artists and their total listeners per tag, each artist once per tag."""
    distinct_tags = F.array_distinct(F.filter(F.col("tags"), lambda x: x.isNotNull()))
    return (clean.select("listeners", F.explode(distinct_tags).alias("tag"))
            .groupBy("tag")
            .agg(F.count(F.lit(1)).alias("artist_count"),
                 F.sum("listeners").cast("bigint").alias("total_listeners")))


def tag_components(pairs: DataFrame) -> DataFrame:
    """Connected groups of tags in the pair graph; a group is named after its smallest tag."""
    labels = connected_components(pairs, "tag_a", "tag_b").withColumnRenamed("node", "tag")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("tag", "component", "component_size")


def genre_clusters(components: DataFrame, tag_counts: DataFrame, top: int = 5) -> DataFrame:
    """Each connected tag group with its size and its ``top`` tags carried by the
    most clean artists (ties by tag). The per-group ranking is a window limit,
    cut map-side, so one very large group costs ``top`` rows per task."""
    w = Window.partitionBy("component").orderBy(F.col("artist_count").desc(), F.col("tag").asc())
    ranked = (components.join(tag_counts.select("tag", "artist_count"), "tag")
              .withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= top))
    return (ranked.groupBy("component")
            .agg(F.max("component_size").alias("component_size"),
                 F.array_sort(F.collect_list(F.struct("rk", "tag"))).alias("t"))
            .select("component", "component_size",
                    F.transform("t", lambda x: x["tag"]).alias("top_tags")))


def tag_similarity(pairs: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Jaccard similarity of every tag pair in the pair table, by clean artists:
    shared artists / artists carrying either tag. Both tag counts are joined on
    the tag key; the per-tag table is one row per tag."""
    a = tag_counts.select(F.col("tag").alias("tag_a"), F.col("artist_count").alias("artists_a"))
    b = tag_counts.select(F.col("tag").alias("tag_b"), F.col("artist_count").alias("artists_b"))
    j = pairs.select("tag_a", "tag_b", F.col("artist_count").alias("shared")).join(a, "tag_a").join(b, "tag_b")
    union = F.col("artists_a") + F.col("artists_b") - F.col("shared")
    return j.select("tag_a", "tag_b", "shared", "artists_a", "artists_b",
                    (F.col("shared") / union).cast("double").alias("jaccard"))


def approx_tag_co_occurrence(clean: DataFrame, min_support: int = 4) -> DataFrame:
    """Tag pair artist counts for very large catalogues.

    Cost of exact counting is quadratic in each artist's tag list. A pair can
    only reach ``min_support`` artists if both of its tags do, so tags carried
    by fewer than ``min_support`` artists are removed from every list before
    pairs are formed (the a-priori rule). Pairs with at least ``min_support``
    artists are counted exactly; rarer pairs may be missed, and pairs seen on
    a single artist are never reported.
    """
    # The (artist, position, tag) list is materialised once and read by both
    # the frequency count and the pruning step.
    listed = (clean.select("artist_name", F.posexplode(F.col("tags")).alias("pos", "tag"))
              .filter(F.col("tag").isNotNull()).checkpoint())
    frequent = (listed.select("artist_name", "tag").distinct()
                .groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= min_support).select("tag"))
    pruned = (listed.join(frequent, "tag", "left_semi")
              .groupBy("artist_name")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "tag"))).alias("tp"))
              .select(F.transform("tp", lambda s: s["tag"]).alias("tags")))
    counts = tag_pairs(pruned).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= 2).select(
        "tag_a", "tag_b", F.col("n").cast("double").alias("artist_count_estimate"))


TAG_CO_OCCURRENCE_SQL = f"""
SELECT first AS tag_a, second AS tag_b, count(DISTINCT artist_name) AS artist_count,
       CAST(sum(listeners) AS BIGINT) AS total_listeners, avg(listeners) AS avg_listeners
FROM (SELECT artist_name, listeners, first, unnest(tags) AS second
      FROM (SELECT artist_name, listeners, tags, unnest(tags) AS first FROM ({CLEAN_ARTISTS_SQL})))
WHERE first < second
GROUP BY ALL
HAVING artist_count >= 3
"""

VISIBLE_PAIRS_SQL = f"SELECT * FROM ({TAG_CO_OCCURRENCE_SQL}) WHERE artist_count >= 10"

TOP_PAIRS_PER_TAG_SQL = f"""
WITH pairs AS ({TAG_CO_OCCURRENCE_SQL}),
both_ways AS (
  SELECT tag_a AS tag, tag_b AS partner, artist_count, total_listeners FROM pairs
  UNION ALL
  SELECT tag_b AS tag, tag_a AS partner, artist_count, total_listeners FROM pairs
)
SELECT * FROM (
  SELECT tag, partner,
         CAST(row_number() OVER (PARTITION BY tag ORDER BY artist_count DESC,
                                 total_listeners DESC, partner ASC) AS INTEGER) AS rank,
         artist_count, total_listeners
  FROM both_ways) WHERE rank <= 10
"""

TAG_ARTIST_COUNTS_SQL = f"""
WITH clean_artists AS ({CLEAN_ARTISTS_SQL}),
artist_tags AS (
  SELECT DISTINCT artist_name, listeners, tag FROM (
    SELECT artist_name, listeners, unnest(tags) AS tag FROM clean_artists) WHERE tag IS NOT NULL
)
SELECT tag, count(*) AS artist_count, CAST(sum(listeners) AS BIGINT) AS total_listeners
FROM artist_tags GROUP BY tag
"""

TAG_COMPONENTS_SQL = f"""
WITH RECURSIVE pairs AS ({TAG_CO_OCCURRENCE_SQL}),
edges AS (
  SELECT tag_a AS src, tag_b AS dst FROM pairs UNION SELECT tag_b, tag_a FROM pairs
),
reach(tag, other) AS (
  SELECT DISTINCT src, src FROM edges
  UNION
  SELECT r.tag, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
comp AS (SELECT tag, min(other) AS component FROM reach GROUP BY tag)
SELECT tag, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""

GENRE_CLUSTERS_SQL = f"""
WITH comps AS ({TAG_COMPONENTS_SQL}),
counts AS ({TAG_ARTIST_COUNTS_SQL}),
ranked AS (
  SELECT c.component, c.component_size, c.tag,
         row_number() OVER (PARTITION BY c.component ORDER BY n.artist_count DESC, c.tag ASC) AS rk
  FROM comps c JOIN counts n ON c.tag = n.tag
)
SELECT component, max(component_size) AS component_size, list(tag ORDER BY rk) AS top_tags
FROM ranked WHERE rk <= 5 GROUP BY component
"""

TAG_SIMILARITY_SQL = f"""
WITH pairs AS ({TAG_CO_OCCURRENCE_SQL}),
counts AS ({TAG_ARTIST_COUNTS_SQL})
SELECT p.tag_a, p.tag_b, p.artist_count AS shared, a.artist_count AS artists_a,
       b.artist_count AS artists_b,
       CAST(p.artist_count AS DOUBLE) / (a.artist_count + b.artist_count - p.artist_count) AS jaccard
FROM pairs p JOIN counts a ON p.tag_a = a.tag JOIN counts b ON p.tag_b = b.tag
"""
