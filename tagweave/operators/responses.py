"""Landed web-API responses: which attempt decides a request, envelope
validation, and typed payloads (artist profiles, seed tags, chart seeds and
ranked tag-to-artist edges).

Bodies are parsed with declared payload schemas through ``from_json``; a
field of the wrong shape (``"tags": ""`` or a single object where a list is
expected) becomes NULL while the other fields survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.functions import (PY_WHITESPACE, clean_bio, is_whole_json, long_or_zero, lower_key,
                                normalize_tag_names, strip_ws)
from tagweave.operators.sqltext import sql_lower
from tagweave.schemas import (ARTIST_INFO_BODY, CHART_ARTISTS_BODY, CHART_ENTRY, NAMED_ENTRY, TAG_ARTISTS_BODY,
                              TOP_TAGS_BODY)

MAX_ATTEMPTS = 4
TOP_TAGS_PAGES = 20
CHART_PAGES = 5
ARTISTS_PER_TAG = 100
MIN_LISTENERS = 100

TOP_TAGS = "tag.getTopTags"
CHART_ARTISTS = "chart.getTopArtists"
TAG_ARTISTS = "tag.getTopArtists"
ARTIST_INFO = "artist.getInfo"
METHODS = (TOP_TAGS, CHART_ARTISTS, TAG_ARTISTS, ARTIST_INFO)
KEYED_METHODS = (TAG_ARTISTS, ARTIST_INFO)
REQUEST = ["run_id", "method", "request_key", "page"]


def _object_keys():
    return F.when(is_whole_json("body"), F.json_object_keys("body"))


def _may_decide(keys: Column, max_attempts: int) -> Column:
    return (F.col("http_status") == 200) & keys.isNotNull() & (F.col("attempt") <= max_attempts)


def request_outcomes(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per request with its deciding attempt and attempt-row counts.

    The first attempt (up to ``max_attempts``) with HTTP 200 and a JSON-object
    body decides; a top-level ``error`` key means the request has no data.
    Equal attempt numbers of one request are ordered by ``response_id``.
    """
    keys = _object_keys()
    decides = _may_decide(keys, max_attempts)
    decision = F.struct(
        F.col("attempt").alias("attempt"),
        F.array_contains(keys, "error").alias("has_error"),
        F.get_json_object("body", "$.error").try_cast("int").alias("error_code"),
        F.col("body").alias("body"))
    g = (responses.groupBy(*REQUEST)
         .agg(F.min_by(decision, F.when(decides, F.struct("attempt", "response_id"))).alias("d"),
              F.count(F.lit(1)).alias("attempt_rows"),
              F.count_if(F.col("http_status") == 429).alias("rate_limited_rows")))
    usable = F.coalesce(~F.col("d.has_error"), F.lit(False))
    return g.select(
        *REQUEST,
        F.col("d.attempt").alias("attempt"),
        usable.alias("usable"),
        F.when(F.col("d.has_error"), F.col("d.error_code")).alias("error_code"),
        F.when(usable, F.col("d.body")).alias("body"),
        F.coalesce(F.col("d.has_error"), F.lit(False)).alias("error_answer"),
        "attempt_rows", "rate_limited_rows")


def usable_responses(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per request, the deciding attempt and whether it yielded data.

    Repeated landings of one response do not change the first deciding
    attempt, so no de-duplication pass is needed.
    """
    return request_outcomes(responses, max_attempts).select(
        *REQUEST, "attempt", "usable", "error_code", "body")


def response_errors(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per run and method: requests, attempts, retries and outcomes."""
    outcomes = request_outcomes(responses.dropDuplicates(["response_id"]), max_attempts)
    return (outcomes.groupBy("run_id", "method")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("attempt_rows").cast("bigint").alias("attempts"),
                 F.count_if(F.col("attempt_rows") > 1).alias("retried"),
                 F.count_if("usable").alias("usable"),
                 F.count_if("error_answer").alias("error_answers"),
                 F.count_if(F.col("attempt").isNull()).alias("failed"),
                 F.sum("rate_limited_rows").cast("bigint").alias("rate_limited")))


def response_reject_reason():
    """First failed envelope rule of a landed response, NULL when valid."""
    key = F.col("request_key")
    return (F.when(~F.coalesce(F.col("method").isin(*METHODS), F.lit(False)), "unknown_method")
            .when(~F.coalesce(F.col("attempt").between(1, MAX_ATTEMPTS), F.lit(False)),
                  "bad_attempt")
            .when(F.col("method").isin(*KEYED_METHODS) & (key.isNull() | (key == "")),
                  "missing_key")
            .when((F.col("http_status") == 200) & _object_keys().isNull(), "unparseable_body"))


def checked_responses(responses: DataFrame) -> DataFrame:
    """Each distinct landed response with its ``reason`` (NULL if valid)."""
    return responses.dropDuplicates(["response_id"]).withColumn("reason", response_reject_reason())


def validate_responses(responses: DataFrame) -> DataFrame:
    """Per distinct response_id: valid flag and the first failed envelope rule."""
    return checked_responses(responses).select(
        "response_id", F.col("reason").isNull().alias("valid"), "reason")


def _usable_of(usable: DataFrame, method: str) -> DataFrame:
    return usable.filter((F.col("method") == method) & F.col("usable"))


def _entries(texts: Column, schema: T.StructType) -> Column:
    """List entries, each parsed by itself, so that one bad entry does not spoil its list."""
    return F.transform(texts, lambda text: F.from_json(text, schema))


def _profile_fields() -> list[Column]:
    """The typed profile in ``p``, a parsed body, of the artist asked for as ``requested_name``."""
    a = F.col("p.artist")
    return [strip_ws(F.coalesce(a["name"], F.col("requested_name"))).alias("artist_name"),
            F.coalesce(a["mbid"], F.lit("")).alias("mbid"),
            long_or_zero(a["stats"]["listeners"]).alias("listeners"),
            long_or_zero(a["stats"]["playcount"]).alias("playcount"),
            normalize_tag_names(_entries(a["tags"]["tag"], NAMED_ENTRY)).alias("tags"),
            clean_bio(a["bio"]["summary"]).alias("bio_summary")]


def parse_artist_info(usable: DataFrame) -> DataFrame:
    """One typed profile per usable ``artist.getInfo`` answer."""
    parsed = _usable_of(usable, ARTIST_INFO).select(
        "run_id", F.col("request_key").alias("requested_name"),
        F.from_json("body", ARTIST_INFO_BODY).alias("p"))
    return parsed.select("run_id", "requested_name", *_profile_fields())


def artist_answers(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Attempts that can decide a keyed ``artist.getInfo`` request, each with its ``profile`` (NULL: an error answer).

    The lowest (attempt, response_id) of a request decides it, so answers can
    be merged in any order and any number of times.
    """
    keys = _object_keys()
    parsed = (responses.where((F.col("method") == ARTIST_INFO) & F.col("request_key").isNotNull())
              .where(_may_decide(keys, max_attempts))
              .select("run_id", F.col("request_key").alias("requested_name"), "page", "attempt", "response_id",
                      "fetched_at", F.array_contains(keys, "error").alias("error"),
                      F.from_json("body", ARTIST_INFO_BODY).alias("p")))
    return parsed.select("run_id", "requested_name", "page", "attempt", "response_id", "fetched_at",
                         F.when(~F.col("error"), F.struct(*_profile_fields())).alias("profile"))


def seed_tags(usable: DataFrame, pages: int = TOP_TAGS_PAGES) -> DataFrame:
    """Ordered distinct seed tags of each run from the paged top-tags answers.

    Ranking is per run, over at most ``pages`` pages of tags.
    """
    entries = (_usable_of(usable, TOP_TAGS).filter(F.col("page") <= pages)
               .select("run_id", "page", F.posexplode(
                   _entries(F.from_json("body", TOP_TAGS_BODY)["toptags"]["tag"], NAMED_ENTRY)).alias("pos", "t"))
               .select("run_id", "page", "pos",
                       F.lower(strip_ws(F.coalesce(F.col("t.name"), F.lit("")))).alias("tag"))
               .filter(F.col("tag") != ""))
    first = entries.groupBy("run_id", "tag").agg(F.min(F.struct("page", "pos")).alias("o"))
    w = Window.partitionBy("run_id").orderBy("o")
    return first.select("run_id", "tag", F.row_number().over(w).cast("int").alias("position"))


def seed_artists(usable: DataFrame, pages: int = CHART_PAGES,
                 min_listeners: int = MIN_LISTENERS) -> DataFrame:
    """Chart seed snapshot rows of each run, first occurrence per lower-cased name."""
    entries = (_usable_of(usable, CHART_ARTISTS).filter(F.col("page") <= pages)
               .select("run_id", "page", F.posexplode(
                   _entries(F.from_json("body", CHART_ARTISTS_BODY)["artists"]["artist"], CHART_ENTRY))
                   .alias("pos", "a"))
               .select("run_id", "page", "pos",
                       strip_ws(F.coalesce(F.col("a.name"), F.lit(""))).alias("artist_name"),
                       F.coalesce(F.col("a.mbid"), F.lit("")).alias("mbid"),
                       long_or_zero(F.col("a.listeners")).alias("listeners"),
                       long_or_zero(F.col("a.playcount")).alias("playcount"))
               .filter((F.col("artist_name") != "") & (F.col("listeners") >= min_listeners)))
    first = (entries.groupBy("run_id", lower_key("artist_name").alias("key"))
             .agg(F.min_by(F.struct("artist_name", "mbid", "listeners", "playcount"),
                           F.struct("page", "pos")).alias("e"),
                  F.min(F.struct("page", "pos")).alias("o")))
    w = Window.partitionBy("run_id").orderBy("o")
    return first.select(
        "run_id", "e.artist_name", "e.mbid", "e.listeners", "e.playcount",
        F.lit("[]").alias("tags"), F.lit("").alias("bio_summary"),
        F.lit("chart_seed").alias("source"), F.lit("chart_seed").alias("discovery_tag"),
        F.row_number().over(w).cast("int").alias("position"))


def tag_artist_edges(usable: DataFrame, width: int = ARTISTS_PER_TAG) -> DataFrame:
    """Ranked tag -> artist edges, limited to the first ``width`` entries of each list."""
    return (_usable_of(usable, TAG_ARTISTS)
            .select("run_id", F.col("request_key").alias("tag"), F.posexplode(
                _entries(F.from_json("body", TAG_ARTISTS_BODY)["topartists"]["artist"], NAMED_ENTRY)).alias("pos", "a"))
            .select("run_id", "tag", (F.col("pos") + 1).cast("int").alias("rank"),
                    strip_ws(F.coalesce(F.col("a.name"), F.lit(""))).alias("artist_name"))
            .filter((F.col("rank") <= width) & (F.col("artist_name") != "")))


def name_corrections(profiles: DataFrame) -> DataFrame:
    """Requested names that the service answered under another canonical name."""
    return (profiles.filter(F.col("artist_name") != F.col("requested_name"))
            .select("run_id", "requested_name", "artist_name",
                    (F.lower("artist_name") == F.lower("requested_name"))
                    .alias("same_ignoring_case")))


_WS = PY_WHITESPACE.replace("'", "''")


def _sql_strip(expr: str) -> str:
    return f"trim({expr}, '{_WS}')"


def _sql_clean_bio(expr: str) -> str:
    stripped = _sql_strip(f"coalesce({expr}, '')")
    return f"left({_sql_strip(f'split_part({stripped}, ' + chr(39) + '<a href' + chr(39) + ', 1)')}, 2000)"


USABLE_RESPONSES_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_responses),
deciding AS (
  SELECT run_id, method, request_key, page, attempt, body,
         row_number() OVER (PARTITION BY run_id, method, request_key, page
                            ORDER BY attempt, response_id) AS rn
  FROM r
  WHERE http_status = 200 AND attempt <= 4 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
),
requests AS (SELECT DISTINCT run_id, method, request_key, page FROM r),
joined AS (
  SELECT q.*, d.attempt, d.body,
         list_contains(json_keys(TRY_CAST(d.body AS JSON)), 'error') AS has_error
  FROM requests q LEFT JOIN deciding d
    ON q.run_id = d.run_id AND q.method = d.method AND q.page = d.page
   AND q.request_key IS NOT DISTINCT FROM d.request_key AND d.rn = 1
)
SELECT run_id, method, request_key, page, attempt,
       coalesce(NOT has_error, false) AS usable,
       CASE WHEN has_error THEN TRY_CAST(json_extract_string(body, '$.error') AS INTEGER) END
         AS error_code,
       CASE WHEN NOT has_error THEN body END AS body
FROM joined
"""

RESPONSE_ERRORS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM api_responses),
u AS ({USABLE_RESPONSES_SQL}),
per_request AS (
  SELECT run_id, method, request_key, page, count(*) AS attempt_rows,
         count(*) FILTER (WHERE http_status = 429) AS rate_limited_rows
  FROM r GROUP BY ALL
)
SELECT p.run_id, p.method, count(*) AS requests, CAST(sum(attempt_rows) AS BIGINT) AS attempts,
       count(*) FILTER (WHERE attempt_rows > 1) AS retried,
       count(*) FILTER (WHERE u.usable) AS usable,
       count(*) FILTER (WHERE u.error_code IS NOT NULL OR (u.attempt IS NOT NULL AND NOT u.usable))
         AS error_answers,
       count(*) FILTER (WHERE u.attempt IS NULL) AS failed,
       CAST(sum(rate_limited_rows) AS BIGINT) AS rate_limited
FROM per_request p JOIN u ON p.run_id = u.run_id AND p.method = u.method AND p.page = u.page
  AND p.request_key IS NOT DISTINCT FROM u.request_key
GROUP BY p.run_id, p.method
"""

VALIDATE_RESPONSES_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_responses)
SELECT response_id, reason IS NULL AS valid, reason FROM (
  SELECT response_id,
    CASE WHEN method IS NULL OR method NOT IN ('tag.getTopTags', 'chart.getTopArtists',
                                               'tag.getTopArtists', 'artist.getInfo')
           THEN 'unknown_method'
         WHEN attempt IS NULL OR attempt NOT BETWEEN 1 AND 4 THEN 'bad_attempt'
         WHEN method IN ('tag.getTopArtists', 'artist.getInfo')
              AND (request_key IS NULL OR request_key = '') THEN 'missing_key'
         WHEN http_status = 200 AND coalesce(json_type(TRY_CAST(body AS JSON)) <> 'OBJECT', true)
           THEN 'unparseable_body'
    END AS reason
  FROM r)
"""

PARSE_ARTIST_INFO_SQL = f"""
WITH u AS ({USABLE_RESPONSES_SQL}),
p AS (
  SELECT run_id, request_key AS requested_name, TRY_CAST(body AS JSON) AS j
  FROM u WHERE method = 'artist.getInfo' AND usable
)
SELECT run_id, requested_name,
  {_sql_strip("coalesce(json_extract_string(j, '$.artist.name'), requested_name)")} AS artist_name,
  coalesce(json_extract_string(j, '$.artist.mbid'), '') AS mbid,
  coalesce(TRY_CAST(json_extract_string(j, '$.artist.stats.listeners') AS BIGINT), 0) AS listeners,
  coalesce(TRY_CAST(json_extract_string(j, '$.artist.stats.playcount') AS BIGINT), 0) AS playcount,
  CASE WHEN json_type(j, '$.artist.tags.tag') = 'ARRAY' THEN
    [lower({_sql_strip("json_extract_string(e, '$.name')")})
     FOR e IN json_extract(j, '$.artist.tags.tag[*]')
     IF coalesce(json_extract_string(e, '$.name'), '') <> '']
  ELSE [] END AS tags,
  {_sql_clean_bio("json_extract_string(j, '$.artist.bio.summary')")} AS bio_summary
FROM p
"""

NAME_CORRECTIONS_SQL = f"""
SELECT run_id, requested_name, artist_name,
       {sql_lower('artist_name')} = {sql_lower('requested_name')} AS same_ignoring_case
FROM ({PARSE_ARTIST_INFO_SQL}) WHERE artist_name <> requested_name
"""

SEED_TAGS_SQL = f"""
WITH u AS ({USABLE_RESPONSES_SQL}),
lists AS (
  SELECT run_id, page, json_extract(TRY_CAST(body AS JSON), '$.toptags.tag[*]') AS l
  FROM u WHERE method = 'tag.getTopTags' AND usable AND page <= 20
),
entries AS (
  SELECT run_id, page, unnest(l) AS e, generate_subscripts(l, 1) AS pos FROM lists
),
named AS (
  SELECT run_id, page, pos,
         lower({_sql_strip("coalesce(json_extract_string(e, '$.name'), '')")}) AS tag
  FROM entries
),
firsts AS (
  SELECT run_id, tag, min((page, pos)) AS o FROM named WHERE tag <> '' GROUP BY run_id, tag
)
SELECT run_id, tag, CAST(row_number() OVER (PARTITION BY run_id ORDER BY o) AS INTEGER) AS position
FROM firsts
"""

SEED_ARTISTS_SQL = f"""
WITH u AS ({USABLE_RESPONSES_SQL}),
lists AS (
  SELECT run_id, page, json_extract(TRY_CAST(body AS JSON), '$.artists.artist[*]') AS l
  FROM u WHERE method = 'chart.getTopArtists' AND usable AND page <= 5
),
entries AS (
  SELECT run_id, page, unnest(l) AS e, generate_subscripts(l, 1) AS pos FROM lists
),
typed AS (
  SELECT run_id, page, pos,
         {_sql_strip("coalesce(json_extract_string(e, '$.name'), '')")} AS artist_name,
         coalesce(json_extract_string(e, '$.mbid'), '') AS mbid,
         coalesce(TRY_CAST(json_extract_string(e, '$.listeners') AS BIGINT), 0) AS listeners,
         coalesce(TRY_CAST(json_extract_string(e, '$.playcount') AS BIGINT), 0) AS playcount
  FROM entries
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, {sql_lower('artist_name')}
                               ORDER BY page, pos) AS rn
  FROM typed WHERE artist_name <> '' AND listeners >= 100
)
SELECT run_id, artist_name, mbid, listeners, playcount, '[]' AS tags, '' AS bio_summary,
       'chart_seed' AS source, 'chart_seed' AS discovery_tag,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY page, pos) AS INTEGER) AS position
FROM ranked WHERE rn = 1
"""

TAG_ARTIST_EDGES_SQL = f"""
WITH u AS ({USABLE_RESPONSES_SQL}),
lists AS (
  SELECT run_id, request_key AS tag,
         json_extract(TRY_CAST(body AS JSON), '$.topartists.artist[*]') AS l
  FROM u WHERE method = 'tag.getTopArtists' AND usable
),
entries AS (
  SELECT run_id, tag, unnest(l) AS e, generate_subscripts(l, 1) AS rank FROM lists
)
SELECT run_id, tag, CAST(rank AS INTEGER) AS rank,
       {_sql_strip("coalesce(json_extract_string(e, '$.name'), '')")} AS artist_name
FROM entries
WHERE rank <= 100 AND {_sql_strip("coalesce(json_extract_string(e, '$.name'), '')")} <> ''
"""
