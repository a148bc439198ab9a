"""Declared schemas of every stored table and of the landed API payloads.

Tables are always read with these schemas, never inferred.
"""

from pyspark.sql import types as T

ARTISTS_RAW = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("mbid", T.StringType()),
    T.StructField("listeners", T.LongType()),
    T.StructField("playcount", T.LongType()),
    T.StructField("tags", T.StringType()),
    T.StructField("bio_summary", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("discovery_tag", T.StringType()),
    T.StructField("row_seq", T.LongType()),
])

PIPELINE_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("new_artists_added", T.LongType()),
    T.StructField("updates_written", T.LongType()),
    T.StructField("artists_seen_total", T.LongType()),
    T.StructField("tags_discovered", T.LongType()),
    T.StructField("elapsed_seconds", T.LongType()),
    T.StructField("config", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ARTIST_EMBEDDINGS = T.StructType([
    T.StructField("artist_name", T.StringType()),
    T.StructField("bio_embedding", T.ArrayType(T.FloatType())),
    T.StructField("bio_hash", T.StringType()),
    T.StructField("embedded_at", T.TimestampType()),
    T.StructField("source_run_id", T.StringType()),
])

METRIC_RESULTS = T.StructType([
    T.StructField("metric_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("measurement_time", T.TimestampType()),
])

CLEAN_ARTISTS = T.StructType([
    T.StructField("artist_name", T.StringType()),
    T.StructField("mbid", T.StringType()),
    T.StructField("listeners", T.LongType()),
    T.StructField("playcount", T.LongType()),
    T.StructField("bio_summary", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("discovery_tag", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("tag_count", T.LongType()),
    T.StructField("popularity_tier", T.StringType()),
])

TAG_CO_OCCURRENCE = T.StructType([
    T.StructField("tag_a", T.StringType()),
    T.StructField("tag_b", T.StringType()),
    T.StructField("artist_count", T.LongType()),
    T.StructField("total_listeners", T.LongType()),
    T.StructField("avg_listeners", T.DoubleType()),
])

PENDING_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("max_new_artists", T.LongType()),
    T.StructField("max_tags", T.LongType()),
])

TAG_SUMMARIES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("tag", T.StringType()),
    T.StructField("artists", T.BinaryType()),
])

TABLES = {
    "artists_raw": ARTISTS_RAW,
    "pipeline_runs": PIPELINE_RUNS,
    "api_responses": API_RESPONSES,
    "artist_embeddings": ARTIST_EMBEDDINGS,
    "metric_results": METRIC_RESULTS,
    "pending_runs": PENDING_RUNS,
    "pending_responses": API_RESPONSES,
}

# Payload fields read from landed API bodies. Counts arrive as text. Lists are read as
# the texts of their entries, which are parsed one by one.
NAMED_ENTRY = T.StructType([T.StructField("name", T.StringType())])

ARTIST_INFO_BODY = T.StructType([
    T.StructField("artist", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("mbid", T.StringType()),
        T.StructField("stats", T.StructType([
            T.StructField("listeners", T.StringType()),
            T.StructField("playcount", T.StringType()),
        ])),
        T.StructField("tags", T.StructType([
            T.StructField("tag", T.ArrayType(T.StringType())),
        ])),
        T.StructField("bio", T.StructType([
            T.StructField("summary", T.StringType()),
        ])),
    ])),
])

TOP_TAGS_BODY = T.StructType([
    T.StructField("toptags", T.StructType([
        T.StructField("tag", T.ArrayType(T.StringType())),
    ])),
])

CHART_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("mbid", T.StringType()),
    T.StructField("listeners", T.StringType()),
    T.StructField("playcount", T.StringType()),
])

CHART_ARTISTS_BODY = T.StructType([
    T.StructField("artists", T.StructType([
        T.StructField("artist", T.ArrayType(T.StringType())),
    ])),
])

TAG_ARTISTS_BODY = T.StructType([
    T.StructField("topartists", T.StructType([
        T.StructField("artist", T.ArrayType(T.StringType())),
    ])),
])
