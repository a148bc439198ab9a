"""Keep the clean table, the tag pairs and the quality metrics current while
snapshot rows arrive as a stream of files.

The stream has no watermark: rows can arrive late and in any order, and a
late row is ranked by its run time like any other, so no row is dropped.
Each micro-batch (``foreachBatch``) reads the state of the previous batch
and writes the state of this one under its own batch id:

* winners: the winning row per upper-cased name, kept **before** the tag
  filter, so a later untagged row can still remove an artist and a seed can
  still hide older tags;
* pair counts: artist count, listener total and pairings for every tag pair,
  including pairs under the support threshold (hidden on read, not
  forgotten). Only names whose winner changed contribute signed deltas: the
  old winner's pairs are subtracted and the new winner's added;
* the running count of blank names in the log, carried in the metric rows;
* outputs: the clean table, the visible pair table and the four metrics.

A batch that is replayed after a failure reads the same previous state and
overwrites its own folders, so nothing is counted twice. Progress is kept in
the query checkpoint, so a restarted job continues where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.functions import is_blank
from tagweave.operators import clean as C
from tagweave.operators import graph as G
from tagweave.operators import quality as Q
from tagweave.schemas import ARTISTS_RAW, CLEAN_ARTISTS, TAG_CO_OCCURRENCE
from tagweave.sources import write_batch_output

WINNERS = "winners"
PAIR_STATE = "pair_state"
CLEAN_OUT = "artists_clean"
PAIRS_OUT = "tag_co_occurrence"
METRICS_OUT = "metric_results"
COMMITS = "commits"

_WINNER_SCHEMA = T.StructType([T.StructField("name_key", T.StringType())] + ARTISTS_RAW.fields)
_PAIR_STATE_SCHEMA = T.StructType([
    T.StructField("tag_a", T.StringType()), T.StructField("tag_b", T.StringType()),
    T.StructField("artist_count", T.LongType()), T.StructField("total_listeners", T.LongType()),
    T.StructField("pairings", T.LongType())])
_COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                               T.StructField("committed_at", T.TimestampType())])


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch_id={batch_id:012d}"


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest batch id whose outputs are complete (optionally below ``before``)."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root}/{COMMITS}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if before is not None:
        commits = commits.filter(F.col("batch_id") < before)
    return commits.agg(F.max("batch_id")).collect()[0][0]


def _read_state(spark, root, table, schema, batch_id):
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_batch_path(root, table, batch_id))


def _pair_deltas(rows: DataFrame, sign: int) -> DataFrame:
    counts = G.pair_counts(rows)
    return counts.select("tag_a", "tag_b", *[(F.col(c) * sign).cast("bigint").alias(c)
                                             for c in ("artist_count", "total_listeners",
                                                       "pairings")])


def process_batch(batch: DataFrame, batch_id: int, root: str,
                  min_listeners: int = C.MIN_LISTENERS, min_artists: int = G.MIN_ARTISTS) -> None:
    """Fold one micro-batch of snapshot rows into the state and the outputs."""
    spark = batch.sparkSession
    prev_id = last_committed(spark, root, before=batch_id)
    prev = _read_state(spark, root, WINNERS, _WINNER_SCHEMA, prev_id)
    batch = batch.persist()

    batch_winners = C.latest_eligible(batch, min_listeners)
    merged = C.latest_eligible(prev.drop("name_key").unionByName(batch_winners.drop("name_key")),
                               min_listeners)
    winners_path = write_batch_output(merged, root, WINNERS, batch_id)
    winners = spark.read.schema(_WINNER_SCHEMA).parquet(winners_path)

    # Names whose winner changed in this batch: old and new rows differ in arrival order.
    old = prev.select("name_key", F.col("row_seq").alias("old_seq"))
    changed = (winners.join(batch_winners.select("name_key"), "name_key", "left_semi")
               .join(old, "name_key", "left")
               .filter(F.col("old_seq").isNull() | (F.col("old_seq") != F.col("row_seq")))
               .select("name_key"))
    new_clean = C.finish_clean(winners.join(changed, "name_key", "left_semi"))
    old_clean = C.finish_clean(prev.join(changed, "name_key", "left_semi"))
    prev_pairs = _read_state(spark, root, PAIR_STATE, _PAIR_STATE_SCHEMA, prev_id)
    pairs = (prev_pairs.unionByName(_pair_deltas(new_clean, 1))
             .unionByName(_pair_deltas(old_clean, -1))
             .groupBy("tag_a", "tag_b")
             .agg(*[F.sum(c).cast("bigint").alias(c)
                    for c in ("artist_count", "total_listeners", "pairings")])
             .filter(F.col("artist_count") > 0))
    pairs_path = write_batch_output(pairs, root, PAIR_STATE, batch_id)
    pairs = spark.read.schema(_PAIR_STATE_SCHEMA).parquet(pairs_path)

    # The log's running blank-name count is carried in the previous batch's metric rows.
    prev_metrics = _read_state(spark, root, METRICS_OUT, Q.METRIC_ROW, prev_id)
    prev_blank = (prev_metrics.filter(F.col("metric_name") == "DMF_NULL_ARTIST_NAME")
                  .select(F.col("value").cast("bigint").alias("blank_names")))
    blank_total = (prev_blank.unionByName(
        batch.agg(F.count_if(is_blank("artist_name")).alias("blank_names")))
        .agg(F.coalesce(F.sum("blank_names"), F.lit(0)).cast("bigint").alias("blank_names")))

    clean_path = write_batch_output(C.finish_clean(winners), root, CLEAN_OUT, batch_id)
    clean_table = spark.read.schema(CLEAN_ARTISTS).parquet(clean_path)
    write_batch_output(G.finish_pairs(pairs, min_artists), root, PAIRS_OUT, batch_id)

    now = dt.datetime.now(dt.timezone.utc)
    raw_metric = blank_total.select(
        F.lit("DMF_NULL_ARTIST_NAME").alias("metric_name"), F.lit("ARTISTS_RAW").alias("table_name"),
        F.col("blank_names").cast("double").alias("value"),
        F.lit(now).cast("timestamp").alias("measurement_time"),
        (F.col("blank_names") == 0).alias("passed"))
    clean_metrics = Q.clean_table_metrics(clean_table, now)
    write_batch_output(raw_metric.unionByName(clean_metrics), root, METRICS_OUT, batch_id)

    spark.createDataFrame([(batch_id, now)], _COMMIT_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{root}/{COMMITS}")
    batch.unpersist()


def maintain_tables(spark: SparkSession, source: str, root: str, checkpoint: str,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Run (or resume) the maintenance stream over the snapshot files under ``source``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    reader = spark.readStream.schema(ARTISTS_RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def current_output(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """The newest complete output of the stream."""
    last = last_committed(spark, root)
    return _read_state(spark, root, table, schema, last)


def current_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean table after the newest complete micro-batch."""
    return current_output(spark, root, CLEAN_OUT, CLEAN_ARTISTS)


def current_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The visible tag pair table after the newest complete micro-batch."""
    return current_output(spark, root, PAIRS_OUT, TAG_CO_OCCURRENCE)


def current_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metric rows of the newest complete micro-batch."""
    return current_output(spark, root, METRICS_OUT, Q.METRIC_ROW)
