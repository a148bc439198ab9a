"""Keep the current profile of every requested artist while API responses arrive as a stream of files.

Responses can arrive late, repeated and in any order. The stored answers hold
the deciding attempt of every request so far, and a late attempt with a lower
number replaces it. The published profiles are made from them anew for every
name in a bucket that the batch touches. All merges are minima and maxima of
unique keys, so the order and grouping of the input do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.operators.responses import artist_answers
from tagweave.schemas import API_RESPONSES
from tagweave.sources import write_batch_output
from tagweave.streaming.buckets import (BUCKETS, bucket_of, commit, newest_folders, read_buckets, write_buckets)

INCOMING = "incoming_answers"
ANSWERS = "answers"
PROFILES = "profiles"

_PROFILE = [T.StructField("artist_name", T.StringType()), T.StructField("mbid", T.StringType()),
            T.StructField("listeners", T.LongType()), T.StructField("playcount", T.LongType()),
            T.StructField("tags", T.ArrayType(T.StringType())), T.StructField("bio_summary", T.StringType())]
ANSWER_ROW = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("requested_name", T.StringType()),
    T.StructField("page", T.IntegerType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("response_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("profile", T.StructType(_PROFILE))])
PROFILE_ROW = T.StructType([
    T.StructField("requested_name", T.StringType()), *_PROFILE, T.StructField("run_id", T.StringType()),
    T.StructField("decided_at", T.TimestampType()), T.StructField("runs", T.LongType())])


def deciding_answers(answers: DataFrame) -> DataFrame:
    """The answer with the lowest attempt, then response, of each request."""
    request = ["run_id", "requested_name", "page"]
    rest = ["attempt", "response_id", "fetched_at", "profile"]
    return (answers.groupBy(*request).agg(F.min_by(F.struct(*rest), F.struct("attempt", "response_id")).alias("a"))
            .select(*request, "a.*"))


def current_profiles(answers: DataFrame) -> DataFrame:
    """Each requested name with its latest usable profile; ``runs`` is 0 where it has none."""
    usable = F.col("profile").isNotNull()
    latest = F.when(usable, F.struct("fetched_at", "response_id"))
    return (answers.groupBy("requested_name")
            .agg(F.max_by(F.struct("profile", "run_id", "fetched_at"), latest).alias("l"),
                 F.count_distinct(F.when(usable, F.col("run_id"))).alias("runs"))
            .select("requested_name", "l.profile.*", "l.run_id", F.col("l.fetched_at").alias("decided_at"), "runs"))


def process_batch(batch: DataFrame, batch_id: int, root: str, buckets: int = BUCKETS) -> None:
    """Merge one micro-batch of landed responses into the answers and publish the profiles."""
    spark = batch.sparkSession
    incoming = spark.read.schema(ANSWER_ROW).parquet(
        write_batch_output(deciding_answers(artist_answers(batch)), root, INCOMING, batch_id))
    bucket = bucket_of("requested_name", buckets)
    touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
    folders = newest_folders(spark, root, before=batch_id)
    if touched:
        known = read_buckets(spark, root, ANSWERS, ANSWER_ROW, folders, touched)
        merged = deciding_answers(known.unionByName(incoming)).withColumn("bucket", bucket)
        write_buckets(merged.repartition("bucket"), root, ANSWERS, batch_id)
        folders |= dict.fromkeys(touched, batch_id)
        answers = read_buckets(spark, root, ANSWERS, ANSWER_ROW, folders, touched)
        write_buckets(current_profiles(answers).withColumn("bucket", bucket).repartition("bucket"),
                      root, PROFILES, batch_id)
    commit(spark, root, batch_id, folders)


def maintain_profiles(spark: SparkSession, source: str, root: str, checkpoint: str,
                      files_per_batch: int | None = None, buckets: int = BUCKETS) -> None:
    """Process all response files under ``source`` that are new since the last call.

    All calls for one ``root`` must name the same number of ``buckets``.
    """
    reader = spark.readStream.schema(API_RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    (reader.parquet(source).writeStream
     .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root, buckets))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def published_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The profiles after the newest complete batch, one row per name that has one."""
    return read_buckets(spark, root, PROFILES, PROFILE_ROW, newest_folders(spark, root)).where("runs > 0")
