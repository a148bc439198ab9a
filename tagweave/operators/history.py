"""What the derived tables held in the past, rebuilt from the snapshot log.

The log keeps every observation, so the clean table after any past run can be
derived again. Each artist's winner of a run is valid until the artist's next
run; the metrics and the embedding table of the past follow from those
intervals, without replaying the runs one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.functions import is_blank, upper_key
from tagweave.operators.clean import (CLEAN_COLUMNS, MIN_LISTENERS, RAW_COLUMNS, eligible_rows,
                                      finish_clean, winner_order)
from tagweave.operators.embeddings import embed_text
from tagweave.operators.quality import CLEAN_METRICS, RAW_METRICS, long_rows, niche_rate


def artist_versions(raw: DataFrame, min_listeners: int = MIN_LISTENERS) -> DataFrame:
    """Successive rows of the clean table per artist, each with the time it was valid.

    The table as of a time T is made of the versions with ``valid_from <= T`` and
    ``valid_to`` NULL or later. A run in which the clean table would drop the artist
    ends the version before. The window sees one row per artist and run, however
    often the log repeats an artist.
    """
    winners = (eligible_rows(raw, min_listeners).filter("run_ts IS NOT NULL")
               .groupBy(upper_key("artist_name").alias("name_key"), F.col("run_ts").alias("valid_from"))
               .agg(F.max_by(F.struct(*RAW_COLUMNS), winner_order()).alias("w")))
    by_time = Window.partitionBy("name_key").orderBy("valid_from")
    ended = winners.select("name_key", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "w.*")
    return finish_clean(ended, ["name_key", "valid_from", "valid_to"]).select(
        "name_key", "valid_from", "valid_to", *[c for c in CLEAN_COLUMNS if c != "run_ts"])


def metric_history(raw: DataFrame) -> DataFrame:
    """The four quality metrics as they stood after every run of the log.

    Every version adds its artist to the clean table's counts when it starts and takes
    it away when it ends; running totals over the runs give the counts after each.
    """
    niche = (F.col("popularity_tier") == "niche").cast("bigint")
    untagged = ((F.col("tag_count") == 0) & (F.col("source") != "chart_seed")).cast("bigint")
    turn = lambda time, sign: F.struct(F.col(time).alias("run_ts"), F.lit(sign).cast("bigint").alias("n"),
                                       (sign * niche).alias("niche"), (sign * untagged).alias("untagged"))
    turns = (artist_versions(raw).select(F.explode(F.array(turn("valid_from", 1), turn("valid_to", -1))).alias("t"))
             .select("t.*").filter("run_ts IS NOT NULL"))
    none = F.lit(0).cast("bigint")
    log = (raw.filter("run_ts IS NOT NULL")
           .select("run_ts", none.alias("n"), none.alias("niche"), none.alias("untagged"),
                   is_blank("artist_name").cast("bigint").alias("blank")))
    by_run = (log.unionByName(turns.withColumn("blank", none)).groupBy("run_ts")
              .agg(*[F.sum(c).alias(c) for c in ("n", "niche", "untagged", "blank")]))
    so_far = Window.orderBy("run_ts")  # one row per run
    total = lambda c: F.sum(c).over(so_far)
    values = by_run.select(
        "run_ts", total("blank").cast("double").alias("DMF_NULL_ARTIST_NAME"),
        # At any time a name has one version at most.
        F.lit(0.0).alias("DMF_DUPLICATE_ARTISTS"),
        total("untagged").cast("double").alias("DMF_UNTAGGED_NON_SEEDS"),
        niche_rate(total("niche"), total("n")).alias("DMF_NICHE_RATE"))
    return long_rows(values, RAW_METRICS | CLEAN_METRICS, F.col("run_ts"), ["run_ts"])


def replay_embedding_merges(raw: DataFrame, encoder=None) -> DataFrame:
    """The embedding table after a merge on every Monday, started from nothing.

    A version of an artist is met by the first merge after it started, if it was
    still valid then. It is embedded if its bio differs from the one that the name
    was last met with. Only the bio of the last change is sent to the encoder,
    because later merges replace the vectors of earlier ones.
    """
    merge = F.next_day(F.col("valid_from").cast("date"), "Mon").cast("timestamp")
    met = (artist_versions(raw).filter(~is_blank("bio_summary")).withColumn("merge", merge)
           .filter("valid_to IS NULL OR valid_to >= merge")
           .select("artist_name", "merge", "bio_summary", "run_id", F.sha2("bio_summary", 256).alias("bio_hash")))
    before = F.lag("bio_hash").over(Window.partitionBy("artist_name").orderBy("merge"))
    changed = met.withColumn("before", before).filter("before IS NULL OR before <> bio_hash")
    last = (changed.groupBy("artist_name")
            .agg(F.max_by(F.struct("bio_summary", "bio_hash", "run_id"), "merge").alias("w"),
                 F.max("merge").alias("embedded_at"), F.count(F.lit(1)).alias("times_embedded"))
            .select("artist_name", "w.*", "embedded_at", "times_embedded"))
    return embed_text(last, "bio_summary", encoder, "bio_embedding").select(
        "artist_name", "bio_embedding", "bio_hash", "embedded_at", F.col("run_id").alias("source_run_id"),
        "times_embedded")
