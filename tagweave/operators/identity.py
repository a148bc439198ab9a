"""Which artists belong together: spellings of one artist, and tags by similar artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagweave.functions import strip_ws, upper_key
from tagweave.operators.components import connected_components

MIN_VOTES = 2


def _links(keyed: DataFrame) -> DataFrame:
    """Each name linked to the smallest name with the same ``key``."""
    first = keyed.groupBy("key").agg(F.min("artist_name").alias("other"))
    return keyed.join(first, "key").select("artist_name", "other")


def resolve_artists(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """``artist_id`` (the smallest spelling) and number of ``spellings`` of every artist name.

    Names belong to one artist if they are equal but for case and surrounding white
    space, share an external id, or were corrected into each other by the service, directly
    or through other names. Blank names are left out and link nothing.
    """
    named = lambda df, *cols: df.filter(" AND ".join(f"{c} IS NOT NULL" for c in cols)).filter(
        F.forall(F.array(*cols), lambda name: strip_ws(name) != ""))
    corrected = named(corrections, "requested_name", "artist_name").select(
        "artist_name", F.col("requested_name").alias("other")).distinct()
    seen = named(raw, "artist_name").select("artist_name", "mbid").distinct().checkpoint()
    either = corrections.select(F.explode(F.array("artist_name", "requested_name")).alias("artist_name"))
    names = seen.select("artist_name").unionByName(named(either, "artist_name")).distinct().checkpoint()
    links = (_links(names.select("artist_name", upper_key(strip_ws("artist_name")).alias("key")))
             .unionByName(_links(seen.filter("mbid <> ''").select("artist_name", F.col("mbid").alias("key"))))
             .unionByName(corrected))
    groups = connected_components(links, "artist_name", "other")
    found = (names.join(groups.withColumnRenamed("node", "artist_name"), "artist_name", "left")
             .select("artist_name", F.coalesce("component", "artist_name").alias("artist_id")))
    sizes = found.groupBy("artist_id").agg(F.count(F.lit(1)).alias("spellings"))
    return found.join(sizes, "artist_id").select("artist_name", "artist_id", "spellings")


def untagged(clean: DataFrame) -> DataFrame:
    """``artist_name`` of the clean artists without tags."""
    return clean.filter("tags IS NULL OR size(tags) = 0").select("artist_name")


def suggest_tags(clean: DataFrame, similar: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Tags for clean artists without any, by votes of the artists with the most similar bios.

    Each neighbour in ``similar`` votes once for each of its tags; tags with ``min_votes`` are suggested.
    """
    clean = clean.select("artist_name", "tags").checkpoint()
    votes = clean.select(F.col("artist_name").alias("neighbor"), F.explode(F.array_distinct("tags")).alias("tag"))
    return (similar.select("artist_name", "neighbor").join(untagged(clean), "artist_name", "left_semi")
            .join(votes.filter("tag <> ''"), "neighbor")
            .groupBy("artist_name", "tag").agg(F.count(F.lit(1)).alias("votes")).filter(F.col("votes") >= min_votes))
