"""Dated block lists applied to page captures.

A list changes over time. Its dated entries become intervals in which a host, or a domain
with all its hosts, was listed. Each capture is judged by the entries that were active when
it was fetched, so a page is neither blamed for later entries nor cleared by later removals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """A URL's host in lower case, without user, port and final dot; empty if it has none.

    An IPv6 address keeps its brackets.
    """
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:\[]*?)\.?(?::\d*)?(?:[/?#]|$)", 1))


def listing_intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``list``, ``since`` and ``until`` (excluded; null while still listed).

    ``entries`` has ``list``, ``domain``, ``action`` (``add`` or ``remove``) and ``at``. Of entries at
    the same time a removal counts last. Repeated additions make one interval; entries
    without a domain or time are ignored.
    """
    by_time = Window.partitionBy("list", "domain").orderBy("at", F.col("action") == "remove")
    dated = (entries.where(F.col("domain").isNotNull() & F.col("at").isNotNull())
             .select("list", F.lower("domain").alias("domain"), "action", "at"))
    turns = (dated.withColumn("before", F.lag("action").over(by_time))
             .where(F.coalesce(F.col("before"), F.lit("remove")) != F.col("action")))
    spans = turns.withColumn("until", F.lead("at").over(by_time)).where(F.col("action") == "add")
    return (spans.select("domain", "list", F.col("at").alias("since"), "until")
            .where(F.col("until").isNull() | (F.col("until") > F.col("since"))))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``fetched_at``, ``blocked`` and ``lists`` (the lists to blame) of every capture.

    ``captures`` has the first three columns. A capture without a time or a host is never
    blocked. Repeated captures give one row; other columns are ignored.
    """
    host = host_of(F.coalesce("url", F.lit("")))
    labels = F.when(F.col("_host").startswith("["), F.array("_host")).otherwise(F.split("_host", r"\."))
    # The host itself and every domain above it.
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = (captures.select("page_id", "url", "fetched_at", host.alias("_host"))
             .select("page_id", "url", "fetched_at", F.explode_outer(domains).alias("_domain")))
    spans = listing_intervals(entries)
    active = ((F.col("_domain") == F.col("domain")) & (F.col("fetched_at") >= F.col("since"))
              & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))))
    return (asked.join(spans, active, "left").groupBy("page_id", "url", "fetched_at")
            .agg(F.sort_array(F.collect_set("list")).alias("lists"))
            .select("page_id", "url", "fetched_at", (F.size("lists") > 0).alias("blocked"), "lists"))
