"""Session settings and shared folders.

The session is configured for large inputs: adaptive query execution
re-plans joins and coalesces shuffle partitions at run time, skewed join
partitions are split, and the session time zone is UTC because every
timestamp in the catalogue is UTC.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of iterative jobs once their datasets are unreachable.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

TABLE_ROOT_CONF = "spark.tagweave.tableRoot"


def build_session(app_name: str = "tagweave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the folder set on the context); if
    neither is set, a folder under :func:`table_root` is used, which is shared
    storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        # Fall back to the shared table root (the warehouse folder by default).
        configured = f"{table_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def table_root(spark: SparkSession) -> str:
    """Where jobs write their tables.

    ``spark.tagweave.tableRoot`` if set, else the session's warehouse folder.
    """
    root = spark.conf.get(TABLE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


NOW_CONF = "spark.tagweave.now"
NOW_VARIABLE = "TAGWEAVE_NOW"


def resolve_now(spark: SparkSession, now=None):
    """The job's evaluation time: the argument, else ``spark.tagweave.now``, else ``TAGWEAVE_NOW``, else the current time.

    The setting and the environment variable let past runs be repeated.
    """

    if now is None:
        now = (spark.conf.get(NOW_CONF, None) or os.environ.get(NOW_VARIABLE)
               or dt.datetime.now(dt.timezone.utc))
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now
