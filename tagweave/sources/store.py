"""Writing derived tables.

A derived table is rewritten as a new version folder; only when the write
has committed is the version recorded in the table's manifest, so readers
never see a half-written table and a job may read the version it replaces.
Streaming jobs write per-batch folders keyed by batch id, so a replayed
batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.session import checkpoint_dir

_MANIFEST = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])


def _table_dir(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    Later steps read the written files, so nothing is computed twice and a lost
    executor costs only the reading of its files.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_record(spark: SparkSession, row: tuple, schema: T.StructType | str, path: str) -> None:
    """Add one record to those under ``path``, in a folder of its own, so that several jobs can add some at a time."""
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{path}/{uuid.uuid4().hex}")


def read_records(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame:
    """All records that :func:`append_record` added under ``path``; none before the first."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def publish_version(df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as a new version of ``table`` under ``root`` and publish it.

    Returns the path of the new version.
    """
    spark = df.sparkSession
    now = dt.datetime.now(dt.timezone.utc)
    version = now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{_table_dir(root, table)}/versions/{version}"
    df.write.mode("errorifexists").parquet(path)
    append_record(spark, (version, path, now), _MANIFEST, f"{_table_dir(root, table)}/manifest")
    return path


def current_version_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Path of the newest published version, or None if there is none."""
    manifest = read_records(spark, _MANIFEST, f"{_table_dir(root, table)}/manifest")
    rows = manifest.orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0]["path"] if rows else None


def read_current(spark: SparkSession, root: str, table: str,
                 schema: T.StructType | None = None) -> DataFrame | None:
    """Read the newest published version of ``table``, or None."""
    path = current_version_path(spark, root, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def append_rows(df: DataFrame, root: str, table: str) -> str:
    """Append ``df`` to an append-only table under ``root``.

    Each append is its own folder (``appended=<time>-<id>``), so the caller can
    read back exactly the rows it added while readers of the table see all.
    """
    now = dt.datetime.now(dt.timezone.utc)
    path = f"{_table_dir(root, table)}/appended={now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_appended(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All rows that :func:`append_rows` added to ``table``; none before the first."""
    try:
        return spark.read.schema(schema).parquet(_table_dir(root, table)).select(*schema.names)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def write_batch_output(df: DataFrame, root: str, table: str, batch_id: int) -> str:
    """Write one micro-batch's output under its batch id, replacing a replay."""
    path = f"{_table_dir(root, table)}/batch_id={batch_id:012d}"
    df.write.mode("overwrite").parquet(path)
    return path
