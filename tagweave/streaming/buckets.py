"""Tables that a stream keeps in hash buckets, so that a batch rewrites only the buckets it touches.

Every batch writes its buckets into its own folder, then one commit that names
the newest folder of each bucket. A replayed batch starts from the commit
before it and overwrites its own folders. Readers see a batch with its commit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagweave.sources import write_batch_output

BUCKETS = 64
COMMITS = "bucket_commits"
_COMMIT = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.IntegerType()),
                        T.StructField("written_by", T.LongType())])


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def newest_folders(spark: SparkSession, root: str, before: int | None = None) -> dict[int, int]:
    """The batch that last wrote each bucket, after the newest commit (below ``before``): one entry a bucket."""
    try:
        commits = spark.read.schema(_COMMIT).parquet(f"{root}/{COMMITS}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return {}
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    last = commits.agg(F.max("batch_id")).first()[0]
    rows = commits.where(F.col("batch_id") == last).collect() if last is not None else []
    return {r["bucket"]: r["written_by"] for r in rows}


def read_buckets(spark: SparkSession, root: str, table: str, schema: T.StructType, folders: dict[int, int],
                 only: Iterable[int] | None = None) -> DataFrame:
    """Rows of ``table`` in the buckets of ``folders``, or in those of ``only``."""
    wanted = folders.keys() if only is None else folders.keys() & set(only)
    paths = [f"{root}/{table}/batch_id={folders[b]:012d}/bucket={b}" for b in sorted(wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_buckets(df: DataFrame, root: str, table: str, batch_id: int) -> str:
    """Write whole buckets of ``table``; ``df`` names each row's ``bucket``."""
    path = f"{root}/{table}/batch_id={batch_id:012d}"
    df.write.mode("overwrite").partitionBy("bucket").parquet(path)
    return path


def commit(spark: SparkSession, root: str, batch_id: int, folders: dict[int, int]) -> None:
    rows = spark.createDataFrame(sorted(folders.items()), _COMMIT[1:])
    write_batch_output(rows.coalesce(1), root, COMMITS, batch_id)
