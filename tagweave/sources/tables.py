"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tagweave.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema.

    Projection and filters applied later are pushed into the Parquet scan.
    Every stored timestamp is UTC, so calendar days and truncations are taken
    in UTC: the session time zone is set to UTC here.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but a missing table reads as empty.

    Only a missing path counts as empty (a first run); any other read error
    surfaces.
    """
    try:
        df = read_table(spark, data_dir, name)
        df.schema  # resolve the path now
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], TABLES[name])
