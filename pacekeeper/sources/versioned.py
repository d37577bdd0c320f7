"""Tables whose readers see whole writes only.

Every write goes to a new folder ``<root>/data/version=<id>``; only after its data is
complete is a row appended to the version log ``<root>/_versions``. A write either replaces
the table or adds rows to it. Readers take the latest replacing version and what was added
since, so they never see a half-written one, whatever a stopped writer left behind, and a
job never overwrites a path that its own plan reads. One writer at a time per table.

A write can name its ``source`` (a batch or the version of another table that it covers).
The name is committed together with the rows, so a job that starts again can tell whether
its write took effect.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType
from pyspark.errors import AnalysisException

VERSION_LOG = StructType([
    StructField("version", StringType()), StructField("path", StringType()),
    StructField("committed_at", TimestampType()), StructField("adds", BooleanType()),
    StructField("source", StringType())])


def log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def new_version(root: str) -> tuple[str, str]:
    """Id and folder of a version to be written; versions sort by time."""
    version = f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    return version, f"{root.rstrip('/')}/data/version={version}"


def commit_version(spark: SparkSession, root: str, version: str, path: str, adds: bool,
                   source: str | None = None) -> None:
    """Show a completely written version to readers."""
    values = (F.lit(version), F.lit(path), F.current_timestamp(), F.lit(adds), F.lit(source))
    entry = spark.range(0, 1, numPartitions=1).select(
        *[value.cast(field.dataType).alias(field.name) for value, field in zip(values, VERSION_LOG)])
    entry.write.mode("append").parquet(log_path(root))


def write_version(df: DataFrame, root: str, source: str | None = None,
                  partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root`` and switch readers to it."""
    version, path = new_version(root)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    commit_version(df.sparkSession, root, version, path, adds=False, source=source)
    return path


def append_version(df: DataFrame, root: str, source: str | None = None,
                   partition_by: Sequence[str] = ()) -> str:
    """Add all rows of ``df`` to the table at ``root``, or none if the write stops."""
    version, path = new_version(root)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    commit_version(df.sparkSession, root, version, path, adds=True, source=source)
    return path


def committed_versions(spark: SparkSession, root: str) -> list:
    """Log rows of the versions that make up the table, oldest first (one row per write)."""
    try:
        log = spark.read.schema(VERSION_LOG).parquet(log_path(root))
    except AnalysisException:
        return []
    rows = sorted(log.collect(), key=lambda row: row.version)
    replaced = [i for i, row in enumerate(rows) if not row.adds]
    return rows[replaced[-1] if replaced else 0:]


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest committed version, or None when nothing was written yet."""
    rows = committed_versions(spark, root)
    return rows[-1].path if rows else None


def current_source(spark: SparkSession, root: str) -> str | None:
    """The source that the latest committed version names."""
    rows = committed_versions(spark, root)
    return rows[-1].source if rows else None


def read_current(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table as committed now; an empty table of ``schema`` when there is none."""
    paths = [row.path for row in committed_versions(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def publish_view(spark: SparkSession, root: str, schema: StructType, view_name: str) -> DataFrame:
    """Point the temporary view ``view_name`` at the latest version and return it."""
    read_current(spark, root, schema).createOrReplaceTempView(view_name)
    return spark.table(view_name)
