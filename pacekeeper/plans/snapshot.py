"""Snapshot of each activity's latest source record, maintained by upsert.

Plain Parquet has no MERGE, so an upsert unions the current snapshot with the incoming
rows, keeps the latest fetch per id and writes the result as a new version of the
snapshot table. The merge is idempotent and order-insensitive: merging the same rows
again, or in another order, gives the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.operators.dedup import current_records
from pacekeeper.schemas import RAW_ACTIVITY, RAW_COLUMNS
from pacekeeper.session import fresh_folder
from pacekeeper.sources.tables import read_table
from pacekeeper.sources.versioned import read_current, write_version


def upsert_snapshot(spark: SparkSession, incoming: DataFrame, snapshot_root: str) -> DataFrame:
    """Merge ``incoming`` raw rows into the snapshot at ``snapshot_root``; return it."""
    held = read_current(spark, snapshot_root, RAW_ACTIVITY)
    merged = current_records(held.unionByName(incoming.select(*RAW_COLUMNS)))
    path = write_version(merged, snapshot_root)
    return spark.read.schema(RAW_ACTIVITY).parquet(path)


def source_snapshot_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                           ) -> DataFrame:
    """Upsert all landed raw records into a fresh snapshot table; return the snapshot."""
    root = f"{(work_dir or fresh_folder(spark, 'snapshot')).rstrip('/')}/snapshot"
    return upsert_snapshot(spark, read_table(spark, tables_dir, "raw_activities"), root)


# Reference SQL (DuckDB): the latest fetch of every id.
SOURCE_SNAPSHOT_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM raw_activities)
WHERE rn = 1
"""
