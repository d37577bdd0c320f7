"""Repairs of the activity table: records the cursor skipped, source edits and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pacekeeper.operators import cursor, dedup, flatten, validate
from pacekeeper.operators.incremental import not_stored
from pacekeeper.operators.notifications import activity_messages
from pacekeeper.plans.extract import (ExtractionFolders, new_run_id, quarantine_rejected, saved_cursor_log,
                                      staged_ids, write_staging)
from pacekeeper.plans.load import store_for
from pacekeeper.plans.reports import _CURSORS, _FLATTENED, _PARSED_MESSAGES, _VALID_RAW
from pacekeeper.schemas import ACTIVITY, ACTIVITY_COLUMNS
from pacekeeper.session import fresh_folder
from pacekeeper.sources.tables import read_table
from pacekeeper.sources.versioned import current_version_path, write_version


def cursor_gap_repair(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stage and load the records that the saved cursors skip for good; return the rows added.

    These start at or before their athlete's cursor and were never staged or stored, such as
    late uploads. Invalid ones go to the quarantine. Cursors stay as they are. A run that
    stops before its load is made up for by the next one; after it, nothing is left to add.
    """
    work = (work_dir or fresh_folder(spark, "cursor_gap_repair")).rstrip("/")
    folders, store, run_id = ExtractionFolders.under(work), store_for(spark, tables_dir, work), new_run_id()
    cursors = cursor.current_cursors(saved_cursor_log(spark, folders, read_table(spark, tables_dir, "cursor_log")))
    current = dedup.current_records(read_table(spark, tables_dir, "raw_activities"))
    skipped = cursor.at_or_before_cursor(current, cursors)
    for seen in (read_table(spark, tables_dir, "staged_batches"), staged_ids(spark, folders), store.read()):
        skipped = not_stored(skipped, seen)
    valid, rejected = validate.split_valid_rejected(skipped.checkpoint())
    quarantine_rejected(spark, rejected, folders, run_id)

    batch = f"activity_repair-{run_id}"
    rows = flatten.flatten_activities(valid)
    if rows.isEmpty():
        return rows.select(*ACTIVITY_COLUMNS)
    write_staging(rows.withColumn("batch", F.lit(batch)), folders)
    columns = StructType([*ACTIVITY.fields, StructField("batch", StringType())])
    staged = spark.read.schema(columns).parquet(folders.staging).where(F.col("batch") == batch)
    added = store.fix_new_rows(staged.select(*ACTIVITY_COLUMNS))
    store.append_fixed(added)
    return added


def in_line_with_source(table: DataFrame, raw: DataFrame, notifications: DataFrame) -> DataFrame:
    """``table`` with source edits applied and deleted activities removed.

    A stored id whose latest source record is valid gets one row, made from it; ids without
    one keep their rows. No id is added.
    """
    deleted = activity_messages(notifications, "delete").select("id").distinct()
    valid, _ = validate.split_valid_rejected(dedup.current_records(raw))
    source = flatten.flatten_activities(valid).select(*ACTIVITY_COLUMNS)
    kept = table.join(deleted, "id", "left_anti").select(*ACTIVITY_COLUMNS)
    edited = source.join(kept.select("id"), "id", "left_semi").select(*ACTIVITY_COLUMNS)
    return edited.unionByName(not_stored(kept, source))


def sync_source_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the activity table anew, in line with its source, and return it.

    The result is a new version below ``work_dir``; a later run starts from it.
    """
    root = f"{(work_dir or fresh_folder(spark, 'sync_source_changes')).rstrip('/')}/activities"
    held = current_version_path(spark, root)
    table = spark.read.schema(ACTIVITY).parquet(held) if held else read_table(spark, tables_dir, "activity_records")
    synced = in_line_with_source(table, read_table(spark, tables_dir, "raw_activities"),
                                 read_table(spark, tables_dir, "notifications"))
    return spark.read.schema(ACTIVITY).parquet(write_version(synced, root))


# --- reference SQL (DuckDB; tables registered as views under their names) ---------------

CURSOR_GAP_REPAIR_SQL = f"""
WITH {_CURSORS}
SELECT {_FLATTENED} FROM rec JOIN cur USING (athlete_id)
WHERE rec.start_date <= cur.cursor AND {_VALID_RAW}
  AND NOT EXISTS (SELECT 1 FROM staged_batches s WHERE s.id = rec.id)
  AND NOT EXISTS (SELECT 1 FROM activity_records a WHERE a.id = rec.id)
"""

SYNC_SOURCE_CHANGES_SQL = f"""
{_PARSED_MESSAGES},
{_CURSORS},
kept AS (SELECT * FROM activity_records a WHERE NOT EXISTS (
  SELECT 1 FROM f WHERE aspect_type = 'delete' AND object_type = 'activity' AND object_id = a.id)),
src AS (SELECT {_FLATTENED} FROM rec WHERE {_VALID_RAW})
SELECT * FROM src WHERE EXISTS (SELECT 1 FROM kept WHERE kept.id = src.id)
UNION ALL
SELECT * FROM kept WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.id = kept.id)
"""
