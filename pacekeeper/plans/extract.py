"""Extraction pass: fetch after the cursor, validate, flatten, stage new rows, advance.

One pass serves every athlete at once:

1. the records that landed since the last pass, one per id (latest fetch), without those
   that an earlier pass has already seen in a fetch at least as late;
2. of these, the ones that start after their athlete's cursor (the given cursor log plus
   cursors this package saved);
3. valid records are flattened and those whose id is stored or was staged before dropped;
4. the new rows are fixed once, then staged as one labelled batch folder per athlete
   (``athlete_id=<id>/batch=activity_<latest end>_<run id>``), several part files
   for a big athlete, so no athlete's rows funnel through one task;
5. invalid records go to a quarantine table with their violated fields;
6. only after both writes succeeded, each athlete's cursor advances to the ISO
   text of the latest end time it staged. Athletes with no new row, or no end time,
   keep their cursor and get no cursor row;
7. last, the register of seen ids takes in the pass: per id its latest fetch and whether
   it was staged. A pass that stops before is made up for by the next one, which sees the
   same records again and saves the cursor; loading inserts each id once.

``extract_landed`` feeds passes from a folder where records land. Its checkpoint notes the
files it has read, so a pass reads new files only, whatever the fetch times of their
records, and of the register only the parts that can hold their ids. That is enough, since a
record once passed over stays so: cursors only move on and stored ids stay. (To have
records before a cursor that was set back, start with new folders.)
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from pacekeeper.functions.calendar import batch_label, utc_iso_text
from pacekeeper.plans.reports import _CURSORS, _FLATTENED, _VALID_RAW
from pacekeeper.operators import cursor, dedup, flatten, validate
from pacekeeper.operators.incremental import not_stored_incremental
from pacekeeper.schemas import ACTIVITY, ACTIVITY_COLUMNS, CURSOR_LOG
from pacekeeper.session import fresh_folder
from pacekeeper.sources.id_register import IdRegister
from pacekeeper.sources.staged import partition_value, small_files
from pacekeeper.sources.tables import read_table, stream_table

log = logging.getLogger(__name__)

SEEN = StructType([StructField("id", LongType()), StructField("fetched_at", TimestampType()),
                   StructField("staged", BooleanType())])
BATCHES = "athlete_id long, row_count long, last_end timestamp, label string, batch string"


@dataclass
class ExtractionFolders:
    """Where a deployment keeps its state; all are folders in shared storage."""
    staging: str
    cursors: str
    quarantine: str
    seen: str
    landed: str
    staged_files: str

    @classmethod
    def under(cls, root: str) -> "ExtractionFolders":
        root = root.rstrip("/")
        return cls(*[f"{root}/{name}" for name in ("staging", "cursors", "quarantine", "seen_ids", "landed_files",
                                                  "staged_files")])

    def register(self, spark: SparkSession) -> IdRegister:
        return IdRegister(spark, self.seen, SEEN)


@dataclass
class ExtractionResult:
    run_id: int
    new_rows: DataFrame       # the staged rows, 16 activity columns
    batches: DataFrame        # per athlete with new rows: row_count, last_end, label, batch
    cursors_before: DataFrame  # per athlete: cursor, cursor_text before the pass


def saved_cursor_log(spark: SparkSession, folders: ExtractionFolders, given: DataFrame
                     ) -> DataFrame:
    """The given cursor log plus every cursor row this deployment appended."""
    spark.createDataFrame([], CURSOR_LOG).write.mode("ignore").parquet(folders.cursors)
    return given.unionByName(spark.read.schema(CURSOR_LOG).parquet(folders.cursors))


def staged_ids(spark: SparkSession, folders: ExtractionFolders) -> DataFrame:
    """Ids that completed passes of this deployment have staged."""
    return folders.register(spark).read().where("staged").select("id")


def not_seen(records: DataFrame, ids: DataFrame, register: IdRegister) -> DataFrame:
    """Each id's latest record, unless the id was staged or seen in a fetch at least as late.
    ``ids`` holds the ids of ``records``."""
    known = register.rows_for(ids).groupBy("id").agg(
        F.max("fetched_at").alias("__seen_at"), F.max("staged").alias("__staged"))
    news = F.col("__seen_at").isNull() | (~F.col("__staged") & (F.col("fetched_at") > F.col("__seen_at")))
    return dedup.current_records(records).join(known, "id", "left").where(news).select(*records.columns)


def quarantine_rejected(spark: SparkSession, rejected: DataFrame, folders: ExtractionFolders,
                        run_id: int) -> None:
    """Set invalid records aside with their violated fields, each fetch of a record once."""
    rows = rejected.select("id", "athlete_id", "fetched_at", "violations", F.lit(run_id).alias("run_id"))
    rows.limit(0).write.mode("ignore").parquet(folders.quarantine)
    known = spark.read.schema(rows.schema).parquet(folders.quarantine).select("id", "fetched_at")
    rows.join(known, ["id", "fetched_at"], "left_anti").select(*rows.columns).write.mode("append").parquet(
        folders.quarantine)


def write_staging(rows: DataFrame, folders: ExtractionFolders) -> None:
    """Append activity rows to the staging folder, one folder per athlete and ``batch``.

    Range partitioning on (athlete, id) gives each task a contiguous run of athletes: a
    small athlete's batch lands in one file, a hot athlete is split by id over several
    tasks, and all tasks write in parallel. In a folder named as ``file:`` the tasks write the
    files themselves, which is many times faster for small ones, and their names are then added to
    the table ``staged_files``, from which a loader knows them without listing the staging folder.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.select(*[c for c in ACTIVITY_COLUMNS if c != "athlete_id"], "athlete_id", "batch")
              .repartitionByRange(parts, "athlete_id", "id"))
    if not folders.staging.startswith("file:"):
        placed.write.mode("append").partitionBy("athlete_id", "batch").parquet(folders.staging)
        return
    file = F.concat(F.lit("athlete_id="), partition_value(F.col("athlete_id").cast("string")), F.lit("/batch="),
                    partition_value(F.col("batch")), F.format_string("/part-%05d.parquet", F.spark_partition_id()))
    names = small_files(placed.withColumn("file", file).drop("athlete_id", "batch").sortWithinPartitions("file"),
                        folders.staging)
    names.hint("rebalance").write.mode("append").parquet(folders.staged_files)


def new_run_id() -> int:
    """A run id that grows with time (microseconds since the epoch)."""
    return time.time_ns() // 1000


def extraction_pass(spark: SparkSession, landed: DataFrame, cursor_log: DataFrame,
                    table: DataFrame, folders: ExtractionFolders,
                    run_id: int | None = None,
                    after_staging: Callable[[int], None] | None = None,
                    on_invalid: str = "quarantine") -> ExtractionResult:
    """Run one extraction pass over records that ``landed``; see the module documentation.

    ``after_staging`` is called between the staging write and the cursor write (for
    monitoring); if it raises, the cursor is not saved and a rerun stages the same rows
    again under a new run id and saves the cursor. ``on_invalid`` is ``"quarantine"``
    (invalid records are set aside with their violated fields) or ``"fail"`` (the pass stops
    before writing anything, naming the record and fields).
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")
    run_id = run_id or new_run_id()
    cursors = cursor.current_cursors(saved_cursor_log(spark, folders, cursor_log))
    register = folders.register(spark)
    # Read several times, so that the landed records themselves are not.
    latest = landed.groupBy("id").agg(F.max("fetched_at").alias("fetched_at")).persist()
    fetched = cursor.after_cursor(not_seen(landed, latest, register), cursors)

    if on_invalid == "fail":
        fetched = validate.fail_on_violation(fetched)
    valid, rejected = validate.split_valid_rejected(fetched.checkpoint(eager=True))
    fixed = not_stored_incremental(flatten.flatten_activities(valid), table).checkpoint(eager=True)

    per_athlete = fixed.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("end_datetime").alias("last_end"))
    batches = per_athlete.select(
        "athlete_id", "row_count", "last_end",
        batch_label(F.col("last_end")).alias("label"),
        F.concat(F.coalesce(batch_label(F.col("last_end")), F.lit(f"activity_run-{run_id}")),
                 F.lit(f"_{run_id}")).alias("batch"),
    ).checkpoint(eager=True)

    nothing_new = batches.isEmpty()
    if not nothing_new:
        write_staging(fixed.join(batches.select("athlete_id", "batch"), "athlete_id"), folders)
    quarantine_rejected(spark, rejected, folders, run_id)      # while a loader already takes the staged files
    if nothing_new:
        log.info("extraction run %d: no new rows, nothing staged", run_id)
    else:
        if after_staging is not None:
            after_staging(run_id)
        previous = cursors.select("athlete_id", F.col("cursor_text").alias("previous"))
        advanced = (batches.where(F.col("last_end").isNotNull())
                    .join(previous, "athlete_id", "left")
                    .select(F.lit(run_id).cast("long").alias("run_id"), "athlete_id",
                            utc_iso_text(F.col("last_end")).alias("last_activity_dt"),
                            F.current_timestamp().alias("written_at"), "previous")
                    .where(~F.col("last_activity_dt").eqNullSafe(F.col("previous")))
                    .drop("previous"))
        advanced.write.mode("append").parquet(folders.cursors)
    register.add(latest.join(fixed.select("id", F.lit(True).alias("new")), "id", "left").select(
        "id", "fetched_at", F.col("new").isNotNull().alias("staged")))
    latest.unpersist()
    return ExtractionResult(run_id, fixed.select(*ACTIVITY_COLUMNS), batches, cursors)


State = Callable[[], tuple[DataFrame, DataFrame]]


def extract_landed(spark: SparkSession, landed: DataFrame, read_state: State, folders: ExtractionFolders
                   ) -> ExtractionResult:
    """Run a pass over the files that reached the stream ``landed`` since the last call.

    ``read_state`` returns the cursor log and the activity table of the moment. All new files
    make one pass: split up, the cursors of one part could pass over records of the next.
    Without new files nothing is written.
    """
    done: list[ExtractionResult] = []

    def body(batch: DataFrame, epoch_id: int) -> None:
        done.append(extraction_pass(spark, batch, *read_state(), folders))

    (landed.writeStream.foreachBatch(body).option("checkpointLocation", folders.landed)
     .trigger(availableNow=True).start().awaitTermination())
    if done:
        return done[-1]
    log.info("extraction: no new files")
    cursors = cursor.current_cursors(saved_cursor_log(spark, folders, read_state()[0]))
    return ExtractionResult(0, spark.createDataFrame([], ACTIVITY), spark.createDataFrame([], BATCHES), cursors)


def extraction_state(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cursor log and activity table as they are now."""
    return read_table(spark, tables_dir, "cursor_log"), read_table(spark, tables_dir, "activity_records")


def _run(spark: SparkSession, tables_dir: str, work_dir: str | None, purpose: str
         ) -> ExtractionResult:
    folders = ExtractionFolders.under(work_dir or fresh_folder(spark, purpose))
    return extract_landed(spark, stream_table(spark, tables_dir, "raw_activities"),
                          lambda: extraction_state(spark, tables_dir), folders)


# --- jobs over a tables folder ------------------------------------------------------------

def extract_activities(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                       ) -> DataFrame:
    """One extraction pass; returns the rows it staged."""
    return _run(spark, tables_dir, work_dir, "extract").new_rows


def staging_sink(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                 ) -> DataFrame:
    """One extraction pass; returns what was staged per athlete."""
    return _run(spark, tables_dir, work_dir, "staging_sink").batches.select(
        "athlete_id", "row_count", "last_end", "label")


def durable_cursor(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                   ) -> DataFrame:
    """One extraction pass; returns each athlete's cursor before and after it."""
    result = _run(spark, tables_dir, work_dir, "durable_cursor")
    athletes = read_table(spark, tables_dir, "cursor_log").select("athlete_id").distinct()
    before = result.cursors_before.select("athlete_id", F.col("cursor_text").alias("previous"))
    staged = result.batches.select("athlete_id", "row_count", "last_end")
    joined = athletes.join(before, "athlete_id", "left").join(staged, "athlete_id", "left")
    return joined.select(
        "athlete_id", "previous",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("new_rows"),
        F.coalesce(utc_iso_text(F.col("last_end")), F.col("previous")).alias("next"))


def valid_rejected_split(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                         ) -> DataFrame:
    """Quarantine invalid raw rows with their violated fields, stage the valid rows
    flattened, and return valid and rejected counts per extraction run."""
    work = (work_dir or fresh_folder(spark, "validate")).rstrip("/")
    raw = read_table(spark, tables_dir, "raw_activities")
    valid, rejected = validate.split_valid_rejected(raw)
    rejected.write.mode("overwrite").parquet(f"{work}/quarantine")
    flatten.flatten_activities(valid).write.mode("overwrite").parquet(f"{work}/flattened")
    return validate.validation_counts_per_run(raw)


# --- reference SQL (DuckDB; tables registered as views under their names) ---------------


_NEW_ROWS = f"""
WITH {_CURSORS},
new_rows AS (
  SELECT {_FLATTENED} FROM rec LEFT JOIN cur USING (athlete_id)
  WHERE (cur.cursor IS NULL OR rec.start_date > cur.cursor) AND {_VALID_RAW}
    AND NOT EXISTS (SELECT 1 FROM activity_records a WHERE a.id = rec.id))"""

EXTRACT_ACTIVITIES_SQL = _NEW_ROWS + "\nSELECT * FROM new_rows\n"

STAGING_SINK_SQL = _NEW_ROWS + """
SELECT athlete_id, count(*) AS row_count, max(end_datetime) AS last_end,
       'activity_' || strftime(timezone('UTC', max(end_datetime)), '%Y-%m-%d_%H-%M-%S') AS label
FROM new_rows GROUP BY athlete_id
"""

DURABLE_CURSOR_SQL = _NEW_ROWS + """,
prev AS (
  SELECT athlete_id, last_activity_dt AS previous FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY written_at DESC, run_id DESC) AS rn
    FROM cursor_log WHERE last_activity_dt IS NOT NULL) WHERE rn = 1),
staged AS (SELECT athlete_id, count(*) AS n, max(end_datetime) AS last_end FROM new_rows GROUP BY athlete_id)
SELECT a.athlete_id, prev.previous, coalesce(staged.n, 0) AS new_rows,
       coalesce(strftime(timezone('UTC', staged.last_end), '%Y-%m-%dT%H:%M:%S+00:00'), prev.previous) AS next
FROM (SELECT DISTINCT athlete_id FROM cursor_log) a
LEFT JOIN prev USING (athlete_id) LEFT JOIN staged USING (athlete_id)
"""

VALID_REJECTED_SPLIT_SQL = f"""
SELECT run_id, count(*) FILTER (WHERE coalesce({_VALID_RAW}, false)) AS valid_rows,
       count(*) FILTER (WHERE NOT coalesce({_VALID_RAW}, false)) AS rejected_rows,
       count(*) FILTER (WHERE NOT coalesce({_VALID_RAW}, false)) > 0 AS failed
FROM raw_activities GROUP BY run_id
"""
