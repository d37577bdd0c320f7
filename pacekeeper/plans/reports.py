"""Read-only jobs over the ingestion tables: validation, flattening, cursors, loads,
notifications and audits. Each returns a DataFrame and writes nothing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.operators import audit, cursor, dedup, efforts, flatten, incremental, notifications, validate
from pacekeeper.operators.summary import sport_mix_by_month as sport_mix
from pacekeeper.schemas import ACTIVITY_COLUMNS, BATCH_COLUMNS
from pacekeeper.sources.staged import conform_staged, split_null_ids
from pacekeeper.sources.tables import (
    STAGING_VIEW, publish_staging_view, read_activity_table, read_table, table_path, table_relation)

log = logging.getLogger(__name__)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- raw records -----------------------------------------------------------------------

def duration_end_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.duration_end_time(_t(spark, tables_dir, "raw_activities"))


def nested_field_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.nested_coordinates(_t(spark, tables_dir, "raw_activities"))


def required_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.required_violations(_t(spark, tables_dir, "raw_activities"))


def rejection_counts_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.rejection_counts_by_field(_t(spark, tables_dir, "raw_activities"))


def flatten_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = validate.split_valid_rejected(_t(spark, tables_dir, "raw_activities"))
    return flatten.flatten_activities(valid)


def raw_delivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.raw_delivery_dedup(_t(spark, tables_dir, "raw_activities"))


# --- cursor and incremental scan -------------------------------------------------------

def current_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursor.current_cursors(_t(spark, tables_dir, "cursor_log")).select(
        "athlete_id", "cursor", "run_id")


def incremental_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = dedup.current_records(_t(spark, tables_dir, "raw_activities"))
    cursors = cursor.current_cursors(_t(spark, tables_dir, "cursor_log"))
    return cursor.after_cursor(current, cursors)


def cursor_skipped_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = dedup.current_records(_t(spark, tables_dir, "raw_activities"))
    cursors = cursor.current_cursors(_t(spark, tables_dir, "cursor_log"))
    return audit.cursor_skipped_records(current, cursors, _t(spark, tables_dir, "staged_batches"),
                                        _t(spark, tables_dir, "activity_records"))


def high_water_mark_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.file_high_water_marks(_t(spark, tables_dir, "staged_batches"))


# --- staged files and loads ------------------------------------------------------------

def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows in the table's declared types; rows without an id are reported."""
    typed = conform_staged(_t(spark, tables_dir, "staged_batches"))
    kept, rejected = split_null_ids(typed)
    if not rejected.isEmpty():
        log.warning("conform_schema: %d staged rows have a NULL id and are rejected",
                    rejected.count())
    return kept


def stored_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.stored_ids(_t(spark, tables_dir, "activity_records"))


def insert_if_absent_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.insert_if_absent(_t(spark, tables_dir, "staged_batches"),
                                        _t(spark, tables_dir, "activity_records"))


def multi_file_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.first_file_wins(_t(spark, tables_dir, "staged_batches"),
                                       _t(spark, tables_dir, "activity_records"))


def staged_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of the files that file events name, typed like the table."""
    staged = _t(spark, tables_dir, "staged_batches")
    names = _t(spark, tables_dir, "file_events").select(F.col("name").alias("batch_file"))
    return conform_staged(staged.join(names, "batch_file", "left_semi"),
                          keep_file_columns=True).select(*BATCH_COLUMNS)


def activity_table_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_activity_table(spark, table_path(tables_dir, "activity_records"))


def staging_view(spark: SparkSession, tables_dir: str, view_name: str = STAGING_VIEW) -> DataFrame:
    """Register the staging projection of the activity table as ``view_name``."""
    return publish_staging_view(spark, table_relation(tables_dir, "activity_records"), view_name)


# --- audits -----------------------------------------------------------------------------

def duplicate_ids_in_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_ids_in_store(_t(spark, tables_dir, "activity_records"))


def conflicting_staged_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.conflicting_staged_versions(_t(spark, tables_dir, "staged_batches"))


def staged_not_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.staged_not_loaded(_t(spark, tables_dir, "staged_batches"),
                                   _t(spark, tables_dir, "activity_records"))


def label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.label_collisions(_t(spark, tables_dir, "staged_batches"))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.redelivered_files(_t(spark, tables_dir, "file_events"),
                                   _t(spark, tables_dir, "staged_batches"))


def file_event_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.file_event_reconciliation(_t(spark, tables_dir, "file_events"),
                                           _t(spark, tables_dir, "staged_batches"))


def source_edits_not_applied(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = dedup.current_records(_t(spark, tables_dir, "raw_activities"))
    valid, _ = validate.split_valid_rejected(current)
    return audit.source_edits_not_applied(
        flatten.flatten_activities(valid), current.select("id", "fetched_at"),
        _t(spark, tables_dir, "activity_records"))


def activity_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each activity got from message to stored row, and when."""
    return audit.activity_progress(*[_t(spark, tables_dir, name) for name in (
        "notifications", "raw_activities", "staged_batches", "activity_records")])


def overlapping_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Efforts that were recorded more than once, which the summary counts twice."""
    return efforts.overlapping_recordings(_t(spark, tables_dir, "activity_records"))


def upload_lag_by_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete: records, late uploads and lag in days between start and landing."""
    return audit.upload_lag_by_athlete(dedup.current_records(_t(spark, tables_dir, "raw_activities")))


def sport_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current records per month and sport, with kilometres."""
    current = dedup.current_records(_t(spark, tables_dir, "raw_activities"))
    valid, _ = validate.split_valid_rejected(current)
    return sport_mix(valid)


def refresh_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.refresh_triggers(_t(spark, tables_dir, "job_events"))


def failed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.failed_loads(_t(spark, tables_dir, "job_events"))


# --- notifications ------------------------------------------------------------------------

def notification_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.notification_dedup(_t(spark, tables_dir, "notifications"))


def notification_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.notification_fields(_t(spark, tables_dir, "notifications"))


def notified_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.notified_accounts(_t(spark, tables_dir, "notifications"))


# --- reference SQL (DuckDB; tables registered as views under their names) ---------------

_VALID_RAW = """id IS NOT NULL AND start_date IS NOT NULL AND elapsed_time IS NOT NULL
  AND isfinite(distance) AND isfinite(total_elevation_gain)
  AND isfinite(average_speed) AND isfinite(max_speed)"""

_FLATTENED = """id, athlete_id, distance,
  CASE WHEN elapsed_time <> 0 THEN elapsed_time END AS time,
  elev_high AS elevation_high, elev_low AS elevation_low,
  total_elevation_gain AS elevation_gain, average_speed, max_speed AS maximum_speed,
  start_latlng.lat AS start_latitude, start_latlng.lon AS start_longitude,
  end_latlng.lat AS end_latitude, end_latlng.lon AS end_longitude, average_cadence,
  start_date AS start_datetime,
  start_date + to_seconds(CASE WHEN elapsed_time <> 0 THEN elapsed_time END) AS end_datetime"""

_CURSORS = """cur AS (
  SELECT athlete_id, timezone('UTC', CAST(substr(last_activity_dt, 1, 19) AS TIMESTAMP)) AS cursor
  FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id
                                      ORDER BY written_at DESC, run_id DESC) AS rn
        FROM cursor_log WHERE last_activity_dt IS NOT NULL) WHERE rn = 1),
rec AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
                    FROM raw_activities) WHERE rn = 1)"""

DURATION_END_TIME_SQL = """
SELECT id, fetched_at, CASE WHEN elapsed_time <> 0 THEN elapsed_time END AS time,
       start_date + to_seconds(CASE WHEN elapsed_time <> 0 THEN elapsed_time END) AS end_datetime
FROM raw_activities
"""

NESTED_FIELD_ACCESS_SQL = """
SELECT id, fetched_at, start_latlng.lat AS start_latitude, start_latlng.lon AS start_longitude,
       end_latlng.lat AS end_latitude, end_latlng.lon AS end_longitude
FROM raw_activities
"""

REQUIRED_VIOLATIONS_SQL = """
SELECT id, athlete_id, fetched_at, v AS violations FROM (
  SELECT *, list_filter([
    CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN start_date IS NULL THEN 'start_date' END,
    CASE WHEN elapsed_time IS NULL THEN 'elapsed_time' END,
    CASE WHEN NOT coalesce(isfinite(distance), false) THEN 'distance' END,
    CASE WHEN NOT coalesce(isfinite(total_elevation_gain), false) THEN 'total_elevation_gain' END,
    CASE WHEN NOT coalesce(isfinite(average_speed), false) THEN 'average_speed' END,
    CASE WHEN NOT coalesce(isfinite(max_speed), false) THEN 'max_speed' END], lambda x: x IS NOT NULL) AS v
  FROM raw_activities)
WHERE len(v) > 0
"""

REJECTION_COUNTS_BY_FIELD_SQL = """
SELECT 'id' AS field, count(*) FILTER (WHERE id IS NULL) AS rows FROM raw_activities
UNION ALL SELECT 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM raw_activities
UNION ALL SELECT 'elapsed_time', count(*) FILTER (WHERE elapsed_time IS NULL) FROM raw_activities
UNION ALL SELECT 'distance', count(*) FILTER (WHERE NOT coalesce(isfinite(distance), false)) FROM raw_activities
UNION ALL SELECT 'total_elevation_gain', count(*) FILTER (WHERE NOT coalesce(isfinite(total_elevation_gain), false)) FROM raw_activities
UNION ALL SELECT 'average_speed', count(*) FILTER (WHERE NOT coalesce(isfinite(average_speed), false)) FROM raw_activities
UNION ALL SELECT 'max_speed', count(*) FILTER (WHERE NOT coalesce(isfinite(max_speed), false)) FROM raw_activities
"""

FLATTEN_ACTIVITIES_SQL = f"""
SELECT {_FLATTENED} FROM raw_activities WHERE {_VALID_RAW}
"""

RAW_DELIVERY_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, fetched_at) AS rn FROM raw_activities)
WHERE rn = 1
"""

CURRENT_CURSOR_SQL = """
WITH a AS (SELECT DISTINCT athlete_id FROM cursor_log),
c AS (
  SELECT athlete_id, run_id, last_activity_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY written_at DESC, run_id DESC) AS rn
    FROM cursor_log WHERE last_activity_dt IS NOT NULL) WHERE rn = 1)
SELECT a.athlete_id,
       timezone('UTC', CAST(substr(c.last_activity_dt, 1, 19) AS TIMESTAMP)) AS cursor,
       c.run_id
FROM a LEFT JOIN c USING (athlete_id)
"""

INCREMENTAL_SCAN_SQL = f"""
WITH {_CURSORS}
SELECT rec.* FROM rec LEFT JOIN cur USING (athlete_id)
WHERE cur.cursor IS NULL OR rec.start_date > cur.cursor
"""

CURSOR_SKIPPED_RECORDS_SQL = f"""
WITH {_CURSORS}
SELECT rec.id, rec.athlete_id, rec.start_date, rec.fetched_at, cur.cursor
FROM rec JOIN cur USING (athlete_id)
WHERE rec.start_date <= cur.cursor
  AND NOT EXISTS (SELECT 1 FROM staged_batches s WHERE s.id = rec.id)
  AND NOT EXISTS (SELECT 1 FROM activity_records a WHERE a.id = rec.id)
"""

HIGH_WATER_MARK_LABEL_SQL = """
SELECT batch_file, max(end_datetime) AS last_end,
       strftime(timezone('UTC', max(end_datetime)), '%Y-%m-%dT%H:%M:%S+00:00') AS cursor_text,
       'activity_' || strftime(timezone('UTC', max(end_datetime)), '%Y-%m-%d_%H-%M-%S') AS label
FROM staged_batches GROUP BY batch_file
"""

_STAGED_TYPED = """id, athlete_id, distance, CAST(time AS BIGINT) AS time, elevation_high, elevation_low,
  elevation_gain, average_speed, maximum_speed, start_latitude, start_longitude, end_latitude,
  end_longitude, average_cadence, start_datetime, end_datetime"""

CONFORM_SCHEMA_SQL = f"""
SELECT {_STAGED_TYPED} FROM staged_batches WHERE id IS NOT NULL
"""

STORED_IDS_SQL = "SELECT DISTINCT id FROM activity_records"

INSERT_IF_ABSENT_LOAD_SQL = f"""
SELECT {_STAGED_TYPED}, batch_file, staged_at FROM staged_batches s
WHERE NOT EXISTS (SELECT 1 FROM activity_records a WHERE a.id = s.id)
"""

MULTI_FILE_FIRST_WINS_SQL = f"""
SELECT {_STAGED_TYPED}, batch_file, staged_at FROM (
  SELECT *, first_value(batch_file) OVER (PARTITION BY id ORDER BY staged_at, batch_file) AS first_file
  FROM staged_batches) s
WHERE batch_file = first_file
  AND NOT EXISTS (SELECT 1 FROM activity_records a WHERE a.id = s.id)
"""

STAGED_FILE_SCAN_SQL = f"""
SELECT {_STAGED_TYPED}, batch_file, staged_at FROM staged_batches
WHERE batch_file IN (SELECT name FROM file_events)
"""

ACTIVITY_TABLE_READ_SQL = "SELECT * FROM activity_records"

STAGING_VIEW_SQL = """
SELECT id AS activity_id, distance, time, elevation_gain, average_speed, start_datetime
FROM activity_records
"""

_ACTIVITY_TUPLE = ", ".join(ACTIVITY_COLUMNS)

DUPLICATE_IDS_IN_STORE_SQL = f"""
SELECT id, count(*) AS rows, count(DISTINCT ({_ACTIVITY_TUPLE})) AS versions
FROM activity_records GROUP BY id HAVING count(*) >= 2
"""

CONFLICTING_STAGED_VERSIONS_SQL = f"""
SELECT id, count(DISTINCT ({_ACTIVITY_TUPLE})) AS versions, count(DISTINCT batch_file) AS files
FROM staged_batches GROUP BY id HAVING count(DISTINCT ({_ACTIVITY_TUPLE})) >= 2
"""

STAGED_NOT_LOADED_SQL = """
SELECT id, count(DISTINCT batch_file) AS files, min(staged_at) AS first_staged_at
FROM staged_batches s WHERE NOT EXISTS (SELECT 1 FROM activity_records a WHERE a.id = s.id)
GROUP BY id
"""

LABEL_COLLISIONS_SQL = """
SELECT athlete_id, label, count(*) AS files FROM (
  SELECT DISTINCT athlete_id, batch_file, split_part(batch_file, '/', -1) AS label FROM staged_batches)
GROUP BY athlete_id, label HAVING count(*) >= 2
"""

REDELIVERED_FILES_SQL = """
SELECT name AS batch_file, count(DISTINCT event_id) AS deliveries,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM file_events WHERE name IN (SELECT batch_file FROM staged_batches)
GROUP BY name HAVING count(DISTINCT event_id) >= 2
"""

FILE_EVENT_RECONCILIATION_SQL = """
WITH e AS (SELECT name, count(DISTINCT event_id) AS events FROM file_events GROUP BY name),
s AS (SELECT batch_file AS name, count(*) AS staged_rows FROM staged_batches GROUP BY batch_file)
SELECT coalesce(e.name, s.name) AS name, e.name IS NOT NULL AS in_events, s.name IS NOT NULL AS in_staged,
       coalesce(e.events, 0) AS events, coalesce(s.staged_rows, 0) AS staged_rows
FROM e FULL OUTER JOIN s ON e.name = s.name
"""

SOURCE_EDITS_NOT_APPLIED_SQL = f"""
WITH {_CURSORS},
src AS (SELECT {_FLATTENED}, fetched_at FROM rec WHERE {_VALID_RAW})
SELECT src.id, src.athlete_id, src.fetched_at FROM src
WHERE src.id IN (SELECT id FROM activity_records)
  AND NOT EXISTS (
    SELECT 1 FROM activity_records a WHERE a.id = src.id
      AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM src.{c}" for c in ACTIVITY_COLUMNS if c != "id")})
"""

REFRESH_TRIGGERS_SQL = """
SELECT event_id, event_time FROM job_events
WHERE method_name = 'jobservice.jobcompleted' AND event_name = 'load_job_completed'
"""

FAILED_LOADS_SQL = """
SELECT event_id, event_time, table_name, job_state, error_message FROM job_events
WHERE method_name = 'jobservice.jobcompleted' AND event_name = 'load_job_completed'
  AND (job_state IS DISTINCT FROM 'DONE' OR error_message IS NOT NULL)
"""

NOTIFICATION_DEDUP_SQL = """
SELECT msg_id, any_value(publish_time) AS publish_time, any_value(payload) AS payload
FROM notifications GROUP BY msg_id
"""

_PARSED_MESSAGES = """
WITH n AS (SELECT msg_id, any_value(publish_time) AS publish_time, any_value(payload) AS payload
           FROM notifications GROUP BY msg_id),
j AS (SELECT msg_id, publish_time, decode(payload) AS s FROM n),
p AS (SELECT *, CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS ok FROM j),
f AS (
  SELECT msg_id, publish_time, ok AS parse_ok,
    CASE WHEN ok THEN CASE WHEN json_type(s, '$.aspect_type') = 'VARCHAR'
                           THEN json_extract_string(s, '$.aspect_type') END END AS aspect_type,
    CASE WHEN ok THEN CASE WHEN json_type(s, '$.object_type') = 'VARCHAR'
                           THEN json_extract_string(s, '$.object_type') END END AS object_type,
    CASE WHEN ok THEN CASE WHEN json_type(s, '$.object_id') IN ('UBIGINT', 'BIGINT')
                           THEN TRY_CAST(json_extract(s, '$.object_id') AS BIGINT) END END AS object_id,
    CASE WHEN ok THEN CASE WHEN json_type(s, '$.owner_id') IN ('UBIGINT', 'BIGINT')
                           THEN TRY_CAST(json_extract(s, '$.owner_id') AS BIGINT) END END AS owner_id,
    CASE WHEN ok THEN CASE WHEN json_type(s, '$.event_time') IN ('UBIGINT', 'BIGINT')
                           THEN to_timestamp(TRY_CAST(json_extract(s, '$.event_time') AS BIGINT)) END END
      AS event_time
  FROM p)"""

NOTIFICATION_FIELDS_SQL = _PARSED_MESSAGES + """
SELECT msg_id, parse_ok, aspect_type, object_type, object_id, owner_id, event_time FROM f
"""

NOTIFIED_ACCOUNTS_SQL = _PARSED_MESSAGES + """
SELECT owner_id, count(*) AS messages, max(publish_time) AS last_publish_time
FROM f WHERE owner_id IS NOT NULL GROUP BY owner_id
"""

ACTIVITY_PROGRESS_SQL = _PARSED_MESSAGES + """,
seen AS (
  SELECT object_id AS id, 1 AS hop, publish_time AS moment FROM f
  WHERE aspect_type = 'create' AND object_type = 'activity' AND object_id IS NOT NULL
  UNION ALL SELECT id, 2, fetched_at FROM raw_activities
  UNION ALL SELECT id, 3, staged_at FROM staged_batches
  UNION ALL SELECT id, 4, NULL FROM activity_records)
SELECT id, min(moment) FILTER (WHERE hop = 1) AS notified_at, min(moment) FILTER (WHERE hop = 2) AS first_fetched_at,
       min(moment) FILTER (WHERE hop = 3) AS first_staged_at,
       ['notified', 'fetched', 'staged', 'stored'][max(hop)] AS stage
FROM seen GROUP BY id
"""

OVERLAPPING_RECORDINGS_SQL = """
WITH r AS (SELECT DISTINCT athlete_id, id, start_datetime AS s, end_datetime AS e FROM activity_records
           WHERE end_datetime > start_datetime),
b AS (SELECT *, max(e) OVER (PARTITION BY athlete_id ORDER BY s, e, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended FROM r),
g AS (SELECT *, sum(CASE WHEN ended IS NULL OR s >= ended THEN 1 ELSE 0 END) OVER (
        PARTITION BY athlete_id ORDER BY s, e, id ROWS UNBOUNDED PRECEDING) AS effort FROM b)
SELECT athlete_id, min(s) AS effort_start, max(e) AS effort_end, count(DISTINCT id) AS activities
FROM g GROUP BY athlete_id, effort HAVING count(DISTINCT id) >= 2
"""

UPLOAD_LAG_BY_ATHLETE_SQL = f"""
WITH {_CURSORS},
l AS (SELECT athlete_id, epoch_us(fetched_at) // 1000000 - epoch_us(start_date) // 1000000 AS lag
      FROM rec WHERE start_date IS NOT NULL)
SELECT athlete_id, count(*) AS records, count(*) FILTER (WHERE lag > 604800) AS late_records,
       CAST(max(lag) AS DOUBLE) / 86400e0 AS max_lag_days,
       CAST(sum(lag) AS DOUBLE) / CAST(count(*) AS DOUBLE) / 86400e0 AS mean_lag_days
FROM l GROUP BY athlete_id
"""

SPORT_MIX_BY_MONTH_SQL = f"""
WITH {_CURSORS}
SELECT CAST(date_trunc('month', CAST(timezone('UTC', start_date) AS DATE)) AS DATE) AS month,
       sport_type, count(*) AS activities,
       CAST(sum(CAST(round(distance / 1e3 * 1e2) AS BIGINT)) AS DOUBLE) / 1e2 AS total_distance_km
FROM rec WHERE {_VALID_RAW}
GROUP BY ALL
"""
