"""Declared schemas for every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()

LATLNG = T.StructType([T.StructField("lat", _D), T.StructField("lon", _D)])

# Raw activity record as fetched from the activity service, plus landing metadata.
RAW_ACTIVITY = T.StructType([
    T.StructField("id", _L), T.StructField("athlete_id", _L),
    T.StructField("name", _S), T.StructField("sport_type", _S),
    T.StructField("start_date", _TS), T.StructField("elapsed_time", _L),
    T.StructField("moving_time", _L), T.StructField("distance", _D),
    T.StructField("total_elevation_gain", _D), T.StructField("average_speed", _D),
    T.StructField("max_speed", _D), T.StructField("elev_high", _D),
    T.StructField("elev_low", _D), T.StructField("average_cadence", _D),
    T.StructField("start_latlng", LATLNG), T.StructField("end_latlng", LATLNG),
    T.StructField("run_id", _L), T.StructField("fetched_at", _TS),
])
RAW_COLUMNS = [f.name for f in RAW_ACTIVITY.fields]

# The activity table: the 15 flattened activity columns plus the owning athlete.
ACTIVITY = T.StructType([
    T.StructField("id", _L), T.StructField("athlete_id", _L),
    T.StructField("distance", _D), T.StructField("time", _L),
    T.StructField("elevation_high", _D), T.StructField("elevation_low", _D),
    T.StructField("elevation_gain", _D), T.StructField("average_speed", _D),
    T.StructField("maximum_speed", _D), T.StructField("start_latitude", _D),
    T.StructField("start_longitude", _D), T.StructField("end_latitude", _D),
    T.StructField("end_longitude", _D), T.StructField("average_cadence", _D),
    T.StructField("start_datetime", _TS), T.StructField("end_datetime", _TS),
])
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY.fields]

# Rows of staged files as an earlier writer typed them (``time`` as a double), with the
# file they sit in and when it was written.
STAGED = T.StructType(
    [T.StructField(f.name, _D if f.name == "time" else f.dataType) for f in ACTIVITY.fields]
    + [T.StructField("batch_file", _S), T.StructField("staged_at", _TS)])
STAGED_COLUMNS = [f.name for f in STAGED.fields]
BATCH_COLUMNS = ACTIVITY_COLUMNS + ["batch_file", "staged_at"]

CURSOR_LOG = T.StructType([
    T.StructField("run_id", _L), T.StructField("athlete_id", _L),
    T.StructField("last_activity_dt", _S), T.StructField("written_at", _TS),
])

NOTIFICATION = T.StructType([
    T.StructField("msg_id", _L), T.StructField("publish_time", _TS),
    T.StructField("payload", T.BinaryType()),
])

FILE_EVENT = T.StructType([
    T.StructField("event_id", _L), T.StructField("bucket", _S), T.StructField("name", _S),
    T.StructField("generation", _L), T.StructField("size_bytes", _L),
    T.StructField("event_time", _TS),
])

JOB_EVENT = T.StructType([
    T.StructField("event_id", _L), T.StructField("event_time", _TS),
    T.StructField("method_name", _S), T.StructField("event_name", _S),
    T.StructField("dataset", _S), T.StructField("table_name", _S),
    T.StructField("job_state", _S), T.StructField("error_message", _S),
])

SUMMARY = T.StructType([
    T.StructField("period", T.DateType()), T.StructField("granularity", _S),
    T.StructField("total_distance_km", _D), T.StructField("total_elevation_gain_km", _D),
    T.StructField("total_runs", _L), T.StructField("average_pace_mins_per_km", _D),
])
SUMMARY_COLUMNS = [f.name for f in SUMMARY.fields]

# Table name -> declared schema, for the readers in ``pacekeeper.sources``.
TABLE_SCHEMAS = {
    "raw_activities": RAW_ACTIVITY,
    "staged_batches": STAGED,
    "activity_records": ACTIVITY,
    "cursor_log": CURSOR_LOG,
    "notifications": NOTIFICATION,
    "file_events": FILE_EVENT,
    "job_events": JOB_EVENT,
}
