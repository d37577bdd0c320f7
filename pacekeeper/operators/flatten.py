"""Flattening of nested raw records into activity-table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pacekeeper.functions.activity import end_time, normalized_duration
from pacekeeper.schemas import ACTIVITY_COLUMNS


def _lat_lon(df: DataFrame | None, name: str) -> tuple:
    """Latitude and longitude of a coordinate column: a struct with ``lat`` and ``lon``
    fields, or a two-element ``[lat, lon]`` array as the activity service sends it.
    A NULL value, a missing field or a short array gives NULL, never an error."""
    if df is not None and isinstance(df.schema[name].dataType, ArrayType):
        return F.get(F.col(name), 0), F.get(F.col(name), 1)
    return F.col(f"{name}.lat"), F.col(f"{name}.lon")


def coordinate_columns(df: DataFrame | None = None) -> list:
    """Null-safe start/end latitude and longitude."""
    start_lat, start_lon = _lat_lon(df, "start_latlng")
    end_lat, end_lon = _lat_lon(df, "end_latlng")
    return [start_lat.cast("double").alias("start_latitude"),
            start_lon.cast("double").alias("start_longitude"),
            end_lat.cast("double").alias("end_latitude"),
            end_lon.cast("double").alias("end_longitude")]


def nested_coordinates(raw: DataFrame) -> DataFrame:
    return raw.select("id", "fetched_at", *coordinate_columns(raw))


def duration_end_time(raw: DataFrame) -> DataFrame:
    """Whole-second duration (0 as missing) and end time of each raw row."""
    time = normalized_duration(F.col("elapsed_time"))
    return raw.select("id", "fetched_at", time.alias("time"),
                      end_time(F.col("start_date"), time).alias("end_datetime"))


def flatten_activities(raw: DataFrame) -> DataFrame:
    """One activity-table row (15 columns plus athlete_id) per raw row.

    Callers pass validated rows; optional values that are missing become NULL.
    """
    time = normalized_duration(F.col("elapsed_time"))
    start_lat, start_lon, end_lat, end_lon = coordinate_columns(raw)
    return raw.select(
        F.col("id").cast("long").alias("id"), F.col("athlete_id").cast("long").alias("athlete_id"),
        F.col("distance").cast("double").alias("distance"), time.alias("time"),
        F.col("elev_high").cast("double").alias("elevation_high"),
        F.col("elev_low").cast("double").alias("elevation_low"),
        F.col("total_elevation_gain").cast("double").alias("elevation_gain"),
        F.col("average_speed").cast("double").alias("average_speed"),
        F.col("max_speed").cast("double").alias("maximum_speed"),
        start_lat, start_lon, end_lat, end_lon,
        F.col("average_cadence").cast("double").alias("average_cadence"),
        F.col("start_date").alias("start_datetime"),
        end_time(F.col("start_date"), time).alias("end_datetime"),
    ).select(*ACTIVITY_COLUMNS)
