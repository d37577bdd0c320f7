"""Readers for other input shapes: JSON landings, array coordinates, files written by
pandas, and the all-or-nothing extraction mode."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacekeeper.operators import flatten
from pacekeeper.plans import extract
from pacekeeper.plans.extract import ExtractionFolders
from pacekeeper.schemas import ACTIVITY_COLUMNS, RAW_ACTIVITY
from pacekeeper.sources.staged import read_foreign_staged
from pacekeeper.sources.tables import read_landed_json, read_table
from tests.conftest import assert_same_rows, rows_of_spark


def test_landed_json_round_trip(spark, data_root, tmp_path):
    raw = read_table(spark, f"{data_root}/odd", "raw_activities")
    path = str(tmp_path / "landed")
    raw.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = read_landed_json(spark, path)
    assert_same_rows(rows_of_spark(back), rows_of_spark(raw))


def test_array_coordinates(spark):
    schema = T.StructType([f if f.name not in ("start_latlng", "end_latlng")
                           else T.StructField(f.name, T.ArrayType(T.DoubleType()))
                           for f in RAW_ACTIVITY.fields])
    base = dict(id=1, athlete_id=7, start_date=dt.datetime(2024, 1, 1), elapsed_time=60,
                distance=100.0, total_elevation_gain=0.0, average_speed=1.0, max_speed=2.0,
                run_id=1, fetched_at=dt.datetime(2024, 1, 2))
    rows = [{**base, "id": 1, "start_latlng": [10.0, 20.0], "end_latlng": [10.5, 20.5]},
            {**base, "id": 2, "start_latlng": [], "end_latlng": None},
            {**base, "id": 3, "start_latlng": [10.0], "end_latlng": [1.0, 2.0]}]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    got = {r.id: r for r in flatten.flatten_activities(df).collect()}
    assert (got[1].start_latitude, got[1].start_longitude, got[1].end_longitude) == (10.0, 20.0, 20.5)
    assert got[2].start_latitude is None and got[2].end_latitude is None
    assert (got[3].start_latitude, got[3].start_longitude) == (10.0, None)


def test_fail_mode_names_the_record(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    folders = ExtractionFolders.under(str(tmp_path / "deploy"))
    with pytest.raises(Exception, match="misses required values"):
        extract.extraction_pass(spark, read_table(spark, tables, "raw_activities"),
                                read_table(spark, tables, "cursor_log"),
                                read_table(spark, tables, "activity_records"), folders,
                                on_invalid="fail")
    assert not (tmp_path / "deploy" / "staging").exists()
    assert not (tmp_path / "deploy" / "cursors" / "_SUCCESS").exists() or \
        spark.read.parquet(folders.cursors).count() == 0


def test_foreign_staged_files(spark, tmp_path):
    # Invented staged rows as a pandas writer types them: NULL turns integers into
    # doubles and timestamps are nanoseconds.
    frame = pd.DataFrame({
        "id": [1, 2], "athlete_id": [7, 7], "distance": [5000.0, 10.0],
        "time": [1500.0, float("nan")], "elevation_gain": [40.0, 0.0],
        "average_speed": [3.3, 1.0], "maximum_speed": [4.5, 2.0],
        "start_datetime": pd.to_datetime(["2023-12-31 08:00:00.123456", "2024-01-01 00:00:00.000000"], utc=True),
        "end_datetime": pd.to_datetime(["2023-12-31 08:25:00.123456", None], utc=True),
    })
    path = tmp_path / "foreign.parquet"
    frame.to_parquet(path, coerce_timestamps=None, allow_truncated_timestamps=False)
    got = read_foreign_staged(spark, str(path))
    assert got.columns == [*ACTIVITY_COLUMNS, "batch_file"]
    rows = {r.id: r for r in got.collect()}
    assert rows[1].time == 1500 and rows[2].time is None
    assert rows[1].start_datetime == dt.datetime(2023, 12, 31, 8, 0, 0, 123456)
    assert rows[2].end_datetime is None and rows[1].elevation_high is None
    assert dict(got.dtypes)["time"] == "bigint"
