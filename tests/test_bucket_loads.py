"""Staged files loaded by the names in events, and whole buckets whose types differ by file.

All rows and file names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pacekeeper.schemas import ACTIVITY, ACTIVITY_COLUMNS
from pacekeeper.sources.staged import read_named_files

START = dt.datetime(2024, 3, 1, 8, tzinfo=dt.timezone.utc)


def write(path, *rows):
    """A file as pandas types it, from (id, seconds or None, distance)."""
    frame = pd.DataFrame({"id": [r[0] for r in rows], "athlete_id": 7, "distance": [r[2] for r in rows],
                          "time": [r[1] for r in rows], "average_cadence": None,
                          "start_datetime": pd.to_datetime([START] * len(rows))})
    path.parent.mkdir(parents=True, exist_ok=True)
    frame.to_parquet(path)


@pytest.fixture
def bucket(spark, tmp_path):
    def put(name, *ids):
        rows = [tuple({"id": i, "athlete_id": 7, "distance": 1.0}.get(c) for c in ACTIVITY_COLUMNS) for i in ids]
        spark.createDataFrame(rows, ACTIVITY).toPandas().astype({"time": "Int64"}).to_parquet(
            tmp_path / "bucket" / name, schema=None, coerce_timestamps="us")
    (tmp_path / "bucket/athlete=7/run=1").mkdir(parents=True)
    for name, ids in {"athlete=7/run=1/a.parquet": [1, 2, 2], "athlete=7/run=1/b{1},c+d e.parquet": [2, 3],
                      "unnamed.parquet": [9], "bX1XXc+d e.parquet": [8], "empty.parquet": []}.items():
        put(name, *ids)
    return str(tmp_path / "bucket")


def test_only_named_files_are_read(spark, bucket):
    rows, existing = read_named_files(spark, bucket, ["athlete=7/run=1/a.parquet", "gone.parquet"])
    assert existing == ["athlete=7/run=1/a.parquet"] and [f.split("/")[-1] for f in rows.inputFiles()] == ["a.parquet"]


@pytest.mark.parametrize("names", [["gone.parquet"], ["gone.parquet", "too.parquet"], []])
def test_missing_files_give_no_rows(spark, bucket, names):
    rows, existing = read_named_files(spark, bucket, names)
    assert existing == [] and rows.count() == 0
