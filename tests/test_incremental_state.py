"""What jobs keep between runs: files read, ids seen, rows committed, appends summed.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pacekeeper.operators import summary as S
from pacekeeper.plans import extract
from pacekeeper.plans.extract import ExtractionFolders
from pacekeeper.schemas import ACTIVITY, CURSOR_LOG, RAW_ACTIVITY


def at(day, hour=0):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=hour)


def raw(spark, *rows):
    """Records of athlete 7 from (id, start day, fetch day, distance)."""
    fields = [dict(id=i, athlete_id=7, start_date=at(start), elapsed_time=600, distance=distance, fetched_at=at(fetched),
                   total_elevation_gain=1.0, average_speed=2.0, max_speed=3.0, run_id=1) for i, start, fetched, distance in rows]
    return spark.createDataFrame([tuple(f.get(c) for c in RAW_ACTIVITY.names) for f in fields], RAW_ACTIVITY)


def activities(spark, ids, day=0):
    rows = [dict(id=i, athlete_id=7, distance=1000.0 * i, time=60 * i, elevation_gain=1.0, start_datetime=at(day + i))
            for i in ids]
    return spark.createDataFrame([tuple(r.get(c) for c in ACTIVITY.names) for r in rows], ACTIVITY)


def test_pass_reads_new_files_and_their_ids_only(spark, tmp_path):
    landing, folders = str(tmp_path / "landing"), ExtractionFolders.under(str(tmp_path / "deploy"))
    nothing = spark.createDataFrame([], CURSOR_LOG), spark.createDataFrame([], ACTIVITY)
    read = []

    def extract_now():
        stream = spark.readStream.schema(RAW_ACTIVITY).parquet(landing)
        before = len(read)
        result = extract.extract_landed(spark, stream, lambda: (read.append(1), nothing)[1], folders)
        return sorted(r.id for r in result.new_rows.collect()), len(read) - before

    land = lambda *rows: raw(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
    land((1, 10, 20, 5.0), (2, 11, 20, None), (3, 5, 20, 5.0), (3, 4, 19, 5.0))
    assert extract_now() == ([1, 3], 1)
    assert extract_now()[0] == []                       # nothing landed: no pass, no cursor
    assert spark.read.parquet(folders.cursors).count() == 1
    land((2, 12, 18, 5.0),                              # older than the fetch already judged
         (1, 30, 40, 5.0),                              # staged before
         (4, 12, 1, 5.0),                               # new, with an old fetch time
         (5, 9, 50, 5.0))                               # before the cursor
    assert extract_now()[0] == [4]
    land((2, 13, 60, 5.0), (5, 14, 45, 5.0))            # an edit makes 2 valid; 5 was judged in a later fetch
    assert extract_now()[0] == [2]
    assert {r.id: r.seen for r in folders.register(spark).read().groupBy("id").agg(
        F.max("fetched_at").alias("seen")).collect()} == {i: at(d).replace(tzinfo=None) for i, d in
                                                         [(1, 40), (2, 60), (3, 20), (4, 1), (5, 50)]}
