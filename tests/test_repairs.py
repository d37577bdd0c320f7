"""Repairs run twice, and overlapping recordings with expected values. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pacekeeper.operators.efforts import overlapping_recordings
from pacekeeper.plans import repair


def test_second_repair_adds_nothing(spark, data_root, tmp_path):
    tables, work = f"{data_root}/sf0.001", str(tmp_path / "work")
    repair.cursor_gap_repair(spark, tables, work)
    assert repair.cursor_gap_repair(spark, tables, work).count() == 0


def test_second_sync_changes_nothing(spark, data_root, tmp_path):
    tables, work = f"{data_root}/sf0.001", str(tmp_path / "work")
    first = repair.sync_source_changes(spark, tables, work)
    second = repair.sync_source_changes(spark, tables, work)
    assert first.count() == second.count() and first.exceptAll(second).isEmpty()


def test_overlapping_recordings(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, 1, at(1, 8), at(1, 10)), (1, 2, at(1, 9), at(1, 11)), (1, 3, at(1, 11), at(1, 12)),   # 3 only touches 2
            (1, 4, at(2, 22), at(4, 2)), (1, 5, at(3, 5), at(3, 6)), (1, 6, at(4, 1), at(4, 3)),      # over midnight
            (1, 7, at(6, 1), at(6, 3)), (1, 7, at(6, 1), at(6, 3)),                                   # one id twice
            (2, 8, at(1, 8), at(1, 10)), (2, 9, at(1, 9), at(1, 9)), (2, 10, at(1, 9), None)]
    table = spark.createDataFrame(rows, "athlete_id long, id long, start_datetime timestamp, end_datetime timestamp")
    got = {(r.athlete_id, r.effort_start.timestamp(), r.effort_end.timestamp(), r.activities)
           for r in overlapping_recordings(table).collect()}
    assert got == {(1, at(1, 8).timestamp(), at(1, 11).timestamp(), 2), (1, at(2, 22).timestamp(), at(4, 3).timestamp(), 3)}
