"""Hand-built activities covering week and month edges, rounding and every pace case."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pacekeeper.operators import summary as S
from pacekeeper.schemas import ACTIVITY

# Invented activity rows (id, start, distance m, time s, climb m); other columns NULL.
GOLDEN = [
    (1, dt.datetime(2023, 12, 31, 8, 0, 0), 5000.0, 1500, 40.0),     # week spans two years
    (2, dt.datetime(2024, 1, 6, 23, 59, 59), 10000.0, 3300, 120.5),  # last second of a week
    (3, dt.datetime(2024, 1, 7, 0, 0, 0), 1234.5, 400, 0.0),         # first second of a week
    (4, dt.datetime(2024, 1, 8, 7, 0, 0), 3000.0, None, 10.0),       # distance without time
    (5, dt.datetime(2024, 1, 15, 7, 0, 0), 0.0, 1800, 0.0),          # zero distance
    (6, dt.datetime(2024, 1, 22, 7, 0, 0), 4.0, 60, 0.0),            # rounds to 0 km
    (7, dt.datetime(2024, 2, 29, 12, 0, 0), 2125.0, None, 5.0),      # leap day, tie, NULL pace
    (8, dt.datetime(2024, 3, 3, 9, 0, 0), None, 600, None),          # NULL totals, zero pace
    (9, None, 1000.0, 300, 1.0),                                     # NULL period
]

EXPECTED = {
    (dt.date(2023, 12, 31), "Weekly"): (15.0, 0.1605, 2, 5.33),
    (dt.date(2024, 1, 7), "Weekly"): (4.23, 0.01, 2, 1.58),
    (dt.date(2024, 1, 14), "Weekly"): (0.0, 0.0, 1, 0.0),
    (dt.date(2024, 1, 21), "Weekly"): (0.0, 0.0, 1, 0.0),
    (dt.date(2024, 2, 25), "Weekly"): (2.13, 0.005, 1, None),
    (dt.date(2024, 3, 3), "Weekly"): (None, None, 1, 0.0),
    (None, "Weekly"): (1.0, 0.001, 1, 5.0),
    (dt.date(2023, 12, 1), "Monthly"): (5.0, 0.04, 1, 5.0),
    (dt.date(2024, 1, 1), "Monthly"): (14.23, 0.1305, 5, 6.51),
    (dt.date(2024, 2, 1), "Monthly"): (2.13, 0.005, 1, None),
    (dt.date(2024, 3, 1), "Monthly"): (None, None, 1, 0.0),
    (None, "Monthly"): (1.0, 0.001, 1, 5.0),
}


def golden_table(spark):
    rows = [(i, 7, d, t, None, None, e, None, None, None, None, None, None, None, s, None)
            for i, s, d, t, e in GOLDEN]
    return spark.createDataFrame(rows, ACTIVITY)


def test_unified_summary_golden(spark):
    got = {(r.period, r.granularity): (r.total_distance_km, r.total_elevation_gain_km,
                                       r.total_runs, r.average_pace_mins_per_km)
           for r in S.unified_summary(golden_table(spark)).collect()}
    assert got == EXPECTED


def test_summary_ignores_partitioning(spark):
    table = golden_table(spark)
    one = sorted(map(tuple, S.unified_summary(table.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, S.unified_summary(table.repartition(5)).collect()), key=repr)
    assert one == many


def test_both_granularities_count_every_row(spark):
    table = golden_table(spark)
    totals = dict(S.unified_summary(table).groupBy("granularity")
                  .agg(F.sum("total_runs")).collect())
    assert totals == {"Weekly": len(GOLDEN), "Monthly": len(GOLDEN)}


def test_monday_weeks_and_periods(spark):
    periods = {r.id: r for r in S.calendar_periods(golden_table(spark)).collect()}
    assert periods[1].week_start == dt.date(2023, 12, 31)
    assert periods[3].week_start == dt.date(2024, 1, 7)
    assert periods[9].week_start is None and periods[9].month_start is None
    monday = {r.period for r in S.weekly_summary(golden_table(spark), first_weekday="MON").collect()}
    assert dt.date(2024, 1, 1) in monday and dt.date(2023, 12, 25) in monday


def test_activity_metrics_round_half_away(spark):
    metrics = {r.activity_id: r for r in S.activity_metrics(golden_table(spark)).collect()}
    assert metrics[7].distance_km == 2.13     # 2.125 rounds away from zero
    assert metrics[6].distance_km == 0.0
    assert metrics[3].elapsed_time_mins == 6.67
    assert metrics[2].elevation_gain_km == 0.1205
