"""Validation, flattening, cursor text and insert-if-absent on small invented records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pacekeeper.functions.calendar import batch_label, parse_utc_iso, utc_iso_text
from pacekeeper.operators import cursor, flatten, incremental, validate
from pacekeeper.operators.notifications import notification_fields
from pacekeeper.plans import reports
from pacekeeper.schemas import ACTIVITY, RAW_ACTIVITY, STAGED
from pacekeeper.sources.tables import read_table

START = dt.datetime(2023, 12, 31, 8, 0, 0)


def raw_row(i, **over):
    """An invented, complete raw record; keyword arguments replace fields."""
    row = dict(id=i, athlete_id=7, name="Morning Run", sport_type="Run", start_date=START,
               elapsed_time=1500, moving_time=1400, distance=5000.0, total_elevation_gain=40.0,
               average_speed=3.33, max_speed=4.5, elev_high=60.0, elev_low=20.0,
               average_cadence=82.0, start_latlng=(10.0, 20.0), end_latlng=(10.1, 20.1),
               run_id=1, fetched_at=dt.datetime(2024, 1, 1))
    row.update(over)
    return tuple(row[f.name] for f in RAW_ACTIVITY.fields)


def test_flatten_variations(spark):
    rows = [raw_row(1), raw_row(2, elev_high=None, elev_low=None, average_cadence=None,
                                start_latlng=None, end_latlng=None),
            raw_row(3, start_latlng=(10.0, None)), raw_row(4, distance=0.0),
            raw_row(5, elapsed_time=0)]
    out = {r.id: r for r in flatten.flatten_activities(
        spark.createDataFrame(rows, RAW_ACTIVITY)).collect()}
    assert out[1].time == 1500 and out[1].end_datetime == dt.datetime(2023, 12, 31, 8, 25)
    assert out[2].start_latitude is None and out[2].end_longitude is None
    assert out[2].elevation_high is None and out[2].average_cadence is None
    assert out[3].start_latitude == 10.0 and out[3].start_longitude is None
    assert out[4].distance == 0.0
    assert out[5].time is None and out[5].end_datetime is None


def test_violations_named_in_order(spark):
    rows = [raw_row(1), raw_row(2, distance=None, max_speed=float("inf")),
            raw_row(3, distance=float("nan")), raw_row(4, start_date=None, elapsed_time=None),
            raw_row(5, distance=0.0, elapsed_time=0)]
    raw = spark.createDataFrame(rows, RAW_ACTIVITY)
    got = {r.id: r.violations for r in validate.required_violations(raw).collect()}
    assert got == {2: ["distance", "max_speed"], 3: ["distance"],
                   4: ["start_date", "elapsed_time"]}
    counts = dict(validate.rejection_counts_by_field(raw).collect())
    assert counts == {"id": 0, "start_date": 1, "elapsed_time": 1, "distance": 2,
                      "total_elevation_gain": 0, "average_speed": 0, "max_speed": 1}
    per_run = validate.validation_counts_per_run(raw).collect()
    assert [(r.valid_rows, r.rejected_rows, r.failed) for r in per_run] == [(2, 3, True)]


def test_cursor_text_and_label(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 0, 54, 59, 123456),), (None,)], "t timestamp")
    got = df.select(utc_iso_text(F.col("t")).alias("c"), batch_label(F.col("t")).alias("l")).collect()
    assert (got[0].c, got[0].l) == ("2024-01-07T00:54:59+00:00", "activity_2024-01-07_00-54-59")
    assert (got[1].c, got[1].l) == (None, None)
    parsed = spark.createDataFrame([("2024-01-07T00:54:59+00:00",), ("2024-01-07T00:54:59Z",),
                                    ("not a time",)], "s string").select(
        parse_utc_iso(F.col("s")).alias("t")).collect()
    assert parsed[0].t == parsed[1].t == dt.datetime(2024, 1, 7, 0, 54, 59) and parsed[2].t is None


def test_current_cursor_prefers_latest_non_null(spark):
    log = spark.createDataFrame([
        (1, 7, "2020-01-01T00:00:00+00:00", dt.datetime(2020, 1, 1)),
        (2, 7, "2021-01-01T00:00:00Z", dt.datetime(2021, 1, 1)),
        (3, 7, None, dt.datetime(2022, 1, 1)),
        (4, 8, None, dt.datetime(2022, 1, 1))],
        "run_id long, athlete_id long, last_activity_dt string, written_at timestamp")
    got = {r.athlete_id: (r.cursor, r.run_id) for r in cursor.current_cursors(log).collect()}
    assert got == {7: (dt.datetime(2021, 1, 1), 2), 8: (None, None)}


def activity(i, distance=1000.0):
    return (i, 7, distance) + (None,) * 13


def staged(i, file, at, distance=1000.0):
    return (i, 7, distance) + (None,) * 13 + (file, at)


def test_insert_if_absent_scenarios(spark):
    table = spark.createDataFrame([activity(1), activity(2)], ACTIVITY)
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    batch = spark.createDataFrame([
        staged(2, "a", t0, 9.0), staged(3, "a", t0),            # id 2 is stored: dropped
        staged(4, "a", t0), staged(4, "a", t0),                  # repeats in one file stay
        staged(5, "b", t1, 1.0), staged(5, "a", t0, 2.0)],      # earliest file wins
        STAGED)
    kept = incremental.first_file_wins(batch, table).select("id", "distance", "batch_file")
    assert sorted(map(tuple, kept.collect())) == [
        (3, 1000.0, "a"), (4, 1000.0, "a"), (4, 1000.0, "a"), (5, 2.0, "a")]
    plain = incremental.insert_if_absent(batch, table).select("id")
    assert sorted(r.id for r in plain.collect()) == [3, 4, 4, 5, 5]


def test_only_whole_payloads_parse(spark):
    # Made-up webhook payloads, some broken on purpose.
    payloads = {1: '{"owner_id": 5}', 2: '{"owner_id": 5} junk', 3: '{"owner_id": 5}{"owner_id": 6}', 4: '{"owner_id": 5',
                5: '', 6: '{"owner_id": 7, "event_time": 1700000000000000000}', 7: '[1]',
                8: '{"owner_id": 8, "updates": {"a": 1, "a": 2}, "x": 1, "x": 2}', 9: "{'owner_id': 9}",
                10: '{"owner_id": 10, "name": "\xff"}', 11: '{"owner_id": "11"}', 12: '{"owner_id": 5}] [{}'}
    rows = [(k, None, v.encode("latin-1")) for k, v in payloads.items()]
    got = {r.msg_id: (r.parse_ok, r.owner_id, r.event_time) for r in notification_fields(spark.createDataFrame(
        rows, "msg_id long, publish_time timestamp, payload binary")).collect()}
    broken = (False, None, None)
    whole = {1: (True, 5, None), 6: (True, 7, None), 8: (True, 8, None), 11: (True, None, None)}
    assert got == {k: whole.get(k, broken) for k in payloads}


def test_cursor_text_may_have_fractions(spark):
    texts = spark.createDataFrame([("2024-01-02T03:04:05.25+00:00",), ("2024-01-02T03:04:05Z",), ("soon",)], "t string")
    got = [r[0] for r in texts.select(F.unix_micros(parse_utc_iso(F.col("t")))).collect()]
    assert got == [1704164645250000, 1704164645000000, None]


def test_staging_view_shows_later_appends(spark, data_root, tmp_path):
    records = read_table(spark, f"{data_root}/sf0.001", "activity_records")
    records.write.parquet(str(tmp_path / "activity_records.parquet"))
    view = reports.staging_view(spark, str(tmp_path), "appended_activity")
    before = view.count()
    records.write.mode("append").parquet(str(tmp_path / "activity_records.parquet"))
    assert spark.table("appended_activity").count() == 2 * before
