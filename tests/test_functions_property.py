"""Column functions against plain-Python versions on generated values."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pacekeeper.functions.activity import end_time, normalized_duration
from pacekeeper.functions.calendar import (
    batch_label, month_start, parse_utc_iso, utc_date, utc_iso_text, week_start)
from pacekeeper.functions.numeric import rounded_units, scaled_round

UTC = dt.timezone.utc
SETTINGS = settings(max_examples=20, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

instants = st.datetimes(min_value=dt.datetime(1950, 1, 1), max_value=dt.datetime(2099, 12, 31))
distances = st.one_of(
    st.floats(min_value=0, max_value=1e6, allow_nan=False),
    st.integers(min_value=0, max_value=10**7).map(lambda n: n / 10),    # 0.1 m steps
    st.integers(min_value=0, max_value=10**5).map(lambda n: n * 5.0),  # exact ties at km/100
)


def half_away(x: float) -> float:
    """Round to an integer, halves away from zero, on the decimal form of the double."""
    d = decimal.Decimal(repr(x))
    return float(d.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


@SETTINGS
@given(st.lists(distances, min_size=1, max_size=60))
def test_rounding_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(rounded_units(F.col("x"), 1000, 100).alias("k"),
                    scaled_round(F.col("x"), 1000, 2).alias("km")).collect()
    for v, row in zip(values, got):
        k = half_away(v / 1000.0 * 100.0)
        assert row.k == int(k)
        assert row.km == k / 100.0


def py_week_start(d: dt.date, first: int) -> dt.date:
    # Python weekday: Monday = 0 ... Sunday = 6; ``first`` uses the same numbering.
    return d - dt.timedelta(days=(d.weekday() - first) % 7)


@SETTINGS
@given(st.lists(instants, min_size=1, max_size=60))
def test_calendar_matches_python(spark, values):
    df = spark.createDataFrame([(v.replace(tzinfo=UTC),) for v in values], "t timestamp")
    day = utc_date(F.col("t"))
    got = df.select(day.alias("d"), week_start(day).alias("sun"),
                    week_start(day, "MON").alias("mon"), month_start(day).alias("m"),
                    utc_iso_text(F.col("t")).alias("iso"), batch_label(F.col("t")).alias("label"),
                    parse_utc_iso(utc_iso_text(F.col("t"))).alias("back")).collect()
    for v, row in zip(values, got):
        d = v.date()
        assert row.d == d
        assert row.sun == py_week_start(d, 6) and row.mon == py_week_start(d, 0)
        assert row.m == d.replace(day=1)
        assert row.iso == v.strftime("%Y-%m-%dT%H:%M:%S+00:00")
        assert row.label == "activity_" + v.strftime("%Y-%m-%d_%H-%M-%S")
        assert row.back == v.replace(microsecond=0)


@SETTINGS
@given(st.lists(st.tuples(instants, st.one_of(st.none(), st.integers(0, 10**6))),
                min_size=1, max_size=60))
def test_duration_and_end_time(spark, values):
    df = spark.createDataFrame([(s.replace(tzinfo=UTC), e) for s, e in values], "s timestamp, e long")
    t = normalized_duration(F.col("e"))
    got = df.select(t.alias("t"), end_time(F.col("s"), t).alias("end")).collect()
    for (s, e), row in zip(values, got):
        assert row.t == (e if e else None)
        assert row.end == (s + dt.timedelta(seconds=e) if e else None)
