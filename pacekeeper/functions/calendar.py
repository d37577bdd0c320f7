"""Calendar periods and cursor text, computed in UTC from the epoch.

Spark renders and truncates timestamps in the session time zone. These helpers work on
the instant's microseconds since the epoch instead, so a job gives the same dates and
texts whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000

# ISO weekday names accepted as the first day of a week, with Spark's dayofweek number
# (1 = Sunday ... 7 = Saturday).
WEEKDAYS = {"SUN": 1, "MON": 2, "TUE": 3, "WED": 4, "THU": 5, "FRI": 6, "SAT": 7}


def _epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    micros = _epoch_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def week_start(day: Column, first_weekday: str = "SUN") -> Column:
    """The ``first_weekday`` on or before ``day`` (a date); that weekday maps to itself."""
    first = WEEKDAYS[first_weekday.upper()[:3]]
    back = F.pmod(F.dayofweek(day) - F.lit(first), F.lit(7))
    return F.date_sub(day, back)


def month_start(day: Column) -> Column:
    """First day of the month of ``day`` (a date), as a date."""
    return F.trunc(day, "month")


def _utc_clock(ts: Column) -> tuple[Column, Column, Column, Column]:
    micros = _epoch_micros(ts)
    seconds_of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY)).cast("long") / F.lit(_MICROS_PER_SECOND)
    secs = F.floor(seconds_of_day).cast("int")
    return utc_date(ts), (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), secs % 60


def utc_iso_text(ts: Column) -> Column:
    """The instant as ``yyyy-MM-ddTHH:mm:ss+00:00`` in UTC; fractional seconds dropped."""
    day, hh, mm, ss = _utc_clock(ts)
    return F.when(ts.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d+00:00", day.cast("string"), hh, mm, ss))


def batch_label(ts: Column, prefix: str = "activity_") -> Column:
    """Staged-file label: ``prefix`` + the instant as ``yyyy-MM-dd_HH-mm-ss`` in UTC."""
    day, hh, mm, ss = _utc_clock(ts)
    return F.when(ts.isNotNull(), F.format_string(
        prefix + "%s_%02d-%02d-%02d", day.cast("string"), hh, mm, ss))


# Accepted cursor texts: ISO-8601 date and time, fractions of a second if any, and a 'Z' or
# '+hh:mm' offset.
ISO_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_utc_iso(text: Column) -> Column:
    """Instant denoted by an ISO-8601 text with offset; NULL when it does not parse."""
    return F.try_to_timestamp(text, F.lit(ISO_OFFSET_PATTERN))
