"""Expressions over a single activity record: durations, end times, required fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacekeeper.functions.numeric import is_finite

# Fields of a raw record that must be present, in the order violations are reported.
# The first three are integers or timestamps (checked for NULL); the rest are doubles
# (checked for NULL, NaN and infinity). Zero counts as present.
REQUIRED_FIELDS = ["id", "start_date", "elapsed_time", "distance",
                   "total_elevation_gain", "average_speed", "max_speed"]
_DOUBLE_REQUIRED = {"distance", "total_elevation_gain", "average_speed", "max_speed"}


def field_violated(name: str) -> Column:
    """True when the required raw field ``name`` is missing (or non-finite for doubles)."""
    col = F.col(name)
    if name in _DOUBLE_REQUIRED:
        return ~is_finite(col)
    return col.isNull()


def violated_fields(fields: list[str] | None = None) -> Column:
    """Array of the violated required field names, in declaration order (may be empty)."""
    names = fields or REQUIRED_FIELDS
    return F.filter(
        F.array(*[F.when(field_violated(n), F.lit(n)) for n in names]),
        lambda x: x.isNotNull())


def any_violation(fields: list[str] | None = None) -> Column:
    """True when any required field is violated."""
    names = fields or REQUIRED_FIELDS
    cond = F.lit(False)
    for n in names:
        cond = cond | field_violated(n)
    return cond


def normalized_duration(elapsed: Column) -> Column:
    """Whole seconds, with 0 meaning "no duration" (NULL)."""
    secs = elapsed.cast("long")
    return F.when(secs != F.lit(0), secs)


def end_time(start: Column, seconds: Column) -> Column:
    """``start`` plus ``seconds``; NULL when either is NULL."""
    return F.timestamp_micros(F.unix_micros(start) + seconds.cast("long") * F.lit(1_000_000))
