"""Column expressions shared by the operators. All are built-in Spark expressions, so
they stay inside whole-stage code generation; none depends on the session time zone."""

from pacekeeper.functions.numeric import is_finite, round_half_away, rounded_units, scaled_round
from pacekeeper.functions.calendar import (
    batch_label, month_start, parse_utc_iso, utc_date, utc_iso_text, week_start)
from pacekeeper.functions.activity import (
    REQUIRED_FIELDS, end_time, normalized_duration, violated_fields)

__all__ = [
    "is_finite", "round_half_away", "rounded_units", "scaled_round",
    "batch_label", "month_start", "parse_utc_iso", "utc_date", "utc_iso_text", "week_start",
    "REQUIRED_FIELDS", "end_time", "normalized_duration", "violated_fields",
]
