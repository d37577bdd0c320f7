"""The durable extraction cursor: reading it, scanning after it and advancing it.

The cursor log is append-only: one row per write with the athlete, the run and the ISO
text of the latest activity end time staged by that run. The current cursor of an
athlete is the text of their latest write (by ``written_at``, then ``run_id``) that is
not NULL. The choice is one partial aggregation of a struct maximum, so a hot athlete
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions.calendar import parse_utc_iso


def current_cursors(cursor_log: DataFrame) -> DataFrame:
    """athlete_id, cursor (instant), cursor_text, run_id -- one row per athlete in the log.

    Athletes whose every row has NULL text get NULL cursor and run_id ("read everything").
    """
    text = F.col("last_activity_dt")
    best = F.max(F.when(text.isNotNull(), F.struct(
        F.col("written_at"), F.col("run_id"), text.alias("text"))))
    chosen = cursor_log.groupBy("athlete_id").agg(best.alias("best"))
    return chosen.select(
        "athlete_id",
        parse_utc_iso(F.col("best.text")).alias("cursor"),
        F.col("best.text").alias("cursor_text"),
        F.col("best.run_id").alias("run_id"))


def after_cursor(records: DataFrame, cursors: DataFrame) -> DataFrame:
    """Records starting strictly after their athlete's cursor.

    Athletes without a usable cursor pass everything, records without a start included.
    The cursor table has one row per athlete; adaptive execution broadcasts it when its
    measured size allows and otherwise runs a skew-aware shuffle join.
    """
    c = cursors.select("athlete_id", F.col("cursor").alias("__cursor"))
    joined = records.join(c, "athlete_id", "left")
    keep = F.col("__cursor").isNull() | (F.col("start_date") > F.col("__cursor"))
    return joined.where(keep).drop("__cursor").select(*records.columns)


def at_or_before_cursor(records: DataFrame, cursors: DataFrame) -> DataFrame:
    """Records with a start at or before their athlete's cursor, with that cursor."""
    c = cursors.where(F.col("cursor").isNotNull()).select("athlete_id", "cursor")
    return records.join(c, "athlete_id", "inner").where(F.col("start_date") <= F.col("cursor"))
