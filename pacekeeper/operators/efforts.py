"""Efforts recorded more than once: activities of one athlete that overlap in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.functions.calendar import utc_date

DAY = ["athlete_id", "day"]


def _from_earlier_days(rows: DataFrame, value: str) -> DataFrame:
    """``rows`` with ``carried``, the greatest ``value`` of the athlete's earlier days."""
    earlier = Window.partitionBy("athlete_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*DAY).agg(F.max(value).alias("carried"))
    return rows.join(days.withColumn("carried", F.max("carried").over(earlier)), DAY)


def overlapping_recordings(activities: DataFrame) -> DataFrame:
    """Efforts that hold two or more distinct activity ids.

    Activities of an athlete that overlap, directly or through others, form one effort; one
    that starts exactly when another ends doesn't. Rows without a positive duration are left
    out. A row begins an effort when it starts no earlier than everything before it has
    ended. Rows are only ordered within an athlete's day; what earlier days pass on is one
    value a day, so an account with very many activities is still split over many tasks.
    """
    rows = activities.where("end_datetime > start_datetime").select(
        "athlete_id", "id", "start_datetime", "end_datetime", utc_date(F.col("start_datetime")).alias("day"))
    in_order = Window.partitionBy(*DAY).orderBy("start_datetime")
    ended = F.greatest("carried", F.max("end_datetime").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    begun = _from_earlier_days(rows, "end_datetime").withColumn("ended", ended).select(
        *rows.columns,
        F.when(F.col("ended").isNull() | (F.col("start_datetime") >= F.col("ended")), F.col("start_datetime"))
        .alias("begins"))
    # the default frame takes in rows of equal start, so copies of a beginning share its effort
    efforts = _from_earlier_days(begun, "begins").withColumn(
        "effort_start", F.greatest("carried", F.max("begins").over(in_order)))
    return efforts.groupBy("athlete_id", "effort_start").agg(
        F.max("end_datetime").alias("effort_end"),
        F.countDistinct("id").alias("activities")).where("activities >= 2")
