"""Per-activity metrics and the weekly / monthly summaries built from them.

Every activity row contributes three integers, rounded half away from zero:
``k = round(distance/1000*100)`` (hundredths of a km), ``m = round(time/60*100)``
(hundredths of a minute) and ``e = round(elevation_gain/1000*10000)``. Summaries add
them as ``long`` and divide once, so totals are exact and do not depend on how the
partial aggregates were combined. Both granularities come from one scan and one
shuffle: each row is expanded into its (granularity, period) pairs before the group-by,
and the aggregation is partial on the map side, so the shuffle carries one small row
per period and task, whatever the data size or skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.functions.calendar import month_start, utc_date, week_start
from pacekeeper.functions.numeric import round_half_away, rounded_units, scaled_round

WEEKLY = "Weekly"
MONTHLY = "Monthly"


def activity_metrics(activities: DataFrame) -> DataFrame:
    """Kilometres (2 places), minutes (2), climb in km (4) and UTC date per activity row."""
    return activities.select(
        F.col("id").alias("activity_id"),
        scaled_round(F.col("distance"), 1000, 2).alias("distance_km"),
        scaled_round(F.col("time"), 60, 2).alias("elapsed_time_mins"),
        scaled_round(F.col("elevation_gain"), 1000, 4).alias("elevation_gain_km"),
        utc_date(F.col("start_datetime")).alias("activity_date"))


def calendar_periods(activities: DataFrame, first_weekday: str = "SUN") -> DataFrame:
    """UTC date, week start and month start of each activity row."""
    day = utc_date(F.col("start_datetime"))
    return activities.select(
        "id", day.alias("activity_date"),
        week_start(day, first_weekday).alias("week_start"),
        month_start(day).alias("month_start"))


def _period(granularity: str, day: Column, first_weekday: str) -> Column:
    if granularity == WEEKLY:
        return week_start(day, first_weekday)
    if granularity == MONTHLY:
        return month_start(day)
    raise ValueError(f"unknown granularity {granularity!r}")


def summary_units(activities: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per-row integer units and UTC date: the input of every summary."""
    return activities.select(
        *keys,
        utc_date(F.col("start_datetime")).alias("activity_date"),
        rounded_units(F.col("distance"), 1000, 100).alias("k"),
        rounded_units(F.col("time"), 60, 100).alias("m"),
        rounded_units(F.col("elevation_gain"), 1000, 10000).alias("e"))


def with_periods(units: DataFrame, granularities: Sequence[str], first_weekday: str = "SUN",
                 keys: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, granularity) with its ``period``."""
    day = F.col("activity_date")
    if len(granularities) == 1:
        g = granularities[0]
        return units.select(*keys, F.lit(g).alias("granularity"),
                            _period(g, day, first_weekday).alias("period"), "k", "m", "e")
    pairs = F.array(*[F.struct(F.lit(g).alias("granularity"),
                               _period(g, day, first_weekday).alias("period"))
                      for g in granularities])
    return units.select(*keys, F.inline(pairs), "k", "m", "e")


SUMS = ("sum_k", "sum_m", "sum_e", "total_runs")


def aggregate_periods(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Totals and pace per (keys, period, granularity) from rows with k, m, e."""
    return finish_summary(_sum_periods(rows, keys), keys)


def _sum_periods(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, "period", "granularity").agg(
        F.sum("k").alias("sum_k"), F.sum("m").alias("sum_m"), F.sum("e").alias("sum_e"),
        F.count(F.lit(1)).alias("total_runs"))


def period_sums(activities: DataFrame, keys: Sequence[str] = (), first_weekday: str = "SUN") -> DataFrame:
    """The integer sums that weekly and monthly summaries are made of.

    Sums of separate sets of rows can be added (``add_sums``), so a summary can grow with
    its table without reading old rows again.
    """
    units = summary_units(activities, list(keys))
    return _sum_periods(with_periods(units, [WEEKLY, MONTHLY], first_weekday, list(keys)), keys)


def add_sums(sums: DataFrame, more: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row of sums for each period of either input."""
    columns = [*keys, "period", "granularity", *SUMS]
    return sums.select(*columns).unionByName(more.select(*columns)).groupBy(*keys, "period", "granularity").agg(
        *[F.sum(c).alias(c) for c in SUMS])


def finish_summary(grouped: DataFrame, keys: Sequence[str] = (), with_sums: bool = False) -> DataFrame:
    """Turn integer sums (sum_k, sum_e, sum_m, total_runs) into the summary columns."""
    return grouped.select(
        *keys, "period", "granularity",
        (F.col("sum_k") / F.lit(100.0)).alias("total_distance_km"),
        (F.col("sum_e") / F.lit(10000.0)).alias("total_elevation_gain_km"),
        F.col("total_runs").cast("long").alias("total_runs"),
        pace(F.col("sum_m"), F.col("sum_k")).alias("average_pace_mins_per_km"),
        *(["sum_k", "sum_m", "sum_e"] if with_sums else []))


def pace(minutes: Column, distance: Column) -> Column:
    """Minutes per km from summed hundredths of both; 0 without distance."""
    ratio = minutes.cast("double") / distance.cast("double")
    return F.when(distance > 0, round_half_away(ratio * F.lit(100.0)) / F.lit(100.0)).otherwise(F.lit(0.0))


def moving_time_pace(activities: DataFrame, raw: DataFrame, first_weekday: str = "SUN") -> DataFrame:
    """Pace from elapsed and from moving time per week and month.

    Moving time comes from each id's latest raw record; 0 counts as missing. A missing time
    adds no minutes, but its row still adds its distance.
    """
    latest = raw.groupBy("id").agg(F.max_by("moving_time", "fetched_at").alias("moving"))
    timed = activities.join(latest, "id", "left").withColumn("moving", F.when(F.col("moving") != 0, F.col("moving")))
    rows = with_periods(summary_units(timed, ["moving"]), [WEEKLY, MONTHLY], first_weekday, ["moving"])
    sums = rows.groupBy("period", "granularity").agg(
        F.sum("k").alias("k"), F.sum("m").alias("m"), F.sum(rounded_units(F.col("moving"), 60, 100)).alias("v"))
    return sums.select("period", "granularity",
                       pace(F.col("m"), F.col("k")).alias("average_pace_mins_per_km"),
                       pace(F.col("v"), F.col("k")).alias("moving_pace_mins_per_km"))


def athlete_period_rank(activities: DataFrame, first_weekday: str = "SUN") -> DataFrame:
    """Athletes ranked by distance within each week and month; equal totals share a rank.

    Ranks are found over the distinct totals of a period, with how many athletes have each,
    so no task orders all athletes of a period. No distance at all ranks last.
    """
    keys = ["athlete_id"]
    totals = with_periods(summary_units(activities, keys), [WEEKLY, MONTHLY], first_weekday, keys).groupBy(
        *keys, "period", "granularity").agg(F.sum("k").alias("k"))
    ahead = (Window.partitionBy("period", "granularity").orderBy(F.col("k").desc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = totals.groupBy("period", "granularity", "k").agg(F.count(F.lit(1)).alias("athletes")).select(
        F.col("period").alias("p"), F.col("granularity").alias("g"), F.col("k").alias("total"),
        (F.coalesce(F.sum("athletes").over(ahead), F.lit(0)) + 1).alias("distance_rank"))
    same = (F.col("period").eqNullSafe(F.col("p")) & (F.col("granularity") == F.col("g"))
            & F.col("k").eqNullSafe(F.col("total")))
    return totals.join(ranks, same).select(
        "athlete_id", "period", "granularity", (F.col("k") / F.lit(100.0)).alias("total_distance_km"), "distance_rank")


def period_summary(activities: DataFrame, granularities: Sequence[str] = (WEEKLY, MONTHLY),
                   keys: Sequence[str] = (), first_weekday: str = "SUN") -> DataFrame:
    """Distance, climb, count and pace per (keys, period, granularity).

    ``keys`` adds group columns (for example ``athlete_id``) so one table can hold many
    athletes; with no keys this is the single-account summary.
    """
    keys = list(keys)
    units = summary_units(activities, keys)
    return aggregate_periods(with_periods(units, list(granularities), first_weekday, keys), keys)


def weekly_summary(activities: DataFrame, first_weekday: str = "SUN",
                   keys: Sequence[str] = ()) -> DataFrame:
    return period_summary(activities, (WEEKLY,), keys, first_weekday)


def monthly_summary(activities: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return period_summary(activities, (MONTHLY,), keys)


def unified_summary(activities: DataFrame, keys: Sequence[str] = (),
                    first_weekday: str = "SUN") -> DataFrame:
    """Weekly and monthly rows in one result; each row counts once per granularity."""
    return period_summary(activities, (WEEKLY, MONTHLY), keys, first_weekday)


def approx_distinct_ids_per_month(activities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct ids per month.

    The estimate never exceeds the exact row count, which bounds the distinct count.
    """
    month = month_start(utc_date(F.col("start_datetime")))
    grouped = activities.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.approx_count_distinct("id", rsd).alias("approx"))
    return grouped.select(
        "month", "total_runs",
        F.least(F.col("approx"), F.col("total_runs")).cast("double").alias("approx_distinct_ids"))


def sport_mix_by_month(records: DataFrame) -> DataFrame:
    """Activities and kilometres per calendar month and sport.

    The summary counts every activity as a run whatever its sport; this splits the same
    totals by ``sport_type`` (NULL sport is its own group). Distance is added as the same
    rounded units the summary uses.
    """
    month = month_start(utc_date(F.col("start_date")))
    k = rounded_units(F.col("distance"), 1000, 100)
    grouped = records.groupBy(month.alias("month"), "sport_type").agg(
        F.count(F.lit(1)).alias("activities"), F.sum(k).alias("sum_k"))
    return grouped.select("month", "sport_type", "activities",
                          (F.col("sum_k") / F.lit(100.0)).alias("total_distance_km"))
