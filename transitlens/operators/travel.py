"""Trip running times: end-to-end duration of each trip and its distribution.

A trip is (service_date, route_id, half_trip_id). Its start is the earliest
Startpoint time and its end the latest Endpoint time, found by one grouped
aggregation (no pivot, no self-join). Trips hold a bounded number of stops, so the
group-by never concentrates a large share of rows in one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIP_KEYS = ("service_date", "route_id", "half_trip_id")
MAX_TRIP_MINUTES = 300.0


def _minutes_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end) / 60.0


def trip_endpoints(events: DataFrame) -> DataFrame:
    """Per trip: earliest Startpoint and latest Endpoint of both actual and scheduled times."""
    start = F.col("point_type") == "Startpoint"
    end = F.col("point_type") == "Endpoint"
    keyed = events.where(
        F.col("service_date").isNotNull() & F.col("route_id").isNotNull() & F.col("half_trip_id").isNotNull()
    )
    return keyed.groupBy(*TRIP_KEYS).agg(
        F.min(F.when(start, F.col("actual_ts"))).alias("start_ts"),
        F.max(F.when(end, F.col("actual_ts"))).alias("end_ts"),
        F.min(F.when(start, F.col("scheduled_ts"))).alias("sched_start_ts"),
        F.max(F.when(end, F.col("scheduled_ts"))).alias("sched_end_ts"),
    )


def _kept(minutes: Column, max_minutes: float) -> Column:
    return (minutes > 0) & (minutes <= max_minutes)


def trip_durations(events: DataFrame, max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """Actual running time of each trip, kept when in (0, ``max_minutes``] minutes.

    Trips that cross midnight come out negative (times sit on the service date) and
    drop, as do trips lacking either end.
    """
    ends = trip_endpoints(events)
    dur = _minutes_between(F.col("start_ts"), F.col("end_ts"))
    return ends.select(*TRIP_KEYS, "start_ts", "end_ts", dur.alias("duration_minutes")).where(
        _kept(F.col("duration_minutes"), max_minutes)
    ).select(*TRIP_KEYS, "start_ts", "end_ts", "duration_minutes", F.hour("start_ts").alias("start_hour"))


def travel_time_by_route(events: DataFrame, max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """Distribution of kept trip durations per route."""
    t = trip_durations(events, max_minutes)
    m = F.col("duration_minutes")
    agg = t.groupBy("route_id").agg(
        F.count(m).alias("trip_count"), F.avg(m).alias("mean_minutes"),
        F.percentile(m, [0.5, 0.25, 0.75, 0.9]).alias("_q"), F.stddev_samp(m).alias("std_minutes"),
        F.min(m).alias("min_minutes"), F.max(m).alias("max_minutes"),
    )
    return agg.select(
        "route_id", F.col("trip_count").cast("bigint"), "mean_minutes", F.col("_q")[0].alias("median_minutes"),
        "std_minutes", "min_minutes", "max_minutes", F.col("_q")[1].alias("p25_minutes"),
        F.col("_q")[2].alias("p75_minutes"), F.col("_q")[3].alias("p90_minutes"),
    )


def travel_period(hour: Column | str) -> Column:
    """Time-of-day period of an hour: morning/evening rush, night, else off-peak."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return (
        F.when((h >= 7) & (h <= 9), "morning_rush")
        .when((h >= 16) & (h <= 19), "evening_rush")
        .when((h >= 22) | (h <= 5), "night")
        .otherwise("off_peak")
    )


def travel_time_by_hour(events: DataFrame, max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """Kept trip durations by start hour, with the hour's time-of-day period."""
    t = trip_durations(events, max_minutes)
    m = F.col("duration_minutes")
    agg = t.groupBy("start_hour").agg(
        F.count(m).alias("trip_count"), F.avg(m).alias("mean_minutes"),
        F.percentile(m, 0.5).alias("median_minutes"), F.stddev_samp(m).alias("std_minutes"),
    )
    return agg.select(
        "start_hour", travel_period("start_hour").alias("period"), F.col("trip_count").cast("bigint"),
        "mean_minutes", "median_minutes", "std_minutes",
    )


def scheduled_vs_actual(events: DataFrame, max_minutes: float = MAX_TRIP_MINUTES) -> DataFrame:
    """Per route, mean scheduled against mean actual trip duration.

    The two durations are kept independently (each in (0, ``max_minutes``]); a route
    needs both means.
    """
    ends = trip_endpoints(events)
    act = _minutes_between(F.col("start_ts"), F.col("end_ts"))
    sch = _minutes_between(F.col("sched_start_ts"), F.col("sched_end_ts"))
    agg = ends.groupBy("route_id").agg(
        F.avg(F.when(_kept(sch, max_minutes), sch)).alias("mean_scheduled"),
        F.avg(F.when(_kept(act, max_minutes), act)).alias("mean_actual"),
    ).where(F.col("mean_scheduled").isNotNull() & F.col("mean_actual").isNotNull())
    diff = F.col("mean_actual") - F.col("mean_scheduled")
    return agg.select(
        "route_id", "mean_scheduled", "mean_actual", diff.alias("difference"),
        (100.0 * diff / F.col("mean_scheduled")).alias("pct_difference"),
    )
