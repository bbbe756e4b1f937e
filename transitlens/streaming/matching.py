"""Continuous matching of live forecasts to recorded arrivals.

Polls and arrival exports land independently, each early, late or twice. Every micro-batch
takes what landed of either, logs it by service month, and joins only what is new: new
forecasts with all arrivals of their days, and earlier forecasts with new arrivals of
their trips. Nothing waits in memory, and nothing is too late: a month that gets no new
rows is not read.

Every write of batch ``n`` goes to its own ``batch_id=n`` folder in overwrite mode, so a
batch re-run after a failure replaces its own output instead of adding to it; the
anti-join against earlier matches of the same months makes each match appear once. Counts
of polls, captured forecasts and matches are written next to the matches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.timefmt import local_wall_clock
from transitlens.operators.live import event_actuals, match_actuals
from transitlens.sources.arrivals import clean_arrival_events
from transitlens.sources.live import distinct_polls, flatten_predictions
from transitlens.streaming.sources import earlier_batches, landed_parquet_stream

MATCH_COLUMNS = (
    "observed_at", "trip_id", "stop_id", "route_id", "scheduled_time", "predicted_time", "actual_ts",
    "official_delay_minutes", "actual_delay", "forecast_error",
)
MATCH_KEY = ["observed_at", "trip_id", "stop_id"]
_TRIP_STOP = ["trip_id", "stop_id", "service_date"]


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM").alias("month")


def _scheduled_day() -> Column:
    return F.to_date(local_wall_clock("scheduled_time"))


def match_batch(output_path: str, since: str | None = None):
    """The foreachBatch function of the matching stream; arrivals on service days before ``since`` are left out."""
    paths = {name: os.path.join(output_path, name) for name in ("forecasts", "arrivals", "matches", "metrics")}

    def run(landed: DataFrame, batch_id: int) -> None:
        spark = landed.sparkSession

        def log(rows: DataFrame, name: str) -> DataFrame:
            own = os.path.join(paths[name], f"batch_id={batch_id}")
            rows.write.mode("overwrite").partitionBy("month").parquet(own)
            return spark.read.schema(rows.schema).parquet(own)

        def earlier(name: str, months: set[str]) -> DataFrame | None:
            logged = earlier_batches(spark, paths[name], batch_id)
            return None if logged is None else logged.where(F.col("month").isin(sorted(months))).drop("batch_id")

        def months_of(rows: DataFrame) -> set[str]:
            return {r[0] for r in rows.select("month").distinct().collect()}

        polls = distinct_polls(landed.where("poll IS NOT NULL").select("poll.*"))
        captured = flatten_predictions(polls)
        forecasts = log(captured.where("trip_id IS NOT NULL AND scheduled_time IS NOT NULL").withColumn(
            "service_date", _scheduled_day()).withColumn("month", _month(F.col("service_date"))), "forecasts")
        came = event_actuals(clean_arrival_events(landed.where("arrival IS NOT NULL").select("arrival.*")))
        arrivals = log(came.where(F.lit(True) if since is None else F.col("service_date") >= since).select(
            "half_trip_id", "stop_id", "service_date", "time_point_order", "actual_ts", "delay_minutes",
            _month(F.col("service_date"))), "arrivals")

        polled, arrived = months_of(forecasts), months_of(arrivals)
        known = earlier("forecasts", arrived)
        if known is not None:
            new = arrivals.select(F.col("half_trip_id").alias("trip_id"), "stop_id", "service_date")
            forecasts = forecasts.unionByName(known.join(new, _TRIP_STOP, "left_semi"))
        recorded = earlier("arrivals", polled | arrived)
        if recorded is not None:
            arrivals = arrivals.unionByName(recorded)
        found = match_actuals(forecasts, arrivals).select(*MATCH_COLUMNS, _month(_scheduled_day()))
        matched = earlier("matches", polled | arrived)
        if matched is not None:
            found = found.join(matched.select(*MATCH_KEY), MATCH_KEY, "left_anti")
        found = log(found, "matches")
        latest = captured.agg(F.max("observed_at")).first()[0]
        spark.createDataFrame(
            [(batch_id, polls.count(), captured.count(), found.count(), latest)],
            "run long, polls long, captured_forecasts long, matches long, latest_poll timestamp",
        ).write.mode("overwrite").parquet(os.path.join(paths["metrics"], f"batch_id={batch_id}"))

    return run


def run_match_stream(spark: SparkSession, feed_path: str, arrivals_path: str, output_path: str,
                     checkpoint_path: str, available_now: bool = True, processing_time: str = "5 minutes",
                     max_files_per_trigger: int | None = None, since: str | None = None):
    """Start (and with ``available_now`` run to completion) the matching of landed polls and arrival exports."""
    polls = landed_parquet_stream(spark, feed_path, max_files_per_trigger)
    arrivals = landed_parquet_stream(spark, arrivals_path, max_files_per_trigger)
    landed = polls.select(F.struct("*").alias("poll"), F.lit(None).cast(arrivals.schema).alias("arrival")).unionByName(
        arrivals.select(F.lit(None).cast(polls.schema).alias("poll"), F.struct("*").alias("arrival")))
    writer = landed.writeStream.foreachBatch(match_batch(output_path, since)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_matches(spark: SparkSession, output_path: str, as_of_delay_hours: float = 1.0, grace_minutes: int = 15) -> DataFrame:
    """Matches of forecasts that were due ``grace_minutes`` before the latest poll plus ``as_of_delay_hours``."""
    latest = read_match_metrics(spark, output_path).agg(F.max("latest_poll")).first()[0]
    due = F.lit(latest).cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(as_of_delay_hours * 60) - grace_minutes))
    return spark.read.parquet(os.path.join(output_path, "matches")).where(F.col("scheduled_time") < due).select(*MATCH_COLUMNS)


def read_match_metrics(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output_path, "metrics"))
