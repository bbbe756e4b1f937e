"""Stateful live streams over a folder of landed tables.

Both jobs run their stream to completion over the landed feed (``availableNow``)
into a fresh folder under the session's checkpoint folder and return the
committed output; pointed at a folder that keeps receiving polls they run
continuously with the same code.
"""

from __future__ import annotations

import os

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.config import TRAIN_YEARS
from transitlens.functions.text import normalize_route_id
from transitlens.functions.timefmt import local_wall_clock
from transitlens.operators import features as feat
from transitlens.operators.series import D, HALO, SERIES_KEYS, series_frame
from transitlens.plans.features import load_model_events
from transitlens.session import work_path
from transitlens.sources.live import service_day
from transitlens.streaming import state as st
from transitlens.streaming.snapshots import run_snapshot_log, stream_snapshot_log
from transitlens.tables import read_table, table_path

TIMELINE = "kind string, route_id string, stop_id string, observed_at timestamp, prediction_id string, " \
           "trip_id string, event_ts timestamp_ntz, delay double"


def _forecast_stream(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The forecasts of the snapshot log as a stream; the log keeps each poll once, whenever it lands."""
    log = os.path.join(out, "snapshots")
    run_snapshot_log(spark, table_path(data_dir, "live_feed"), log, os.path.join(out, "snapshots-checkpoint"))
    return stream_snapshot_log(spark, log).withColumn("route_id", normalize_route_id("route_id"))


def _run(query_df: DataFrame, out: str) -> DataFrame:
    q = (query_df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", os.path.join(out, "checkpoint"))
         .trigger(availableNow=True).start(os.path.join(out, "data")))
    q.awaitTermination()
    return query_df.sparkSession.read.parquet(os.path.join(out, "data"))


def arrivals_for_feed(spark: SparkSession, data_dir: str, depth: int = st.DEPTH) -> DataFrame:
    """Recorded arrivals a live history needs: those on the polled days, and the last ``depth`` before them.

    The warm-start rows are a per-series top-``depth`` (a window limit Spark
    applies per task before the shuffle).
    """
    feed = read_table(spark, data_dir, "live_feed")
    first, last = feed.agg(F.min(service_day("observed_at")), F.max(service_day("observed_at"))).first()
    events = load_model_events(spark, data_dir)
    if first is None:
        return events.where(F.lit(False))
    during = events.where(F.col("service_date").between(F.date_sub(F.lit(first), 1), F.date_add(F.lit(last), 1)))
    before = events.where(F.col("service_date") < F.date_sub(F.lit(first), 1))
    latest_first = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.col("actual_ts").desc(), F.col("half_trip_id").desc(), F.col("time_point_order").desc())
    rank = F.row_number().over(latest_first)
    warm = before.withColumn("_rk", rank).where(F.col("_rk") <= depth).drop("_rk")
    return during.unionByName(warm)


def stream_history_features(spark: SparkSession, data_dir: str, depth: int = st.DEPTH) -> DataFrame:
    """Lags and rolling figures of the last 32 arrived delays at each live forecast's route and stop.

    A timeline stream of recorded arrivals (by actual time) and live forecasts (by
    local poll time) feeds per route-stop state; a forecast sees only arrivals
    strictly before its poll.
    """
    out = work_path(spark, "stream_history")
    arrivals = arrivals_for_feed(spark, data_dir, depth).select(
        F.lit("arrival").alias("kind"), "route_id", "stop_id", F.lit(None).cast("timestamp").alias("observed_at"),
        F.lit(None).cast("string").alias("prediction_id"), F.col("half_trip_id").alias("trip_id"),
        F.col("actual_ts").alias("event_ts"), F.col(D).alias("delay"))
    landed = os.path.join(out, "arrivals")
    arrivals.write.mode("overwrite").parquet(landed)
    arrival_stream = spark.readStream.schema(TIMELINE).parquet(landed)
    forecasts = _forecast_stream(spark, data_dir, out).select(
        F.lit("forecast").alias("kind"), "route_id", "stop_id", "observed_at", "prediction_id", "trip_id",
        local_wall_clock("observed_at").alias("event_ts"), F.lit(None).cast("double").alias("delay"))
    timeline = forecasts.unionByName(arrival_stream)
    return _run(st.history_stream(timeline, depth), os.path.join(out, "features"))


def lag_model(events: DataFrame, lags: int = 5, train_years=TRAIN_YEARS) -> tuple[float, list[float], float]:
    """Linear model of a delay on the previous ``lags`` delays of its series, fitted on training years.

    Returns (intercept, weights, training mean delay). Only rows with a full
    history are used; the fit is MLlib's distributed least squares.
    """
    train = events.where(feat.is_training(train_years))
    frame, w = series_frame(feat._series_input(train), back=lags)
    cols = [F.lag(D, k).over(w).alias(f"lag_{k}") for k in range(1, lags + 1)]
    t = frame.select(HALO, D, *cols).where(~F.col(HALO) & F.col(f"lag_{lags}").isNotNull())
    t = VectorAssembler(inputCols=[f"lag_{k}" for k in range(1, lags + 1)], outputCol="features").transform(t)
    fit = LinearRegression(labelCol=D, regParam=0.01, elasticNetParam=0.0).fit(t)
    mean = train.agg(F.avg(D)).first()[0]
    return float(fit.intercept), [float(x) for x in fit.coefficients.toArray()], float(mean or 0.0)


def stream_scoring(spark: SparkSession, data_dir: str, depth: int = st.DEPTH) -> DataFrame:
    """Score live forecasts from per route-stop state, then update the state.

    Each forecast is scored by a linear model of the last five values in state;
    the state then takes the forecast's recorded delay (matched on trip, stop and
    local service day of the scheduled time) once the bus has come, or the prediction
    if none is recorded. A stream-static left join attaches the recorded delays.
    """
    out = work_path(spark, "stream_scoring")
    events = load_model_events(spark, data_dir)
    intercept, weights, fill = lag_model(events)
    actuals = events.groupBy(F.col("half_trip_id").alias("trip_id"), "stop_id",
                             F.col("service_date").alias("_day")).agg(
        F.min_by(F.struct(D, "actual_ts"), "time_point_order").alias("_actual"))
    forecasts = _forecast_stream(spark, data_dir, out).where(F.col("scheduled_time").isNotNull()).withColumn(
        "_day", F.to_date(local_wall_clock("scheduled_time")))
    rows = forecasts.join(actuals, ["trip_id", "stop_id", "_day"], "left").select(
        "route_id", "stop_id", "observed_at", "prediction_id", "trip_id", "prediction_rank",
        F.col(f"_actual.{D}").alias("actual_delay"), F.col("_actual.actual_ts").alias("actual_ts"),
        local_wall_clock("observed_at").alias("poll_ts"))
    return _run(st.scoring_stream(rows, intercept, weights, fill, depth), out)
