"""Delay models on MLlib: the feature table, fitting, bundles, sweeps and scores.

The feature table is built in one pass per window shape: one (series, bucket) window
gathers the earlier delays of a route and stop, one trip window those of the trip, and
the training statistics are small lookups joined by key. Models are MLlib pipelines
fitted on training years and applied to holdout years.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import HOLDOUT_YEARS, TRAIN_YEARS
from transitlens.operators import features as feat
from transitlens.operators.boosting import BoostedTrees
from transitlens.operators.history import LEVELS, history_stats
from transitlens.operators.series import D, DEFAULT_SPLIT_ROWS, EVENT_KEY, HALO, series_frame
from transitlens.operators.window_terms import TERMS, history_terms

KEY = list(EVENT_KEY)

CALENDAR = ["is_weekend", "is_rush", "hour_sin", "hour_cos", "minute_of_day_sin", "minute_of_day_cos",
            "weekday_sin", "weekday_cos", "day_of_year_sin", "day_of_year_cos", "month_sin", "month_cos"]
CONTEXT = ["headway_missing", "headway_filled", "log_headway", "stop_fraction", "is_outbound", "point_code"]
LAGS = ["lag_1", "lag_2", "lag_3", "lag_4", "lag_5", "diff_1", "diff_2"]
ROLLING = [f"roll_{s}_{n}" for n in (5, 10, 20) for s in ("mean", "std", "min", "max")]
SHAPE, SPECTRAL, WAVELET = (list(names) for names in TERMS)
HEADWAY = ["prev_headway_dev"]
TRIP = ["trip_lag_1", "trip_lag_2", "trip_lag_3", "trip_mean_5", "trip_std_5", "trip_max_5"]
STAT_LEVELS = ("route", "stop", "hour", "route_hour", "route_stop", "route_stop_hour", "route_stop_order",
               "route_direction_hour")
STATS = [f"{k}__{lvl}" for lvl in STAT_LEVELS for k in ("mean", "std")]
ID_FIELDS = ("route_id", "stop_id", "direction_id")
IDS = [f"{field}_code" for field in ID_FIELDS]

FAMILIES = {
    "calendar": CALENDAR, "context": CONTEXT, "lags": LAGS, "rolling": ROLLING, "shape": SHAPE,
    "spectral": SPECTRAL, "wavelet": WAVELET, "headway": HEADWAY, "trip": TRIP, "stats": STATS,
    "ids": IDS,
}
# Features that take a new value in nearly every row.
CONTINUOUS = [c for c in ROLLING if "mean" in c or "std" in c] + SHAPE + SPECTRAL[:3] + WAVELET + ["trip_mean_5", "trip_std_5"]
# Named feature profiles: what a model may see.
PROFILES = {
    # available for any request at serving time: calendar, position, headway and training statistics
    "stats_time": CALENDAR + CONTEXT + STATS,
    # a compact core of calendar cycles, headway and the coarse statistics; the fine route-stop
    # statistics are averages over few training rows that include the row itself, so trees fitted
    # on them learn in-sample noise (the delay model's default profile)
    "v2_core": ["is_weekend", "is_rush", "hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "month_sin",
                "month_cos", "headway_filled", "is_outbound", "mean__route", "std__route", "mean__stop",
                "std__stop", "mean__hour", "mean__route_hour"],
    # everything, including the route-stop series and the trip's earlier stops
    "all": [column for family in FAMILIES.values() for column in family],
    # the same for routes and stops that training may not have seen
    "no_ids": [column for name, family in FAMILIES.items() if name != "ids" for column in family],
}


def feature_table(events: DataFrame, train_years: Sequence[int] = TRAIN_YEARS,
                  split_rows: int = DEFAULT_SPLIT_ROWS, stats: DataFrame | None = None) -> DataFrame:
    """Every model feature for every model event, fitted on training years (``stats``: saved history_stats).

    Statistics, medians and maxima come from training rows only; series and trip
    features use earlier rows only. Missing statistics take the global training
    mean (std: global std), so every feature is finite.
    """
    base = feat._series_input(events, "direction_id", "point_type", "actual_ts")
    frame, w = series_frame(base, back=20, split_rows=split_rows)
    # The windows only gather earlier delays; their terms are computed last, so that the shuffles carry fewer columns.
    gap = F.timestamp_diff("SECOND", F.lag("actual_ts", 2).over(w), F.lag("actual_ts", 1).over(w)) / 60.0
    s = frame.select(
        *base.columns, HALO, F.collect_list(D).over(w.rowsBetween(-20, -1)).alias("_x"),
        F.coalesce(gap - F.lag("scheduled_headway", 1).over(w), F.lit(0.0)).alias("prev_headway_dev"),
    ).where(~F.col(HALO)).drop(HALO)

    # Trip history: one window over (service_date, trip).
    train = events.where(feat.is_training(train_years))
    glob = train.agg(F.avg(D).alias("_g"), F.stddev_samp(D).alias("_gs"),
                     F.percentile("scheduled_headway", 0.5).alias("_med_h"),
                     F.max("time_point_order").alias("_gmax"))
    s = s.join(F.broadcast(glob), how="left")
    tw = Window.partitionBy("service_date", "half_trip_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("scheduled_ts", "time_point_order", "stop_id")])
    s = s.withColumn("_trip", F.collect_list(D).over(tw.rowsBetween(-5, -1)))
    g = F.col("_g")

    # Calendar and context.
    s = s.withColumns({k: v for k, v in feat.cyclical_columns().items() if k in CALENDAR})
    cal = feat.calendar_columns()
    s = s.withColumns({"is_weekend": cal["is_weekend"].cast("double"), "is_rush": cal["is_rush"].cast("double"),
                       "hour": cal["hour"]})
    route_max = train.groupBy("route_id").agg(F.max("time_point_order").alias("_rmax"))
    s = s.join(route_max, "route_id", "left")
    filled = F.coalesce(F.col("scheduled_headway"), F.col("_med_h"), F.lit(0.0))
    top = F.coalesce(F.col("_rmax"), F.col("_gmax"))
    s = s.withColumns({
        "headway_missing": F.col("scheduled_headway").isNull().cast("double"),
        "headway_filled": filled,
        "log_headway": F.log1p(F.greatest(filled, F.lit(0.0))),
        "stop_fraction": F.when(F.col("time_point_order").isNull() | top.isNull() | (top == 0), 0.0).otherwise(
            F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("time_point_order") / top))),
        "is_outbound": F.col("direction_id").isin("Outbound", "0").cast("double"),
        "point_code": F.when(F.col("point_type") == "Startpoint", 0.0).when(F.col("point_type") == "Endpoint", 2.0)
        .otherwise(1.0),
    })

    # Training statistics by level.
    stats = history_stats(events, train_years) if stats is None else stats
    s = s.withColumn("_order", F.col("time_point_order")).fillna({"time_point_order": -1})
    for lvl in STAT_LEVELS:
        keys = list(LEVELS[lvl])
        t = stats.where(F.col("level") == lvl).select(
            *keys, F.col("mean_delay").alias(f"mean__{lvl}"), F.col("std_delay").alias(f"std__{lvl}"))
        s = s.join(t, keys, "left")
    s = s.withColumns({
        **{f"mean__{lvl}": F.coalesce(F.col(f"mean__{lvl}"), g) for lvl in STAT_LEVELS},
        **{f"std__{lvl}": F.coalesce(F.col(f"std__{lvl}"), F.col("_gs"), F.lit(1.0)) for lvl in STAT_LEVELS},
    })
    s = s.withColumn("time_point_order", F.col("_order"))
    vocabulary = feat.encode_categories(events, ID_FIELDS, train_years)
    for field in ID_FIELDS:
        s = feat.apply_codes(s, vocabulary, field)
    s = s.withColumn("_t", history_terms(F.col("_x"), F.col("_trip"))).select("*", "_t.*")
    s = s.withColumns({
        "diff_1": F.col("lag_1") - F.col("lag_2"), "diff_2": F.col("lag_1") - F.col("lag_3"),
        **{c: F.coalesce(c, g) for c in ("trip_lag_1", "trip_lag_2", "trip_lag_3", "trip_mean_5", "trip_max_5")}})
    feats = PROFILES["all"]
    return s.select(*KEY, "service_date", F.year("service_date").alias("year"), F.col(D).alias("actual_delay"),
                    *[F.col(c).cast("double").alias(c) for c in feats], F.col("_g").alias("global_mean_delay"))


def runtime_profile(table: DataFrame, profile: str = "full_history") -> DataFrame:
    """Feature table as a live service would see it.

    ``full_history`` changes nothing. ``online_safe`` assumes the trip's earlier
    stops are not known at serving time: trip lags, trip mean and trip maximum take
    the global training mean (the table's ``global_mean_delay``, else 0), trip
    spread and the previous headway deviation become 0.
    """
    if profile == "full_history":
        return table
    if profile != "online_safe":
        raise ValueError(f"unknown runtime profile {profile!r}")
    g = F.col("global_mean_delay") if "global_mean_delay" in table.columns else F.lit(0.0)
    return table.withColumns({
        **{c: g for c in ("trip_lag_1", "trip_lag_2", "trip_lag_3", "trip_mean_5", "trip_max_5")},
        "trip_std_5": F.lit(0.0), "prev_headway_dev": F.lit(0.0),
    })


def model_pipeline(kind: str, features: Sequence[str], seed: int = 7) -> Pipeline:
    """An MLlib pipeline: assemble the named features, then one regressor.

    ``gbt_absolute`` / ``gbt_squared``: boosted trees with absolute or squared loss;
    ``random_forest``; ``ridge``: standardised linear regression with an L2 penalty.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    if kind == "gbt_absolute":
        reg = BoostedTrees(labelCol="actual_delay", lossType="absolute", maxIter=30, maxDepth=4, stepSize=0.1,
                           minInstancesPerNode=50, subsamplingRate=0.85, seed=seed)
    elif kind == "gbt_squared":
        reg = BoostedTrees(labelCol="actual_delay", lossType="squared", maxIter=20, maxDepth=5, stepSize=0.2,
                           subsamplingRate=0.85, seed=seed)
    elif kind == "random_forest":
        reg = RandomForestRegressor(labelCol="actual_delay", numTrees=30, maxDepth=8, minInstancesPerNode=30,
                                    featureSubsetStrategy="0.75", seed=seed)
    elif kind == "ridge":
        reg = LinearRegression(labelCol="actual_delay", regParam=0.01, elasticNetParam=0.0, standardization=True)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return Pipeline(stages=[assembler, reg])


FIT_ROWS = 500_000


def fit_parts(train: DataFrame, columns: Sequence[str], part_rows: int = FIT_ROWS) -> DataFrame:
    """The ``columns`` that a tree model learns from, in partitions of about ``part_rows`` rows at most.

    Fitting trees keeps all rows and reads them again for each level of each tree. Partitions of a
    saved table follow its compressed files, so their rows would grow with the table.
    """
    rows = train.select(*columns)
    parts = -(-rows.count() // part_rows)
    if parts <= rows.rdd.getNumPartitions():
        return rows
    # Boosting draws each tree's rows by position, so a partition must come out in the same order each time.
    return rows.repartition(parts, *columns).sortWithinPartitions(*columns)


def split_by_years(table: DataFrame, train_years=TRAIN_YEARS, holdout_years=HOLDOUT_YEARS):
    return table.where(F.col("year").isin(list(train_years))), table.where(F.col("year").isin(list(holdout_years)))


def predict(model: PipelineModel, table: DataFrame) -> DataFrame:
    return model.transform(table).select(*KEY, "actual_delay", F.col("prediction").cast("double").alias("prediction"))


def error_summary(pred: DataFrame) -> DataFrame:
    err = F.col("prediction") - F.col("actual_delay")
    return pred.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
                    F.sqrt(F.avg(err * err)).alias("rmse"),
                    (1 - F.sum(err * err) / (F.var_pop("actual_delay") * F.count(F.lit(1)))).alias("r2"))


# ---------------------------------------------------------------- bundles

def save_bundle(spark, model: PipelineModel, path: str, features: Sequence[str], stats: DataFrame,
                vocab: DataFrame | None, scaler: DataFrame | None, metrics: dict) -> None:
    """Save model, feature order, statistics, vocabularies, scaler and metrics together under ``path``.

    Every part is written through Spark (any shared file system works): the pipeline
    with its own format, tables as Parquet, the manifest as one JSON text line.
    """
    model.write().overwrite().save(f"{path}/model")
    stats.write.mode("overwrite").parquet(f"{path}/history_stats")
    if vocab is not None:
        vocab.write.mode("overwrite").parquet(f"{path}/vocabulary")
    if scaler is not None:
        scaler.write.mode("overwrite").parquet(f"{path}/scaler")
    manifest = {"feature_order": list(features), "metrics": metrics, "parts": {
        "model": "model", "history_stats": "history_stats",
        "vocabulary": "vocabulary" if vocab is not None else None,
        "scaler": "scaler" if scaler is not None else None}}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/manifest")


def load_bundle(spark, path: str) -> tuple[PipelineModel, dict]:
    """Reload a bundle: the pipeline and its manifest."""
    manifest = json.loads(spark.read.text(f"{path}/manifest").first()["value"])
    return PipelineModel.load(f"{path}/model"), manifest


# ---------------------------------------------------------------- sweep and scoring

def timed_fit(pipeline: Pipeline, train: DataFrame) -> tuple[PipelineModel, float]:
    t0 = time.time()
    model = pipeline.fit(train)
    return model, time.time() - t0


def _known(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


READINESS = {"v2_core": 100.0, "stats_time": 90.0, "no_ids": 78.0, "all": 62.0}


def deployability_scores(sweep: DataFrame) -> DataFrame:
    """Weighted 0-100 score of successful sweep candidates and their dense rank.

    0.40 error (min-max of test MAE, lower is better) + 0.15 stability
    (max(test - train, 0) + |test - validation|) + 0.15 readiness of the profile +
    0.20 early detection (0.7 * 100 * F1 + 0.3 * early-MAE score; else 50) +
    0.10 cost (100 - 0.65 * time score - 0.35 * width score). Min-max spans are over
    the candidates (one row each); a missing value scores 0 and an all-way tie 0.

    A model that foresees early buses in under 1 % of its forecasts, where at least 5 % of buses are
    early, loses 25 points and gets 55 at most.
    """
    ok = sweep.where(F.col("status") == "ok")
    whole = Window.partitionBy(F.lit(1))

    def lower_better(c: str) -> Column:
        lo, hi = F.min(c).over(whole), F.max(c).over(whole)
        scaled = F.when(hi > lo, 100.0 * (F.col(c) - lo) / (hi - lo)).otherwise(100.0)
        return F.coalesce(100.0 - scaled, F.lit(0.0))

    ok = ok.withColumn("_stability", F.greatest(F.col("test_mae") - F.col("train_mae"), F.lit(0.0))
                       + F.abs(F.col("test_mae") - F.col("validation_mae")))
    ready = F.coalesce(*[F.when(F.col("feature_profile") == k, F.lit(v)) for k, v in READINESS.items()], F.lit(55.0))
    early = F.when(F.col("early_f1").isNotNull(),
                   0.7 * 100.0 * F.col("early_f1") + 0.3 * lower_better("early_mae")).otherwise(50.0)
    cost = 100.0 - 0.65 * (100.0 - lower_better("fit_seconds")) - 0.35 * (100.0 - lower_better("feature_count"))
    scored = ok.select(
        "*",
        lower_better("test_mae").alias("error_score"), lower_better("_stability").alias("stability_score"),
        ready.alias("readiness_score"), early.alias("early_score"), cost.alias("cost_score"),
    )
    total = (0.40 * F.col("error_score") + 0.15 * F.col("stability_score") + 0.15 * F.col("readiness_score")
             + 0.20 * F.col("early_score") + 0.10 * F.col("cost_score"))
    blind = _known((F.col("early_share") >= 0.05) & (F.col("negative_rate") < 0.01))
    scored = scored.withColumn("early_gate", F.when(blind, "capped").otherwise("pass")).withColumn(
        "deployability_score", F.when(blind, F.least(F.lit(55.0), F.greatest(F.lit(0.0), total - 25.0))).otherwise(total))
    return scored.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("deployability_score")))).drop(
        "_stability")
