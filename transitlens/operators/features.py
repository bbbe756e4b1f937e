"""Leak-free model features of delay events.

Series features use only earlier rows of the same route-stop series (or trip);
training statistics use only training years. Windows go through
:func:`transitlens.operators.series.series_frame`, which keeps them exact and
bounded per task even for a very large series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import HOLDOUT_YEARS, TRAIN_YEARS
from transitlens.operators.series import (
    D, DEFAULT_SPLIT_ROWS, EVENT_KEY, HALO, SERIES_KEYS, SERIES_ORDER, series_frame, series_order, series_positions,
)
from transitlens.operators.window_terms import DB4_DEC_HI as DB4_DEC_HI
from transitlens.operators.window_terms import DB4_DEC_LO as DB4_DEC_LO
from transitlens.operators.window_terms import SHAPE, SPECTRAL, WAVELET, window_terms

KEY_COLS = list(EVENT_KEY)
_TIES = [c for c in SERIES_ORDER if c not in EVENT_KEY]


def _series_input(events: DataFrame, *extra: str) -> DataFrame:
    """Key, order and date columns of model events plus the value columns a feature needs."""
    cols = KEY_COLS + _TIES + ["service_date"] + [c for c in (D, *extra) if c not in KEY_COLS + _TIES]
    return events.select(*cols)


def _key_select(df: DataFrame, *extra: Column | str) -> DataFrame:
    return df.select(*KEY_COLS, *extra)


def _finish(frame: DataFrame, *cols: Column) -> DataFrame:
    return frame.select(*KEY_COLS, HALO, *cols).where(~F.col(HALO)).drop(HALO)


def is_training(years: Sequence[int] = TRAIN_YEARS) -> Column:
    return F.year("service_date").isin(list(years))


# ---------------------------------------------------------------- series history

def lag_features(events: DataFrame, max_lag: int = 5, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """lag_1..lag_k = delay of the k-th previous row of the series (0 when absent); two differences."""
    frame, w = series_frame(_series_input(events), back=max_lag, split_rows=split_rows)
    lags = [F.coalesce(F.lag(D, k).over(w), F.lit(0.0)).alias(f"lag_{k}") for k in range(1, max_lag + 1)]
    out = _finish(frame, *lags)
    return out.withColumns({"diff_1": F.col("lag_1") - F.col("lag_2"), "diff_2": F.col("lag_1") - F.col("lag_3")})


def rolling_features(events: DataFrame, windows: Sequence[int] = (5, 10, 20),
                     split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Mean, sample std, min and max of the previous up to w delays (0 when empty; std 0 under two)."""
    frame, w = series_frame(_series_input(events), back=max(windows), split_rows=split_rows)
    cols = []
    for n in windows:
        f = w.rowsBetween(-n, -1)
        cols += [
            F.coalesce(F.avg(D).over(f), F.lit(0.0)).alias(f"roll_mean_{n}"),
            F.coalesce(F.stddev_samp(D).over(f), F.lit(0.0)).alias(f"roll_std_{n}"),
            F.coalesce(F.min(D).over(f), F.lit(0.0)).alias(f"roll_min_{n}"),
            F.coalesce(F.max(D).over(f), F.lit(0.0)).alias(f"roll_max_{n}"),
        ]
    return _finish(frame, *cols)


def _window_values(w: Window, n: int) -> Column:
    """The previous ``n`` delays of the series, oldest first."""
    return F.collect_list(D).over(w.rowsBetween(-n, -1))


def _window_features(events: DataFrame, n: int, split_rows: int, family: tuple[str, ...]) -> DataFrame:
    """The terms of one family for the previous ``n`` delays of every event."""
    frame, w = series_frame(_series_input(events), back=n, split_rows=split_rows)
    found = _finish(frame, _window_values(w, n).alias("_x"))
    return found.select(*KEY_COLS, window_terms(F.col("_x"), n, [family]).alias("_t")).select(*KEY_COLS, "_t.*")


def shape_features(events: DataFrame, n: int = 10, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Shape of the previous ``n`` delays: skewness, kurtosis, slope and roughness (0 without a full window)."""
    return _window_features(events, n, split_rows, SHAPE)


def spectral_features(events: DataFrame, n: int = 10, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The three strongest frequencies of the previous ``n`` delays (all 0 without a full window)."""
    return _window_features(events, n, split_rows, SPECTRAL)


def wavelet_features(events: DataFrame, n: int = 10, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Mean and population std of db4 level-2 coefficients (cA2, cD2, cD1) of the previous ``n`` delays.

    All six are 0 without a full window.
    """
    return _window_features(events, n, split_rows, WAVELET)


def headway_history(events: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """(actual gap between the two previous buses) - (previous bus's scheduled headway), 0 if unknown."""
    frame, w = series_frame(
        _series_input(events), back=2, split_rows=split_rows
    )
    gap = F.timestamp_diff("SECOND", F.lag("actual_ts", 2).over(w), F.lag("actual_ts", 1).over(w)) / 60.0
    dev = gap - F.lag("scheduled_headway", 1).over(w)
    return _finish(frame, F.coalesce(dev, F.lit(0.0)).alias("prev_headway_dev"))


def recent_delays(events: DataFrame, n: int = 12) -> DataFrame:
    """The last ``n`` delays of each series, oldest first, and the series length.

    The last-n filter on a row number is applied per task before the shuffle (a
    partial top-k), so a large series sends only n rows per task.
    """
    desc = [F.col(c).desc_nulls_first() for c in SERIES_ORDER]
    rn = F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy(*desc))
    last = events.withColumn("_rn", rn).where(F.col("_rn") <= n)
    arr = last.groupBy(*SERIES_KEYS).agg(F.sort_array(F.collect_list(F.struct(F.col("_rn"), F.col(D)))).alias("_a"))
    counts = events.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("row_count"))
    return arr.join(counts, list(SERIES_KEYS)).select(
        *SERIES_KEYS, F.reverse(F.transform("_a", lambda s: s[D])).alias("recent"), "row_count"
    )


def sequence_examples(events: DataFrame, seq: int = 24, horizon: int = 1,
                      split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Sliding (past ``seq``, next ``horizon``) windows per series, numbered and split 70/15/15 in order."""
    pos = series_positions(_series_input(events), split_rows=split_rows)
    frame, w = series_frame(pos, back=seq + horizon - 1, split_rows=split_rows)
    past = F.collect_list(D).over(w.rowsBetween(-(seq + horizon - 1), -horizon))
    future = F.collect_list(D).over(w.rowsBetween(-(horizon - 1), 0))
    end_ts = F.lag("scheduled_ts", horizon - 1).over(w) if horizon > 1 else F.col("scheduled_ts")
    ex = frame.select(*SERIES_KEYS, HALO, "_pos", "_series_n", past.alias("past"), future.alias("future"),
                      end_ts.alias("end_ts")).where(~F.col(HALO))
    ex = ex.where(F.col("_pos") >= seq + horizon - 1)
    m = F.col("_series_n") - seq - horizon + 1
    s = F.col("_pos") - (seq + horizon - 1)
    # Boundaries floor(0.7 m) and floor(0.85 m) in exact integer arithmetic.
    split = (
        F.when(s < F.floor(m * 7 / 10), "train").when(s < F.floor(m * 17 / 20), "validation").otherwise("test")
    )
    return ex.select(*SERIES_KEYS, s.cast("int").alias("example_index"), "end_ts", "past", "future",
                     split.alias("split"))


def trip_history(events: DataFrame, train_years: Sequence[int] = TRAIN_YEARS) -> DataFrame:
    """Delays at earlier stops of the same trip, filled with the training mean delay.

    A trip is (service_date, half_trip_id); trips have a bounded number of stops.
    """
    g = events.where(is_training(train_years)).agg(F.avg(D).alias("_g"))
    w = Window.partitionBy("service_date", "half_trip_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("scheduled_ts", "time_point_order", "stop_id")]
    )
    prev5 = w.rowsBetween(-5, -1)
    ev = _series_input(events).join(F.broadcast(g), how="left")
    gc = F.col("_g")
    return ev.select(
        *KEY_COLS,
        *[F.coalesce(F.lag(D, k).over(w), gc).alias(f"trip_lag_{k}") for k in (1, 2, 3)],
        F.coalesce(F.avg(D).over(prev5), gc).alias("trip_mean_5"),
        F.coalesce(F.stddev_samp(D).over(prev5), F.lit(0.0)).alias("trip_std_5"),
        F.coalesce(F.max(D).over(prev5), gc).alias("trip_max_5"),
    )


# ---------------------------------------------------------------- calendar and context

def day_period(hour: Column) -> Column:
    return (
        F.when(hour <= 6, "night").when(hour <= 9, "am_peak").when(hour <= 15, "midday")
        .when(hour <= 19, "pm_peak").when(hour <= 22, "evening").otherwise("night")
    )


def calendar_columns(ts: str = "scheduled_ts") -> dict[str, Column]:
    t = F.col(ts)
    h = F.hour(t)
    wd = F.weekday(t)
    return {
        "year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t), "iso_week": F.weekofyear(t),
        "weekday": wd, "hour": h, "minute": F.minute(t), "is_weekend": wd >= 5,
        "is_rush": ((h >= 7) & (h <= 9)) | ((h >= 16) & (h <= 19)), "day_period": day_period(h),
    }


def calendar_features(events: DataFrame) -> DataFrame:
    """Calendar, rush-hour and day-period fields from the scheduled time."""
    return _key_select(events, *[c.alias(k) for k, c in calendar_columns().items()])


def cyclical_columns(ts: str = "scheduled_ts") -> dict[str, Column]:
    t = F.col(ts)
    mod = F.hour(t) * 60 + F.minute(t)
    parts = {"hour": (F.hour(t), 24), "minute_of_day": (mod, 1440), "weekday": (F.weekday(t), 7),
             "day_of_year": (F.dayofyear(t), 366), "month": (F.month(t), 12)}
    out = {}
    for name, (x, period) in parts.items():
        out[f"{name}_sin"] = F.sin(2 * math.pi * x / period)
        out[f"{name}_cos"] = F.cos(2 * math.pi * x / period)
    out["minute_of_day"] = mod.cast("int")
    return out


def cyclical_features(events: DataFrame) -> DataFrame:
    """Sine and cosine encodings of hour, minute of day, weekday, day of year and month."""
    return _key_select(events, *[c.alias(k) for k, c in cyclical_columns().items()])


def stop_context_features(events: DataFrame, train_years: Sequence[int] = TRAIN_YEARS) -> DataFrame:
    """Headway fill (training median), log headway, position along the route, direction and point codes.

    The training median and the maximum stop orders are small aggregates (one row,
    one row per route) joined back; Spark broadcasts them by size.
    """
    train = events.where(is_training(train_years))
    glob = train.agg(F.percentile("scheduled_headway", 0.5).alias("_med_h"),
                     F.max("time_point_order").alias("_gmax"))
    route_max = train.groupBy("route_id").agg(F.max("time_point_order").alias("_rmax"))
    ev = events.join(F.broadcast(glob), how="left").join(route_max, "route_id", "left")
    filled = F.coalesce(F.col("scheduled_headway"), F.col("_med_h"))
    top = F.coalesce(F.col("_rmax"), F.col("_gmax"))
    frac = F.when(F.col("time_point_order").isNull() | top.isNull() | (top == 0), 0.0).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("time_point_order") / top))
    )
    code = F.when(F.col("point_type") == "Startpoint", 0).when(F.col("point_type") == "Midpoint", 1).when(
        F.col("point_type") == "Endpoint", 2).otherwise(1)
    return _key_select(
        ev,
        F.col("scheduled_headway").isNull().alias("headway_missing"),
        filled.alias("headway_filled"),
        F.log1p(F.greatest(filled, F.lit(0.0))).alias("log_headway"),
        frac.alias("stop_fraction"),
        F.col("direction_id").isin("Outbound", "0").alias("is_outbound"),
        code.cast("int").alias("point_code"),
    )


# ---------------------------------------------------------------- splits, samples, vocabularies

def temporal_split(events: DataFrame, train_years=(2020, 2021, 2022, 2023), validation_years=(2024,),
                   test_years=(2025, 2026), validation_share: float = 0.15) -> DataFrame:
    """train / validation / test by service year, with the documented fallbacks.

    Empty test: years >= 2025 become test. Then empty validation: training rows whose
    key hash lies in the lowest ``validation_share`` go to validation. No training
    row raises an error. The set sizes are one small aggregate attached to every row,
    so the decision stays lazy and distributed.
    """
    y = F.year("service_date")
    base = F.when(y.isin(list(test_years)), "test").when(y.isin(list(validation_years)), "validation").when(
        y.isin(list(train_years)), "train")
    ev = events.withColumn("_base", base)
    sizes = ev.agg(
        F.count_if(F.col("_base") == "test").alias("_nt"),
        F.count_if(F.col("_base") == "validation").alias("_nv"),
        F.count_if(F.col("_base") == "train").alias("_ntr"),
        F.count_if((F.col("_base") == "train") & (y < 2025)).alias("_ntr_early"),
        F.count_if((F.col("_base").isNull() | (F.col("_base") == "train")) & (y >= 2025)).alias("_late"),
    )
    ev = ev.join(F.broadcast(sizes), how="left")
    step1 = F.when((F.col("_nt") == 0) & (y >= 2025), "test").otherwise(F.col("_base"))
    ev = ev.withColumn("_s1", step1)
    bucket = F.pmod(F.xxhash64("half_trip_id", "time_point_order"), F.lit(10000))
    step2 = F.when(
        (F.col("_nv") == 0) & (F.col("_s1") == "train") & (bucket < int(validation_share * 10000)), "validation"
    ).otherwise(F.col("_s1"))
    no_train = (F.col("_ntr") == 0) | ((F.col("_nt") == 0) & (F.col("_ntr_early") == 0))
    split = F.when(no_train, F.raise_error(F.lit("temporal_split: no training rows")).cast("string")).otherwise(step2)
    return _key_select(ev, split.alias("split"))


def sample_rows(events: DataFrame, fraction: float = 0.1, seed: int = 42, cap_per_year: int | None = None) -> DataFrame:
    """Seeded, repeatable Bernoulli sample: each row kept when its seeded key hash falls below ``fraction``.

    The hash of the row's own values decides, so the same seed keeps the same rows
    whatever the partitioning. With ``cap_per_year`` each year keeps at most that many
    sampled rows (lowest hashes first; a per-task top-k before the shuffle).
    """
    cols = ["service_date", "route_id", "half_trip_id", "stop_id", "time_point_order", D]
    u = (F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in events.columns]), F.lit(1 << 52))
         / float(1 << 52))
    out = events.withColumn("_u", u).where(F.col("_u") < fraction)
    if cap_per_year is not None:
        rn = F.row_number().over(Window.partitionBy(F.year("service_date")).orderBy("_u"))
        out = out.withColumn("_rn", rn).where(F.col("_rn") <= cap_per_year)
    return out.select(*cols)


def encode_categories(events: DataFrame, fields: Sequence[str] = ("route_id", "stop_id", "direction_id"),
                      train_years: Sequence[int] = TRAIN_YEARS, unknown: str = "Unknown") -> DataFrame:
    """Vocabulary per field from training events plus ``Unknown``; codes 0.. in binary string order."""
    train = events.where(is_training(train_years))
    vocab = None
    for f in fields:
        v = train.select(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")).where(
            F.col("value").isNotNull()).distinct()
        vocab = v if vocab is None else vocab.unionByName(v)
    spark = events.sparkSession
    unknowns = spark.createDataFrame([(f, unknown) for f in fields], "field string, value string")
    vocab = vocab.unionByName(unknowns).distinct()
    code = F.row_number().over(Window.partitionBy("field").orderBy("value")) - 1
    return vocab.select("field", "value", code.cast("int").alias("code"))


def apply_codes(events: DataFrame, vocab: DataFrame, field: str, unknown: str = "Unknown") -> DataFrame:
    """Add ``<field>_code``: the value's code, else Unknown's code (else -1)."""
    v = vocab.where(F.col("field") == field)
    unk = v.where(F.col("value") == unknown).select(F.col("code").alias("_unk"))
    coded = events.join(
        v.select(F.col("value").alias(field), F.col("code").alias(f"{field}_code")), field, "left"
    ).join(F.broadcast(unk), how="left")
    return coded.withColumn(
        f"{field}_code", F.coalesce(F.col(f"{field}_code"), F.col("_unk"), F.lit(-1)).cast("int")
    ).drop("_unk")


STANDARDIZED = ("delay_minutes", "scheduled_headway", "time_point_order")


def standardize(events: DataFrame, features: Sequence[str] = STANDARDIZED,
                train_years: Sequence[int] = TRAIN_YEARS) -> DataFrame:
    """Training mean and population std per feature (std 0 or null becomes 1), one row per feature."""
    train = events.where(is_training(train_years))
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m__{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s__{f}")]
    wide = train.agg(*aggs)
    stack = ", ".join(f"'{f}', `m__{f}`, `s__{f}`" for f in features)
    long = wide.selectExpr(f"stack({len(features)}, {stack}) AS (feature, mean, std)")
    return long.select("feature", "mean",
                       F.when(F.col("std").isNull() | (F.col("std") == 0), 1.0).otherwise(F.col("std")).alias("std"))


def apply_standardize(df: DataFrame, scaler: DataFrame, inverse: bool = False) -> DataFrame:
    """z = (x - mean) / std for every scaled feature present (or x = z * std + mean with ``inverse``)."""
    feats = [r for r in scaler.collect()]
    cols = {}
    for r in feats:
        if r["feature"] in df.columns:
            x = F.col(r["feature"])
            cols[r["feature"]] = x * r["std"] + r["mean"] if inverse else (x - r["mean"]) / r["std"]
    return df.withColumns(cols)
