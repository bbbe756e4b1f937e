"""Hourly resampling, gap filling, the route matrix and wavelet smoothing against direct computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from transitlens.operators import timeseries as ts
from transitlens.operators.features import DB4_DEC_LO
from transitlens.plans import timeseries as plans
from transitlens.plans.features import load_model_events


def test_fill_gaps_matches_time_interpolation(spark):
    # A made-up grid across a month boundary with gaps at both ends and in the middle.
    start = dt.datetime(2024, 1, 31, 20)
    values = [None, None, 2.0, None, None, None, 8.0, None, 5.0, None, None]
    rows = [(start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    grid = spark.createDataFrame(rows, "hour timestamp_ntz, v double")
    got = ts.fill_gaps(grid, "hour", "v").orderBy("hour").toPandas()
    expected = pd.Series(values, index=pd.DatetimeIndex([r[0] for r in rows]), dtype=float)
    expected = expected.interpolate(method="time").ffill().bfill()
    assert np.allclose(got["filled_v"].to_numpy(), expected.to_numpy())
    assert list(got["fill_method"]) == ["backward", "backward", "observed", "interpolated", "interpolated",
                                        "interpolated", "observed", "interpolated", "observed", "forward", "forward"]


def test_resample_fill_covers_every_hour(spark, small_dir):
    out = plans.resample_fill(spark, small_dir).toPandas()
    events = load_model_events(spark, small_dir).select("scheduled_ts", "delay_minutes").toPandas()
    hourly = events.groupby(events["scheduled_ts"].dt.floor("h"))["delay_minutes"].mean()
    span = int((hourly.index.max() - hourly.index.min()) / pd.Timedelta(hours=1)) + 1
    assert len(out) == span and out["hour"].is_unique
    obs = out.set_index("hour")["mean_delay"].dropna()
    assert np.allclose(obs.sort_index().to_numpy(), hourly.sort_index().to_numpy())
    assert out["filled_mean_delay"].notna().all()


def test_route_time_matrix_matches_pandas(spark, small_dir):
    out = plans.route_time_matrix(spark, small_dir).toPandas().set_index("hour").sort_index()
    ev = load_model_events(spark, small_dir).select("route_id", "scheduled_ts", "delay_minutes").toPandas()
    ev["hour"] = ev["scheduled_ts"].dt.floor("h")
    m = ev.groupby(["hour", "route_id"])["delay_minutes"].mean().unstack()
    sd = m.std(ddof=0)
    z = (m - m.mean()) / sd
    z.loc[:, sd <= 0] = 0.0
    z = z.fillna(0.0)
    z.columns = [f"route_{c}" for c in z.columns]
    assert sorted(out.columns) == sorted(z.columns)
    assert np.allclose(out[z.columns].to_numpy(), z.sort_index().to_numpy())


def test_wavelet_smooth_decomposes_exactly(spark, small_dir):
    out = plans.wavelet_smooth(spark, small_dir).toPandas()
    assert len(out) == load_model_events(spark, small_dir).count()
    assert np.allclose(out["trend"] + out["detail_2"] + out["detail_1"], out["delay_minutes"])
    # Brute force on the longest series: causal filter, history repeated from the current value.
    key = out.groupby(["route_id", "stop_id"]).size().idxmax()
    s = out[(out["route_id"] == key[0]) & (out["stop_id"] == key[1])].sort_values(
        ["scheduled_ts", "half_trip_id", "time_point_order"])
    x = s["delay_minutes"].to_numpy()
    lo = np.asarray(DB4_DEC_LO) / math.sqrt(2.0)

    def causal(v, step):
        return np.array([sum(lo[k] * (v[t - step * k] if t - step * k >= 0 else v[t]) for k in range(len(lo)))
                         for t in range(len(v))])

    trend = causal(causal(x, 1), 2)
    assert np.allclose(s["trend"].to_numpy(), trend)
