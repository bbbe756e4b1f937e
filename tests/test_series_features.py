"""Window features against direct numpy figures, series split over tasks, and splits by year."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.operators import features as feat
from transitlens.operators.models import feature_table
from transitlens.plans.features import load_model_events

KEY = ["route_id", "stop_id", "half_trip_id", "time_point_order", "scheduled_ts"]


@pytest.fixture(scope="module")
def events(spark, small_dir):
    return load_model_events(spark, small_dir).where(F.col("route_id") == "28")


@pytest.fixture(scope="module")
def windows(events):
    """The previous ten delays of each event, oldest first; only events with at least ten before them."""
    long = feat.rolling_features(events, windows=(10,)).toPandas()
    lags = feat.lag_features(events, max_lag=11).toPandas().set_index(KEY)
    assert len(long) == len(lags)
    full = lags["lag_11"] != 0  # an eleventh delay means that ten came before
    return lags.loc[full, [f"lag_{k}" for k in range(10, 0, -1)]]


def test_shape(events, windows):
    found = feat.shape_features(events).toPandas().set_index(KEY).loc[windows.index]
    x = windows.to_numpy()
    apart = x - x.mean(axis=1, keepdims=True)
    spread = np.sqrt((apart**2).mean(axis=1))
    flat = spread == 0
    spread[flat] = 1
    assert len(x) > 50
    np.testing.assert_allclose(found["skewness"], (apart**3).mean(axis=1) / spread**3, atol=1e-6)
    np.testing.assert_allclose(found["kurtosis"], np.where(flat, 0, (apart**4).mean(axis=1) / spread**4 - 3), atol=1e-6)
    np.testing.assert_allclose(found["slope"], np.polyfit(np.arange(10), x.T, 1)[0], atol=1e-8)
    np.testing.assert_allclose(found["diff_std"], np.diff(x, axis=1).std(axis=1), atol=1e-8)


def test_spectrum(events, windows):
    found = feat.spectral_features(events).toPandas().set_index(KEY).loc[windows.index]
    size = np.abs(np.fft.fft(windows.to_numpy(), axis=1))[:, 1:5].round(9)
    strongest = np.argsort(-size, axis=1, kind="stable")[:, :3][:, ::-1]
    np.testing.assert_allclose(found[["fft_mag_1", "fft_mag_2", "fft_mag_3"]], np.take_along_axis(size, strongest, 1), atol=1e-6)
    np.testing.assert_allclose(found[["fft_freq_1", "fft_freq_2", "fft_freq_3"]], (strongest + 1) / 10)


@pytest.mark.parametrize("feature", [feat.shape_features, feat.spectral_features, feat.wavelet_features])
def test_plans_stay_small(events, feature, capsys):
    """Spark compiles a step only if its expressions are short; otherwise it interprets them row by row."""
    feature(events).explain()
    longest = max(len(line) for line in capsys.readouterr().out.splitlines())
    assert 0 < longest < 20_000


def test_feature_table_holds_what_the_single_features_find(events, capsys):
    table = feature_table(events)
    found = table.toPandas().sort_values(KEY).reset_index(drop=True)
    singles = (feat.lag_features, feat.rolling_features, feat.shape_features, feat.wavelet_features, feat.headway_history,
               feat.trip_history)
    for single in singles:
        expected = single(events).toPandas().sort_values(KEY).reset_index(drop=True)
        names = [c for c in expected if c not in KEY]
        assert len(found) == len(expected) > 0
        np.testing.assert_allclose(found[names].to_numpy(), expected[names].to_numpy(), atol=1e-9, err_msg=single.__name__)
        means = [c for c in names if c.startswith(("roll_mean", "trip_mean"))]
        np.testing.assert_array_equal(found[means].to_numpy(), expected[means].to_numpy())
    # Its windows gather delays and leave figures to batches: a figure over a moving window reads the window anew for each row.
    capsys.readouterr()
    table.explain()
    assert "stddev_samp(delay_minutes" not in "".join(x for x in capsys.readouterr().out.splitlines() if " Window [" in x)


@pytest.mark.parametrize("feature", [feat.lag_features, feat.rolling_features, feat.shape_features, feat.wavelet_features,
                                     feat.sequence_examples])
def test_split_series_give_the_same(events, feature):
    whole, split = feature(events), feature(events, split_rows=3)
    key = [c for c in KEY if c in whole.columns] or whole.columns[:3]
    numbers = [c for c, t in whole.dtypes if t == "double"]
    a, b = (found.toPandas().sort_values(key).reset_index(drop=True) for found in (whole, split))
    assert len(a) == len(b) > 0
    np.testing.assert_allclose(a[numbers].to_numpy(), b[numbers].to_numpy(), atol=1e-9)
    if "past" in a:
        order = ["route_id", "stop_id", "end_ts"]
        assert sorted(map(str, a[order].values.tolist())) == sorted(map(str, b[order].values.tolist()))


def _of_years(spark, years):
    rows = [("1", "2", str(i), 1, f"{y}-05-01") for y in years for i in range(200)]
    table = spark.createDataFrame(rows, "route_id string, stop_id string, half_trip_id string, time_point_order int, day string")
    return table.select("*", F.to_timestamp_ntz("day").alias("scheduled_ts"), F.to_date("day").alias("service_date"))


def _shares(frame):
    return {(r["year"], r["split"]): r["count"] for r in frame.groupBy(F.year("scheduled_ts").alias("year"), "split").count().collect()}


def test_split_by_year_and_its_fallbacks(spark):
    assert _shares(feat.temporal_split(_of_years(spark, [2023, 2024, 2025]))) == {
        (2023, "train"): 200, (2024, "validation"): 200, (2025, "test"): 200}
    held = _shares(feat.temporal_split(_of_years(spark, [2023, 2025])))
    assert held[2025, "test"] == 200 and 10 <= held[2023, "validation"] <= 60
    late = _shares(feat.temporal_split(_of_years(spark, [2023, 2024, 2027])))
    assert late[2027, "test"] == 200
    with pytest.raises(Exception, match="no training rows"):
        feat.temporal_split(_of_years(spark, [2025])).collect()
