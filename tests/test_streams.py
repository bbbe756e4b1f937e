"""Streams over polls that land late, twice or in any order, and actuals that land after them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from transitlens.operators.reliability import delay_histogram
from transitlens.streaming.state import history_state_function, scoring_state_function


def _land(feed, folder, newest_first=True):
    """Split the feed into three files, the newest polls first, and land the first file twice."""
    days = [r[0] for r in feed.select(F.to_date("observed_at")).distinct().orderBy(F.desc(F.to_date("observed_at"))).collect()]
    for i in range(3):
        part = feed.where(F.to_date("observed_at").isin(days[i::3])).coalesce(1)
        part.write.mode("append").parquet(folder)
        if i == 0:
            part.write.mode("append").parquet(folder)


def test_histogram_edges_belong_to_the_bin_they_open(spark):
    events = spark.range(31).select((F.col("id") / 10).alias("delay_minutes"), F.lit("1").alias("route_id"))
    rows = delay_histogram(events, bins=30).where("cohort = 'all'").orderBy("bin").collect()
    for r in rows:
        held = sum(r["bin_low"] <= i / 10 and (i / 10 < rows[r["bin"] + 1]["bin_low"] if r["bin"] < 29 else True) for i in range(31))
        assert r["event_count"] == held


class _State:
    """The state of one key, as a stream hands it over between batches."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def _run(function, state, rows):
    return pd.concat(list(function(("1", "s"), iter([pd.DataFrame(rows)]), state)) or [pd.DataFrame()], ignore_index=True)


def test_a_forecast_landing_days_late_finds_its_history():
    at = pd.Timestamp("2026-01-05 08:00")
    arrivals = [{"kind": "arrival", "event_ts": at + pd.Timedelta(minutes=i), "delay": float(i)} for i in range(40)]
    ask = {"kind": "forecast", "observed_at": at, "prediction_id": "p", "trip_id": "t", "delay": None}
    function, state = history_state_function(), _State()
    later = _run(function, state, [*arrivals, ask | {"event_ts": at + pd.Timedelta(days=3)}])
    late = _run(function, state, [ask | {"event_ts": at + pd.Timedelta(minutes=35)}])
    assert later["lag_1"][0] == 39 and late["lag_1"][0] == 34 and late["history_count"][0] == 32


def test_buses_that_arrive_together_both_count():
    at = pd.Timestamp("2026-01-05 08:00")
    row = {"observed_at": at, "poll_ts": at, "prediction_rank": 1, "actual_ts": at + pd.Timedelta(minutes=5)}
    first = [row | {"prediction_id": t, "trip_id": t, "actual_delay": d} for t, d in (("a", 3.0), ("b", 7.0))]
    later = at + pd.Timedelta(minutes=10)
    ask = {"observed_at": later, "poll_ts": later, "prediction_rank": 1, "prediction_id": "c", "trip_id": "c", "actual_delay": None, "actual_ts": pd.NaT}
    function, state = scoring_state_function(0.0, [1.0, 10.0], 0.0), _State()
    _run(function, state, first)
    assert _run(function, state, [ask])["prediction"][0] == 7.0 + 10 * 3.0
