"""Stateful live streams: per route-stop delay history for live forecasts, and scoring from that state.

Both streams key their state by (route_id, stop_id) with
``applyInPandasWithState``: Spark shuffles rows by key and calls the function once
per key and micro-batch with only that key's new rows, so state stays small (at
most ``depth`` delays per key plus rows inside the lateness allowance) and the
work spreads over all route-stops. State is checkpointed with the stream, so a
restarted query continues from the last committed batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DEPTH = 32

HISTORY_OUTPUT = (
    "route_id string, stop_id string, observed_at timestamp, prediction_id string, trip_id string, "
    "event_ts timestamp_ntz, history_count int, lag_1 double, lag_2 double, lag_3 double, lag_4 double, "
    "lag_5 double, roll_mean_5 double, roll_std_5 double, roll_mean_10 double, roll_std_10 double, "
    "roll_mean_32 double, roll_std_32 double"
)
HISTORY_STATE = "times array<long>, delays array<double>, seen long"

# How long after the newest forecast of its route and stop an older one may land and still find its history.
LATENESS_MINUTES = 60 * 24 * 30

SCORING_OUTPUT = (
    "route_id string, stop_id string, observed_at timestamp, prediction_id string, trip_id string, "
    "history_count int, prediction double, actual_delay double, state_update string"
)
SCORING_STATE = "delays array<double>, due array<long>, trips array<string>, waiting array<double>"


def history_figures(recent: Sequence[float], lags: int = 5, windows: Sequence[int] = (5, 10, 32)) -> dict:
    """Lags (most recent first) and rolling mean / sample std of the last delays; NaN where undefined."""
    out = {}
    for k in range(1, lags + 1):
        out[f"lag_{k}"] = float(recent[-k]) if len(recent) >= k else math.nan
    for n in windows:
        tail = np.asarray(recent[-n:], dtype=float)
        out[f"roll_mean_{n}"] = float(tail.mean()) if tail.size else math.nan
        out[f"roll_std_{n}"] = float(tail.std(ddof=1)) if tail.size > 1 else math.nan
    return out


def _micros(ts: pd.Series) -> np.ndarray:
    return ts.astype("datetime64[us]").astype("int64").to_numpy()


def history_state_function(depth: int = DEPTH, lateness_minutes: int = LATENESS_MINUTES):
    """The state function of the history stream.

    Input rows: ``kind`` = arrival (``event_ts`` = actual time, ``delay``) or
    forecast (``event_ts`` = local poll time). Each forecast gets figures of the
    last ``depth`` arrivals strictly before its time, arrivals of the same batch
    included. Of the arrivals older than the latest forecast time seen minus
    ``lateness_minutes`` only the last ``depth`` are kept; newer ones stay because
    a forecast landing late may still need them.
    """
    cols = ["route_id", "stop_id", "observed_at", "prediction_id", "trip_id", "event_ts", "history_count",
            "lag_1", "lag_2", "lag_3", "lag_4", "lag_5", "roll_mean_5", "roll_std_5", "roll_mean_10",
            "roll_std_10", "roll_mean_32", "roll_std_32"]

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times, delays, seen = ([], [], None)
        if state.exists:
            times, delays, seen = list(state.get[0]), list(state.get[1]), state.get[2]
        new = pd.concat(list(batches), ignore_index=True)
        arr = new[new["kind"] == "arrival"]
        if len(arr):
            times += _micros(arr["event_ts"]).tolist()
            delays += arr["delay"].astype(float).tolist()
        order = np.argsort(np.asarray(times, dtype=np.int64), kind="stable")
        t_sorted = np.asarray(times, dtype=np.int64)[order]
        d_sorted = np.asarray(delays, dtype=float)[order]
        fc = new[new["kind"] == "forecast"]
        rows = []
        if len(fc):
            ft = _micros(fc["event_ts"])
            for i, rec in enumerate(fc.itertuples(index=False)):
                cut = int(np.searchsorted(t_sorted, ft[i], side="left"))
                recent = d_sorted[max(0, cut - depth):cut]
                row = {"route_id": key[0], "stop_id": key[1], "observed_at": rec.observed_at,
                       "prediction_id": rec.prediction_id, "trip_id": rec.trip_id, "event_ts": rec.event_ts,
                       "history_count": int(len(recent))}
                row.update(history_figures(recent.tolist()))
                rows.append(row)
        if len(fc):
            latest = int(ft.max())
            seen = latest if seen is None else max(seen, latest)
        horizon = (seen if seen is not None else np.iinfo(np.int64).min // 2) - lateness_minutes * 60_000_000
        old = t_sorted < horizon
        n_old = int(old.sum())
        keep_from = max(0, n_old - depth)
        state.update((t_sorted[keep_from:].tolist(), d_sorted[keep_from:].tolist(), seen))
        if rows:
            yield pd.DataFrame(rows, columns=cols)

    return run


def history_stream(timeline: DataFrame, depth: int = DEPTH, lateness_minutes: int = LATENESS_MINUTES) -> DataFrame:
    """Per-forecast delay history from a streaming timeline of arrivals and forecasts (see the state function)."""
    return timeline.groupBy("route_id", "stop_id").applyInPandasWithState(
        history_state_function(depth, lateness_minutes), HISTORY_OUTPUT, HISTORY_STATE, "append",
        GroupStateTimeout.NoTimeout)


def scoring_state_function(intercept: float, weights: Sequence[float], fill: float, depth: int = DEPTH):
    """The state function of the scoring stream.

    For each forecast, in poll order then rank: the prediction is a linear model
    of the last five values in state (missing lags take ``fill``). A recorded delay
    (``observation``) waits until a poll is taken after the bus came (``actual_ts`` before
    ``poll_ts``) and only then enters the state, once however many polls forecast it; a poll
    after the bus came teaches nothing new. Without a recorded delay the prediction enters at once. The last ``depth`` values are kept.
    """
    w = np.asarray(list(weights), dtype=float)
    cols = ["route_id", "stop_id", "observed_at", "prediction_id", "trip_id", "history_count", "prediction",
            "actual_delay", "state_update"]

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        values, waiting = [], {}
        if state.exists:
            values, waiting = list(state.get[0]), dict(zip(zip(state.get[1], state.get[2]), state.get[3]))
        new = pd.concat(list(batches), ignore_index=True).sort_values(
            ["observed_at", "prediction_rank", "prediction_id"], kind="stable")
        polled, came = _micros(new["poll_ts"]), _micros(new["actual_ts"])
        rows = []
        for i, rec in enumerate(new.itertuples(index=False)):
            for due in sorted(bus for bus in waiting if bus[0] < polled[i]):
                values.append(waiting.pop(due))
            values = values[-depth:]
            lags = [values[-k] if len(values) >= k else fill for k in range(1, len(w) + 1)]
            pred = float(intercept + float(np.dot(w, lags)))
            observed = not pd.isna(rec.actual_delay)
            rows.append({"route_id": key[0], "stop_id": key[1], "observed_at": rec.observed_at,
                         "prediction_id": rec.prediction_id, "trip_id": rec.trip_id,
                         "history_count": len(values), "prediction": pred,
                         "actual_delay": float(rec.actual_delay) if observed else None,
                         "state_update": "observation" if observed else "prediction"})
            if not observed:
                values.append(pred)
            elif came[i] >= polled[i]:
                waiting[int(came[i]), rec.trip_id] = float(rec.actual_delay)
        state.update((values[-depth:], [bus[0] for bus in waiting], [bus[1] for bus in waiting], list(waiting.values())))
        if rows:
            yield pd.DataFrame(rows, columns=cols)

    return run


def scoring_stream(forecasts: DataFrame, intercept: float, weights: Sequence[float], fill: float,
                   depth: int = DEPTH) -> DataFrame:
    """Scores of a streaming table of forecasts with their recorded delay (null when none)."""
    return forecasts.groupBy("route_id", "stop_id").applyInPandasWithState(
        scoring_state_function(intercept, weights, fill, depth), SCORING_OUTPUT, SCORING_STATE, "append",
        GroupStateTimeout.NoTimeout)
