"""Feature, statistic and baseline jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)``; model events are the cleaned events with both
times and -30 <= delay <= 60. The ``*_SQL`` constants restate the results in
DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import features as feat
from transitlens.operators import history as hist
from transitlens.operators.series import model_events
from transitlens.plans.events_sql import MODEL_EVENTS_CTES, with_ctes
from transitlens.plans.reliability import load_events
from transitlens.tables import shared_output


def load_model_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_events(load_events(spark, data_dir))


def load_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training statistics at all levels, written once per session for the jobs that look them up."""
    stats = hist.history_stats(load_model_events(spark, data_dir))
    return spark.read.parquet(shared_output(spark, data_dir, ["arrival_events"], "history_stats", stats.write.parquet))


_KEYS = "route_id, stop_id, half_trip_id, time_point_order, scheduled_ts"
_W = ("PARTITION BY route_id, stop_id ORDER BY scheduled_ts, half_trip_id, time_point_order, actual_ts NULLS LAST, "
      "scheduled_headway NULLS LAST, headway NULLS LAST")


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-period delay mean and spread at eight key levels plus global figures."""
    return hist.history_stats(load_model_events(spark, data_dir))


def _level_sql(name: str, keys: tuple[str, ...]) -> str:
    cols = []
    for c in hist.KEY_COLUMNS:
        if c in keys:
            cols.append(f"{'coalesce(time_point_order, -1)' if c == 'time_point_order' else c} AS {c}")
        else:
            t = "INTEGER" if c in ("hour", "time_point_order") else "VARCHAR"
            cols.append(f"CAST(NULL AS {t}) AS {c}")
    group = ", ".join("coalesce(time_point_order, -1)" if k == "time_point_order" else k for k in keys)
    glob = name == "global"
    std = "coalesce(stddev_samp(delay_minutes), 0.0)"
    if glob:
        std = f"CASE WHEN {std} = 0 THEN 1.0 ELSE {std} END"
    return (
        f"SELECT '{name}' AS level, {', '.join(cols)}, CAST(count(*) AS BIGINT) AS row_count, "
        f"avg(delay_minutes) AS mean_delay, {std} AS std_delay, "
        + ("quantile_cont(scheduled_headway, 0.5)" if glob else "CAST(NULL AS DOUBLE)") + " AS median_headway, "
        + ("CAST(max(time_point_order) AS INTEGER)" if glob else "CAST(NULL AS INTEGER)") + " AS max_stop_order "
        f"FROM train" + (f" GROUP BY {group}" if keys else "")
    )


_TRAIN_CTES = """
train AS (
  SELECT route_id, stop_id, direction_id, CAST(hour(scheduled_ts) AS INTEGER) AS hour, time_point_order,
    delay_minutes, scheduled_headway, scheduled_ts, service_date
  FROM model_events WHERE year(service_date) BETWEEN 2020 AND 2024
)
"""

STATS_CTES = "stats AS (" + " UNION ALL ".join(_level_sql(n, k) for n, k in hist.LEVELS.items()) + ")"

HISTORY_STATS_SQL = with_ctes(MODEL_EVENTS_CTES, _TRAIN_CTES, STATS_CTES) + "SELECT * FROM stats"


def _lookup_sql(order: tuple[str, ...]) -> tuple[str, str, str]:
    joins, values, sources = [], [], []
    for lvl in order:
        keys = hist.LEVELS[lvl]
        alias = f"s_{lvl}"
        cond = " AND ".join(f"h.{k} = {alias}.{k}" for k in keys) or "true"
        joins.append(f"LEFT JOIN (SELECT * FROM stats WHERE level = '{lvl}') {alias} ON {cond}")
        values.append(f"{alias}.mean_delay")
        sources.append(f"WHEN {alias}.mean_delay IS NOT NULL THEN '{lvl}'")
    return " ".join(joins), "coalesce(" + ", ".join(values) + ")", "CASE " + " ".join(sources) + " END"


_HOLD_CTES = """
hold AS (
  SELECT route_id, stop_id, half_trip_id, time_point_order, scheduled_ts, direction_id,
    CAST(hour(scheduled_ts) AS INTEGER) AS hour, delay_minutes
  FROM model_events WHERE year(service_date) IN (2025, 2026)
)
"""


def historical_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical-mean forecast of each holdout event from the most specific training statistic."""
    return hist.historical_baseline(load_model_events(spark, data_dir), stats=load_history_stats(spark, data_dir))


_j, _v, _s = _lookup_sql(hist.BASELINE_ORDER)
HISTORICAL_BASELINE_SQL = with_ctes(MODEL_EVENTS_CTES, _TRAIN_CTES, STATS_CTES, _HOLD_CTES) + f"""
SELECT h.route_id, h.stop_id, h.half_trip_id, h.time_point_order, h.scheduled_ts, h.delay_minutes AS actual_delay,
  {_v} AS baseline, {_s} AS baseline_source
FROM hold h {_j}
"""

_jf, _vf, _ = _lookup_sql(hist.FALLBACK_MODEL_ORDER)
BASELINE_CTES = f"""
med AS (SELECT quantile_cont(delay_minutes, 0.5) AS m FROM train),
baseline AS (
  SELECT h.route_id, h.stop_id, h.half_trip_id, h.time_point_order, h.scheduled_ts, h.delay_minutes AS actual_delay,
    coalesce({_vf}, (SELECT m FROM med)) AS fallback_prediction, (SELECT m FROM med) AS median_prediction
  FROM hold h {_jf}
)
"""


def _baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline predictions, written once per session: metrics and error slices all read them."""
    found = hist.baseline_predictions(load_model_events(spark, data_dir), stats=load_history_stats(spark, data_dir))
    return spark.read.parquet(shared_output(spark, data_dir, ["arrival_events"], "baselines", found.write.parquet))


def baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback historical-mean and constant-median delay predictions for holdout events."""
    return _baselines(spark, data_dir)


_BASE = (MODEL_EVENTS_CTES, _TRAIN_CTES, STATS_CTES, _HOLD_CTES, BASELINE_CTES)
BASELINE_MODELS_SQL = with_ctes(*_BASE) + "SELECT * FROM baseline"


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE, R^2 and MAPE of the baseline predictions on holdout events."""
    return hist.regression_metrics(hist.models_long(_baselines(spark, data_dir)))


_LONG_CTES = """
scored AS (
  SELECT 'fallback' AS model, fallback_prediction AS prediction, actual_delay AS actual FROM baseline
  UNION ALL SELECT 'median', median_prediction, actual_delay FROM baseline
)
"""

REGRESSION_METRICS_SQL = with_ctes(*_BASE, _LONG_CTES) + """
SELECT model, CAST(count(*) AS BIGINT) AS row_count, avg(abs(prediction - actual)) AS mae,
  avg((prediction - actual) * (prediction - actual)) AS mse, sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
  CASE WHEN var_pop(actual) * count(*) > 0
       THEN 1 - sum((prediction - actual) * (prediction - actual)) / (var_pop(actual) * count(*)) END AS r2,
  avg(abs(prediction - actual) / abs(actual) * 100.0) FILTER (WHERE actual <> 0) AS mape
FROM scored GROUP BY model
"""


def early_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the baseline predictions detect early buses."""
    return hist.early_metrics(hist.models_long(_baselines(spark, data_dir)))


EARLY_METRICS_SQL = with_ctes(*_BASE, _LONG_CTES) + """,
c AS (
  SELECT model, count_if(actual < 0 AND prediction < 0) AS tp, count_if(prediction < 0) AS pp,
    count_if(actual < 0) AS p, count(*) AS n, avg(abs(prediction - actual)) FILTER (WHERE actual < 0) AS early_mae
  FROM scored GROUP BY model
),
pr AS (
  SELECT *, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision, CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS recall
  FROM c
)
SELECT model, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
  early_mae, p / n AS early_share, pp / n AS negative_rate
FROM pr
"""


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the fallback baseline by route, stop, hour and delay bucket."""
    return hist.error_slices(_baselines(spark, data_dir))


ERROR_SLICES_SQL = with_ctes(*_BASE) + """,
e AS (
  SELECT route_id, stop_id, CAST(CAST(hour(scheduled_ts) AS INTEGER) AS VARCHAR) AS hour,
    CASE WHEN actual_delay <= -1 THEN 'very_early' WHEN actual_delay <= 1 THEN 'on_time' WHEN actual_delay <= 5 THEN 'late'
         WHEN actual_delay <= 15 THEN 'very_late' ELSE 'extreme' END AS bucket,
    abs(fallback_prediction - actual_delay) AS err
  FROM baseline
),
r AS (SELECT 'route' AS slice, route_id AS value, CAST(count(*) AS BIGINT) AS row_count, avg(err) AS mae
      FROM e GROUP BY route_id ORDER BY mae DESC, value LIMIT 10),
s AS (SELECT 'stop' AS slice, stop_id AS value, CAST(count(*) AS BIGINT) AS row_count, avg(err) AS mae
      FROM e GROUP BY stop_id ORDER BY mae DESC, value LIMIT 10)
SELECT * FROM r UNION ALL SELECT * FROM s
UNION ALL SELECT 'hour', hour, CAST(count(*) AS BIGINT), avg(err) FROM e GROUP BY hour
UNION ALL SELECT 'bucket', bucket, CAST(count(*) AS BIGINT), avg(err) FROM e GROUP BY bucket
"""


# ---------------------------------------------------------------- series features

def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous delays of the same route and stop."""
    return feat.lag_features(load_model_events(spark, data_dir))


LAG_FEATURES_SQL = with_ctes(MODEL_EVENTS_CTES) + f""",
l AS (
  SELECT {_KEYS},
    coalesce(lag(delay_minutes, 1) OVER ({_W}), 0.0) AS lag_1, coalesce(lag(delay_minutes, 2) OVER ({_W}), 0.0) AS lag_2,
    coalesce(lag(delay_minutes, 3) OVER ({_W}), 0.0) AS lag_3, coalesce(lag(delay_minutes, 4) OVER ({_W}), 0.0) AS lag_4,
    coalesce(lag(delay_minutes, 5) OVER ({_W}), 0.0) AS lag_5
  FROM model_events
)
SELECT *, lag_1 - lag_2 AS diff_1, lag_1 - lag_3 AS diff_2 FROM l
"""


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and range of the previous 5, 10 and 20 delays."""
    return feat.rolling_features(load_model_events(spark, data_dir))


def _rolling_sql() -> str:
    cols = []
    for n in (5, 10, 20):
        fr = f"({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        cols += [f"coalesce(avg(delay_minutes) OVER {fr}, 0.0) AS roll_mean_{n}",
                 f"coalesce(stddev_samp(delay_minutes) OVER {fr}, 0.0) AS roll_std_{n}",
                 f"coalesce(min(delay_minutes) OVER {fr}, 0.0) AS roll_min_{n}",
                 f"coalesce(max(delay_minutes) OVER {fr}, 0.0) AS roll_max_{n}"]
    return with_ctes(MODEL_EVENTS_CTES) + f"SELECT {_KEYS}, " + ", ".join(cols) + " FROM model_events"


ROLLING_FEATURES_SQL = _rolling_sql()


def shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness, kurtosis, trend and roughness of the previous ten delays."""
    return feat.shape_features(load_model_events(spark, data_dir))


def spectral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest frequencies of the previous ten delays."""
    return feat.spectral_features(load_model_events(spark, data_dir))


def wavelet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of two-level db4 wavelet coefficients of the previous ten delays."""
    return feat.wavelet_features(load_model_events(spark, data_dir))


def headway_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the previous bus's actual gap departed from its scheduled headway."""
    return feat.headway_history(load_model_events(spark, data_dir))


HEADWAY_HISTORY_SQL = with_ctes(MODEL_EVENTS_CTES) + f"""
SELECT {_KEYS},
  coalesce(CAST(date_diff('second', lag(actual_ts, 2) OVER ({_W}), lag(actual_ts, 1) OVER ({_W})) AS DOUBLE) / 60.0
           - lag(scheduled_headway, 1) OVER ({_W}), 0.0) AS prev_headway_dev
FROM model_events
"""


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays at earlier stops of the same trip, filled with the training mean."""
    return feat.trip_history(load_model_events(spark, data_dir))


_TW = "PARTITION BY service_date, half_trip_id ORDER BY scheduled_ts, time_point_order, stop_id"
TRIP_HISTORY_SQL = with_ctes(MODEL_EVENTS_CTES) + f""",
g AS (SELECT avg(delay_minutes) AS g FROM model_events WHERE year(service_date) BETWEEN 2020 AND 2024)
SELECT {_KEYS},
  coalesce(lag(delay_minutes, 1) OVER ({_TW}), (SELECT g FROM g)) AS trip_lag_1,
  coalesce(lag(delay_minutes, 2) OVER ({_TW}), (SELECT g FROM g)) AS trip_lag_2,
  coalesce(lag(delay_minutes, 3) OVER ({_TW}), (SELECT g FROM g)) AS trip_lag_3,
  coalesce(avg(delay_minutes) OVER ({_TW} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), (SELECT g FROM g)) AS trip_mean_5,
  coalesce(stddev_samp(delay_minutes) OVER ({_TW} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0.0) AS trip_std_5,
  coalesce(max(delay_minutes) OVER ({_TW} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), (SELECT g FROM g)) AS trip_max_5
FROM model_events
"""


def recent_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last twelve valid delays per route and stop, oldest first."""
    return feat.recent_delays(load_model_events(spark, data_dir), n=12)


RECENT_DELAYS_SQL = with_ctes(MODEL_EVENTS_CTES) + f""",
r AS (SELECT route_id, stop_id, delay_minutes,
        row_number() OVER (PARTITION BY route_id, stop_id ORDER BY scheduled_ts DESC NULLS FIRST,
          half_trip_id DESC NULLS FIRST, time_point_order DESC NULLS FIRST, actual_ts DESC NULLS FIRST,
          scheduled_headway DESC NULLS FIRST, headway DESC NULLS FIRST) AS rn,
        count(*) OVER (PARTITION BY route_id, stop_id) AS n
      FROM model_events)
SELECT route_id, stop_id, list(delay_minutes ORDER BY rn DESC) AS recent, CAST(max(n) AS BIGINT) AS row_count
FROM r WHERE rn <= 12 GROUP BY route_id, stop_id
"""


def sequence_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding windows of 24 past delays with the next one per series, split 70/15/15 in order."""
    return feat.sequence_examples(load_model_events(spark, data_dir), seq=24, horizon=1)


SEQUENCE_EXAMPLES_SQL = with_ctes(MODEL_EVENTS_CTES) + f""",
p AS (
  SELECT route_id, stop_id, scheduled_ts, delay_minutes,
    row_number() OVER ({_W}) - 1 AS pos, count(*) OVER (PARTITION BY route_id, stop_id) AS n,
    list(delay_minutes) OVER ({_W} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS past
  FROM model_events
)
SELECT route_id, stop_id, CAST(pos - 24 AS INTEGER) AS example_index, scheduled_ts AS end_ts, past,
  [delay_minutes] AS future,
  CASE WHEN pos - 24 < floor(0.7 * (n - 24)) THEN 'train' WHEN pos - 24 < floor(0.85 * (n - 24)) THEN 'validation'
       ELSE 'test' END AS split
FROM p WHERE pos >= 24
"""


# ---------------------------------------------------------------- per-event fields

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, rush-hour and day-period fields from the scheduled time."""
    return feat.calendar_features(load_model_events(spark, data_dir))


CALENDAR_FEATURES_SQL = with_ctes(MODEL_EVENTS_CTES) + f"""
SELECT {_KEYS}, CAST(year(scheduled_ts) AS INTEGER) AS year, CAST(month(scheduled_ts) AS INTEGER) AS month,
  CAST(day(scheduled_ts) AS INTEGER) AS day, CAST(weekofyear(scheduled_ts) AS INTEGER) AS iso_week,
  CAST(isodow(scheduled_ts) - 1 AS INTEGER) AS weekday, CAST(hour(scheduled_ts) AS INTEGER) AS hour,
  CAST(minute(scheduled_ts) AS INTEGER) AS minute, isodow(scheduled_ts) - 1 >= 5 AS is_weekend,
  hour(scheduled_ts) BETWEEN 7 AND 9 OR hour(scheduled_ts) BETWEEN 16 AND 19 AS is_rush,
  CASE WHEN hour(scheduled_ts) <= 6 THEN 'night' WHEN hour(scheduled_ts) <= 9 THEN 'am_peak'
       WHEN hour(scheduled_ts) <= 15 THEN 'midday' WHEN hour(scheduled_ts) <= 19 THEN 'pm_peak'
       WHEN hour(scheduled_ts) <= 22 THEN 'evening' ELSE 'night' END AS day_period
FROM model_events
"""


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine encodings of time of day, week and year."""
    return feat.cyclical_features(load_model_events(spark, data_dir))


def _cyc(expr: str, p: int, name: str) -> str:
    return f"sin(2 * pi() * ({expr}) / {p}) AS {name}_sin, cos(2 * pi() * ({expr}) / {p}) AS {name}_cos"


CYCLICAL_FEATURES_SQL = with_ctes(MODEL_EVENTS_CTES) + f"""
SELECT {_KEYS}, {_cyc('hour(scheduled_ts)', 24, 'hour')},
  {_cyc('hour(scheduled_ts) * 60 + minute(scheduled_ts)', 1440, 'minute_of_day')},
  {_cyc('isodow(scheduled_ts) - 1', 7, 'weekday')}, {_cyc('dayofyear(scheduled_ts)', 366, 'day_of_year')},
  {_cyc('month(scheduled_ts)', 12, 'month')},
  CAST(hour(scheduled_ts) * 60 + minute(scheduled_ts) AS INTEGER) AS minute_of_day
FROM model_events
"""


def stop_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headway and position-along-route features with training-median filling."""
    return feat.stop_context_features(load_model_events(spark, data_dir))


STOP_CONTEXT_FEATURES_SQL = with_ctes(MODEL_EVENTS_CTES, _TRAIN_CTES) + f""",
gl AS (SELECT quantile_cont(scheduled_headway, 0.5) AS med_h, max(time_point_order) AS gmax FROM train),
rm AS (SELECT route_id, max(time_point_order) AS rmax FROM train GROUP BY route_id),
e AS (
  SELECT m.*, coalesce(scheduled_headway, (SELECT med_h FROM gl)) AS hf, coalesce(rm.rmax, (SELECT gmax FROM gl)) AS top
  FROM model_events m LEFT JOIN rm ON m.route_id = rm.route_id
)
SELECT {_KEYS}, scheduled_headway IS NULL AS headway_missing, hf AS headway_filled, ln(1 + greatest(hf, 0.0)) AS log_headway,
  CASE WHEN time_point_order IS NULL OR top IS NULL OR top = 0 THEN 0.0
       ELSE least(1.0, greatest(0.0, time_point_order / top)) END AS stop_fraction,
  direction_id IN ('Outbound', '0') AS is_outbound,
  CAST(CASE point_type WHEN 'Startpoint' THEN 0 WHEN 'Midpoint' THEN 1 WHEN 'Endpoint' THEN 2 ELSE 1 END AS INTEGER)
    AS point_code
FROM e
"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (2020-2023), validation (2024) or test (2025-2026) by service year."""
    return feat.temporal_split(load_model_events(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, repeatable 10% sample of the cleaned events."""
    return feat.sample_rows(load_events(spark, data_dir), fraction=0.1, seed=42)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes for route, stop and direction in sorted order, with Unknown."""
    return feat.encode_categories(load_model_events(spark, data_dir))


ENCODE_CATEGORIES_SQL = with_ctes(MODEL_EVENTS_CTES, _TRAIN_CTES) + """,
v AS (
  SELECT DISTINCT 'route_id' AS field, route_id AS value FROM train WHERE route_id IS NOT NULL
  UNION SELECT DISTINCT 'stop_id', stop_id FROM train WHERE stop_id IS NOT NULL
  UNION SELECT DISTINCT 'direction_id', direction_id FROM train WHERE direction_id IS NOT NULL
  UNION SELECT 'route_id', 'Unknown' UNION SELECT 'stop_id', 'Unknown' UNION SELECT 'direction_id', 'Unknown'
)
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS INTEGER) AS code FROM v
"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population spread of delay, scheduled headway and stop order."""
    return feat.standardize(load_model_events(spark, data_dir))


STANDARDIZE_SQL = with_ctes(MODEL_EVENTS_CTES, _TRAIN_CTES) + """,
s AS (
  SELECT 'delay_minutes' AS feature, avg(delay_minutes) AS mean, stddev_pop(delay_minutes) AS std FROM train
  UNION ALL SELECT 'scheduled_headway', avg(scheduled_headway), stddev_pop(scheduled_headway) FROM train
  UNION ALL SELECT 'time_point_order', avg(time_point_order), stddev_pop(time_point_order) FROM train
)
SELECT feature, mean, CASE WHEN std IS NULL OR std = 0 THEN 1.0 ELSE std END AS std FROM s
"""
