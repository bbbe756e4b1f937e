"""DuckDB SQL that restates the event cleaning, shared by the reference SQL of the queries.

``CLEAN_EVENTS_SQL`` is a WITH-clause defining ``events`` (the cleaned arrival
events) over a view named ``arrival_events``; ``MODEL_EVENTS_SQL`` adds
``model_events`` (both times present and -30 <= delay <= 60). Query SQL appends a
final SELECT. The SQL states what the Spark plans compute, independently of them.
"""

from __future__ import annotations

_CLOCK = "'[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})'"


def _seconds(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, {_CLOCK}) THEN "
        f"CAST(regexp_extract({col}, {_CLOCK}, 1) AS INTEGER) * 3600 + "
        f"CAST(regexp_extract({col}, {_CLOCK}, 2) AS INTEGER) * 60 + "
        f"CAST(regexp_extract({col}, {_CLOCK}, 3) AS INTEGER) END"
    )


EVENTS_CTES = f"""
raw_rows AS (SELECT DISTINCT * FROM arrival_events),
bom_free AS (
  SELECT *, trim(regexp_replace(trim(service_date), '^(' || chr(65279) || '|<U\\+FEFF>)+', '')) AS _s
  FROM raw_rows
),
dated AS (
  SELECT *, CASE
    WHEN regexp_full_match(_s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(_s, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(_s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} 00:00:00') THEN CAST(try_strptime(substr(_s, 1, 10), '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(_s, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime(_s, '%m/%d/%Y') AS DATE)
  END AS _d
  FROM bom_free
),
timed AS (
  SELECT
    _d AS service_date,
    CAST(year(_d) AS INTEGER) AS year,
    CAST(month(_d) AS INTEGER) AS month,
    CASE WHEN regexp_full_match(trim(route_id), '[0-9]+') THEN regexp_replace(trim(route_id), '^0+([0-9])', '\\1')
         ELSE trim(route_id) END AS route_id,
    trim(direction_id) AS direction_id,
    trim(half_trip_id) AS half_trip_id,
    trim(stop_id) AS stop_id,
    trim(time_point_id) AS time_point_id,
    CAST(time_point_order AS INTEGER) AS time_point_order,
    trim(point_type) AS point_type,
    trim(standard_type) AS standard_type,
    {_seconds('scheduled')} AS _ss,
    {_seconds('actual')} AS _as,
    CAST(scheduled_headway AS DOUBLE) AS scheduled_headway,
    CAST(headway AS DOUBLE) AS headway
  FROM dated
  WHERE _d IS NOT NULL
),
events AS (
  SELECT
    service_date, year, month, route_id, direction_id, half_trip_id, stop_id, time_point_id, time_point_order,
    point_type, standard_type,
    CAST(service_date AS TIMESTAMP) + to_seconds(_ss) AS scheduled_ts,
    CAST(service_date AS TIMESTAMP) + to_seconds(_as) AS actual_ts,
    CASE WHEN CAST(_as - _ss AS DOUBLE) / 60.0 > 720 THEN CAST(_as - _ss AS DOUBLE) / 60.0 - 1440
         WHEN CAST(_as - _ss AS DOUBLE) / 60.0 < -720 THEN CAST(_as - _ss AS DOUBLE) / 60.0 + 1440
         ELSE CAST(_as - _ss AS DOUBLE) / 60.0 END AS delay_minutes,
    scheduled_headway, headway
  FROM timed
)
"""

CLEAN_EVENTS_SQL = "WITH " + EVENTS_CTES

MODEL_EVENTS_CTES = EVENTS_CTES + """,
model_events AS (
  SELECT * FROM events
  WHERE scheduled_ts IS NOT NULL AND actual_ts IS NOT NULL AND delay_minutes BETWEEN -30 AND 60
)
"""

MODEL_EVENTS_SQL = "WITH " + MODEL_EVENTS_CTES


def with_ctes(*fragments: str) -> str:
    """A WITH clause from CTE fragments (each a comma-separated list of ``name AS (...)``)."""
    return "WITH " + ",\n".join(f.strip().strip(",") for f in fragments) + "\n"

TARGET_LIST_SQL = "('14','15','17','22','23','24','26','28','29','31','33','42','44','45','111')"


def delay_stats_sql(d: str = "delay_minutes") -> str:
    """Select-list of the standard delay summary over column ``d``."""
    cats = {
        "early": f"{d} < -1",
        "on_time": f"{d} >= -1 AND {d} <= 1",
        "minor": f"{d} > 1 AND {d} <= 5",
        "moderate": f"{d} > 5 AND {d} <= 10",
        "major": f"{d} > 10",
    }
    parts = [
        f"CAST(count({d}) AS BIGINT) AS delay_count",
        f"avg({d}) AS mean_delay",
        f"quantile_cont({d}, 0.5) AS median_delay",
        f"stddev_samp({d}) AS std_delay",
        f"min({d}) AS min_delay",
        f"max({d}) AS max_delay",
        f"quantile_cont({d}, 0.25) AS p25_delay",
        f"quantile_cont({d}, 0.75) AS p75_delay",
        f"quantile_cont({d}, 0.9) AS p90_delay",
        f"quantile_cont({d}, 0.95) AS p95_delay",
    ]
    parts += [f"CAST(count_if({c}) AS BIGINT) AS {k}_count" for k, c in cats.items()]
    parts += [f"100.0::DOUBLE * count_if({c}) / count({d}) AS {k}_pct" for k, c in cats.items()]
    parts.append(
        f"100.0::DOUBLE * count_if({cats['early']}) / count({d}) + 100.0::DOUBLE * count_if({cats['on_time']}) / count({d})"
        " AS on_time_performance"
    )
    return ",\n  ".join(parts)
