"""Reliability jobs over a folder of landed tables: delay, wait, travel-time and service questions.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir``
and returns a lazy DataFrame. The ``*_SQL`` constants restate each result in DuckDB
SQL over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import reliability as rel
from transitlens.operators import service as svc
from transitlens.operators import travel
from transitlens.operators.catalog import route_id_aliases as _route_id_aliases
from transitlens.operators.catalog import route_stop_catalog as _route_stop_catalog
from transitlens.plans.events_sql import CLEAN_EVENTS_SQL, EVENTS_CTES, delay_stats_sql, with_ctes
from transitlens.plans.events_sql import TARGET_LIST_SQL as _TARGETS_SQL
from transitlens.session import work_path
from transitlens.sources import arrivals
from transitlens.tables import read_table, shared_output


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned arrival events of a data folder, read from their ingested table.

    The first call in a session ingests the landed export once (see
    :func:`arrivals.ingest_arrival_events`) into a fresh folder under the shared
    checkpoint folder; later calls read that Parquet table, partitioned by service
    year and month, so year filters prune files and lineage stays short. A changed
    export (size or modification time) is ingested again.
    """
    raw = read_table(spark, data_dir, "arrival_events")
    out = shared_output(spark, data_dir, ["arrival_events"], "arrival_events",
                        lambda path: arrivals.ingest_arrival_events(raw, path))
    return arrivals.read_events_table(spark, out)


def load_service_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service scores of all routes, written once per session for the jobs that compare them."""
    events = load_events(spark, data_dir)
    return spark.read.parquet(shared_output(spark, data_dir, ["arrival_events"], "service_scores",
                                            svc.service_scores(events).write.parquet))


# ---------------------------------------------------------------- ingest and quality

def ingest_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned events as Parquet partitioned by year and month, and read the table back."""
    out = work_path(spark, "arrival_events")
    counts = arrivals.ingest_arrival_events(read_table(spark, data_dir, "arrival_events"), out)
    spark.sparkContext.setJobDescription(f"ingest_arrival_events {counts}")
    return arrivals.read_events_table(spark, out)


INGEST_ARRIVAL_EVENTS_SQL = CLEAN_EVENTS_SQL + "SELECT * FROM events"


def event_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and repeated rows of the raw arrival export, one row per column."""
    return arrivals.event_null_report(read_table(spark, data_dir, "arrival_events"))


_RAW_TYPES = {"time_point_order": "int", "scheduled_headway": "double", "headway": "double"}
EVENT_NULL_REPORT_SQL = (
    "WITH t AS (SELECT count(*) AS n FROM arrival_events), "
    "u AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM arrival_events)) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, "
        + (
            "CAST(0 AS BIGINT)" if c in _RAW_TYPES else f"CAST(count_if(trim({c}) = '') AS BIGINT)"
        )
        + " AS blank_count, CAST((SELECT n FROM t) AS BIGINT) AS total_rows, "
        "CAST((SELECT n FROM t) - (SELECT n FROM u) AS BIGINT) AS duplicate_rows FROM arrival_events"
        for c in arrivals.RAW_COLUMNS
    )
)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed export files and their estimated megabytes per year and in total (year null)."""
    return arrivals.file_inventory(read_table(spark, data_dir, "arrival_events"))


def route_id_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw route id of the events and the live feed mapped to its canonical route id."""
    return _route_id_aliases(
        read_table(spark, data_dir, "arrival_events"),
        read_table(spark, data_dir, "live_feed"),
        read_table(spark, data_dir, "transit_routes"),
    )


ROUTE_ID_ALIASES_SQL = """
WITH raw_ids AS (
  SELECT DISTINCT trim(route_id) AS raw_route_id FROM arrival_events WHERE route_id IS NOT NULL
  UNION SELECT DISTINCT trim(route_id) FROM live_feed WHERE route_id IS NOT NULL
),
known AS (SELECT DISTINCT trim(route_id) AS route_id FROM transit_routes WHERE route_id IS NOT NULL),
resolved AS (
  SELECT raw_route_id,
    CASE WHEN raw_route_id IN (SELECT route_id FROM known) THEN raw_route_id
         WHEN regexp_full_match(raw_route_id, '[0-9]+')
              AND regexp_replace(raw_route_id, '^0+([0-9])', '\\1') IN (SELECT route_id FROM known)
         THEN regexp_replace(raw_route_id, '^0+([0-9])', '\\1') END AS canonical_route_id
  FROM raw_ids
)
SELECT raw_route_id, canonical_route_id, canonical_route_id IS NOT NULL AS matched FROM resolved
"""


# ---------------------------------------------------------------- delay statistics

def delays_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which routes run latest, and are they the priority routes?"""
    return rel.delays_by_route(load_events(spark, data_dir))


DELAYS_BY_ROUTE_SQL = CLEAN_EVENTS_SQL + f"""
SELECT route_id, route_id IN {_TARGETS_SQL} AS is_target_route,
  {delay_stats_sql()}
FROM events WHERE delay_minutes IS NOT NULL AND route_id IS NOT NULL GROUP BY route_id
"""


def delays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay statistics by hour of the actual arrival."""
    return rel.delays_by_hour(load_events(spark, data_dir))


DELAYS_BY_HOUR_SQL = CLEAN_EVENTS_SQL + f"""
SELECT CAST(hour(actual_ts) AS INTEGER) AS hour,
  {delay_stats_sql()}
FROM events WHERE delay_minutes IS NOT NULL AND actual_ts IS NOT NULL GROUP BY 1
"""


def delays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay statistics by weekday of the service date."""
    return rel.delays_by_weekday(load_events(spark, data_dir))


DELAYS_BY_WEEKDAY_SQL = CLEAN_EVENTS_SQL + f"""
SELECT CAST(isodow(service_date) - 1 AS INTEGER) AS weekday, dayname(service_date) AS day_name,
  {delay_stats_sql()}
FROM events WHERE delay_minutes IS NOT NULL GROUP BY 1, 2
"""


def delays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay statistics per calendar month of service."""
    return rel.delays_by_month(load_events(spark, data_dir))


DELAYS_BY_MONTH_SQL = CLEAN_EVENTS_SQL + f"""
SELECT strftime(service_date, '%Y-%m') AS year_month,
  {delay_stats_sql()}
FROM events WHERE delay_minutes IS NOT NULL GROUP BY 1
"""


def target_vs_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay metrics of target routes against the other routes."""
    return rel.target_vs_other(load_events(spark, data_dir))


def _cohort_metric_sql() -> str:
    metrics = {
        "mean_delay": "avg(d)",
        "median_delay": "quantile_cont(d, 0.5)",
        "std_delay": "stddev_samp(d)",
        "p90_delay": "quantile_cont(d, 0.9)",
        "p95_delay": "quantile_cont(d, 0.95)",
        "on_time_performance": "100.0::DOUBLE * count_if(d <= 1) / count(d)",
        "late_pct": "100.0::DOUBLE * count_if(d > 5) / count(d)",
        "delay_count": "CAST(count(d) AS DOUBLE)",
    }
    rows = " UNION ALL ".join(
        f"SELECT '{m}' AS metric, (SELECT {e} FROM c WHERE t) AS target, (SELECT {e} FROM c WHERE NOT t) AS other"
        for m, e in metrics.items()
    )
    return (
        CLEAN_EVENTS_SQL
        + f", c AS (SELECT route_id IN {_TARGETS_SQL} AS t, delay_minutes AS d FROM events WHERE delay_minutes IS NOT NULL),"
        + f" m AS ({rows})"
        + " SELECT metric, CAST(target AS DOUBLE) AS target, CAST(other AS DOUBLE) AS other, target - other AS difference,"
        " CASE WHEN other IS NULL OR other = 0 THEN NULL ELSE 100.0::DOUBLE * (target - other) / other END AS pct_gap FROM m"
    )


TARGET_VS_OTHER_SQL = _cohort_metric_sql()


def delay_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per delay category under the four named bucketing schemes."""
    return rel.delay_categories(load_events(spark, data_dir))


DELAY_CATEGORIES_SQL = CLEAN_EVENTS_SQL + """,
cats AS (
  SELECT 'analysis' AS scheme, CASE WHEN delay_minutes IS NULL THEN 'unknown' WHEN delay_minutes < -1 THEN 'early'
    WHEN delay_minutes <= 1 THEN 'on_time' WHEN delay_minutes <= 5 THEN 'minor' WHEN delay_minutes <= 10 THEN 'moderate'
    ELSE 'major' END AS category FROM events
  UNION ALL
  SELECT 'preprocess', CASE WHEN delay_minutes <= 1 THEN 'early' WHEN delay_minutes <= 5 THEN 'on_time'
    WHEN delay_minutes <= 10 THEN 'minor' WHEN delay_minutes <= 15 THEN 'moderate' ELSE 'major' END
  FROM events WHERE delay_minutes IS NOT NULL
  UNION ALL
  SELECT 'evaluation', CASE WHEN delay_minutes <= -1 THEN 'very_early' WHEN delay_minutes <= 1 THEN 'on_time'
    WHEN delay_minutes <= 5 THEN 'late' WHEN delay_minutes <= 15 THEN 'very_late' ELSE 'extreme' END
  FROM events WHERE delay_minutes IS NOT NULL
  UNION ALL
  SELECT 'report', CASE WHEN delay_minutes < -2 THEN 'early' WHEN delay_minutes <= 5 THEN 'on_time'
    WHEN delay_minutes <= 10 THEN 'late' WHEN delay_minutes <= 15 THEN 'very_late' ELSE 'extreme' END
  FROM events WHERE delay_minutes IS NOT NULL
)
SELECT scheme, category, CAST(count(*) AS BIGINT) AS event_count,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY scheme) AS share
FROM cats GROUP BY scheme, category
"""


def wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated passenger wait per route and overall."""
    return rel.wait_times(load_events(spark, data_dir))


WAIT_TIMES_SQL = CLEAN_EVENTS_SQL + """,
w AS (
  SELECT route_id, delay_minutes AS d, headway / 2.0 + greatest(delay_minutes, 0.0) AS wait
  FROM events WHERE delay_minutes IS NOT NULL AND route_id IS NOT NULL AND headway > 0 AND headway < 120
)
SELECT route_id, CAST(count(wait) AS BIGINT) AS wait_count, avg(wait) AS mean_wait,
  quantile_cont(wait, 0.5) AS median_wait, stddev_pop(wait) AS std_wait,
  CAST(count(wait) FILTER (WHERE d <= 1) AS BIGINT) AS on_time_count,
  avg(wait) FILTER (WHERE d <= 1) AS on_time_mean_wait,
  quantile_cont(wait, 0.5) FILTER (WHERE d <= 1) AS on_time_median_wait,
  CAST(count(wait) FILTER (WHERE d > 1) AS BIGINT) AS delayed_count,
  avg(wait) FILTER (WHERE d > 1) AS delayed_mean_wait,
  quantile_cont(wait, 0.5) FILTER (WHERE d > 1) AS delayed_median_wait
FROM w GROUP BY ROLLUP (route_id)
"""


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten routes with the highest mean delay."""
    return rel.worst_routes(load_events(spark, data_dir))


WORST_ROUTES_SQL = CLEAN_EVENTS_SQL + """,
r AS (SELECT route_id, avg(delay_minutes) AS mean_delay, CAST(count(delay_minutes) AS BIGINT) AS delay_count
      FROM events WHERE delay_minutes IS NOT NULL AND route_id IS NOT NULL GROUP BY route_id)
SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, route_id) AS INTEGER) AS rank, route_id, mean_delay, delay_count
FROM r ORDER BY mean_delay DESC, route_id LIMIT 10
"""


def service_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend of delay level and punctuality."""
    return rel.service_trends(load_events(spark, data_dir))


SERVICE_TRENDS_SQL = CLEAN_EVENTS_SQL + """
SELECT strftime(service_date, '%Y-%m') AS year_month, CAST(count(delay_minutes) AS BIGINT) AS delay_count,
  avg(delay_minutes) AS mean_delay, quantile_cont(delay_minutes, 0.5) AS median_delay,
  quantile_cont(delay_minutes, 0.9) AS p90_delay,
  100.0::DOUBLE * count_if(delay_minutes <= 1) / count(delay_minutes) AS on_time_pct
FROM events WHERE delay_minutes IS NOT NULL GROUP BY 1
"""


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin equal-width delay histogram per cohort."""
    return rel.delay_histogram(load_events(spark, data_dir), bins=30)


_COHORTS_SQL = CLEAN_EVENTS_SQL + f""",
v AS (SELECT route_id IN {_TARGETS_SQL} AS t, delay_minutes AS d FROM events WHERE delay_minutes IS NOT NULL),
co AS (SELECT 'all' AS cohort, d FROM v UNION ALL SELECT CASE WHEN t THEN 'target' ELSE 'other' END, d FROM v)
"""

DELAY_HISTOGRAM_SQL = _COHORTS_SQL + """,
r AS (SELECT cohort, min(d) AS lo, max(d) AS hi, CASE WHEN max(d) > min(d) THEN 30 ELSE 1 END AS nb FROM co GROUP BY cohort),
r2 AS (SELECT *, (hi - lo) / nb AS w FROM r),
b AS (SELECT co.cohort, CAST(coalesce((SELECT max(i) FROM range(0, nb) g(i) WHERE lo + i * w <= d), 0) AS INTEGER) AS bin
      FROM co JOIN r2 ON co.cohort = r2.cohort),
cnt AS (SELECT cohort, bin, count(*) AS n FROM b GROUP BY cohort, bin),
grid AS (SELECT cohort, lo, w, CAST(unnest(range(0, nb)) AS INTEGER) AS bin FROM r2)
SELECT grid.cohort, grid.bin, lo + grid.bin * w AS bin_low, lo + (grid.bin + 1) * w AS bin_high,
  CAST(coalesce(n, 0) AS BIGINT) AS event_count
FROM grid LEFT JOIN cnt ON grid.cohort = cnt.cohort AND grid.bin = cnt.bin
"""


def delay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of delay for all, target and other routes."""
    return rel.delay_box_stats(load_events(spark, data_dir))


DELAY_BOX_STATS_SQL = _COHORTS_SQL + """,
q AS (SELECT cohort, CAST(count(d) AS BIGINT) AS delay_count, quantile_cont(d, 0.25) AS q1,
        quantile_cont(d, 0.5) AS median, quantile_cont(d, 0.75) AS q3 FROM co GROUP BY cohort),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.cohort, delay_count, q1, median, q3, iqr,
  min(d) FILTER (WHERE d >= lf) AS whisker_low, max(d) FILTER (WHERE d <= hf) AS whisker_high,
  CAST(count_if(d < lf OR d > hf) AS BIGINT) AS outlier_count
FROM f JOIN co ON f.cohort = co.cohort
GROUP BY f.cohort, delay_count, q1, median, q3, iqr
"""


# ---------------------------------------------------------------- travel time

def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end actual running time of each trip."""
    return travel.trip_durations(load_events(spark, data_dir))


_TRIPS_SQL = CLEAN_EVENTS_SQL + """,
trips AS (
  SELECT service_date, route_id, half_trip_id,
    min(actual_ts) FILTER (WHERE point_type = 'Startpoint') AS start_ts,
    max(actual_ts) FILTER (WHERE point_type = 'Endpoint') AS end_ts,
    min(scheduled_ts) FILTER (WHERE point_type = 'Startpoint') AS s_start,
    max(scheduled_ts) FILTER (WHERE point_type = 'Endpoint') AS s_end
  FROM events WHERE service_date IS NOT NULL AND route_id IS NOT NULL AND half_trip_id IS NOT NULL
  GROUP BY service_date, route_id, half_trip_id
),
durations AS (
  SELECT service_date, route_id, half_trip_id, start_ts, end_ts,
    CAST(date_diff('second', start_ts, end_ts) AS DOUBLE) / 60.0 AS duration_minutes,
    CAST(hour(start_ts) AS INTEGER) AS start_hour
  FROM trips
),
kept AS (SELECT * FROM durations WHERE duration_minutes > 0 AND duration_minutes <= 300)
"""

TRIP_DURATIONS_SQL = _TRIPS_SQL + "SELECT * FROM kept"


def travel_time_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of actual trip running times per route."""
    return travel.travel_time_by_route(load_events(spark, data_dir))


TRAVEL_TIME_BY_ROUTE_SQL = _TRIPS_SQL + """
SELECT route_id, CAST(count(*) AS BIGINT) AS trip_count, avg(duration_minutes) AS mean_minutes,
  quantile_cont(duration_minutes, 0.5) AS median_minutes, stddev_samp(duration_minutes) AS std_minutes,
  min(duration_minutes) AS min_minutes, max(duration_minutes) AS max_minutes,
  quantile_cont(duration_minutes, 0.25) AS p25_minutes, quantile_cont(duration_minutes, 0.75) AS p75_minutes,
  quantile_cont(duration_minutes, 0.9) AS p90_minutes
FROM kept GROUP BY route_id
"""


def travel_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip running times by start hour with the time-of-day period."""
    return travel.travel_time_by_hour(load_events(spark, data_dir))


TRAVEL_TIME_BY_HOUR_SQL = _TRIPS_SQL + """
SELECT start_hour,
  CASE WHEN start_hour BETWEEN 7 AND 9 THEN 'morning_rush' WHEN start_hour BETWEEN 16 AND 19 THEN 'evening_rush'
       WHEN start_hour >= 22 OR start_hour <= 5 THEN 'night' ELSE 'off_peak' END AS period,
  CAST(count(*) AS BIGINT) AS trip_count, avg(duration_minutes) AS mean_minutes,
  quantile_cont(duration_minutes, 0.5) AS median_minutes, stddev_samp(duration_minutes) AS std_minutes
FROM kept GROUP BY start_hour
"""


def scheduled_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, mean scheduled against mean actual trip duration."""
    return travel.scheduled_vs_actual(load_events(spark, data_dir))


SCHEDULED_VS_ACTUAL_SQL = _TRIPS_SQL + """,
both_kinds AS (
  SELECT route_id,
    CAST(date_diff('second', s_start, s_end) AS DOUBLE) / 60.0 AS sched,
    CAST(date_diff('second', start_ts, end_ts) AS DOUBLE) / 60.0 AS act
  FROM trips
),
per_route AS (
  SELECT route_id, avg(sched) FILTER (WHERE sched > 0 AND sched <= 300) AS mean_scheduled,
    avg(act) FILTER (WHERE act > 0 AND act <= 300) AS mean_actual
  FROM both_kinds GROUP BY route_id
)
SELECT route_id, mean_scheduled, mean_actual, mean_actual - mean_scheduled AS difference,
  100.0 * (mean_actual - mean_scheduled) / mean_scheduled AS pct_difference
FROM per_route WHERE mean_scheduled IS NOT NULL AND mean_actual IS NOT NULL
"""


# ---------------------------------------------------------------- service level

def headway_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly buses on each route keep their scheduled headway."""
    return svc.headway_consistency(load_events(spark, data_dir))


HEADWAY_ROWS_CTES = """
hw AS (
  SELECT route_id, scheduled_headway AS sh, headway AS h, headway - scheduled_headway AS dev FROM events
  WHERE route_id IS NOT NULL AND scheduled_headway > 0 AND scheduled_headway < 120 AND headway > 0 AND headway < 120
)
"""

HEADWAY_CONSISTENCY_SQL = with_ctes(EVENTS_CTES, HEADWAY_ROWS_CTES) + """
SELECT route_id, CAST(count(*) AS BIGINT) AS headway_count, avg(sh) AS mean_scheduled, avg(h) AS mean_actual,
  avg(dev) AS mean_dev, stddev_samp(dev) AS std_dev, 1 - avg(abs(dev)) / avg(sh) AS consistency,
  100.0::DOUBLE * count_if(abs(dev) <= 2) / count(*) AS pct_within_2
FROM hw GROUP BY route_id
"""


def service_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite 0-100 service quality score and rank per route."""
    return svc.service_scores(load_events(spark, data_dir))


SERVICE_SCORES_CTES = f"""
cons AS (SELECT route_id, 1 - avg(abs(dev)) / avg(sh) AS consistency FROM hw GROUP BY route_id),
d AS (
  SELECT route_id, CAST(count(*) AS BIGINT) AS event_count, count(delay_minutes) AS n,
    avg(delay_minutes) AS mean_delay, stddev_samp(delay_minutes) AS std_delay,
    100.0::DOUBLE * count_if(delay_minutes <= 1) / count(delay_minutes) AS on_time_pct
  FROM events WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(delay_minutes) > 0
),
s AS (
  SELECT d.*, cons.consistency,
    (0.35 * on_time_pct + 0.25 * greatest(0.0, 100 - 10 * abs(mean_delay))
     + 0.20 * coalesce(greatest(0.0, 100 - 10 * std_delay), 0.0)
     + CASE WHEN consistency IS NULL THEN 0.0 ELSE 0.20 * 100 * consistency END)
    / (0.35 + 0.25 + 0.20 + CASE WHEN consistency IS NULL THEN 0.0 ELSE 0.20 END) AS service_score
  FROM d LEFT JOIN cons ON d.route_id = cons.route_id
),
scores AS (
  SELECT route_id, event_count, mean_delay, std_delay, on_time_pct, consistency, CAST(service_score AS DOUBLE) AS service_score,
    CAST(rank() OVER (ORDER BY service_score DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY service_score) - 1) / 2.0 AS DOUBLE) AS service_rank,
    route_id IN {_TARGETS_SQL} AS is_target_route
  FROM s
)
"""

SERVICE_SCORES_SQL = with_ctes(EVENTS_CTES, HEADWAY_ROWS_CTES, SERVICE_SCORES_CTES) + "SELECT * FROM scores"


def service_disparities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose service score is far above or below the system average."""
    return svc.service_disparities(svc.service_scores(load_events(spark, data_dir)), threshold_pct=20.0)


SERVICE_DISPARITIES_SQL = with_ctes(EVENTS_CTES, HEADWAY_ROWS_CTES, SERVICE_SCORES_CTES) + """,
m AS (SELECT avg(service_score) AS system_mean, stddev_samp(service_score) AS system_std FROM scores)
SELECT route_id, service_score, 100.0 * (service_score - system_mean) / system_mean AS deviation_pct,
  CASE WHEN service_score > system_mean * 1.2 THEN 'above' WHEN service_score < system_mean * 0.8 THEN 'below'
       ELSE 'typical' END AS disparity,
  is_target_route, system_mean, system_std
FROM scores, m WHERE service_score IS NOT NULL
"""


def route_stop_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's distinct stops in natural id order, for selection menus."""
    return _route_stop_catalog(load_events(spark, data_dir))


ROUTE_STOP_CATALOG_SQL = CLEAN_EVENTS_SQL + """,
s AS (SELECT DISTINCT route_id, stop_id FROM events WHERE route_id IS NOT NULL AND stop_id IS NOT NULL)
SELECT route_id,
  list(stop_id ORDER BY (NOT regexp_full_match(stop_id, '[0-9]+')), TRY_CAST(stop_id AS HUGEINT), stop_id) AS stops,
  CAST(count(*) AS INTEGER) AS stop_count
FROM s GROUP BY route_id
"""
