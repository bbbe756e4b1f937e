"""Ridership, dimension, census and equity jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the ``*_SQL``
constants restate the results in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import equity, geo
from transitlens.operators import ridership as rid
from transitlens.plans.events_sql import EVENTS_CTES, with_ctes
from transitlens.plans.events_sql import TARGET_LIST_SQL as _TARGETS_SQL
from transitlens.plans.reliability import HEADWAY_ROWS_CTES, SERVICE_SCORES_CTES, load_events, load_service_scores
from transitlens.session import work_path
from transitlens.sources import census as census_src
from transitlens.sources import dimensions
from transitlens.sources import ridership as rid_src
from transitlens.tables import read_table, shared_output


def load_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    return rid_src.clean_ridership(read_table(spark, data_dir, "ridership_counts"))


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return census_src.census_profiles(read_table(spark, data_dir, "census_areas"),
                                      read_table(spark, data_dir, "neighborhood_zones"))


def load_stop_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city stop's neighbourhood, assigned once per session.

    The assignment (a grid-cell range join for boxes and nearest-centre probes) feeds
    the zone, route-demographic, correlation and cohort jobs, several of which use it
    in more than one branch. The first call writes it as Parquet to a fresh folder
    under the shared checkpoint folder; later calls read that table, so branches share
    it and lineage stays short. Changed stop or zone tables are assigned again.
    """
    stops = dimensions.clean_stops(read_table(spark, data_dir, "transit_stops"))
    zones = geo.stop_zones(stops, read_table(spark, data_dir, "neighborhood_zones"))
    return spark.read.parquet(shared_output(spark, data_dir, ["transit_stops", "neighborhood_zones"], "stop_zones",
                                            zones.write.parquet))


# ---------------------------------------------------------------- ingest

def ingest_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean seasonal ridership, written as Parquet partitioned by year, read back."""
    out = work_path(spark, "ridership")
    rid_src.ingest_ridership(read_table(spark, data_dir, "ridership_counts"), out)
    return spark.read.parquet(out).select(*rid_src.RIDERSHIP_COLUMNS)


RIDES_CTES = """
rides AS (
  SELECT
    CAST(NULLIF(regexp_extract(trim(season), '([0-9]{4})', 1), '') AS INTEGER) AS year,
    CASE WHEN lower(regexp_extract(trim(season), '^([A-Za-z]+)', 1)) IN ('spring', 'summer', 'fall', 'winter')
         THEN regexp_extract(trim(season), '^([A-Za-z]+)', 1) END AS season_name,
    route_id, route_variant, direction_id, trip_start_time, day_type_id, day_type_name, stop_name,
    regexp_replace(trim(stop_id), '\\.0$', '') AS stop_id,
    CAST(stop_sequence AS INTEGER) AS stop_sequence,
    CASE WHEN isnan(boardings) THEN NULL ELSE boardings END AS boardings,
    CASE WHEN isnan(alightings) THEN NULL ELSE alightings END AS alightings,
    CASE WHEN isnan(load_) THEN NULL ELSE load_ END AS load_,
    CAST(sample_size AS INTEGER) AS sample_size
  FROM ridership_counts
  WHERE regexp_extract(trim(season), '([0-9]{4})', 1) <> ''
)
"""

INGEST_RIDERSHIP_SQL = with_ctes(RIDES_CTES) + "SELECT * FROM rides"


def ingest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop dimension with typed coordinates, written as Parquet and read back."""
    out = work_path(spark, "stops")
    dimensions.write_table(dimensions.clean_stops(read_table(spark, data_dir, "transit_stops")), out)
    return spark.read.parquet(out)


INGEST_STOPS_SQL = """
SELECT trim(stop_id) AS stop_id, stop_code, trim(stop_name) AS stop_name, CAST(stop_lat AS DOUBLE) AS stop_lat,
  CAST(stop_lon AS DOUBLE) AS stop_lon, municipality, CAST(wheelchair_boarding AS INTEGER) AS wheelchair_boarding
FROM transit_stops
"""


def ingest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route dimension with strings trimmed, written as Parquet and read back."""
    out = work_path(spark, "routes")
    dimensions.write_table(dimensions.clean_routes(read_table(spark, data_dir, "transit_routes")), out)
    return spark.read.parquet(out)


INGEST_ROUTES_SQL = """
SELECT trim(route_id) AS route_id, trim(route_short_name) AS route_short_name, trim(route_long_name) AS route_long_name,
  trim(route_desc) AS route_desc, CAST(route_type AS INTEGER) AS route_type, trim(route_color) AS route_color
FROM transit_routes
"""


def ingest_rider_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider survey shares tagged with the survey year (2024), written as Parquet and read back."""
    out = work_path(spark, "rider_survey")
    dimensions.write_table(dimensions.clean_rider_survey(read_table(spark, data_dir, "rider_survey"), 2024), out)
    return spark.read.parquet(out)


INGEST_RIDER_SURVEY_SQL = """
SELECT CAST(objectid AS BIGINT) AS objectid, aggregation_level, service_mode, reporting_group, measure_group, measure,
  category, CAST(weighted_percent AS DOUBLE) AS weighted_percent, CAST(2024 AS INTEGER) AS survey_year
FROM rider_survey
"""


def ingest_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric demographic profile per listed neighbourhood, written as Parquet and read back."""
    out = work_path(spark, "demographics")
    dimensions.write_table(load_profiles(spark, data_dir), out)
    return spark.read.parquet(out).select(*census_src.PROFILE_COLUMNS)


def _num(c: str) -> str:
    s = f"trim(regexp_replace(trim({c}), '[,$%]', '', 'g'))"
    return f"CASE WHEN {s} IN ('-', 'N/A', '') THEN NULL ELSE TRY_CAST({s} AS DOUBLE) END"


PROFILES_CTES = f"""
areas AS (
  SELECT lower(trim(area)) AS k, {_num('total_population')} AS pop, {_num('white_alone')} AS white,
    {_num('black_alone')} AS black, {_num('hispanic_any_race')} AS hisp, {_num('asian_alone')} AS asian,
    {_num('households')} AS hh, {_num('hh_income_under_15k')} AS i1, {_num('hh_income_15k_25k')} AS i2,
    {_num('hh_income_25k_35k')} AS i3, {_num('median_household_income')} AS inc, {_num('poverty_rate')} AS pov
  FROM census_areas
),
names AS (SELECT DISTINCT trim(neighborhood) AS neighborhood FROM neighborhood_zones),
profiles AS (
  SELECT neighborhood, CAST(pop AS BIGINT) AS total_pop, white / pop AS white_pct, black / pop AS black_pct,
    hisp / pop AS hispanic_pct, asian / pop AS asian_pct, 1 - white / pop AS minority_pct, inc AS median_income,
    (i1 + i2 + i3) / hh AS low_income_pct, pov / 100.0 AS poverty_rate
  FROM names JOIN areas ON lower(names.neighborhood) = areas.k
)
"""

INGEST_CENSUS_SQL = with_ctes(PROFILES_CTES) + "SELECT * FROM profiles"


# ---------------------------------------------------------------- ridership

def ridership_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total boardings, alightings and sample size per route."""
    return rid.ridership_by_route(load_ridership(spark, data_dir))


RIDERSHIP_BY_ROUTE_SQL = with_ctes(RIDES_CTES) + """
SELECT route_id, coalesce(sum(boardings), 0.0) AS total_boardings, coalesce(sum(alightings), 0.0) AS total_alightings,
  CAST(coalesce(sum(sample_size), 0) AS BIGINT) AS total_sample_size,
  coalesce(sum(boardings), 0.0) + coalesce(sum(alightings), 0.0) AS total_ridership
FROM rides WHERE route_id IS NOT NULL GROUP BY route_id
"""

_PERIOD_SQL = "CASE WHEN year < 2020 THEN 'pre_pandemic' WHEN year = 2020 THEN 'pandemic' ELSE 'post_pandemic' END"


def ridership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridership before, during and after the pandemic year."""
    return rid.ridership_periods(load_ridership(spark, data_dir))


RIDERSHIP_PERIODS_SQL = with_ctes(RIDES_CTES) + f""",
p AS (
  SELECT {_PERIOD_SQL} AS period, coalesce(sum(boardings), 0.0) AS total_boardings,
    coalesce(sum(alightings), 0.0) AS total_alightings, avg(boardings) AS mean_boardings,
    list(DISTINCT year ORDER BY year) AS years, CAST(count(DISTINCT route_id) AS BIGINT) AS route_count
  FROM rides GROUP BY 1
),
q AS (SELECT *, total_boardings / len(years) AS yearly_avg_boardings FROM p)
SELECT period, total_boardings, total_alightings, mean_boardings, years, route_count, yearly_avg_boardings,
  CASE WHEN period <> 'pre_pandemic' AND pre.v <> 0 THEN 100.0 * (yearly_avg_boardings - pre.v) / pre.v END
    AS change_vs_pre_pct
FROM q LEFT JOIN (SELECT yearly_avg_boardings AS v FROM q WHERE period = 'pre_pandemic') pre ON true
"""


def ridership_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, yearly boardings after the pandemic relative to before."""
    return rid.ridership_recovery(load_ridership(spark, data_dir))


RIDERSHIP_RECOVERY_SQL = with_ctes(RIDES_CTES) + f""",
r AS (SELECT *, {_PERIOD_SQL} AS period FROM rides),
ny AS (SELECT period, count(DISTINCT year) AS n FROM r GROUP BY period),
per AS (SELECT route_id, period, coalesce(sum(boardings), 0.0) AS b FROM r WHERE route_id IS NOT NULL GROUP BY 1, 2),
y AS (SELECT route_id, per.period, b / n AS yearly FROM per JOIN ny ON per.period = ny.period),
w AS (
  SELECT route_id,
    coalesce(sum(yearly) FILTER (WHERE period = 'pre_pandemic'), 0.0) AS pre_yearly_boardings,
    coalesce(sum(yearly) FILTER (WHERE period = 'pandemic'), 0.0) AS pandemic_yearly_boardings,
    coalesce(sum(yearly) FILTER (WHERE period = 'post_pandemic'), 0.0) AS post_yearly_boardings
  FROM y GROUP BY route_id
)
SELECT *, CASE WHEN pre_yearly_boardings = 0 THEN 0.0
  ELSE 100.0 * (post_yearly_boardings - pre_yearly_boardings) / pre_yearly_boardings END AS recovery_pct
FROM w
"""


def ridership_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """System boardings and alightings per year."""
    return rid.ridership_by_year(load_ridership(spark, data_dir))


RIDERSHIP_BY_YEAR_SQL = with_ctes(RIDES_CTES) + """
SELECT year, coalesce(sum(boardings), 0.0) AS total_boardings, coalesce(sum(alightings), 0.0) AS total_alightings,
  CAST(count(DISTINCT route_id) AS BIGINT) AS route_count
FROM rides GROUP BY year
"""


def ridership_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boardings and alightings per year and day type."""
    return rid.ridership_by_day_type(load_ridership(spark, data_dir))


RIDERSHIP_BY_DAY_TYPE_SQL = with_ctes(RIDES_CTES) + """
SELECT year, day_type_name, coalesce(sum(boardings), 0.0) AS total_boardings,
  coalesce(sum(alightings), 0.0) AS total_alightings
FROM rides WHERE day_type_name IS NOT NULL GROUP BY year, day_type_name
"""


def target_route_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly ridership of each target route with its stop count."""
    return rid.target_route_ridership(load_ridership(spark, data_dir))


TARGET_ROUTE_RIDERSHIP_SQL = with_ctes(RIDES_CTES) + f"""
SELECT route_id, year, coalesce(sum(boardings), 0.0) AS total_boardings,
  coalesce(sum(alightings), 0.0) AS total_alightings, CAST(count(DISTINCT stop_id) AS BIGINT) AS stop_count
FROM rides WHERE route_id IN {_TARGETS_SQL} GROUP BY route_id, year
"""


# ---------------------------------------------------------------- geography

def stop_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city stop's neighbourhood: first containing box, else nearest centre within 3 km."""
    return load_stop_zones(spark, data_dir)


STOP_ZONES_CTES = """
pts AS (
  SELECT trim(stop_id) AS stop_id, stop_lat, stop_lon FROM transit_stops
  WHERE trim(municipality) = 'Harborview' AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL
),
boxed AS (
  SELECT stop_id, arg_min(neighborhood, (priority, neighborhood)) AS zone
  FROM pts JOIN neighborhood_zones z
    ON stop_lat BETWEEN z.lat_min AND z.lat_max AND stop_lon BETWEEN z.lon_min AND z.lon_max
  GROUP BY stop_id
),
dist AS (
  SELECT stop_id, neighborhood, priority,
    2 * 6371.0 * asin(sqrt(pow(sin((radians(center_lat) - radians(stop_lat)) / 2), 2)
      + cos(radians(stop_lat)) * cos(radians(center_lat)) * pow(sin((radians(center_lon) - radians(stop_lon)) / 2), 2)))
      AS km
  FROM pts, neighborhood_zones
),
nearest AS (
  SELECT stop_id, arg_min(neighborhood, (km, priority, neighborhood)) AS zone, min(km) AS km
  FROM dist WHERE km <= 3.0 GROUP BY stop_id
),
stop_zones AS (
  SELECT pts.stop_id, stop_lat, stop_lon, coalesce(boxed.zone, nearest.zone) AS neighborhood,
    CASE WHEN boxed.zone IS NOT NULL THEN 'box' WHEN nearest.zone IS NOT NULL THEN 'nearest' ELSE 'none' END AS match_type,
    CASE WHEN boxed.zone IS NULL THEN nearest.km END AS distance_km
  FROM pts LEFT JOIN boxed ON pts.stop_id = boxed.stop_id LEFT JOIN nearest ON pts.stop_id = nearest.stop_id
)
"""

STOP_ZONES_SQL = with_ctes(STOP_ZONES_CTES) + "SELECT * FROM stop_zones"


def stops_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops per neighbourhood and the share of city stops mapped."""
    return geo.stops_by_zone(load_stop_zones(spark, data_dir))


STOPS_BY_ZONE_SQL = with_ctes(STOP_ZONES_CTES) + """
SELECT neighborhood, CAST(count(*) AS BIGINT) AS stop_count,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,
  CAST(sum(count(*)) FILTER (WHERE neighborhood IS NOT NULL) OVER () AS DOUBLE) / sum(count(*)) OVER () AS mapped_share
FROM stop_zones GROUP BY neighborhood
"""


def classify_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-minority, low-income, high-poverty and vulnerable neighbourhoods."""
    return equity.classify_zones(load_profiles(spark, data_dir))


CLASSIFY_CTES = """
flags AS (
  SELECT neighborhood, minority_pct, median_income, poverty_rate,
    coalesce(minority_pct > 0.5, false) AS high_minority,
    coalesce(median_income < (SELECT quantile_cont(median_income, 0.5) FROM profiles), false) AS low_income,
    coalesce(poverty_rate > (SELECT avg(poverty_rate) FROM profiles), false) AS high_poverty
  FROM profiles
),
zone_flags AS (SELECT *, high_minority AND low_income AS vulnerable FROM flags)
"""

CLASSIFY_ZONES_SQL = with_ctes(PROFILES_CTES, CLASSIFY_CTES) + "SELECT * FROM zone_flags"


def _route_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.route_zones(load_events(spark, data_dir), load_stop_zones(spark, data_dir))


def route_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which neighbourhoods each route serves, from the stops its trips visit."""
    return _route_zone_pairs(spark, data_dir)


ROUTE_ZONES_CTES = """
route_zones AS (
  SELECT e.route_id, s.neighborhood, CAST(count(DISTINCT e.stop_id) AS BIGINT) AS stop_count
  FROM (SELECT DISTINCT route_id, stop_id FROM events WHERE route_id IS NOT NULL AND stop_id IS NOT NULL) e
  JOIN stop_zones s ON e.stop_id = s.stop_id
  WHERE s.neighborhood IS NOT NULL GROUP BY 1, 2
)
"""

ROUTE_ZONES_SQL = with_ctes(EVENTS_CTES, STOP_ZONES_CTES, ROUTE_ZONES_CTES) + "SELECT * FROM route_zones"


def _route_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.route_demographics(_route_zone_pairs(spark, data_dir), load_profiles(spark, data_dir))


def route_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic profile of the neighbourhoods each route serves."""
    return _route_demographics(spark, data_dir)


ROUTE_DEMOGRAPHICS_CTES = """
rd AS (
  SELECT route_id, CAST(count(DISTINCT p.neighborhood) AS BIGINT) AS zone_count, CAST(sum(total_pop) AS BIGINT) AS population,
    avg(minority_pct) AS minority_pct, avg(white_pct) AS white_pct, avg(black_pct) AS black_pct,
    avg(hispanic_pct) AS hispanic_pct, avg(asian_pct) AS asian_pct, avg(median_income) AS median_income,
    avg(poverty_rate) AS poverty_rate
  FROM route_zones rz JOIN profiles p ON rz.neighborhood = p.neighborhood
  WHERE p.total_pop IS NOT NULL GROUP BY route_id
),
route_demographics AS (
  SELECT *, coalesce(minority_pct > 0.5, false) AS serves_high_minority,
    coalesce(median_income < (SELECT quantile_cont(median_income, 0.5) FROM rd), false) AS serves_low_income,
    coalesce(poverty_rate > (SELECT avg(poverty_rate) FROM rd), false) AS serves_high_poverty
  FROM rd
)
"""

ROUTE_DEMOGRAPHICS_SQL = with_ctes(EVENTS_CTES, STOP_ZONES_CTES, ROUTE_ZONES_CTES, PROFILES_CTES, ROUTE_DEMOGRAPHICS_CTES) + "SELECT * FROM route_demographics"


def _delays_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.delays_by_zone(load_events(spark, data_dir), load_stop_zones(spark, data_dir))


def delays_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay level and punctuality of events at stops in each neighbourhood."""
    return _delays_by_zone(spark, data_dir)


ZONE_DELAYS_CTES = """
zone_delays AS (
  SELECT s.neighborhood, CAST(count(*) AS BIGINT) AS event_count, avg(delay_minutes) AS mean_delay,
    quantile_cont(delay_minutes, 0.5) AS median_delay, stddev_samp(delay_minutes) AS std_delay,
    CAST(count_if(delay_minutes BETWEEN -2 AND 5) AS DOUBLE) / count(*) AS on_time_share
  FROM events e JOIN stop_zones s ON e.stop_id = s.stop_id
  WHERE s.neighborhood IS NOT NULL GROUP BY s.neighborhood
)
"""

DELAYS_BY_ZONE_SQL = with_ctes(EVENTS_CTES, STOP_ZONES_CTES, ZONE_DELAYS_CTES) + "SELECT * FROM zone_delays"


def _route_equity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of all routes, written once per session: every equity statistic reads it."""
    scores = load_service_scores(spark, data_dir)
    profile = equity.route_equity_profile(scores, _route_demographics(spark, data_dir))
    sources = ["arrival_events", "transit_stops", "neighborhood_zones", "census_areas"]
    return spark.read.parquet(shared_output(spark, data_dir, sources, "route_equity_profile", profile.write.parquet))


def route_equity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route service quality joined to the demographics of the areas each route serves."""
    return _route_equity_profile(spark, data_dir)


PROFILE_CTES = """
profile AS (
  SELECT s.route_id, service_score, mean_delay, on_time_pct, is_target_route, d.minority_pct, d.median_income,
    d.poverty_rate, serves_high_minority, serves_low_income
  FROM scores s JOIN route_demographics d ON s.route_id = d.route_id
)
"""

_EQUITY_BASE = (EVENTS_CTES, STOP_ZONES_CTES, ROUTE_ZONES_CTES, PROFILES_CTES, ROUTE_DEMOGRAPHICS_CTES,
                HEADWAY_ROWS_CTES, SERVICE_SCORES_CTES, PROFILE_CTES)

ROUTE_EQUITY_PROFILE_SQL = with_ctes(*_EQUITY_BASE) + "SELECT * FROM profile"


def _zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.zone_service_demographics(_delays_by_zone(spark, data_dir),
                                            equity.classify_zones(load_profiles(spark, data_dir)))


def zone_service_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood delay figures joined to demographics and vulnerability flags."""
    return _zone_table(spark, data_dir)


ZONE_TABLE_CTES = """
zone_table AS (
  SELECT z.neighborhood, event_count, mean_delay, on_time_share, f.minority_pct, f.median_income, f.poverty_rate,
    high_minority, low_income, vulnerable
  FROM zone_delays z JOIN zone_flags f ON z.neighborhood = f.neighborhood
)
"""

ZONE_SERVICE_DEMOGRAPHICS_SQL = with_ctes(
    EVENTS_CTES, STOP_ZONES_CTES, ZONE_DELAYS_CTES, PROFILES_CTES, CLASSIFY_CTES, ZONE_TABLE_CTES
) + "SELECT * FROM zone_table"


def _correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.equity_correlations(_route_equity_profile(spark, data_dir))


def equity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations with p-values between route service and served demographics."""
    return _correlations(spark, data_dir)


def _cohort_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = load_service_scores(spark, data_dir)
    profile = _route_equity_profile(spark, data_dir)
    return equity.cohort_rank_tests(scores, profile, _zone_table(spark, data_dir))


def cohort_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney tests: target vs other routes, high-minority routes, vulnerable zones."""
    return _cohort_tests(spark, data_dir)


def equity_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags for material score or delay gaps and the significant correlations."""
    scores = load_service_scores(spark, data_dir)
    return equity.equity_findings(_cohort_tests(spark, data_dir), scores, _correlations(spark, data_dir))


def equity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of route mean delay against served minority share."""
    return equity.equity_trend(_route_equity_profile(spark, data_dir))


EQUITY_TREND_SQL = with_ctes(*_EQUITY_BASE) + """
SELECT CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(minority_pct) > 0 THEN covar_pop(minority_pct, mean_delay) / var_pop(minority_pct) END
    AS slope,
  avg(mean_delay) - CASE WHEN count(*) >= 2 AND var_pop(minority_pct) > 0
    THEN covar_pop(minority_pct, mean_delay) / var_pop(minority_pct) END * avg(minority_pct) AS intercept
FROM profile WHERE mean_delay IS NOT NULL AND minority_pct IS NOT NULL
"""


def equity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service scores regressed on minority share, income and poverty together, to separate their effects."""
    return equity.equity_regression(_route_equity_profile(spark, data_dir))


def rider_delay_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider-minutes that late buses cost each neighbourhood per year."""
    return equity.rider_delay_burden(load_ridership(spark, data_dir), load_events(spark, data_dir),
                                     load_stop_zones(spark, data_dir), equity.classify_zones(load_profiles(spark, data_dir)))


RIDER_DELAY_BURDEN_SQL = with_ctes(EVENTS_CTES, RIDES_CTES, STOP_ZONES_CTES, PROFILES_CTES, CLASSIFY_CTES) + """,
late AS (
  SELECT year, route_id, stop_id, avg(greatest(delay_minutes, 0)) AS late
  FROM events WHERE delay_minutes IS NOT NULL GROUP BY ALL
),
boarded AS (
  SELECT r.year, s.neighborhood, coalesce(r.boardings, 0) AS boardings, l.late
  FROM rides r
  LEFT JOIN late l ON l.year = r.year AND l.stop_id = r.stop_id AND l.route_id =
    CASE WHEN regexp_full_match(trim(r.route_id), '[0-9]+') THEN regexp_replace(trim(r.route_id), '^0+([0-9])', '\\1')
         ELSE trim(r.route_id) END
  LEFT JOIN stop_zones s ON s.stop_id = r.stop_id
  WHERE r.year IN (SELECT year FROM late)
),
summed AS (
  SELECT year, neighborhood, sum(boardings) AS boardings,
    coalesce(sum(boardings) FILTER (late IS NOT NULL), 0) AS covered_boardings,
    coalesce(sum(boardings * late), 0) AS rider_minutes
  FROM boarded GROUP BY ALL
)
SELECT year, s.neighborhood, vulnerable, boardings, covered_boardings, rider_minutes,
  CASE WHEN covered_boardings <> 0 THEN rider_minutes / covered_boardings END AS minutes_per_boarding
FROM summed s LEFT JOIN zone_flags z ON z.neighborhood = s.neighborhood
"""
