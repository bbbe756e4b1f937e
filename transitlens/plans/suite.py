"""The whole reliability and equity analysis as one job, for chosen service years.

The cleaned events are the ingested table partitioned by year and month, so a
year filter prunes files at the scan. Every result table is written as Parquet
under one output folder (a fresh folder under the shared checkpoint folder unless
one is given); the job returns a manifest of what it wrote with each table's row
count, followed by the headline figures, which are written as a table too.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.delay import is_on_time
from transitlens.operators import equity, geo
from transitlens.operators import reliability as rel
from transitlens.operators import ridership as rid
from transitlens.operators import service as svc
from transitlens.operators import travel
from transitlens.plans.community import load_profiles, load_ridership, load_stop_zones
from transitlens.plans.reliability import load_events
from transitlens.session import work_path

MANIFEST = "item string, kind string, row_count long, value double, path string"


def suite_tables(events: DataFrame, scores: DataFrame, ridership: DataFrame, zones: DataFrame, profiles: DataFrame) -> dict:
    """Every result table of the analysis, lazily, from already filtered inputs and their service scores."""
    pairs = geo.route_zones(events, zones)
    demographics = equity.route_demographics(pairs, profiles)
    profile = equity.route_equity_profile(scores, demographics)
    zone_flags = equity.classify_zones(profiles)
    zone_delays = equity.delays_by_zone(events, zones)
    zone_table = equity.zone_service_demographics(zone_delays, zone_flags)
    correlations = equity.equity_correlations(profile)
    tests = equity.cohort_rank_tests(scores, profile, zone_table)
    return {
        "delays_by_route": rel.delays_by_route(events),
        "delays_by_hour": rel.delays_by_hour(events),
        "delays_by_weekday": rel.delays_by_weekday(events),
        "delays_by_month": rel.delays_by_month(events),
        "target_vs_other": rel.target_vs_other(events),
        "delay_categories": rel.delay_categories(events),
        "wait_times": rel.wait_times(events),
        "worst_routes": rel.worst_routes(events),
        "service_trends": rel.service_trends(events),
        "delay_histogram": rel.delay_histogram(events, bins=30),
        "delay_box_stats": rel.delay_box_stats(events),
        "travel_time_by_route": travel.travel_time_by_route(events),
        "travel_time_by_hour": travel.travel_time_by_hour(events),
        "scheduled_vs_actual": travel.scheduled_vs_actual(events),
        "headway_consistency": svc.headway_consistency(events),
        "service_scores": scores,
        "service_disparities": svc.service_disparities(scores, threshold_pct=20.0),
        "ridership_by_route": rid.ridership_by_route(ridership),
        "ridership_by_year": rid.ridership_by_year(ridership),
        "ridership_by_day_type": rid.ridership_by_day_type(ridership),
        "ridership_periods": rid.ridership_periods(ridership),
        "target_route_ridership": rid.target_route_ridership(ridership),
        "ridership_recovery": rid.ridership_recovery(ridership),
        "stops_by_zone": geo.stops_by_zone(zones),
        "route_zones": pairs,
        "delays_by_zone": zone_delays,
        "zone_flags": zone_flags,
        "route_demographics": demographics,
        "route_equity_profile": profile,
        "zone_service_demographics": zone_table,
        "equity_correlations": correlations,
        "cohort_rank_test": tests,
        "equity_findings": equity.equity_findings(tests, scores, correlations),
        "equity_trend": equity.equity_trend(profile),
        "equity_regression": equity.equity_regression(profile),
    }


def headline_figures(events: DataFrame) -> DataFrame:
    """Event count, route count, mean and median delay, on-time share and the target-route gap (one pass)."""
    v = rel.valid_delays(events)
    d = F.col("delay_minutes")
    target = rel.is_target()
    row = v.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("route_id").alias("routes"),
        F.avg(d).alias("mean_delay_minutes"),
        F.percentile(d, 0.5).alias("median_delay_minutes"),
        (F.avg(is_on_time(d).cast("double")) * 100).alias("on_time_pct"),
        (F.avg(F.when(target, d)) - F.avg(F.when(~target, d))).alias("target_minus_other_delay"),
    )
    names = row.columns
    stack = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    return row.selectExpr(f"stack({len(names)}, {stack}) AS (item, value)")


def route_figures(scores: DataFrame, waits: DataFrame) -> DataFrame:
    """Mean wait and mean score over routes, and how many routes score below that mean."""
    mean = scores.agg(F.avg("service_score").alias("mean_service_score"))
    below = scores.join(F.broadcast(mean), F.col("service_score") < F.col("mean_service_score"), "left_semi")
    return (
        waits.agg(F.avg("mean_wait").alias("value")).select(F.lit("mean_wait_minutes").alias("item"), "value")
        .unionByName(mean.select(F.lit("mean_service_score").alias("item"), F.col("mean_service_score").alias("value")))
        .unionByName(below.agg(F.count(F.lit(1)).cast("double").alias("value"))
                     .select(F.lit("routes_below_mean_score").alias("item"), "value"))
    )


def analysis_suite(spark: SparkSession, data_dir: str, years: Sequence[int] | None = None,
                   output: str | None = None) -> DataFrame:
    """Run the reliability and equity analysis for ``years`` (all when None) and write every table."""
    events = load_events(spark, data_dir)
    ridership = load_ridership(spark, data_dir)
    if years:
        events = events.where(F.col("year").isin(list(years)))
        ridership = ridership.where(F.col("year").isin(list(years)))
    out = output or work_path(spark, "analysis_suite")
    scored = work_path(spark, "suite_scores")  # read by most of the equity tables
    svc.service_scores(events).write.parquet(scored)
    scores = spark.read.parquet(scored)
    rows = []
    for name, df in suite_tables(events, scores, ridership, load_stop_zones(spark, data_dir),
                                 load_profiles(spark, data_dir)).items():
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, "table", spark.read.parquet(path).count(), None, path))
    path = os.path.join(out, "headline")
    waits = spark.read.parquet(os.path.join(out, "wait_times"))
    headline_figures(events).unionByName(route_figures(scores, waits)).write.mode("overwrite").parquet(path)
    for r in spark.read.parquet(path).collect():
        rows.append((r["item"], "headline", None, r["value"], path))
    return spark.createDataFrame(rows, MANIFEST)
