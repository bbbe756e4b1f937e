"""The whole analysis writes every table and its headline figures."""

from __future__ import annotations

import pytest

from transitlens.plans import suite

TABLES = {
    "delays_by_route", "delays_by_hour", "delays_by_weekday", "delays_by_month", "target_vs_other", "delay_categories",
    "wait_times", "worst_routes", "service_trends", "delay_histogram", "delay_box_stats", "travel_time_by_route",
    "travel_time_by_hour", "scheduled_vs_actual", "headway_consistency", "service_scores", "service_disparities",
    "ridership_by_route", "ridership_by_year", "ridership_by_day_type", "ridership_periods", "ridership_recovery",
    "target_route_ridership", "stops_by_zone", "route_zones", "delays_by_zone", "zone_flags", "route_demographics",
    "route_equity_profile", "zone_service_demographics", "equity_correlations", "equity_regression", "cohort_rank_test",
    "equity_findings", "equity_trend",
}


def test_suite_of_two_years(spark, small_dir):
    rows = suite.analysis_suite(spark, small_dir, years=[2022, 2023]).collect()
    tables = {r["item"]: r for r in rows if r["kind"] == "table"}
    assert set(tables) == TABLES
    months = spark.read.parquet(tables["delays_by_month"]["path"])
    assert months.count() == tables["delays_by_month"]["row_count"] > 0
    scores = spark.read.parquet(tables["service_scores"]["path"]).toPandas()["service_score"]
    figures = {r["item"]: r["value"] for r in rows if r["kind"] == "headline"}
    assert figures["mean_service_score"] == pytest.approx(scores.mean())
    assert figures["routes_below_mean_score"] == (scores < scores.mean()).sum()
    assert figures["mean_wait_minutes"] > 0 and figures["events"] > 0
