"""Equity: who is served how well. Neighbourhood flags, route demographics and tests.

Everything past the event aggregation works on per-route or per-neighbourhood
tables (one row per route or zone), so their windows and joins are bounded by the
size of the network, not by the number of events.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.stats import mann_whitney_p, pearson_p, t_p_value
from transitlens.functions.text import normalize_route_id
from transitlens.operators.reliability import D


def _all_rows() -> Window:
    """One window over a whole per-route or per-zone table."""
    return Window.partitionBy(F.lit(1))


def _flag(c: Column) -> Column:
    """A comparison where null counts as false."""
    return F.coalesce(c, F.lit(False))


def classify_zones(profiles: DataFrame) -> DataFrame:
    """High-minority (> 0.5), low-income (below the median area), high-poverty (above the mean), vulnerable."""
    med = F.percentile("median_income", 0.5).over(_all_rows())
    mean_pov = F.avg("poverty_rate").over(_all_rows())
    p = profiles.select("neighborhood", "minority_pct", "median_income", "poverty_rate",
                        med.alias("_med"), mean_pov.alias("_pov"))
    hm = _flag(F.col("minority_pct") > 0.5)
    li = _flag(F.col("median_income") < F.col("_med"))
    return p.select(
        "neighborhood", "minority_pct", "median_income", "poverty_rate",
        hm.alias("high_minority"), li.alias("low_income"),
        _flag(F.col("poverty_rate") > F.col("_pov")).alias("high_poverty"),
        (hm & li).alias("vulnerable"),
    )


_DEMOGRAPHICS = ("minority_pct", "white_pct", "black_pct", "hispanic_pct", "asian_pct", "median_income", "poverty_rate")


def route_demographics(route_zone_pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Plain (unweighted) means of the served neighbourhoods' indicators per route, with serves-* flags."""
    prof = profiles.where(F.col("total_pop").isNotNull())
    joined = route_zone_pairs.select("route_id", "neighborhood").join(prof, "neighborhood")
    agg = joined.groupBy("route_id").agg(
        F.countDistinct("neighborhood").cast("bigint").alias("zone_count"),
        F.sum("total_pop").cast("bigint").alias("population"),
        *[F.avg(c).alias(c) for c in _DEMOGRAPHICS],
    )
    med = F.percentile("median_income", 0.5).over(_all_rows())
    mean_pov = F.avg("poverty_rate").over(_all_rows())
    agg = agg.withColumns({"_med": med, "_pov": mean_pov})
    return agg.select(
        "route_id", "zone_count", "population", *_DEMOGRAPHICS,
        _flag(F.col("minority_pct") > 0.5).alias("serves_high_minority"),
        _flag(F.col("median_income") < F.col("_med")).alias("serves_low_income"),
        _flag(F.col("poverty_rate") > F.col("_pov")).alias("serves_high_poverty"),
    )


def delays_by_zone(events: DataFrame, assigned: DataFrame) -> DataFrame:
    """Delay level and punctuality (share of rows with -2 <= d <= 5, null delays in the denominator).

    Events join the stop assignment (one row per city stop, a dimension-sized table)
    on ``stop_id``; Spark broadcasts it when its measured size allows.
    """
    mapped = assigned.where(F.col("neighborhood").isNotNull()).select("stop_id", "neighborhood")
    ev = events.select("stop_id", D).join(mapped, "stop_id")
    d = F.col(D)
    agg = ev.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg(d).alias("mean_delay"),
        F.percentile(d, 0.5).alias("median_delay"),
        F.stddev_samp(d).alias("std_delay"),
        F.count_if((d >= -2.0) & (d <= 5.0)).alias("_on"),
    )
    return agg.select(
        "neighborhood", F.col("event_count").cast("bigint"), "mean_delay", "median_delay", "std_delay",
        (F.col("_on") / F.col("event_count")).alias("on_time_share"),
    )


def route_equity_profile(scores: DataFrame, demographics: DataFrame) -> DataFrame:
    """Route service quality joined to the demographics of the areas each route serves."""
    return scores.select("route_id", "service_score", "mean_delay", "on_time_pct", "is_target_route").join(
        demographics.select("route_id", "minority_pct", "median_income", "poverty_rate",
                            "serves_high_minority", "serves_low_income"),
        "route_id",
    )


def zone_service_demographics(zone_delays: DataFrame, zone_flags: DataFrame) -> DataFrame:
    """Neighbourhood delay figures joined to neighbourhood demographics and flags."""
    return zone_delays.select("neighborhood", "event_count", "mean_delay", "on_time_share").join(
        zone_flags.select("neighborhood", "minority_pct", "median_income", "poverty_rate",
                          "high_minority", "low_income", "vulnerable"),
        "neighborhood",
    )


SERVICE_MEASURES = ("service_score", "mean_delay", "on_time_pct")
DEMOGRAPHIC_MEASURES = ("minority_pct", "median_income", "poverty_rate")


def equity_correlations(profile: DataFrame, measures=SERVICE_MEASURES, demographics=DEMOGRAPHIC_MEASURES) -> DataFrame:
    """Pearson r and two-sided p for each service x demographic pair, nulls dropped per pair.

    The profile is unpivoted into (pair, x, y) rows and each pair's moments are one
    aggregate; r and p are null when n < 3 or either column is constant.
    """
    pairs = [(m, g) for m in measures for g in demographics]
    stack = ", ".join(f"'{m}', '{g}', CAST(`{m}` AS DOUBLE), CAST(`{g}` AS DOUBLE)" for m, g in pairs)
    long = profile.selectExpr(f"stack({len(pairs)}, {stack}) AS (service_measure, demographic, x, y)")
    long = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    grid = profile.sparkSession.createDataFrame(pairs, "service_measure string, demographic string")
    agg = long.groupBy("service_measure", "demographic").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("_cov"),
        F.stddev_pop("x").alias("_sx"),
        F.stddev_pop("y").alias("_sy"),
    )
    agg = grid.join(agg, ["service_measure", "demographic"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    defined = (F.col("n") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    r = F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_cov") / (F.col("_sx") * F.col("_sy")))))
    out = agg.withColumn("r", r).withColumn("p_value", pearson_p(F.col("r"), F.col("n")))
    return out.select(
        "service_measure", "demographic", "n", "r", "p_value",
        F.when(F.col("p_value").isNotNull(), F.col("p_value") < 0.05).alias("significant"),
        F.when(F.col("r") > 0, "positive").when(F.col("r") < 0, "negative").when(F.col("r").isNotNull(), "none")
        .alias("direction"),
    )


def rank_test(values: DataFrame, min_sizes: DataFrame) -> DataFrame:
    """Mann-Whitney U per test from rows (test, first boolean, value).

    Mid-ranks for ties come from a window over each test's values (the values are
    per-route or per-zone figures). ``min_sizes`` holds (test, min_n); below it in
    either cohort U and p are null.
    """
    v = values.where(F.col("value").isNotNull())
    by_test = Window.partitionBy("test")
    ties = F.count(F.lit(1)).over(Window.partitionBy("test", "value"))
    ranked = v.withColumn("_rank", F.rank().over(by_test.orderBy("value")) + (ties - 1) / 2.0).withColumn("_ties", ties)
    tie_term = ranked.groupBy("test", "value").agg(F.first("_ties").alias("t")).groupBy("test").agg(
        F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("tie_term")
    )
    agg = ranked.groupBy("test").agg(
        F.count_if(F.col("first")).alias("n1"),
        F.count_if(~F.col("first")).alias("n2"),
        F.avg(F.when(F.col("first"), F.col("value"))).alias("mean1"),
        F.avg(F.when(~F.col("first"), F.col("value"))).alias("mean2"),
        F.percentile(F.when(F.col("first"), F.col("value")), 0.5).alias("median1"),
        F.percentile(F.when(~F.col("first"), F.col("value")), 0.5).alias("median2"),
        F.sum(F.when(F.col("first"), F.col("_rank"))).alias("_r1"),
    )
    out = min_sizes.join(agg, "test", "left").join(tie_term, "test", "left")
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("bigint")
    n2 = F.coalesce(F.col("n2"), F.lit(0)).cast("bigint")
    enough = (n1 >= F.col("min_n")) & (n2 >= F.col("min_n"))
    u = F.when(enough, F.col("_r1") - n1 * (n1 + 1) / 2.0)
    out = out.select(
        "test", n1.alias("n1"), n2.alias("n2"), "mean1", "mean2", "median1", "median2",
        (F.col("mean1") - F.col("mean2")).alias("difference"), u.alias("u_statistic"),
        F.coalesce(F.col("tie_term"), F.lit(0.0)).alias("_tie"),
    )
    out = out.withColumn("p_value", mann_whitney_p(F.col("u_statistic"), F.col("n1"), F.col("n2"), F.col("_tie")))
    return out.select(
        "test", "n1", "n2", "mean1", "mean2", "median1", "median2", "difference", "u_statistic", "p_value",
        F.when(F.col("p_value").isNotNull(), F.col("p_value") < 0.05).alias("significant"),
    )


def cohort_rank_tests(scores: DataFrame, profile: DataFrame, zone_table: DataFrame) -> DataFrame:
    """The three cohort tests: target routes, high-minority routes and vulnerable zones."""
    spark = scores.sparkSession
    values = (
        scores.select(F.lit("target_routes").alias("test"), F.col("is_target_route").alias("first"),
                      F.col("service_score").alias("value"))
        .unionByName(profile.select(F.lit("high_minority_routes").alias("test"),
                                    F.col("serves_high_minority").alias("first"),
                                    F.col("service_score").alias("value")))
        .unionByName(zone_table.select(F.lit("vulnerable_zones").alias("test"), F.col("vulnerable").alias("first"),
                                       F.col("mean_delay").alias("value")))
        .where(F.col("first").isNotNull())
    )
    sizes = spark.createDataFrame(
        [("target_routes", 2), ("high_minority_routes", 5), ("vulnerable_zones", 2)], "test string, min_n int"
    )
    return rank_test(values, sizes)


def equity_findings(tests: DataFrame, scores: DataFrame, correlations: DataFrame,
                    score_gap_limit: float = 5.0, delay_gap_limit: float = 1.0) -> DataFrame:
    """One row of flags: material score and delay gaps, and the significant correlation pairs."""
    score_gap = tests.where(F.col("test") == "target_routes").select(F.col("difference").alias("score_gap"))
    delay = scores.agg(
        (F.avg(F.when(F.col("is_target_route"), F.col("mean_delay")))
         - F.avg(F.when(~F.col("is_target_route"), F.col("mean_delay")))).alias("delay_gap")
    )
    pairs = correlations.agg(
        F.array_sort(F.collect_list(F.when(F.col("significant"), F.concat_ws(":", "service_measure", "demographic"))))
        .alias("significant_pairs")
    )
    one = delay.join(pairs).join(score_gap.agg(F.first("score_gap").alias("score_gap")))
    return one.select(
        "score_gap", _flag(F.abs(F.col("score_gap")) > score_gap_limit).alias("score_gap_flag"),
        "delay_gap", _flag(F.abs(F.col("delay_gap")) > delay_gap_limit).alias("delay_gap_flag"),
        "significant_pairs",
    )


def equity_trend(profile: DataFrame) -> DataFrame:
    """Least-squares line mean_delay = intercept + slope * minority_pct over routes with both."""
    rows = profile.where(F.col("mean_delay").isNotNull() & F.col("minority_pct").isNotNull())
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("minority_pct", "mean_delay").alias("_cxy"),
        F.var_pop("minority_pct").alias("_vx"),
        F.avg("minority_pct").alias("_mx"),
        F.avg("mean_delay").alias("_my"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("_vx") > 0), F.col("_cxy") / F.col("_vx"))
    return agg.select(
        F.col("n").cast("bigint"), slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept")
    )


def equity_regression(profile: DataFrame, target: str = "service_score",
                      predictors: tuple[str, ...] = DEMOGRAPHIC_MEASURES) -> DataFrame:
    """Ordinary least squares of a service measure on all demographics together, one row per term.

    Spark reduces the routes with all values to means, spreads and correlations; the small system is
    solved from that one row, on standardised predictors, so that their units don't matter. Figures are
    null when there are too few routes, the measure is constant or the predictors depend on each other.
    """
    names = (target, *predictors)
    rows = profile.select(*[F.col(c).cast("double").alias(c) for c in names]).dropna()
    moments = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(c) for c in names]).alias("means"),
        F.array(*[F.var_pop(c) for c in names]).alias("variances"),
        F.array(*[F.covar_pop(a, b) for a in names for b in names]).alias("covariances"),
    )
    terms = ["intercept", *predictors]
    columns = ["coefficient", "std_error", "t_value", "p_value", "r_squared"]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found = _least_squares(int(row.n), row.means, row.variances, row.covariances)
                table = pd.DataFrame(found, index=columns).T if found else pd.DataFrame(None, range(len(terms)), columns, float)
                yield table.assign(term=terms, n=int(row.n))

    schema = "term string, coefficient double, std_error double, t_value double, p_value double, n long, r_squared double"
    solved = moments.mapInPandas(solve, schema)
    return solved.select("term", "coefficient", "std_error", "t_value", "p_value",
                         (F.col("p_value") < 0.05).alias("significant"), "n", "r_squared")


def _least_squares(n: int, means, variances, covariances) -> list | None:
    """Coefficients, their standard errors, t and p values and R squared; the intercept comes first."""
    free = n - len(means)
    if free < 1 or min(variances) <= 0:
        return None
    mean, spread = np.array(means), np.sqrt(variances)
    correlation = np.array(covariances).reshape(len(mean), -1) / np.outer(spread, spread)
    among, with_target = correlation[1:, 1:], correlation[1:, 0]
    if np.linalg.eigvalsh(among)[0] < 1e-10:
        return None
    inverse = np.linalg.inv(among)
    explained = min(1.0, float(with_target @ inverse @ with_target))
    slopes = inverse @ with_target * spread[0] / spread[1:]
    noise = (1 - explained) * spread[0] ** 2 / free  # residual variance over n
    centre = mean[1:] / spread[1:]
    coefficients = np.append(mean[0] - slopes @ mean[1:], slopes)
    errors = np.sqrt(noise * np.append(1 + centre @ inverse @ centre, np.diag(inverse) / spread[1:] ** 2))
    with np.errstate(divide="ignore", invalid="ignore"):
        t = coefficients / errors
    return [coefficients, errors, t, np.array([t_p_value(x, free) for x in t]), np.full(len(t), explained)]


def rider_delay_burden(rides: DataFrame, events: DataFrame, assigned: DataFrame, zone_flags: DataFrame) -> DataFrame:
    """Rider-minutes lost to late buses per year and neighbourhood of the boarding stop.

    A boarding costs the mean lateness (early counts as 0) of its route at its stop in its year.
    ``boardings`` has all of them, ``covered_boardings`` those whose lateness is known. Both sides are
    summed per year, route and stop before they meet.
    """
    key = ["year", "route_id", "stop_id"]
    late = events.where(F.col(D).isNotNull()).groupBy(*key).agg(F.avg(F.greatest(F.col(D), F.lit(0.0))).alias("late"))
    boarded = rides.withColumn("route_id", normalize_route_id("route_id")).groupBy(*key).agg(
        F.coalesce(F.sum("boardings"), F.lit(0.0)).alias("boardings"))
    boarded = boarded.join(events.where(F.col(D).isNotNull()).select("year").distinct(), "year", "left_semi")
    zones = assigned.groupBy("stop_id").agg(F.min("neighborhood").alias("neighborhood"))
    known = F.when(F.col("late").isNotNull(), F.col("boardings"))
    summed = boarded.join(late, key, "left").join(zones, "stop_id", "left").groupBy("year", "neighborhood").agg(
        F.sum("boardings").alias("boardings"),
        F.coalesce(F.sum(known), F.lit(0.0)).alias("covered_boardings"),
        F.coalesce(F.sum(known * F.col("late")), F.lit(0.0)).alias("rider_minutes"),
    )
    return summed.join(zone_flags.select("neighborhood", "vulnerable"), "neighborhood", "left").select(
        "year", "neighborhood", "vulnerable", "boardings", "covered_boardings", "rider_minutes",
        F.when(F.col("covered_boardings") != 0, F.col("rider_minutes") / F.col("covered_boardings"))
        .alias("minutes_per_boarding"),
    )
