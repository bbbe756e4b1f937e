"""Service quality: headway regularity, the composite service score and disparities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import TARGET_ROUTES
from transitlens.operators.reliability import D, is_target

MAX_HEADWAY = 120.0

# Weights of the composite service score's components.
SCORE_WEIGHTS = {"on_time": 0.35, "mean_delay": 0.25, "consistency": 0.20, "variability": 0.20}


def _headway_rows(events: DataFrame, max_headway: float) -> DataFrame:
    sh, h = F.col("scheduled_headway"), F.col("headway")
    ok = (sh > 0) & (sh < max_headway) & (h > 0) & (h < max_headway)
    return events.where(ok & F.col("route_id").isNotNull()).select(
        "route_id", sh.alias("sh"), h.alias("h"), (h - sh).alias("dev")
    )


def headway_aggs() -> list[Column]:
    dev = F.col("dev")
    return [
        F.count(dev).alias("headway_count"),
        F.avg("sh").alias("mean_scheduled"),
        F.avg("h").alias("mean_actual"),
        F.avg(dev).alias("mean_dev"),
        F.stddev_samp(dev).alias("std_dev"),
        (1.0 - F.avg(F.abs(dev)) / F.avg("sh")).alias("consistency"),
        (100.0 * F.count_if(F.abs(dev) <= 2.0) / F.count(dev)).alias("pct_within_2"),
    ]


def headway_consistency(events: DataFrame, max_headway: float = MAX_HEADWAY) -> DataFrame:
    """How regularly each route keeps its scheduled headway (both headways in (0, 120) minutes).

    consistency = 1 - mean(|actual - scheduled|) / mean(scheduled); it can be negative.
    """
    agg = _headway_rows(events, max_headway).groupBy("route_id").agg(*headway_aggs())
    return agg.select(
        "route_id", F.col("headway_count").cast("bigint"), "mean_scheduled", "mean_actual", "mean_dev",
        "std_dev", "consistency", "pct_within_2",
    )


def average_rank_desc(score: str) -> Column:
    """Descending rank where ties share the average of their positions (2.5 for a two-way tie).

    Used on per-route tables, whose size is the number of routes.
    """
    w = Window.orderBy(F.desc_nulls_last(score))
    ties = F.count(F.lit(1)).over(Window.partitionBy(score))
    return F.rank().over(w) + (ties - 1) / 2.0


def service_scores(
    events: DataFrame, targets: Sequence[str] = TARGET_ROUTES, max_headway: float = MAX_HEADWAY
) -> DataFrame:
    """Composite 0-100 service score and rank per route with at least one valid delay.

    score = weighted mean of 0.35 * on-time %, 0.25 * max(0, 100 - 10 |mean delay|),
    0.20 * 100 * headway consistency and 0.20 * max(0, 100 - 10 * std delay), over the
    components present: a route without headway rows drops the consistency weight;
    an undefined std scores 0 and keeps its weight.
    """
    d = F.col(D)
    delays = events.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count(d).alias("_n"),
        F.avg(d).alias("mean_delay"),
        F.stddev_samp(d).alias("std_delay"),
        F.count_if(d <= 1.0).alias("_on"),
    ).where(F.col("_n") > 0)
    heads = _headway_rows(events, max_headway).groupBy("route_id").agg(
        (1.0 - F.avg(F.abs(F.col("dev"))) / F.avg("sh")).alias("consistency")
    )
    scored = delays.join(heads, "route_id", "left").withColumn("on_time_pct", 100.0 * F.col("_on") / F.col("_n"))
    w = SCORE_WEIGHTS
    on_c = w["on_time"] * F.col("on_time_pct")
    mean_c = w["mean_delay"] * F.greatest(F.lit(0.0), 100.0 - 10.0 * F.abs(F.col("mean_delay")))
    cons_c = w["consistency"] * 100.0 * F.col("consistency")
    std_c = w["variability"] * F.coalesce(F.greatest(F.lit(0.0), 100.0 - 10.0 * F.col("std_delay")), F.lit(0.0))
    has_cons = F.col("consistency").isNotNull()
    total = on_c + mean_c + std_c + F.when(has_cons, cons_c).otherwise(0.0)
    weight = w["on_time"] + w["mean_delay"] + w["variability"] + F.when(has_cons, w["consistency"]).otherwise(0.0)
    scored = scored.withColumn("service_score", total / weight)
    return scored.select(
        "route_id", F.col("event_count").cast("bigint"), "mean_delay", "std_delay", "on_time_pct", "consistency",
        "service_score", average_rank_desc("service_score").alias("service_rank"),
        is_target("route_id", targets).alias("is_target_route"),
    )


def service_disparities(scores: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Routes whose score lies strictly beyond +-``threshold_pct`` % of the system mean.

    The system mean and spread are aggregates over the per-route table (one value
    per route), attached with an unpartitioned window over that small table.
    """
    s = scores.where(F.col("service_score").isNotNull())
    whole = Window.partitionBy(F.lit(1))
    m = F.avg("service_score").over(whole)
    sd = F.stddev_samp("service_score").over(whole)
    s = s.select("route_id", "service_score", "is_target_route", m.alias("system_mean"), sd.alias("system_std"))
    t = threshold_pct / 100.0
    sc, mean = F.col("service_score"), F.col("system_mean")
    return s.select(
        "route_id", "service_score",
        (100.0 * (sc - mean) / mean).alias("deviation_pct"),
        F.when(sc > mean * (1 + t), "above").when(sc < mean * (1 - t), "below").otherwise("typical").alias("disparity"),
        "is_target_route", "system_mean", "system_std",
    )
