"""Ridership: totals by route, year and day type, pandemic periods and recovery.

Sums skip nulls and are 0 when nothing is summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import TARGET_ROUTES

PRE, DURING, POST = "pre_pandemic", "pandemic", "post_pandemic"


def _total(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def pandemic_period(year: Column | str, pandemic_year: int = 2020) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    return F.when(y < pandemic_year, PRE).when(y == pandemic_year, DURING).when(y > pandemic_year, POST)


def ridership_by_route(rides: DataFrame) -> DataFrame:
    """Total boardings, alightings, sample size and ridership (boardings + alightings) per route."""
    agg = rides.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(
        _total("boardings").alias("total_boardings"),
        _total("alightings").alias("total_alightings"),
        F.coalesce(F.sum("sample_size"), F.lit(0)).cast("bigint").alias("total_sample_size"),
    )
    return agg.withColumn("total_ridership", F.col("total_boardings") + F.col("total_alightings"))


def ridership_periods(rides: DataFrame, pandemic_year: int = 2020) -> DataFrame:
    """Totals before, during and after the pandemic year, with the change in yearly average.

    The change compares each period's boardings per year with the pre-pandemic
    period's; it is attached with a window over the (at most three-row) result.
    """
    r = rides.withColumn("period", pandemic_period("year", pandemic_year))
    agg = r.groupBy("period").agg(
        _total("boardings").alias("total_boardings"),
        _total("alightings").alias("total_alightings"),
        F.avg("boardings").alias("mean_boardings"),
        F.array_sort(F.collect_set("year")).alias("years"),
        F.countDistinct("route_id").alias("route_count"),
    )
    agg = agg.withColumn("yearly_avg_boardings", F.col("total_boardings") / F.size("years"))
    pre = F.max(F.when(F.col("period") == PRE, F.col("yearly_avg_boardings"))).over(Window.partitionBy(F.lit(1)))
    change = F.when(
        (F.col("period") != PRE) & pre.isNotNull() & (pre != 0),
        100.0 * (F.col("yearly_avg_boardings") - pre) / pre,
    )
    return agg.select(
        "period", "total_boardings", "total_alightings", "mean_boardings", F.col("years").cast("array<int>"),
        F.col("route_count").cast("bigint"), "yearly_avg_boardings", change.alias("change_vs_pre_pct"),
    )


def ridership_recovery(rides: DataFrame, pandemic_year: int = 2020) -> DataFrame:
    """Per route, boardings per system-wide year of each period and post-vs-pre recovery.

    A period's divisor is the number of distinct years of that period in the whole
    table (three values, broadcast), not the route's own years.
    """
    r = rides.withColumn("period", pandemic_period("year", pandemic_year))
    years = r.groupBy("period").agg(F.countDistinct("year").alias("n_years"))
    per = r.where(F.col("route_id").isNotNull()).groupBy("route_id", "period").agg(_total("boardings").alias("b"))
    per = per.join(F.broadcast(years), "period").withColumn("yearly", F.col("b") / F.col("n_years"))
    wide = per.groupBy("route_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("period") == p, F.col("yearly"))), F.lit(0.0)).alias(f"{name}_yearly_boardings")
        for p, name in ((PRE, "pre"), (DURING, "pandemic"), (POST, "post"))
    ])
    pre, post = F.col("pre_yearly_boardings"), F.col("post_yearly_boardings")
    return wide.withColumn("recovery_pct", F.when(pre == 0, F.lit(0.0)).otherwise(100.0 * (post - pre) / pre))


def ridership_by_year(rides: DataFrame) -> DataFrame:
    """System boardings and alightings per year with the number of routes counted."""
    return rides.groupBy("year").agg(
        _total("boardings").alias("total_boardings"),
        _total("alightings").alias("total_alightings"),
        F.countDistinct("route_id").cast("bigint").alias("route_count"),
    )


def ridership_by_day_type(rides: DataFrame) -> DataFrame:
    """Boardings and alightings per year and day type."""
    return rides.where(F.col("day_type_name").isNotNull()).groupBy("year", "day_type_name").agg(
        _total("boardings").alias("total_boardings"), _total("alightings").alias("total_alightings")
    )


def target_route_ridership(rides: DataFrame, targets: Sequence[str] = TARGET_ROUTES) -> DataFrame:
    """Yearly ridership of each target route with the number of distinct stops counted."""
    return rides.where(F.col("route_id").isin(list(targets))).groupBy("route_id", "year").agg(
        _total("boardings").alias("total_boardings"),
        _total("alightings").alias("total_alightings"),
        F.countDistinct("stop_id").cast("bigint").alias("stop_count"),
    )
