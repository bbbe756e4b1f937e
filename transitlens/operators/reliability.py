"""Delay reliability: how late buses run, by route, time and cohort.

All statistics are over events with a non-null (midnight-wrapped) delay and no
outlier removal. Quantiles are exact with linear interpolation (``percentile``);
the aggregate keeps one counter per distinct delay value of a group, and delays are
whole seconds within a day, so its state is bounded however many rows a group
holds. Every aggregate is partial before the shuffle, so a route holding a large
share of all rows costs one combined row per task, not a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import TARGET_ROUTES
from transitlens.functions.delay import DELAY_SCHEMES, delay_category

D = "delay_minutes"

ANALYSIS_CATEGORIES = ("early", "on_time", "minor", "moderate", "major")
_QUANTILES = (0.5, 0.25, 0.75, 0.9, 0.95)


def valid_delays(events: DataFrame, *keys: str) -> DataFrame:
    """Events with a delay and non-null grouping keys (null keys form no group)."""
    cond = F.col(D).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return events.where(cond)


def is_target(route: Column | str = "route_id", targets: Sequence[str] = TARGET_ROUTES) -> Column:
    c = F.col(route) if isinstance(route, str) else route
    return c.isin(list(targets))


def _category_masks(d: Column) -> dict[str, Column]:
    return {
        "early": d < -1.0,
        "on_time": (d >= -1.0) & (d <= 1.0),
        "minor": (d > 1.0) & (d <= 5.0),
        "moderate": (d > 5.0) & (d <= 10.0),
        "major": d > 10.0,
    }


def delay_stat_aggs(d: Column | str = D) -> list[Column]:
    """Aggregate expressions of the standard delay summary (see :func:`finish_delay_stats`)."""
    d = F.col(d) if isinstance(d, str) else d
    aggs = [
        F.count(d).alias("delay_count"),
        F.avg(d).alias("mean_delay"),
        F.percentile(d, list(_QUANTILES)).alias("_q"),
        F.stddev_samp(d).alias("std_delay"),
        F.min(d).alias("min_delay"),
        F.max(d).alias("max_delay"),
    ]
    for name, mask in _category_masks(d).items():
        aggs.append(F.count_if(mask).alias(f"{name}_count"))
    return aggs


def finish_delay_stats(agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Project the summary columns in their documented order."""
    n = F.col("delay_count")
    pct = {c: (100.0 * F.col(f"{c}_count") / n) for c in ANALYSIS_CATEGORIES}
    return agg.select(
        *keys,
        n.cast("bigint").alias("delay_count"),
        "mean_delay",
        F.col("_q")[0].alias("median_delay"),
        "std_delay",
        "min_delay",
        "max_delay",
        F.col("_q")[1].alias("p25_delay"),
        F.col("_q")[2].alias("p75_delay"),
        F.col("_q")[3].alias("p90_delay"),
        F.col("_q")[4].alias("p95_delay"),
        *[F.col(f"{c}_count").cast("bigint").alias(f"{c}_count") for c in ANALYSIS_CATEGORIES],
        *[pct[c].alias(f"{c}_pct") for c in ANALYSIS_CATEGORIES],
        (pct["early"] + pct["on_time"]).alias("on_time_performance"),
    )


def delay_stats_by(events: DataFrame, keys: Sequence[Column], names: Sequence[str]) -> DataFrame:
    """The delay summary per group of key expressions (named ``names``)."""
    keyed = events.select(*[k.alias(n) for k, n in zip(keys, names)], F.col(D))
    agg = valid_delays(keyed, *names).groupBy(*names).agg(*delay_stat_aggs())
    return finish_delay_stats(agg, names)


def delays_by_route(events: DataFrame, targets: Sequence[str] = TARGET_ROUTES) -> DataFrame:
    """Delay summary per route, flagged for the target routes."""
    stats = delay_stats_by(events, [F.col("route_id")], ["route_id"])
    cols = stats.columns
    return stats.select("route_id", is_target("route_id", targets).alias("is_target_route"), *cols[1:])


def delays_by_hour(events: DataFrame) -> DataFrame:
    """Delay summary by hour of the actual arrival."""
    return delay_stats_by(events, [F.hour("actual_ts")], ["hour"])


_DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def delays_by_weekday(events: DataFrame) -> DataFrame:
    """Delay summary by weekday of the service date (Monday 0)."""
    stats = delay_stats_by(events, [F.weekday("service_date")], ["weekday"])
    names = F.element_at(F.array(*[F.lit(n) for n in _DAY_NAMES]), F.col("weekday") + 1)
    cols = stats.columns
    return stats.select("weekday", names.alias("day_name"), *cols[1:])


def delays_by_month(events: DataFrame) -> DataFrame:
    """Delay summary per calendar month of service (``yyyy-MM``)."""
    return delay_stats_by(events, [F.date_format("service_date", "yyyy-MM")], ["year_month"])


_COHORT_METRICS = (
    "mean_delay", "median_delay", "std_delay", "p90_delay", "p95_delay",
    "on_time_performance", "late_pct", "delay_count",
)


def target_vs_other(events: DataFrame, targets: Sequence[str] = TARGET_ROUTES) -> DataFrame:
    """Delay metrics of target routes against all other routes, one row per metric.

    One pass: each cohort's metrics are conditional aggregates of the same scan.
    """
    ev = valid_delays(events).select(is_target("route_id", targets).alias("_t"), F.col(D))
    aggs = []
    for side, cond in (("t", F.col("_t")), ("o", ~F.col("_t"))):
        d = F.when(cond, F.col(D))
        aggs += [
            F.avg(d).alias(f"mean_delay_{side}"),
            F.percentile(d, [0.5, 0.9, 0.95]).alias(f"_q_{side}"),
            F.stddev_samp(d).alias(f"std_delay_{side}"),
            F.count(d).alias(f"delay_count_{side}"),
            F.count_if(cond & (F.col(D) <= 1.0)).alias(f"_on_{side}"),
            F.count_if(cond & (F.col(D) > 5.0)).alias(f"_late_{side}"),
        ]
    wide = ev.agg(*aggs)
    for side in ("t", "o"):
        n = F.col(f"delay_count_{side}")
        wide = wide.withColumns({
            f"median_delay_{side}": F.col(f"_q_{side}")[0],
            f"p90_delay_{side}": F.col(f"_q_{side}")[1],
            f"p95_delay_{side}": F.col(f"_q_{side}")[2],
            f"on_time_performance_{side}": F.try_divide(100.0 * F.col(f"_on_{side}"), n),
            f"late_pct_{side}": F.try_divide(100.0 * F.col(f"_late_{side}"), n),
        })
    stack = ", ".join(
        f"'{m}', CAST(`{m}_t` AS DOUBLE), CAST(`{m}_o` AS DOUBLE)" for m in _COHORT_METRICS
    )
    long = wide.selectExpr(f"stack({len(_COHORT_METRICS)}, {stack}) AS (metric, target, other)")
    diff = F.col("target") - F.col("other")
    return long.select(
        "metric", "target", "other", diff.alias("difference"),
        F.when(F.col("other").isNull() | (F.col("other") == 0), F.lit(None)).otherwise(
            100.0 * diff / F.col("other")
        ).alias("pct_gap"),
    )


def delay_categories(events: DataFrame) -> DataFrame:
    """Events per category under the four named schemes, with each category's share.

    Null delays count as ``unknown`` under ``analysis`` and are skipped by the other
    schemes. All counts come from one aggregation pass (a conditional count per
    scheme and category), so rows are not multiplied by the number of schemes.
    """
    d = F.col(D)
    pairs: list[tuple[str, str, Column]] = []
    for scheme, (bounds, last) in DELAY_SCHEMES.items():
        cat = delay_category(d, scheme, unknown="unknown" if scheme == "analysis" else None)
        labels = [b[0] for b in bounds] + [last] + (["unknown"] if scheme == "analysis" else [])
        for label in labels:
            pairs.append((scheme, label, cat == label))
    aggs = [F.count_if(c).alias(f"c{i}") for i, (_, _, c) in enumerate(pairs)]
    aggs += [F.count(F.lit(1)).alias("_all"), F.count(d).alias("_valid")]
    wide = events.select(D).agg(*aggs)
    stack = ", ".join(
        f"'{s}', '{lab}', c{i}, {'_all' if s == 'analysis' else '_valid'}" for i, (s, lab, _) in enumerate(pairs)
    )
    long = wide.selectExpr(f"stack({len(pairs)}, {stack}) AS (scheme, category, event_count, _den)")
    return long.where(F.col("event_count") > 0).select(
        "scheme", "category", F.col("event_count").cast("bigint"),
        (F.col("event_count") / F.col("_den")).alias("share"),
    )


def wait_times(events: DataFrame, max_headway: float = 120.0) -> DataFrame:
    """Estimated passenger wait per route and overall (route_id null).

    wait = headway / 2 + max(delay, 0) over rows with 0 < headway < ``max_headway``.
    """
    ev = valid_delays(events, "route_id").where((F.col("headway") > 0) & (F.col("headway") < max_headway))
    ev = ev.select("route_id", D, (F.col("headway") / 2.0 + F.greatest(F.col(D), F.lit(0.0))).alias("wait"))
    w, d = F.col("wait"), F.col(D)
    on, late = F.when(d <= 1.0, w), F.when(d > 1.0, w)
    agg = ev.rollup("route_id").agg(
        F.count(w).alias("wait_count"),
        F.avg(w).alias("mean_wait"),
        F.percentile(w, 0.5).alias("median_wait"),
        F.stddev_pop(w).alias("std_wait"),
        F.count(on).alias("on_time_count"),
        F.avg(on).alias("on_time_mean_wait"),
        F.percentile(on, 0.5).alias("on_time_median_wait"),
        F.count(late).alias("delayed_count"),
        F.avg(late).alias("delayed_mean_wait"),
        F.percentile(late, 0.5).alias("delayed_median_wait"),
    )
    return agg.select(
        "route_id", F.col("wait_count").cast("bigint"), "mean_wait", "median_wait", "std_wait",
        F.col("on_time_count").cast("bigint"), "on_time_mean_wait", "on_time_median_wait",
        F.col("delayed_count").cast("bigint"), "delayed_mean_wait", "delayed_median_wait",
    )


def worst_routes(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes with the highest mean delay (ties by route id), rank 1 the worst.

    The top-k is taken on the per-route aggregate, whose size is the number of routes.
    """
    per_route = valid_delays(events, "route_id").groupBy("route_id").agg(
        F.avg(D).alias("mean_delay"), F.count(D).alias("delay_count")
    )
    top = per_route.orderBy(F.desc("mean_delay"), F.asc("route_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("mean_delay"), F.asc("route_id")))
    return top.select(rank.cast("int").alias("rank"), "route_id", "mean_delay",
                      F.col("delay_count").cast("bigint"))


def service_trends(events: DataFrame) -> DataFrame:
    """Monthly delay level and punctuality (share with delay <= 1 minute)."""
    ev = valid_delays(events).select(F.date_format("service_date", "yyyy-MM").alias("year_month"), D)
    agg = ev.where(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.count(D).alias("delay_count"),
        F.avg(D).alias("mean_delay"),
        F.percentile(D, [0.5, 0.9]).alias("_q"),
        F.count_if(F.col(D) <= 1.0).alias("_on"),
    )
    return agg.select(
        "year_month", F.col("delay_count").cast("bigint"), "mean_delay",
        F.col("_q")[0].alias("median_delay"), F.col("_q")[1].alias("p90_delay"),
        (100.0 * F.col("_on") / F.col("delay_count")).alias("on_time_pct"),
    )


def _with_cohorts(events: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Each valid delay once under ``all`` and once under its ``target``/``other`` cohort."""
    ev = valid_delays(events)
    cohort = F.when(is_target("route_id", targets), F.lit("target")).otherwise(F.lit("other"))
    return ev.select(F.explode(F.array(F.lit("all"), cohort)).alias("cohort"), F.col(D))


def delay_histogram(events: DataFrame, bins: int = 30, targets: Sequence[str] = TARGET_ROUTES) -> DataFrame:
    """Equal-width delay histogram per cohort (all, target, other), empty bins included.

    Each cohort's range [min, max] is cut into ``bins`` bins; the last bin also holds
    the maximum, and a cohort with min = max has a single bin. Two passes: ranges
    (three rows, broadcast) then counts per (cohort, bin).
    """
    ev = _with_cohorts(events, targets)
    ranges = ev.groupBy("cohort").agg(F.min(D).alias("lo"), F.max(D).alias("hi"))
    ranges = ranges.withColumn(
        "nb", F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.col("nb"))
    binned = ev.join(F.broadcast(ranges), "cohort").select(
        "cohort",
        F.when(F.col("w") > 0, F.floor((F.col(D) - F.col("lo")) / F.col("w"))).otherwise(F.lit(0)).alias("near"),
        D, "lo", "w", "nb",
    )
    # The division may land one bin off at an edge; the edges themselves decide.
    right = (F.col("near") - (F.col(D) < F.col("lo") + F.col("near") * F.col("w")).cast("int")
             + (F.col(D) >= F.col("lo") + (F.col("near") + 1) * F.col("w")).cast("int"))
    binned = binned.select("cohort", F.least(right, F.col("nb") - 1).cast("int").alias("bin"))
    counts = binned.groupBy("cohort", "bin").agg(F.count(F.lit(1)).alias("event_count"))
    grid = ranges.select("cohort", "lo", "w", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bin"))
    return grid.join(counts, ["cohort", "bin"], "left").select(
        "cohort", F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint").alias("event_count"),
    )


def delay_box_stats(events: DataFrame, targets: Sequence[str] = TARGET_ROUTES, whisker: float = 1.5) -> DataFrame:
    """Box-plot figures per cohort: quartiles, IQR, whiskers at 1.5 IQR and outlier count."""
    ev = _with_cohorts(events, targets)
    q = ev.groupBy("cohort").agg(F.percentile(D, [0.25, 0.5, 0.75]).alias("_q"), F.count(D).alias("delay_count"))
    q = q.select(
        "cohort", "delay_count", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - whisker * F.col("iqr")
    hi_fence = F.col("q3") + whisker * F.col("iqr")
    joined = ev.join(F.broadcast(q.select("cohort", lo_fence.alias("_lf"), hi_fence.alias("_hf"))), "cohort")
    d = F.col(D)
    wh = joined.groupBy("cohort").agg(
        F.min(F.when(d >= F.col("_lf"), d)).alias("whisker_low"),
        F.max(F.when(d <= F.col("_hf"), d)).alias("whisker_high"),
        F.count_if((d < F.col("_lf")) | (d > F.col("_hf"))).alias("outlier_count"),
    )
    return q.join(wh, "cohort").select(
        "cohort", F.col("delay_count").cast("bigint"), "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
        F.col("outlier_count").cast("bigint"),
    )
