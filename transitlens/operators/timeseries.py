"""System and route delay series on a regular clock: resampling, gap filling, matrices, smoothing.

Hourly tables are bounded by the time span of the data (about 57,000 hours for
six and a half years), not by its volume; every step still runs partitioned:
gap filling works per month with a carry-over from neighbouring months, and the
wavelet smoother runs on the route-stop series windows of :mod:`series`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.operators.features import KEY_COLS, _series_input
from transitlens.operators.series import D, DEFAULT_SPLIT_ROWS, HALO, SERIES_KEYS, series_frame
from transitlens.operators.window_terms import DB4_DEC_HI, DB4_DEC_LO


# ---------------------------------------------------------------- hourly grid and gap filling

def hourly_means(events: DataFrame, time_col: str = "scheduled_ts", value: str = D,
                 by: Sequence[str] = ()) -> DataFrame:
    """Event count and mean ``value`` per clock hour of ``time_col`` (and the ``by`` keys)."""
    hour = F.date_trunc("hour", F.col(time_col)).cast("timestamp_ntz").alias("hour")
    return events.where(F.col(time_col).isNotNull() & F.col(value).isNotNull()).groupBy(*by, hour).agg(
        F.count(F.lit(1)).alias("event_count"), F.avg(value).alias("mean_delay"))


def hour_grid(spark, start, end) -> DataFrame:
    """Every clock hour from ``start`` to ``end`` inclusive, generated across partitions."""
    if start is None or end is None:
        return spark.createDataFrame([], "hour timestamp_ntz")
    n = int((end - start).total_seconds() // 3600) + 1
    return spark.range(n).select(
        F.timestamp_add("HOUR", F.col("id"), F.lit(start).cast("timestamp_ntz")).alias("hour"))


def fill_gaps(grid: DataFrame, time_col: str, value: str, bucket: str = "month") -> DataFrame:
    """Fill null ``value`` cells of a regular grid by time-linear interpolation.

    A cell between two observed cells takes the straight line between them; cells
    before the first (after the last) observed cell take that cell's value. The
    previous and next observed cell are found per ``bucket`` (a window per month),
    and for cells with none in their own bucket from a carry-over over bucket
    summaries (one row per bucket), so no step needs the whole grid in one task.
    Adds ``filled_<value>`` and ``fill_method`` (observed, interpolated, forward,
    backward, or null when nothing is observed).
    """
    t = F.col(time_col)
    g = grid.withColumn("_b", F.date_trunc(bucket, t).cast("timestamp_ntz"))
    obs = F.when(F.col(value).isNotNull(), F.struct(t.alias("t"), F.col(value).alias("v")))
    g = g.withColumn("_o", obs)
    inb = Window.partitionBy("_b").orderBy(t)
    g = g.withColumns({
        "_p": F.last("_o", ignorenulls=True).over(inb.rowsBetween(Window.unboundedPreceding, 0)),
        "_n": F.first("_o", ignorenulls=True).over(inb.rowsBetween(0, Window.unboundedFollowing)),
    })
    # Last and first observed cell of each bucket, carried across buckets.
    per_bucket = g.groupBy("_b").agg(F.max("_o").alias("_last"), F.min("_o").alias("_first"))
    across = Window.orderBy("_b")
    carry = per_bucket.select(
        "_b",
        F.last("_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_cp"),
        F.first("_first", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_cn"),
    )
    g = g.join(carry, "_b", "left")
    p = F.coalesce(F.col("_p"), F.col("_cp"))
    n = F.coalesce(F.col("_n"), F.col("_cn"))
    span = F.timestamp_diff("SECOND", p["t"], n["t"])
    frac = F.timestamp_diff("SECOND", p["t"], t) / span
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(p.isNotNull() & n.isNotNull(), p["v"] + (n["v"] - p["v"]) * frac)
        .when(p.isNotNull(), p["v"])
        .when(n.isNotNull(), n["v"])
    )
    method = (
        F.when(F.col(value).isNotNull(), "observed")
        .when(p.isNotNull() & n.isNotNull(), "interpolated")
        .when(p.isNotNull(), "forward")
        .when(n.isNotNull(), "backward")
    )
    return g.withColumns({f"filled_{value}": filled, "fill_method": method}).drop("_b", "_o", "_p", "_n", "_cp", "_cn")


def resample_fill(events: DataFrame, time_col: str = "scheduled_ts") -> DataFrame:
    """System-wide mean delay per clock hour on the complete hour grid, gaps interpolated.

    Columns: hour, event_count (0 in a gap), mean_delay (null in a gap),
    filled_mean_delay, fill_method.
    """
    spark = events.sparkSession
    hourly = hourly_means(events, time_col)
    lo, hi = hourly.agg(F.min("hour"), F.max("hour")).first()
    grid = hour_grid(spark, lo, hi).join(hourly, "hour", "left")
    grid = grid.withColumn("event_count", F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint"))
    return fill_gaps(grid, "hour", "mean_delay").select(
        "hour", "event_count", "mean_delay", "filled_mean_delay", "fill_method")


# ---------------------------------------------------------------- hour by route matrix

def route_time_matrix(events: DataFrame, time_col: str = "scheduled_ts", prefix: str = "route_") -> DataFrame:
    """One row per clock hour with any event, one column per route: z-scored hourly mean delay.

    A route's z-score uses the mean and population spread of its own hourly means;
    a route without events in an hour (or with zero spread) gets 0, the route's
    mean. The column set is the routes present, in sorted order (bounded by the
    route network); the pivot runs as one partial aggregation per hour.
    """
    hourly = hourly_means(events, time_col, by=("route_id",)).where(F.col("route_id").isNotNull())
    stats = hourly.groupBy("route_id").agg(F.avg("mean_delay").alias("_m"), F.stddev_pop("mean_delay").alias("_s"))
    z = hourly.join(stats, "route_id").select(
        "hour", "route_id",
        F.when(F.col("_s") > 0, (F.col("mean_delay") - F.col("_m")) / F.col("_s")).otherwise(0.0).alias("_z"),
    )
    routes = sorted(r[0] for r in stats.select("route_id").collect())
    wide = z.groupBy("hour").pivot("route_id", routes).agg(F.first("_z"))
    return wide.select("hour", *[F.coalesce(F.col(f"`{r}`"), F.lit(0.0)).alias(f"{prefix}{r}") for r in routes])


# ---------------------------------------------------------------- wavelet smoothing

def _taps(x: Column | str, weights: Sequence[float], w: Window, step: int) -> Column:
    """Causal filter: sum_k weights[k] * x[t - step * k], missing history replaced by x[t]."""
    col = F.col(x) if isinstance(x, str) else x
    terms = [weights[0] * col] + [
        weights[k] * F.coalesce(F.lag(col, step * k).over(w), col) for k in range(1, len(weights))
    ]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def soft_threshold(x: Column, lam: Column) -> Column:
    return F.signum(x) * F.greatest(F.abs(x) - lam, F.lit(0.0))


def wavelet_smooth(events: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Causal two-level db4 decomposition of each route-stop delay series and a denoised delay.

    An undecimated (a trous) transform with the db4 low-pass filter, applied to
    each row's own and earlier delays only: ``smooth_1`` is the level-1 low-pass,
    ``trend`` the level-2 low-pass (filter dilated by two), ``detail_1 = delay -
    smooth_1`` and ``detail_2 = smooth_1 - trend``, so ``delay = trend + detail_2 +
    detail_1`` exactly. ``denoised`` soft-thresholds both details with the
    universal threshold sigma * sqrt(2 ln n) of the series (sigma = median |detail|
    / 0.6745, n = series length). Missing history at a series start repeats the
    current value. Hot series are split into day buckets with a 21-row halo, so
    every value is exact.
    """
    lo = [c / math.sqrt(2.0) for c in DB4_DEC_LO]  # unit DC gain
    depth = (len(lo) - 1) * 3  # 7 taps at step 1, then 7 at step 2
    base = _series_input(events)
    frame, w = series_frame(base, back=depth, split_rows=split_rows)
    frame = frame.withColumn("smooth_1", _taps(D, lo, w, 1))
    frame = frame.withColumn("trend", _taps("smooth_1", lo, w, 2))
    s = frame.where(~F.col(HALO)).select(
        *KEY_COLS, F.col(D).alias("delay_minutes"), "trend",
        (F.col("smooth_1") - F.col("trend")).alias("detail_2"),
        (F.col(D) - F.col("smooth_1")).alias("detail_1"),
    )
    noise = s.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(F.abs("detail_1"), 0.5, 10000).alias("_m1"),
        F.percentile_approx(F.abs("detail_2"), 0.5, 10000).alias("_m2"),
    )
    root = F.sqrt(2.0 * F.log(F.greatest(F.col("_n"), F.lit(2))))
    s = s.join(noise, list(SERIES_KEYS))
    lam1 = F.col("_m1") / 0.6745 * root
    lam2 = F.col("_m2") / 0.6745 * root
    denoised = F.col("trend") + soft_threshold(F.col("detail_2"), lam2) + soft_threshold(F.col("detail_1"), lam1)
    return s.select(*KEY_COLS, "delay_minutes", "trend", "detail_2", "detail_1", denoised.alias("denoised"))
