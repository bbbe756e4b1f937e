"""Route-stop delay series and exact windowed history at any series size.

A series is one (route_id, stop_id), ordered by scheduled time, then trip, then
stop order. Features of a row may use only earlier rows of its series.

Window functions partitioned by the series key put a whole series in one task.
Most series are small, but one may hold a large share of all rows, so
:func:`series_frame` splits series above ``split_rows`` rows into day buckets of
their scheduled time and gives every bucket a *halo*: copies of the ``back`` rows
that precede it (and the ``forward`` rows that follow it) in its series. Windows
then run per (series, bucket) and are exact; halo rows are dropped afterwards. The
halo comes from each bucket's first/last ``back`` rows only (a top-k per bucket),
so it costs O(back x buckets) per series, never a pass over the hot series in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.config import MODEL_DELAY_MAX, MODEL_DELAY_MIN

SERIES_KEYS = ("route_id", "stop_id")
# Series order; the last three columns only break ties between rows sharing a key.
SERIES_ORDER = ("scheduled_ts", "half_trip_id", "time_point_order", "actual_ts", "scheduled_headway", "headway")
EVENT_KEY = ("route_id", "stop_id", "half_trip_id", "time_point_order", "scheduled_ts")
D = "delay_minutes"
DEFAULT_SPLIT_ROWS = 2_000_000

PART = "_part"
HALO = "_halo"


def _whole_series():
    """Bucket value of a series that is not split (all its rows share one bucket)."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")


def model_events(events: DataFrame, lo: float = MODEL_DELAY_MIN, hi: float = MODEL_DELAY_MAX) -> DataFrame:
    """Events models learn from: both times present and ``lo`` <= delay <= ``hi``."""
    return events.where(
        F.col("scheduled_ts").isNotNull() & F.col("actual_ts").isNotNull() & F.col(D).between(lo, hi)
        & F.col("route_id").isNotNull() & F.col("stop_id").isNotNull()
    )


def series_order(order: Sequence[str] = SERIES_ORDER) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def _bucket(order: Sequence[str], unit: str) -> Column:
    return F.date_trunc(unit, F.col(order[0]).cast("timestamp_ntz")).cast("timestamp_ntz")


def series_frame(
    df: DataFrame,
    back: int,
    forward: int = 0,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    split_unit: str = "day",
) -> tuple[DataFrame, Window]:
    """Rows plus halo rows, and the window that orders them within (series, bucket).

    Returns ``(frame, window)``. ``frame`` has a boolean ``_halo`` column (True for
    copies taken from neighbouring buckets) and a ``_part`` bucket column; compute
    window expressions over ``window``, then keep rows where ``_halo`` is false.
    Series with at most ``split_rows`` rows form a single bucket and get no halo.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    split = F.col("_n") > split_rows
    with_part = df.join(counts, list(keys)).withColumn(
        PART, F.when(split, _bucket(order, split_unit)).otherwise(_whole_series())
    )
    base = with_part.drop("_n").withColumn(HALO, F.lit(False))
    cols = [c for c in df.columns]
    hot = with_part.where(split).drop("_n")
    halos = []
    if back > 0:
        halos.append(_halo_rows(hot, cols, keys, order, back, before=True))
    if forward > 0:
        halos.append(_halo_rows(hot, cols, keys, order, forward, before=False))
    frame = base
    for h in halos:
        frame = frame.unionByName(h)
    window = Window.partitionBy(*keys, PART).orderBy(*series_order(order))
    return frame, window


def _halo_rows(hot: DataFrame, cols: list[str], keys, order, depth: int, before: bool) -> DataFrame:
    """Copies of the ``depth`` rows before (or after) each bucket, labelled with that bucket."""
    asc = series_order(order)
    desc = [F.col(c).desc_nulls_first() for c in order]
    in_bucket = Window.partitionBy(*keys, PART)
    # The last (first) `depth` rows of each bucket: a per-bucket top-k.
    edge = hot.withColumn("_rk", F.row_number().over(in_bucket.orderBy(*(desc if before else asc))))
    edge = edge.where(F.col("_rk") <= depth)
    # Over all edge rows of a series, the `depth` rows preceding a bucket's first edge
    # row are exactly the `depth` rows preceding the bucket.
    by_series = Window.partitionBy(*keys).orderBy(F.col(PART), *asc)
    row = F.struct(*[F.col(c) for c in cols])
    frame = by_series.rowsBetween(-depth, -1) if before else by_series.rowsBetween(1, depth)
    # The bucket's first edge row (before) or last edge row (after) has the largest rank.
    edge = edge.withColumn("_near", F.collect_list(row).over(frame)).withColumn(
        "_top", F.max("_rk").over(in_bucket)
    ).where(F.col("_rk") == F.col("_top"))
    return edge.select(*[F.col(k).alias(f"_k_{k}") for k in keys], PART, F.explode("_near").alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in cols if c not in keys],
        *[F.col(f"_k_{k}").alias(k) for k in keys],
        PART,
        F.lit(True).alias(HALO),
    ).select(*cols, PART, HALO)


def series_positions(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: Sequence[str] = SERIES_ORDER,
                     split_rows: int = DEFAULT_SPLIT_ROWS, split_unit: str = "day") -> DataFrame:
    """0-based position of each row in its series and the series length ``_series_n``.

    Hot series are numbered per day bucket; bucket offsets come from a running sum
    over the per-bucket counts (one row per bucket).
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_series_n"))
    split = F.col("_series_n") > split_rows
    d = df.join(counts, list(keys)).withColumn(
        PART, F.when(split, _bucket(order, split_unit)).otherwise(_whole_series())
    )
    local = F.row_number().over(Window.partitionBy(*keys, PART).orderBy(*series_order(order))) - 1
    d = d.withColumn("_local", local)
    sizes = d.groupBy(*keys, PART).agg(F.count(F.lit(1)).alias("_bn"))
    offs = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_bn").over(Window.partitionBy(*keys).orderBy(F.col(PART).asc_nulls_first())
                              .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_bn")
    return d.join(offs, [*keys, PART], "left").withColumn(
        "_pos", (F.col("_off") + F.col("_local")).cast("long")
    ).drop("_local", "_off", PART)
