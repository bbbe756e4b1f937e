"""Training-period delay statistics and the historical-mean baselines built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.config import HOLDOUT_YEARS, TRAIN_YEARS
from transitlens.operators.features import is_training
from transitlens.operators.series import D, EVENT_KEY

# Statistic levels and their key columns.
LEVELS: dict[str, tuple[str, ...]] = {
    "route": ("route_id",),
    "stop": ("stop_id",),
    "hour": ("hour",),
    "route_hour": ("route_id", "hour"),
    "route_stop": ("route_id", "stop_id"),
    "route_stop_hour": ("route_id", "stop_id", "hour"),
    "route_stop_order": ("route_id", "stop_id", "time_point_order"),
    "route_direction_hour": ("route_id", "direction_id", "hour"),
    "global": (),
}
KEY_COLUMNS = ("route_id", "stop_id", "direction_id", "hour", "time_point_order")

# Fallback orders: the most specific level with a mean wins.
BASELINE_ORDER = ("route_stop_hour", "route_stop", "route_direction_hour", "route_hour", "route", "stop", "hour", "global")
FALLBACK_MODEL_ORDER = ("route_stop_hour", "route_stop", "route_hour", "hour", "route", "stop")


def keyed_events(events: DataFrame) -> DataFrame:
    """Events with the statistic keys: hour of the scheduled time, null stop order as -1."""
    return events.select(
        "route_id", "stop_id", "direction_id", F.hour("scheduled_ts").alias("hour"),
        F.coalesce(F.col("time_point_order"), F.lit(-1)).alias("time_point_order"),
        D, "scheduled_headway", "service_date", F.col("time_point_order").alias("_raw_order"),
    )


def history_stats(events: DataFrame, train_years: Sequence[int] = TRAIN_YEARS) -> DataFrame:
    """Row count, mean and sample std of delay at every level, from training rows only.

    All levels are one grouping-sets aggregation (partial aggregation before the
    shuffle). std of one row is 0; the global std is 1 when undefined or 0. The
    global row also carries the median scheduled headway and the maximum stop order.
    """
    train = keyed_events(events.where(is_training(train_years)))
    sets = [[F.col(c) for c in keys] for keys in LEVELS.values()]
    agg = train.groupingSets(sets, *[F.col(c) for c in KEY_COLUMNS]).agg(
        F.grouping_id(*[F.col(c) for c in KEY_COLUMNS]).alias("_gid"),
        F.count(F.lit(1)).alias("row_count"),
        F.avg(D).alias("mean_delay"),
        F.stddev_samp(D).alias("std_delay"),
    )
    level = None
    for name, keys in LEVELS.items():
        gid = sum(1 << (len(KEY_COLUMNS) - 1 - i) for i, c in enumerate(KEY_COLUMNS) if c not in keys)
        cond = F.col("_gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    glob = train.agg(F.percentile("scheduled_headway", 0.5).alias("median_headway"),
                     F.max("_raw_order").alias("max_stop_order"))
    out = agg.withColumn("level", level).join(F.broadcast(glob.withColumn("level", F.lit("global"))), "level", "left")
    is_global = F.col("level") == "global"
    std = F.coalesce(F.col("std_delay"), F.lit(0.0))
    std = F.when(is_global & (std == 0), 1.0).otherwise(std)
    return out.select(
        "level", *[F.col(c) for c in KEY_COLUMNS], F.col("row_count").cast("bigint"), "mean_delay",
        std.alias("std_delay"), "median_headway", F.col("max_stop_order").cast("int"),
    )


def attach_level_means(events: DataFrame, stats: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add ``mean__<level>`` for each level by a left join on that level's keys.

    Each level table has one row per key value (bounded by the route network);
    Spark broadcasts the small ones by measured size and shuffles the rest.
    """
    ev = events.withColumn("hour", F.hour("scheduled_ts")).withColumn(
        "_order_key", F.coalesce(F.col("time_point_order"), F.lit(-1)))
    for lvl in levels:
        keys = LEVELS[lvl]
        t = stats.where(F.col("level") == lvl)
        if not keys:
            ev = ev.join(F.broadcast(t.select(F.col("mean_delay").alias(f"mean__{lvl}"))), how="left")
            continue
        sel = [F.col(k).alias(k if k != "time_point_order" else "_order_key") for k in keys]
        jk = [k if k != "time_point_order" else "_order_key" for k in keys]
        ev = ev.join(t.select(*sel, F.col("mean_delay").alias(f"mean__{lvl}")), jk, "left")
    return ev


def _first_found(levels: Sequence[str]) -> tuple[Column, Column]:
    value = F.coalesce(*[F.col(f"mean__{lvl}") for lvl in levels])
    source = None
    for lvl in levels:
        c = F.col(f"mean__{lvl}").isNotNull()
        source = F.when(c, F.lit(lvl)) if source is None else source.when(c, F.lit(lvl))
    return value, source


def historical_baseline(events: DataFrame, train_years: Sequence[int] = TRAIN_YEARS,
                        holdout_years: Sequence[int] = HOLDOUT_YEARS, stats: DataFrame | None = None) -> DataFrame:
    """For each holdout event, the most specific training mean available and its level.

    ``stats`` are saved :func:`history_stats`; without them they are computed for every level anew.
    """
    stats = history_stats(events, train_years) if stats is None else stats
    hold = events.where(is_training(holdout_years))
    ev = attach_level_means(hold, stats, BASELINE_ORDER)
    value, source = _first_found(BASELINE_ORDER)
    return ev.select(*EVENT_KEY, F.col(D).alias("actual_delay"), value.alias("baseline"),
                     source.alias("baseline_source"))


def baseline_predictions(events: DataFrame, train_years: Sequence[int] = TRAIN_YEARS,
                         holdout_years: Sequence[int] = HOLDOUT_YEARS, stats: DataFrame | None = None) -> DataFrame:
    """Fallback historical-mean and constant-median predictions for holdout events (``stats`` as above)."""
    stats = history_stats(events, train_years) if stats is None else stats
    med = events.where(is_training(train_years)).agg(F.percentile(D, 0.5).alias("median_prediction"))
    hold = events.where(is_training(holdout_years))
    ev = attach_level_means(hold, stats, FALLBACK_MODEL_ORDER).join(F.broadcast(med), how="left")
    value, _ = _first_found(FALLBACK_MODEL_ORDER)
    return ev.select(*EVENT_KEY, F.col(D).alias("actual_delay"),
                     F.coalesce(value, F.col("median_prediction")).alias("fallback_prediction"),
                     "median_prediction")


def models_long(pred: DataFrame) -> DataFrame:
    """Baseline predictions as (model, prediction, actual) rows."""
    return pred.select(
        F.explode(F.array(
            F.struct(F.lit("fallback").alias("model"), F.col("fallback_prediction").alias("prediction")),
            F.struct(F.lit("median").alias("model"), F.col("median_prediction").alias("prediction")),
        )).alias("_m"),
        F.col("actual_delay").alias("actual"),
    ).select("_m.model", "_m.prediction", "actual")


def regression_metrics(scored: DataFrame, group: str = "model") -> DataFrame:
    """Row count, MAE, MSE, RMSE, R^2 (null when SST is 0) and MAPE over non-zero actuals."""
    err = F.col("prediction") - F.col("actual")
    agg = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("actual").alias("_var"),
        F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")) * 100.0)).alias("mape"),
    )
    sst = F.col("_var") * F.col("row_count")
    return agg.select(
        group, F.col("row_count").cast("bigint"), "mae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(sst > 0, 1.0 - F.col("_sse") / sst).alias("r2"), "mape",
    )


def early_metrics(scored: DataFrame, group: str = "model") -> DataFrame:
    """Detection of early buses (delay < 0) by negative predictions: precision, recall, F1 and more."""
    early = F.col("actual") < 0
    pred_early = F.col("prediction") < 0
    agg = scored.groupBy(group).agg(
        F.count_if(early & pred_early).alias("_tp"),
        F.count_if(pred_early).alias("_pp"),
        F.count_if(early).alias("_p"),
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.when(early, F.abs(F.col("prediction") - F.col("actual")))).alias("early_mae"),
    )
    precision = F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).otherwise(0.0)
    recall = F.when(F.col("_p") > 0, F.col("_tp") / F.col("_p")).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return agg.select(
        group, precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), "early_mae",
        (F.col("_p") / F.col("_n")).alias("early_share"), (F.col("_pp") / F.col("_n")).alias("negative_rate"),
    )


def error_slices(pred: DataFrame, top: int = 10) -> DataFrame:
    """MAE of the fallback baseline by route and stop (ten worst each), by hour and by delay bucket."""
    from transitlens.functions.delay import delay_category

    err = F.abs(F.col("fallback_prediction") - F.col("actual_delay"))
    base = pred.select(
        "route_id", "stop_id", F.hour("scheduled_ts").cast("string").alias("hour"),
        delay_category(F.col("actual_delay"), "evaluation").alias("bucket"), err.alias("_e"),
    )
    parts = []
    for name in ("route", "stop", "hour", "bucket"):
        col = {"route": "route_id", "stop": "stop_id"}.get(name, name)
        g = base.groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"), F.avg("_e").alias("mae"))
        if name in ("route", "stop"):
            g = g.orderBy(F.desc("mae"), F.asc("value")).limit(top)
        parts.append(g.select(F.lit(name).alias("slice"), "value", "row_count", "mae"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
