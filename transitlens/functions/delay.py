"""Delay arithmetic and the project's named delay bucketings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.functions.text import col_of

MINUTES_PER_DAY = 1440.0
HALF_DAY_MINUTES = 720.0


def wrap_midnight(c: Column | str) -> Column:
    """Bring a time-of-day difference into a half day: minus 1440 above 720, plus 1440 below -720."""
    d = col_of(c)
    d1 = F.when(d > HALF_DAY_MINUTES, d - MINUTES_PER_DAY).otherwise(d)
    return F.when(d1 < -HALF_DAY_MINUTES, d1 + MINUTES_PER_DAY).otherwise(d1)


def delay_minutes(scheduled_seconds: Column | str, actual_seconds: Column | str) -> Column:
    """(actual - scheduled) in fractional minutes, positive when late, wrapped around midnight."""
    return wrap_midnight((col_of(actual_seconds) - col_of(scheduled_seconds)) / 60.0)


# Bucket schemes: (label, upper bound, bound closed) in order; the last label takes the rest.
DELAY_SCHEMES: dict[str, tuple[list[tuple[str, float, bool]], str]] = {
    # analysis: early below -1, on time within a minute, then minor/moderate/major lateness
    "analysis": ([("early", -1.0, False), ("on_time", 1.0, True), ("minor", 5.0, True), ("moderate", 10.0, True)], "major"),
    # preprocess: right-closed bins at 1, 5, 10, 15 with the labels shifted by one bin
    "preprocess": ([("early", 1.0, True), ("on_time", 5.0, True), ("minor", 10.0, True), ("moderate", 15.0, True)], "major"),
    # evaluation: right-closed bins at -1, 1, 5, 15
    "evaluation": ([("very_early", -1.0, True), ("on_time", 1.0, True), ("late", 5.0, True), ("very_late", 15.0, True)], "extreme"),
    # report: early below -2, then right-closed at 5, 10, 15
    "report": ([("early", -2.0, False), ("on_time", 5.0, True), ("late", 10.0, True), ("very_late", 15.0, True)], "extreme"),
}


def delay_category(c: Column | str, scheme: str = "analysis", unknown: str | None = None) -> Column:
    """Category label of a delay under a named scheme; null delays give ``unknown`` (null by default)."""
    bounds, last = DELAY_SCHEMES[scheme]
    d = col_of(c)
    expr = F.when(d.isNull(), F.lit(unknown))
    for label, bound, closed in bounds:
        expr = expr.when(d <= bound if closed else d < bound, F.lit(label))
    return expr.otherwise(F.lit(last))


def is_on_time(c: Column | str, rule: str = "analysis") -> Column:
    """On-time test: ``analysis`` is d <= 1 (early included); ``equity`` is -2 <= d <= 5."""
    d = col_of(c)
    if rule == "analysis":
        return d <= 1.0
    if rule == "equity":
        return (d >= -2.0) & (d <= 5.0)
    raise ValueError(f"unknown on-time rule {rule!r}")
