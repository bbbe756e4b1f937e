"""Serving scores, live history fallback and the stateful streams against direct replays."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from transitlens.functions.timefmt import local_wall_clock
from transitlens.plans import streams


def _nan_equal(a, b):
    return (a is None or (isinstance(a, float) and math.isnan(a))) and (b is None or math.isnan(b)) or \
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_local_clock_of_forecasts_is_wall_clock(spark):
    df = spark.createDataFrame([("2026-01-05T12:30:00Z",)], "t string").selectExpr("CAST(t AS timestamp) AS t")
    assert str(df.select(local_wall_clock("t")).first()[0]) == "2026-01-05 07:30:00"
