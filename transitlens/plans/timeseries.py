"""Clock-regular delay series jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)`` and reads the model events (cleaned events
with both times and -30 <= delay <= 60).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import timeseries as ts
from transitlens.plans.features import load_model_events


def resample_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly system-wide mean delay on the complete hour grid, gaps interpolated in time."""
    return ts.resample_fill(load_model_events(spark, data_dir))


def route_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour by route matrix of z-scored hourly mean delays (0 where a route had no bus)."""
    return ts.route_time_matrix(load_model_events(spark, data_dir))


def wavelet_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wavelet trend, details and denoised delay of every route-stop series."""
    return ts.wavelet_smooth(load_model_events(spark, data_dir))
