"""Seasonal ridership counts: parse the season label and clean ids and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.text import nan_to_null, normalize_stop_id

SEASON_NAMES = ("spring", "summer", "fall", "winter")

RIDERSHIP_COLUMNS = (
    "year", "season_name", "route_id", "route_variant", "direction_id", "trip_start_time", "day_type_id",
    "day_type_name", "stop_name", "stop_id", "stop_sequence", "boardings", "alightings", "load_", "sample_size",
)


def clean_ridership(raw: DataFrame) -> DataFrame:
    """Ridership rows with ``year`` and ``season_name`` parsed from ``season``.

    year is the first four-digit number of the trimmed season; rows without one are
    dropped (repeated rows are separate counts and stay). season_name is the leading
    word when it names a season (its case as given). Stop ids lose a trailing ``.0``;
    NaN counts become null.
    """
    s = F.trim("season")
    year = F.regexp_extract(s, r"([0-9]{4})", 1)
    word = F.regexp_extract(s, r"^([A-Za-z]+)", 1)
    out = raw.select(
        F.when(year != "", year.cast("int")).alias("year"),
        F.when(F.lower(word).isin(list(SEASON_NAMES)), word).alias("season_name"),
        "route_id", "route_variant", "direction_id", "trip_start_time", "day_type_id", "day_type_name",
        "stop_name",
        normalize_stop_id("stop_id").alias("stop_id"),
        F.col("stop_sequence").cast("int").alias("stop_sequence"),
        nan_to_null(F.col("boardings").cast("double")).alias("boardings"),
        nan_to_null(F.col("alightings").cast("double")).alias("alightings"),
        nan_to_null(F.col("load_").cast("double")).alias("load_"),
        F.col("sample_size").cast("int").alias("sample_size"),
    )
    return out.where(F.col("year").isNotNull())


def ingest_ridership(raw: DataFrame, output_path: str) -> None:
    """Write cleaned ridership as Parquet partitioned by year, replacing earlier output. Large years are split over tasks."""
    clean_ridership(raw).hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(output_path)
