"""Dimension tables: stops, routes and the rider survey."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.text import trim_strings

STOP_COLUMNS = {
    "stop_id": "string", "stop_code": "string", "stop_name": "string", "stop_lat": "double",
    "stop_lon": "double", "municipality": "string", "wheelchair_boarding": "int",
}
ROUTE_COLUMNS = {
    "route_id": "string", "route_short_name": "string", "route_long_name": "string", "route_desc": "string",
    "route_type": "int", "route_color": "string",
}
SURVEY_COLUMNS = {
    "objectid": "bigint", "aggregation_level": "string", "service_mode": "string", "reporting_group": "string",
    "measure_group": "string", "measure": "string", "category": "string", "weighted_percent": "double",
}


def _typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    present = set(df.columns)
    return df.select(*[
        (F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in columns.items()
    ])


def clean_stops(raw: DataFrame) -> DataFrame:
    """Stops by name with typed coordinates; stop_id and stop_name trimmed, null coordinates kept."""
    df = _typed(raw, STOP_COLUMNS)
    return df.withColumns({"stop_id": F.trim("stop_id"), "stop_name": F.trim("stop_name")})


def clean_routes(raw: DataFrame) -> DataFrame:
    """Routes by name with every string trimmed."""
    return trim_strings(_typed(raw, ROUTE_COLUMNS))


def clean_rider_survey(raw: DataFrame, survey_year: int = 2024) -> DataFrame:
    """Rider survey shares, tagged with the survey year."""
    if "objectid" not in raw.columns and "ObjectId" in raw.columns:
        raw = raw.withColumnRenamed("ObjectId", "objectid")
    return _typed(raw, SURVEY_COLUMNS).withColumn("survey_year", F.lit(survey_year).cast("int"))


def write_table(df: DataFrame, output_path: str, fmt: str = "parquet") -> None:
    """Write a small table, replacing earlier output."""
    df.write.mode("overwrite").format(fmt).save(output_path)
