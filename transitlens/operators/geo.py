"""Stops to neighbourhoods: a range join on boxes, then a bounded nearest-centre search.

Neither step compares every stop with every zone. Both sides are put on a grid of
latitude/longitude cells and joined on the cell (an equi-join Spark can shuffle or
broadcast by size): a zone box is listed under each cell it overlaps, and a stop
probes only the cells within the search radius of its position.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.config import CITY_MUNICIPALITY, EARTH_RADIUS_KM
from transitlens.functions.geo import haversine_km

KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0


def city_stops(stops: DataFrame, municipality: str = CITY_MUNICIPALITY) -> DataFrame:
    """Stops of one municipality (exact match after trimming) with both coordinates."""
    return stops.where(
        (F.trim("municipality") == municipality) & F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()
    ).select(F.trim("stop_id").alias("stop_id"), "stop_lat", "stop_lon")


def _cell(x, size: float):
    return F.floor(x / F.lit(size)).cast("long")


def stop_zones(
    stops: DataFrame,
    zones: DataFrame,
    municipality: str = CITY_MUNICIPALITY,
    max_km: float = 3.0,
    cell_degrees: float = 0.05,
) -> DataFrame:
    """Assign each city stop to a neighbourhood.

    A stop lies in a zone when it is inside the zone's box (edges included) and takes
    the containing zone of lowest priority number (``match_type`` box). Otherwise it
    takes the zone with the nearest centre by great-circle distance if within
    ``max_km`` (ties to lower priority; ``nearest``), else none.
    """
    pts = city_stops(stops, municipality).withColumns(
        {"_ci": _cell(F.col("stop_lat"), cell_degrees), "_cj": _cell(F.col("stop_lon"), cell_degrees)}
    )
    z = zones.select("neighborhood", "priority", "lat_min", "lat_max", "lon_min", "lon_max", "center_lat", "center_lon")

    # Range join: every zone box listed under each grid cell it overlaps.
    box_cells = z.select(
        "neighborhood", "priority", "lat_min", "lat_max", "lon_min", "lon_max",
        F.explode(F.sequence(_cell(F.col("lat_min"), cell_degrees), _cell(F.col("lat_max"), cell_degrees))).alias("_ci"),
        F.sequence(_cell(F.col("lon_min"), cell_degrees), _cell(F.col("lon_max"), cell_degrees)).alias("_cjs"),
    ).select("*", F.explode("_cjs").alias("_cj")).drop("_cjs")
    inside = (
        (F.col("stop_lat") >= F.col("lat_min")) & (F.col("stop_lat") <= F.col("lat_max"))
        & (F.col("stop_lon") >= F.col("lon_min")) & (F.col("stop_lon") <= F.col("lon_max"))
    )
    boxed = pts.join(box_cells, ["_ci", "_cj"]).where(inside).groupBy("stop_id").agg(
        F.min_by("neighborhood", F.struct("priority", "neighborhood")).alias("box_zone")
    )

    # Nearest centre: each stop probes the cells within max_km of it.
    lat_reach = int(math.ceil(max_km / (KM_PER_DEGREE * cell_degrees))) + 1
    lon_km = KM_PER_DEGREE * F.greatest(F.cos(F.radians("stop_lat")), F.lit(1e-6)) * cell_degrees
    lon_reach = (F.ceil(F.lit(max_km) / lon_km) + 1).cast("long")
    probes = pts.select(
        "stop_id", "stop_lat", "stop_lon",
        F.explode(F.sequence(F.col("_ci") - lat_reach, F.col("_ci") + lat_reach)).alias("_pi"),
        F.sequence(F.col("_cj") - lon_reach, F.col("_cj") + lon_reach).alias("_pjs"),
    ).select("*", F.explode("_pjs").alias("_pj")).drop("_pjs")
    centres = z.select(
        "neighborhood", "priority", "center_lat", "center_lon",
        _cell(F.col("center_lat"), cell_degrees).alias("_pi"), _cell(F.col("center_lon"), cell_degrees).alias("_pj"),
    )
    dist = haversine_km("stop_lat", "stop_lon", "center_lat", "center_lon")
    near = probes.join(centres, ["_pi", "_pj"]).withColumn("_km", dist).where(F.col("_km") <= max_km)
    nearest = near.groupBy("stop_id").agg(
        F.min_by(F.struct(F.col("neighborhood").alias("zone"), F.col("_km").alias("km")),
                 F.struct("_km", "priority", "neighborhood")).alias("_n")
    )

    out = pts.select("stop_id", "stop_lat", "stop_lon").join(boxed, "stop_id", "left").join(nearest, "stop_id", "left")
    zone = F.coalesce(F.col("box_zone"), F.col("_n.zone"))
    match = F.when(F.col("box_zone").isNotNull(), "box").when(F.col("_n.zone").isNotNull(), "nearest").otherwise("none")
    return out.select(
        "stop_id", "stop_lat", "stop_lon", zone.alias("neighborhood"), match.alias("match_type"),
        F.when(F.col("box_zone").isNull(), F.col("_n.km")).alias("distance_km"),
    )


def stops_by_zone(assigned: DataFrame) -> DataFrame:
    """Stops per neighbourhood (null for unassigned) with shares of all city stops considered.

    Totals come from a window over the per-zone result, whose size is the number of zones.
    """
    per = assigned.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("stop_count"))
    whole = F.sum("stop_count").over(_all_rows())
    mapped = F.sum(F.when(F.col("neighborhood").isNotNull(), F.col("stop_count")).otherwise(0)).over(_all_rows())
    return per.select(
        "neighborhood", F.col("stop_count").cast("bigint"),
        (F.col("stop_count") / whole).alias("share"), (mapped / whole).alias("mapped_share"),
    )


def _all_rows():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(1))


def route_zones(events: DataFrame, assigned: DataFrame) -> DataFrame:
    """Neighbourhoods each route serves: distinct stops per (route, neighbourhood).

    Events are first reduced to distinct (route, stop) pairs, so the join with the
    stop assignment works on a table the size of the route network.
    """
    pairs = events.where(F.col("route_id").isNotNull() & F.col("stop_id").isNotNull()).select(
        "route_id", "stop_id"
    ).distinct()
    mapped = assigned.where(F.col("neighborhood").isNotNull()).select("stop_id", "neighborhood")
    return pairs.join(mapped, "stop_id").groupBy("route_id", "neighborhood").agg(
        F.countDistinct("stop_id").cast("bigint").alias("stop_count")
    )
