"""How arrival exports are spread over tasks while they are cleaned."""

from __future__ import annotations

from pyspark.sql import functions as F

from transitlens.sources.arrivals import clean_arrival_events


def test_rows_of_a_day_and_route_share_a_task(spark):
    # Arrivals made up for the test: 3 days, 5 routes, 40 stops, every row twice.
    row = spark.range(600).select(
        F.concat(F.lit("2024-03-0"), F.col("id") % 3 + 1).alias("service_date"), (F.col("id") % 5).cast("string").alias("route_id"),
        F.col("id").cast("string").alias("half_trip_id"), (F.col("id") % 40).cast("string").alias("stop_id"),
        F.lit("1900-01-01 08:00:00").alias("scheduled"), F.lit("1900-01-01 08:02:00").alias("actual"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = clean_arrival_events(row.union(row)).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.set(setting, before)
    assert len(found) == 600 and found["task"].nunique() > 1
    assert (found.groupby(["service_date", "route_id"])["task"].nunique() == 1).all()
