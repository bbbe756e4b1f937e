"""Monthly reliability of each route, kept current while arrival exports land.

An export file mostly holds one month, and some late rows of the month before. Each
micro-batch cleans the files that landed and reduces them to counts of events by month,
route, file and delay. Such counts can be added up and still give exact medians, so the
events themselves are never read again. Only months that the files have rows for are
written anew, from their new counts and those that other files left there.

A file that lands again takes the place of what it gave before. Batch ``n`` writes folders
of its own, and the newest version of a month counts: a batch repeated after a failure
replaces its output, and nothing is ever changed in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.arrivals import clean_arrival_events
from transitlens.streaming.sources import earlier_batches, landed_parquet_stream

MONTH = ["year", "month"]
_COUNTS = ["route_id", "source_file", "delay_minutes", "events", *MONTH]
ON_TIME_MINUTES = 1.0


def delay_counts(landed: DataFrame) -> DataFrame:
    """Distinct events of landed rows, counted by month, route, file and delay."""
    events = clean_arrival_events(landed, keep_source_file=True)
    return events.groupBy("route_id", "source_file", "delay_minutes", *MONTH).agg(F.count("*").alias("events")).select(_COUNTS)


def route_months(counts: DataFrame) -> DataFrame:
    """Reliability per route and month from counts of delays; delay figures are null without any delay."""
    delays = F.when(F.col("delay_minutes").isNotNull(), F.col("events"))
    on_time = F.when(F.col("delay_minutes") <= ON_TIME_MINUTES, F.col("events")).otherwise(0)
    return counts.where("events > 0").groupBy("route_id", *MONTH).agg(
        F.sum("events").alias("event_count"),
        F.coalesce(F.sum(delays), F.lit(0)).alias("delay_count"),
        (F.sum(F.col("delay_minutes") * F.col("events")) / F.sum(delays)).alias("mean_delay"),
        F.percentile("delay_minutes", 0.5, F.col("events")).alias("median_delay"),
        (100.0 * F.sum(on_time) / F.sum(delays)).alias("on_time_pct"),
        F.count_distinct("source_file").alias("file_count"),
    )


def _newest(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*MONTH).agg(F.max("batch_id").alias("batch_id"))


def refresh_batch(output_path: str):
    """The foreachBatch function that brings the table up to date with landed files."""
    counts_path, months_path, landed_path = (os.path.join(output_path, n) for n in ("counts", "months", "landed"))

    def run(landed: DataFrame, batch_id: int) -> None:
        spark = landed.sparkSession
        own = f"batch_id={batch_id}"
        delay_counts(landed).write.mode("overwrite").parquet(os.path.join(landed_path, own))
        new = spark.read.parquet(os.path.join(landed_path, own))
        months = new.select(*MONTH).distinct()
        earlier = earlier_batches(spark, counts_path, batch_id)
        if earlier is not None:
            files = landed.select("source_file").distinct()
            current = earlier.join(_newest(earlier), [*MONTH, "batch_id"]).select(_COUNTS)
            months = months.union(current.join(files, "source_file", "left_semi").select(*MONTH)).distinct()
            new = new.unionByName(current.join(months, MONTH, "left_semi").join(files, "source_file", "left_anti"))
        # A row without events marks a month that a file has left without any other row.
        marks = months.select(
            F.lit(None).cast("string").alias("route_id"), F.lit(None).cast("string").alias("source_file"),
            F.lit(None).cast("double").alias("delay_minutes"), F.lit(0).cast("long").alias("events"), *MONTH)
        by_month = new.unionByName(marks).hint("rebalance", *MONTH)
        by_month.write.mode("overwrite").partitionBy(*MONTH).parquet(os.path.join(counts_path, own))
        route_months(spark.read.schema(by_month.schema).parquet(os.path.join(counts_path, own))).write.mode("overwrite").parquet(
            os.path.join(months_path, own))

    return run


def run_route_months(spark: SparkSession, landed_path: str, output_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True, processing_time: str = "1 hour"):
    """Start (and with ``available_now`` run to completion) the refresh over a folder of landed export files."""
    files = landed_parquet_stream(spark, landed_path, max_files_per_trigger)
    writer = files.writeStream.foreachBatch(refresh_batch(output_path)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_route_months(spark: SparkSession, output_path: str) -> DataFrame:
    """The current table: the newest version of every month."""
    newest = _newest(spark.read.parquet(os.path.join(output_path, "counts")))
    months = spark.read.parquet(os.path.join(output_path, "months"))
    return months.join(newest, [*MONTH, "batch_id"]).select(
        "route_id", *MONTH, "event_count", "delay_count", "mean_delay", "median_delay", "on_time_pct", "file_count")
