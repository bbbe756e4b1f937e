"""Monthly route tables under files that land in any order, twice, late or corrected."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from transitlens.streaming.route_months import delay_counts, read_route_months, route_months, run_route_months
from transitlens.tables import read_table


def _rows(table) -> list[str]:
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in table.collect())


def _land(events, folder, name):
    """One landed file with the exported rows."""
    events.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"drop={name}"))


def test_order_repeats_and_corrections(spark, small_dir, tmp_path):
    events = read_table(spark, small_dir, "arrival_events").where(F.col("source_file").rlike("_2024_0[1-5]"))
    names = sorted(r[0] for r in events.select("source_file").distinct().collect())
    want = _rows(route_months(delay_counts(events)).select(
        "route_id", "year", "month", "event_count", "delay_count", "mean_delay", "median_delay", "on_time_pct", "file_count"))
    landed, out, checkpoint = (str(tmp_path / n) for n in ("landed", "out", "checkpoint"))
    for i, name in enumerate([*names[::-2], *names[-2::-2], names[2]]):  # out of order, and one of them twice
        _land(events.where(F.col("source_file") == name), landed, i)
    run_route_months(spark, landed, out, checkpoint, max_files_per_trigger=2)
    assert _rows(read_route_months(spark, out)) == want
    months = spark.read.parquet(os.path.join(out, "counts"))
    before = months.agg(F.max("batch_id")).first()[0]
    # A correction of one file, without its late rows, rewrites its months only; a file without usable rows leaves nothing behind.
    kept = events.where((F.col("source_file") != names[2]) | F.trim("service_date").startswith("2024-02"))
    _land(kept.where(F.col("source_file") == names[2]), landed, "corrected")
    run_route_months(spark, landed, out, checkpoint)
    assert _rows(read_route_months(spark, out)) == _rows(route_months(delay_counts(kept)).select(read_route_months(spark, out).columns))
    touched = spark.read.parquet(os.path.join(out, "counts")).where(F.col("batch_id") > before).select("year", "month").distinct().count()
    assert 0 < touched < months.select("year", "month").distinct().count()
    _land(events.where(F.col("source_file") == names[0]).withColumn("service_date", F.lit("N/A")), landed, "emptied")
    run_route_months(spark, landed, out, checkpoint)
    left = kept.where(F.col("source_file") != names[0])
    assert _rows(read_route_months(spark, out)) == _rows(route_months(delay_counts(left)).select(read_route_months(spark, out).columns))
