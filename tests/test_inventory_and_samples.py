"""File inventories against counts worked out by hand, and repeatable samples."""

from __future__ import annotations

import datetime as dt

import pytest

from transitlens.operators.features import sample_rows
from transitlens.sources.arrivals import file_inventory, file_inventory_from_files


def test_inventory_of_landed_rows(spark):
    files = ["landed/arrivals/2023/a.csv"] * 3 + ["landed/arrivals/2023/b.csv"] + ["landed/arrivals/2024/a.csv"] * 2
    rows = spark.createDataFrame([(f, "1") for f in files], "source_file string, route_id string")
    found = {r["year"]: (r["file_count"], r["row_count"]) for r in file_inventory(rows).collect()}
    assert found == {2023: (2, 4), 2024: (1, 2), None: (3, 6)}


def test_inventory_of_files_reads_their_sizes(spark, tmp_path):
    for name, size in {"2023/a.csv": 1000, "2023/b.csv": 24, "2024/a.csv": 2048, "2024/notes.txt": 5000}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    found = {r["year"]: (r["file_count"], r["megabytes"] * 1024) for r in
             file_inventory_from_files(spark, str(tmp_path)).collect()}
    assert found == {2023: (2, pytest.approx(1)), 2024: (1, pytest.approx(2)), None: (3, pytest.approx(3))}


def test_samples_repeat_on_any_partitioning(spark):
    start = dt.date(2023, 1, 1)
    events = spark.createDataFrame(
        [(start + dt.timedelta(days=i % 700), "1", f"t{i}", "s", i, float(i % 9)) for i in range(5000)],
        "service_date date, route_id string, half_trip_id string, stop_id string, time_point_order int, delay_minutes double")
    first, again, other = (
        {r["half_trip_id"] for r in sample_rows(e, 0.2, seed).collect()}
        for e, seed in ((events, 1), (events.repartition(7, "time_point_order"), 1), (events, 2)))
    assert first == again != other
    assert len(first) == pytest.approx(1000, abs=150)
    capped = sample_rows(events, 0.2, 1, cap_per_year=50).toPandas()
    assert list(capped.groupby(capped["service_date"].map(lambda d: d.year)).size()) == [50, 50]
    assert set(capped["half_trip_id"]) <= first
