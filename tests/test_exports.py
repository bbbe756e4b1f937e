"""CSV exports with different headers become one table, and unreadable files are reported."""

from __future__ import annotations

from transitlens.sources.exports import ingest_exports, read_exports

# Rows made up for the test.
OLD = '﻿service_date,route_id,direction,half_trip_id,stop_id,scheduled,actual\n' \
      '2020-01-02,01,Outbound,7,"a, ""b""\nc",1900-01-01 08:00:00,1900-01-01 08:03:00\n'
NEW = 'actual,scheduled,stop_id,half_trip_id,direction_id,route_id,service_date\n' \
      '1900-01-01T09:01:00Z,1900-01-01T09:00:00Z,"",8,,28,2021-03-04\n'


def test_headers_of_two_layouts(spark, tmp_path):
    for name, text in {"2020/a.csv": OLD, "2021/b.csv": NEW, "2021/empty.csv": "", "2021/other.csv": "x,y\n1,2\n"}.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
    raw, skipped = read_exports(spark, str(tmp_path / "in"))
    rows = {r["source_file"]: r for r in raw.collect()}
    assert sorted(s.rsplit("/", 1)[1] for s in skipped) == ["empty.csv", "other.csv"]
    assert rows["2020/a.csv"]["stop_id"] == 'a, "b"\nc' and rows["2020/a.csv"]["direction_id"] == "Outbound"
    assert rows["2021/b.csv"]["stop_id"] == "" and rows["2021/b.csv"]["direction_id"] is None

    events = {r["source_file"]: r for r in ingest_exports(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert events["2020/a.csv"]["delay_minutes"] == 3.0 and events["2020/a.csv"]["route_id"] == "1"
    assert events["2021/b.csv"]["delay_minutes"] == 1.0
    files = {r["source_file"].rsplit("/", 1)[1]: r["row_count"] for r in spark.read.parquet(str(tmp_path / "out/files")).collect()}
    assert files == {"a.csv": 1, "b.csv": 1, "empty.csv": None, "other.csv": None}
