"""Dates and times of day as the exports write them."""

from __future__ import annotations

from datetime import date

from transitlens.functions.timefmt import clock_seconds, parse_service_date


def test_service_dates(spark, capsys):
    texts = {"2021-01-31": date(2021, 1, 31), " 2021-01-31 00:00:00": date(2021, 1, 31), "1/31/2021": date(2021, 1, 31),
             "<U+FEFF>2021-01-31": date(2021, 1, 31), "2021-02-30": None, "13/1/2021": None, "2021-01": None,
             "2021-01-31 00:00:01": None, "2021-01-31\n": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", parse_service_date("text").alias("day"))
    assert {r["text"]: r["day"] for r in found.collect()} == texts
    capsys.readouterr()
    found.explain()
    assert "gettimestamp" not in capsys.readouterr().out  # a parser with a pattern is slow on every event


def test_times_of_day(spark):
    texts = {"1900-01-01T05:06:07Z": 18367, "2020-01-01 25:00:01": 90001, "05:06:07": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["s"] for r in rows.select("text", clock_seconds("text").alias("s")).collect()} == texts
