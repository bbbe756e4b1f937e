"""Folders of CSV arrival exports whose headers change over the years.

Spark reads a set of CSV files by the header of one of them, so files are grouped by
their header first and each group is read on its own; the groups are then united by
column name. Only the first line of each file passes through Spark's driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources import arrivals

# Quotes inside values are doubled.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Nothing between two commas is null, a pair of quotes an empty text. Spark tells them apart only
# when null has a text of its own while reading, one that no export holds.
_NULLS = {"nullValue": "\x00null", "emptyValue": ""}


def file_headers(spark: SparkSession, folder: str) -> tuple[str, dict[str, str | None]]:
    """The folder's full path, and the first line of every ``.csv`` file under it (None where it can't be read)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = {}, store.listFiles(root, True)
    while files.hasNext():
        path = files.next().getPath()
        if not path.getName().endswith(".csv"):
            continue
        try:
            stream = store.open(path)
            try:
                found[path.toString()] = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
            finally:
                stream.close()
        except Exception:  # an unreadable file is reported, the others are loaded
            found[path.toString()] = None
    return store.makeQualified(root).toUri().getPath(), found


def column_names(header: str | None) -> tuple[str, ...]:
    """Column names of a header line, without byte order mark, quotes and blanks."""
    return tuple(name.strip().strip('"').strip() for name in (header or "").lstrip("﻿").split(","))


def is_arrival_header(names: tuple[str, ...]) -> bool:
    return arrivals.REQUIRED_COLUMNS <= set(names) and len(set(names)) == len(names)


def read_exports(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """All rows of the arrival exports under ``folder``, and the files that were skipped.

    ``source_file`` is the path below ``folder``. Values may hold line breaks, so a file is read by
    one task; exports come by the month, which keeps them small. A file without the columns that
    every export has is skipped. Raises ValueError when no file is left.
    """
    root, headers = file_headers(spark, folder)
    layouts: dict[tuple[str, ...], list[str]] = {}
    skipped = []
    for path, header in headers.items():
        names = column_names(header)
        if is_arrival_header(names):
            layouts.setdefault(names, []).append(path)
        else:
            skipped.append(path)
    if not layouts:
        raise ValueError(f"no arrival export under {folder}")
    place = F.regexp_replace(F.col("_metadata.file_path"), "^[A-Za-z0-9+.-]+:(//[^/]*)?", "")
    source = F.substring(place, len(root.rstrip("/")) + 2, 1 << 30)
    parts = []
    for names, paths in layouts.items():
        schema = ", ".join(f"`{n}` string" for n in names)
        rows = spark.read.options(**CSV_FORMAT, **_NULLS, multiLine=True).schema(schema).csv(paths)
        parts.append(arrivals.conform_raw(rows.withColumn("source_file", source)))
    return reduce(DataFrame.unionByName, parts), skipped


def ingest_exports(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load all exports under ``folder`` into one clean event table, partitioned by year and month.

    Writes three tables under ``output``: ``rows`` as exported, ``events``, and ``files`` with the
    rows read from each file (null where it was skipped). Returns the events with their source_file.
    """
    rows, skipped = read_exports(spark, folder)
    rows.write.parquet(f"{output}/rows")
    rows = spark.read.parquet(f"{output}/rows")
    counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    lost = spark.createDataFrame([(path, None) for path in skipped], "source_file string, row_count long")
    counts.unionByName(lost).write.parquet(f"{output}/files")
    arrivals.ingest_arrival_events(rows, f"{output}/events", keep_source_file=True)
    return spark.read.parquet(f"{output}/events").select(*arrivals.EVENT_COLUMNS, "source_file")
