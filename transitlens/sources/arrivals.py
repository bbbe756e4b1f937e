"""Stop-arrival exports: cleaning, ingest to a partitioned table, and data-quality reports.

The landed exports drift by year (date formats, padded route ids, two direction
vocabularies, two time formats), repeat about one row in a hundred and hide byte
order marks in the first column. :func:`clean_arrival_events` turns them into one
typed event per distinct raw row, with the delay in minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from transitlens.functions.delay import delay_minutes
from transitlens.functions.text import normalize_route_id
from transitlens.functions.timefmt import clock_seconds, on_service_date, parse_service_date

RAW_COLUMNS = (
    "service_date", "route_id", "direction_id", "half_trip_id", "stop_id", "time_point_id",
    "time_point_order", "point_type", "standard_type", "scheduled", "actual",
    "scheduled_headway", "headway", "source_file",
)

EVENT_COLUMNS = (
    "service_date", "year", "month", "route_id", "direction_id", "half_trip_id", "stop_id",
    "time_point_id", "time_point_order", "point_type", "standard_type", "scheduled_ts",
    "actual_ts", "delay_minutes", "scheduled_headway", "headway",
)

REQUIRED_COLUMNS = frozenset({"service_date", "route_id", "half_trip_id", "stop_id", "scheduled", "actual"})


def conform_raw(raw: DataFrame) -> DataFrame:
    """Select the raw columns by name, filling absent optional ones with typed nulls."""
    present = set(raw.columns)
    if "direction_id" not in present and "direction" in present:
        raw = raw.withColumnRenamed("direction", "direction_id")
        present = set(raw.columns)
    missing = REQUIRED_COLUMNS - present
    if missing:
        raise ValueError(f"arrival export lacks required columns: {sorted(missing)}")
    types = {"time_point_order": "int", "scheduled_headway": "double", "headway": "double"}
    cols = []
    for name in RAW_COLUMNS:
        t = types.get(name, "string")
        cols.append((F.col(name) if name in present else F.lit(None)).cast(t).alias(name))
    return raw.select(*cols)


def clean_arrival_events(raw: DataFrame, *, with_time_parts: bool = False,
                         keep_source_file: bool = False) -> DataFrame:
    """Typed, de-duplicated arrival events with wrapped delay in minutes.

    * exact repeated raw rows are kept once;
    * rows whose service date does not parse are dropped;
    * route ids are trimmed and all-digit ids lose leading zeros;
    * ``scheduled``/``actual`` keep only their time of day, placed on the service date;
    * ``delay_minutes`` = actual - scheduled, wrapped into [-720, 720] around midnight.

    With ``with_time_parts`` the seconds after midnight of both times are kept as
    ``scheduled_sec``/``actual_sec`` for callers that need them; ``keep_source_file``
    keeps the file that each event came from.
    """
    # Repeated rows are rare, so a map-side combine would not shrink the data: shuffle first and
    # de-duplicate once, in parallel, after the exchange. Rows of one day and route travel together,
    # since alike rows compress better; repeated rows are always among them.
    rows = conform_raw(raw).repartition("service_date", "route_id")
    parsed = rows.withColumn("_date", parse_service_date("service_date")).where(F.col("_date").isNotNull())
    distinct = parsed.dropDuplicates(list(RAW_COLUMNS))
    sched = clock_seconds("scheduled")
    act = clock_seconds("actual")
    out = distinct.select(
        F.col("_date").alias("service_date"),
        F.year("_date").alias("year"),
        F.month("_date").alias("month"),
        normalize_route_id("route_id").alias("route_id"),
        F.trim("direction_id").alias("direction_id"),
        F.trim("half_trip_id").alias("half_trip_id"),
        F.trim("stop_id").alias("stop_id"),
        F.trim("time_point_id").alias("time_point_id"),
        F.col("time_point_order"),
        F.trim("point_type").alias("point_type"),
        F.trim("standard_type").alias("standard_type"),
        sched.alias("scheduled_sec"),
        act.alias("actual_sec"),
        F.col("scheduled_headway"),
        F.col("headway"),
        F.col("source_file"),
    )
    out = out.select(
        *EVENT_COLUMNS[:11],
        on_service_date("service_date", "scheduled_sec").alias("scheduled_ts"),
        on_service_date("service_date", "actual_sec").alias("actual_ts"),
        delay_minutes("scheduled_sec", "actual_sec").alias("delay_minutes"),
        "scheduled_headway",
        "headway",
        "scheduled_sec",
        "actual_sec",
        "source_file",
    )
    if not keep_source_file:
        out = out.drop("source_file")
    if not with_time_parts:
        out = out.drop("scheduled_sec", "actual_sec")
    return out


def ingest_arrival_events(raw: DataFrame, output_path: str, *, keep_source_file: bool = False) -> dict[str, int]:
    """Write cleaned events as Parquet partitioned by service year and month.

    The write replaces any earlier output (rows landed in a later month's file go to
    their service month because partitions come from the service date). Returns the
    row counts of the run: rows read, rows dropped for an unusable service date,
    repeated rows removed and rows written. The counts are gathered by the write job
    itself through an observation, with no extra pass over the data.
    """
    conformed = conform_raw(raw)
    seen = Observation("arrival_input")
    observed = conformed.observe(
        seen,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(parse_service_date("service_date").isNull()).alias("bad_service_date"),
    )
    events = clean_arrival_events(observed, keep_source_file=keep_source_file)
    written = Observation("arrival_output")
    events = events.observe(written, F.count(F.lit(1)).alias("rows_written"))
    # A rebalance by (year, month), not a plain repartition: AQE splits a month larger
    # than the advisory partition size over several tasks and merges small months, so
    # no month is written by one task and small data does not scatter into tiny files.
    (
        events.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .partitionBy("year", "month")
        .parquet(output_path)
    )
    a, b = seen.get, written.get
    return {
        "rows_read": int(a["rows_read"]),
        "rows_dropped_bad_date": int(a["bad_service_date"]),
        "repeated_rows_removed": int(a["rows_read"]) - int(a["bad_service_date"]) - int(b["rows_written"]),
        "rows_written": int(b["rows_written"]),
    }


def read_events_table(spark, path: str) -> DataFrame:
    """Read an ingested event table with its columns in the documented order."""
    return spark.read.parquet(path).select(*EVENT_COLUMNS)


def event_null_report(raw: DataFrame) -> DataFrame:
    """Nulls and blanks per raw column, total rows and repeated rows, one row per column.

    All counts come from one aggregation pass plus one distinct count; the wide
    result is unpivoted into rows with ``stack``.
    """
    fields = raw.schema.fields
    aggs = [F.count(F.lit(1)).alias("_total")]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
        if f.dataType.typeName() == "string":
            aggs.append(F.count_if(F.trim(F.col(f.name)) == "").alias(f"b__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b__{f.name}"))
    counts = raw.agg(*aggs)
    distinct_rows = raw.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    wide = counts.join(distinct_rows)
    stack = ", ".join(f"'{f.name}', `n__{f.name}`, `b__{f.name}`" for f in fields)
    return wide.selectExpr(
        f"stack({len(fields)}, {stack}) AS (column_name, null_count, blank_count)",
        "_total AS total_rows",
        "_total - _distinct AS duplicate_rows",
    ).select(
        "column_name",
        F.col("null_count").cast("bigint"),
        F.col("blank_count").cast("bigint"),
        F.col("total_rows").cast("bigint"),
        F.col("duplicate_rows").cast("bigint"),
    )


def file_inventory(raw: DataFrame) -> DataFrame:
    """Landed export files per service year and in total, from the ``source_file`` column.

    A file's year is its folder year (``landed/arrivals/<year>/...``). Megabytes are
    estimated from the rows' text width because the original CSV files are not
    kept; when the files themselves are available, :func:`file_inventory_from_files`
    reads their sizes instead. The total row has ``year`` null.
    """
    width = sum(
        F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)) + 1 for c in RAW_COLUMNS if c in raw.columns
    )
    per_file = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.sum(width).alias("bytes"))
    per_file = per_file.withColumn(
        "year", F.regexp_extract("source_file", r"/([0-9]{4})/[^/]*$", 1).try_cast("int")
    )
    return (
        per_file.rollup("year")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sum("rows").alias("row_count"),
            (F.sum("bytes") / (1024.0 * 1024.0)).alias("megabytes"),
        )
        .select(F.col("year").cast("int"), "file_count", "row_count", "megabytes")
    )


def file_inventory_from_files(spark, landed_dir: str, pattern: str = "*.csv") -> DataFrame:
    """File count and megabytes per year folder and in total from real landed files.

    Uses the ``binaryFile`` source but reads only ``path`` and ``length``, so file
    contents are never loaded.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(landed_dir)
        .select("path", "length")
    )
    files = files.withColumn("year", F.regexp_extract("path", r"/([0-9]{4})/[^/]*$", 1).try_cast("int"))
    return files.rollup("year").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.lit(None).cast("bigint").alias("row_count"),
        (F.sum("length") / (1024.0 * 1024.0)).alias("megabytes"),
    )
