"""Reading the landed tables of a data folder by name, and sharing what jobs derive from them."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from transitlens.session import work_path

_SHARED: dict[tuple, str] = {}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_stamp(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Full path, bytes and time of change of a table, in whichever store Spark finds it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = store.getFileStatus(place)
    return status.getPath().toString(), store.getContentSummary(place).getLength(), status.getModificationTime()


def shared_output(spark: SparkSession, data_dir: str, sources: Sequence[str], name: str, write: Callable[[str], object]) -> str:
    """Path of an output that several jobs use, written by ``write(path)`` on first use in a session.

    It lies in a fresh folder under the shared checkpoint folder and is written again once one of the
    landed tables in ``sources`` has changed.
    """
    stamps = tuple(table_stamp(spark, table_path(data_dir, s)) for s in sources)
    key = (spark.sparkContext.applicationId, name, stamps)
    if key not in _SHARED:
        out = work_path(spark, name)
        write(out)
        _SHARED[key] = out
    return _SHARED[key]
