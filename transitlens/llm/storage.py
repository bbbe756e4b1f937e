"""Intermediate tables in the session's shared folder.

A written table cuts the lineage: when an executor is lost, its tasks read the
table again instead of repeating the work that made it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from transitlens.session import ensure_checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder path below ``spark.checkpoint.dir``, scheme included."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and return the table as read back."""
    spark = df.sparkSession
    path = shared_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
