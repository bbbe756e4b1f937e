"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is digested,
reduced to one row per digest, joined to the index by a sort-merge anti-join, and
what the index did not know is appended. A hot text costs one row per task after
the partial aggregation, and the join back to its copies moves only ids and digests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.storage import written
from transitlens.tables import read_table

INDEX_BUCKETS = 64


def text_digest(text: Column | str) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def deduplicate(docs: DataFrame, index: str, batch: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Match ``doc_id, text`` with the digest table named ``index`` and add the new texts to it.

    Of equal texts in the batch the largest doc_id stays, unless an earlier batch holds the text;
    then none stays. Returns one row per input row: doc_id, keep_id (the document that holds the
    text), group_size (rows of this batch with the text), kept, text_sha256. Repeated rows of one
    doc_id share its result; a row without doc_id stays only if no copy has one. Other columns are
    ignored. Running a batch again gives the same result and appends nothing twice.
    """
    spark = docs.sparkSession
    digests = written(docs.select("doc_id", text_digest("text").alias("text_sha256")), "digests")
    groups = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = groups.select("text_sha256", "keep_id", F.lit(batch).alias("batch"))
    if not spark.catalog.tableExists(index):
        _append(entries.limit(0), index, buckets)
    known = spark.table(index)
    if known.where(F.col("batch") == batch).isEmpty():
        _append(entries.join(known.hint("merge"), "text_sha256", "left_anti"), index, buckets)
    holders = spark.table(index).select("text_sha256", "keep_id")
    held = groups.select("text_sha256", "group_size").join(holders, "text_sha256")
    return digests.join(held, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _append(entries: DataFrame, index: str, buckets: int) -> None:
    # Dealt out by digest as the buckets are, so that each task writes few files.
    (
        entries.repartition(buckets, "text_sha256").write.format("parquet").mode("append")
        .bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(index)
    )


def remaining(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay by the ``decisions`` of ``deduplicate``, repeated rows once."""
    gone = decisions.where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    marked = docs.withColumn("_digest", text_digest("text"))
    left = marked.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_sha")), "left_anti")
    nth = F.row_number().over(Window.partitionBy("doc_id", "_digest").orderBy("_digest"))
    return left.withColumn("_nth", nth).where("_nth = 1").select(docs.columns)


def new_index_name() -> str:
    return f"text_digests_{uuid.uuid4().hex[:12]}"


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, found against an index that begins empty."""
    return deduplicate(read_table(spark, data_dir, "documents"), new_index_name(), batch="documents")
