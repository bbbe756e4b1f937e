"""Token totals kept current by signed changes.

A change carries a document's text before and after: an insert has no before, a delete
no after, a revision both. Each counts what it takes away as negative and what it adds as
positive, so a batch comes down to one signed row for each source, language and tokenizer
version. Totals are sums over the log of these rows; no document is counted again.

A batch is committed once. Its rows reach the log in one job that either ends or leaves
nothing, under the batch's name; a batch that the log knows is skipped.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from transitlens.llm.buffers import slices
from transitlens.llm.encoding import WordEncoder

KEYS = ["source", "lang", "tokenizer_version"]
_encoders: dict[str, WordEncoder] = {}


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text by a tokenizer file that every executor can read; null and empty have none."""

    @arrow_udf(returnType=LongType())
    def count(texts: pa.Array) -> pa.Array:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        found = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            _, ends = _encoders[tokenizer].encode(part.column(0))
            found.append(pa.array(ends[1:] - ends[:-1]))
        return pa.concat_arrays(found) if found else pa.array([], pa.int64())

    return count(text)


def signed_counts(changes: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Signed documents and tokens of a batch by source, lang and tokenizer_version.

    ``changes`` has the structs before and after (source, lang, text), null where there is no such
    document. A null source or language is a key of its own; a null text has no tokens. Repeated rows
    are changes of their own, so a feed must deliver each change once in a batch.
    """
    images = changes.select(F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("doc")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("doc"))
    )).alias("image")).where("image.doc is not null").select("image.sign", "image.doc.source", "image.doc.lang", "image.doc.text")
    counted = images.withColumn("tokens", token_count(F.col("text"), tokenizer)).withColumn("tokenizer_version", F.lit(version))
    return counted.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))


def commit(changes: DataFrame, log: str, batch: str, tokenizer: str, version: str) -> bool:
    """Add a batch of changes to the table named ``log``; False if the log already has the batch.

    One writer at a time. An empty batch leaves no trace.
    """
    spark = changes.sparkSession
    if spark.catalog.tableExists(log) and not spark.table(log).where(F.col("batch") == batch).isEmpty():
        return False
    counts = signed_counts(changes, tokenizer, version).withColumn("batch", F.lit(batch))
    counts.write.format("parquet").mode("append").saveAsTable(log)
    return True


def totals(spark: SparkSession, log: str) -> DataFrame:
    """Documents and tokens by source, lang and tokenizer_version after all committed batches."""
    sums = spark.table(log).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 or tokens <> 0")
