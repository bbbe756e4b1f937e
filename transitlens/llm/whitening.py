"""Whitened embeddings: leading directions of all vectors, scaled to variance one.

Vectors are first put on a grid, so that sums are exact and equal vectors are found, and
each distinct vector counts once. Tasks reduce their centred rows block by block to small
triangular matrices (QR), which are reduced again in groups until one is left. Its
singular values and right singular vectors, found by way of its bidiagonal form, are those
of the whole table; no covariance matrix is formed, which would square all rounding errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.bidiagonal import right_singular_pairs
from transitlens.llm.storage import written
from transitlens.tables import read_table

GRID = 256  # steps in one unit
COMPONENTS = 4
_BLOCK_VALUES = 1 << 20  # of a block of rows that is reduced at once
_FAN_IN = 16  # triangular matrices that one task reduces to one


@dataclass
class Whitening:
    """What was learnt from ``count`` distinct vectors: their exact sums, and the leading components as columns."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.count) @ self.components / np.sqrt(self.variances)


def on_grid(embedding: Column | str, steps: int = GRID) -> Column:
    """A vector in whole grid steps; null if it is null or holds null or non-finite entries."""
    vector = F.col(embedding) if isinstance(embedding, str) else embedding
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")) & ~F.isnan(c))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1) if len(values) else np.zeros((0, 0), np.int64)


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of rows, padded with zeros if there are fewer rows than columns."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def _reduced(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred ``x``."""
    size = len(centre)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((size, size))
        for batch in batches:
            rows = _rows(batch, "x")
            for block in np.array_split(rows, -(-rows.size // _BLOCK_VALUES) or 1):
                factor = _triangle(np.vstack([factor, block.reshape(-1, size) - centre]))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "factor": [factor.tobytes()]})

    def reduce_factors(group: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.frombuffer(f).reshape(size, size) for f in group.sort_values("part")["factor"]])
        return pd.DataFrame({"part": [group["part"].min() // _FAN_IN], "factor": [_triangle(stacked).tobytes()]})

    kind, left = "part long, factor binary", vectors.rdd.getNumPartitions()
    factors = vectors.select("x").mapInArrow(reduce_rows, kind)
    while left > _FAN_IN:
        factors, left = factors.groupBy(F.floor(F.col("part") / _FAN_IN)).applyInPandas(reduce_factors, kind), -(-left // _FAN_IN)
    last = [np.frombuffer(r["factor"]).reshape(size, size) for r in sorted(factors.collect())]
    return _triangle(np.vstack(last))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the rows of ``x`` (arrays of whole numbers, all of one length); None if there are none.

    Components have falling variance and are fewer than asked for if the vectors vary in fewer directions.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = _rows(batch, "x").sum(axis=0)
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(sums)), "total": sums, "many": np.full(len(sums), batch.num_rows)})

    added = vectors.select("x").mapInArrow(add, "place long, total long, many long")
    sums = sorted(added.groupBy("place").agg(F.sum("total"), F.sum("many")).collect())
    if not sums:
        return None
    count, total = sums[0][2], np.array([r[1] for r in sums], np.int64)
    factor = _reduced(vectors, total / count)
    squares, directions = right_singular_pairs(factor, components)
    return Whitening(count, total, directions, squares / count, float(np.square(factor).sum()) / count)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the covariance of the whitened ``x`` less the identity."""
    size = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white = model.apply(_rows(batch, "x"))  # centred already
                yield pa.RecordBatch.from_pydict({"place": np.arange(size * size), "product": (white.T @ white).ravel()})

    sums = vectors.select("x").mapInArrow(products, "place long, product double").groupBy("place").agg(F.sum("product")).collect()
    covariance = np.array([r[1] for r in sorted(sums)]).reshape(size, size) / model.count
    return float(np.abs(covariance - np.eye(size)).max()) if size else 0.0


def whiten(table: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened`` (one double for each component) to rows that have ``x``."""
    names = table.columns

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = model.apply(_rows(batch, "x")) if batch.num_rows else np.zeros((0, len(model.variances)))
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))], [*names, "whitened"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    return table.mapInArrow(project, f"{schema}, whitened array<double>")


def whitened_table(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``vec_id, embedding``: one row for each usable vector and component.

    Returns vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (exact squared
    distance from the mean in grid steps, times n squared; null beyond the range of a long), whitened,
    explained (the component's share of all variance) and identity_error. Vectors that are null, empty or hold null or
    non-finite entries are left out, and so are those of another length than most distinct ones have (of
    equally frequent lengths, the longer counts). Repeated rows count once for the fit and each have their
    own result; other columns are ignored. Without a direction in which vectors vary there are no rows.
    """
    rows = table.select("vec_id", on_grid("embedding").alias("x")).where(F.size("x") > 0)
    distinct = written(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    of_length = F.size("x") == (lengths["length"] if lengths else 0)
    distinct = distinct.where(of_length)
    model = fit(distinct, components)
    if model is None:
        model = Whitening(1, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    n = F.lit(int(model.count)).cast("long")
    squares = F.transform(
        F.zip_with("x", sums, lambda c, total: F.try_subtract(F.try_multiply(c, n), total)), lambda away: F.try_multiply(away, away)
    )
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    error = identity_error(distinct, model)
    return whiten(rows.where(of_length), model).select(
        "vec_id", F.aggregate(squares, F.lit(0).cast("long"), F.try_add).alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of all embeddings."""
    return whitened_table(read_table(spark, data_dir, "embeddings"))
