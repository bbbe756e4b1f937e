"""Near duplicates among embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c are at most eps = sqrt(2 - 2c) apart, also
after projection on leading principal axes. Those axes carry a grid with cells of
width eps, and the vectors of each label are sorted by their cells in lexical order.
The sequence is cut into blocks, and blocks into a tree of intervals. Starting from a
whole sequence joined with itself, every pair of intervals is replaced by the pairs of
their parts, leaving out those whose projections lie more than eps apart on any axis.
What remains are pairs of blocks to compare vector by vector, in double precision.

Equal vectors are joined once. A pair of blocks returns a count and one link for each
vector, so that a dense group costs rows by its members and not by its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from transitlens.llm.components import connected_components
from transitlens.llm.storage import written
from transitlens.tables import read_table

COSINE = 0.98
AXES = 4
BLOCK_BITS = 9  # 512 vectors
FANOUT_BITS = 3  # parts of an interval

_GROUP = ["label", "size"]


@arrow_udf(returnType=ArrayType(DoubleType()))
def unit_vector(embeddings: pa.Array) -> pa.Array:
    """Embeddings at length 1 in double precision; null for those that are null, empty, zero or hold null or non-finite parts."""
    lengths = embeddings.value_lengths().fill_null(0).to_numpy()
    owner = np.repeat(np.arange(len(embeddings)), lengths)
    parts = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
    largest = np.zeros(len(embeddings))
    np.maximum.at(largest, owner, np.abs(parts))
    sound = np.isfinite(largest) & (largest > 0)
    # Divided by the largest part first, so that squares neither overflow nor vanish.
    parts /= np.where(sound, largest, 1)[owner]
    parts /= np.sqrt(np.where(sound, np.bincount(owner, parts**2, len(embeddings)), 1))[owner]
    offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(parts), mask=pa.array(~sound))


def _axes(units: DataFrame, axes: int) -> np.ndarray:
    """Leading principal axes as columns; shorter vectors count as ending in zeros."""
    most = units.agg(F.max(F.size("unit"))).first()[0]
    if not most:
        return np.zeros((1, 1))
    padded = F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(most) - F.size("unit")))
    model = PCA(k=min(axes, most), inputCol="v", outputCol="p").fit(units.select(array_to_vector(padded).alias("v")))
    return model.pc.toArray()


def _children_joined(pairs: DataFrame, nodes: DataFrame, eps: float, axes: int) -> DataFrame:
    """Replace pairs (a, b) of intervals by the pairs of their parts that may hold close vectors."""

    def parts(side: str) -> DataFrame:
        renamed = {"parent": side, "node": f"{side}_part", "low": f"{side}_low", "high": f"{side}_high"}
        return nodes.withColumnsRenamed(renamed)

    near = F.lit(True)
    for k in range(axes):
        near &= (F.col("a_low")[k] <= F.col("b_high")[k] + eps) & (F.col("b_low")[k] <= F.col("a_high")[k] + eps)
    joined = pairs.join(parts("a"), [*_GROUP, "a"]).join(parts("b"), [*_GROUP, "b"])
    return joined.where(near & (F.col("a_part") <= F.col("b_part"))).select(
        *_GROUP, F.col("a_part").alias("a"), F.col("b_part").alias("b")
    )


def _close_blocks(blocks: DataFrame, eps: float, axes: int) -> DataFrame:
    """Pairs of blocks, each once, that may hold vectors within ``eps``. ``blocks``: label, size, node, low, high."""
    last = blocks.agg(F.max("node")).first()[0] or 0
    levels = max(1, -(-int(last).bit_length() // FANOUT_BITS))
    bounds = [F.array(*[of(F.col(end)[k]) for k in range(axes)]).alias(end) for of, end in ((F.min, "low"), (F.max, "high"))]
    pairs = blocks.select(*_GROUP).distinct().select(*_GROUP, F.lit(0).alias("a"), F.lit(0).alias("b"))
    for level in range(levels - 1, -1, -1):
        node = F.shiftright("node", level * FANOUT_BITS)
        nodes = blocks.groupBy(*_GROUP, node.alias("node")).agg(*bounds)
        pairs = _children_joined(pairs, nodes.withColumn("parent", F.shiftright("node", FANOUT_BITS)), eps, axes)
    return pairs


def _compare(cosine: float):
    def block(ids: np.ndarray, copies: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.asarray(ids), np.asarray(copies), np.stack(units)

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for r in frame.itertuples():
                ids, copies, units = block(r.a_ids, r.a_copies, r.a_units)
                ids2, copies2, units2 = (ids, copies, units) if r.a == r.b else block(r.b_ids, r.b_copies, r.b_units)
                alike = units @ units2.T >= cosine
                if r.a == r.b:
                    np.fill_diagonal(alike, False)
                some, some2 = np.flatnonzero(alike.any(axis=1)), np.flatnonzero(alike.any(axis=0))
                if not len(some):
                    continue
                alike = alike[np.ix_(some, some2)]
                root, root2 = ids[some], ids2[some2]
                while True:  # the smallest id that links reach within the pair of blocks
                    new2 = np.minimum(root2, np.where(alike, root[:, None], np.iinfo(np.int64).max).min(axis=0))
                    new = np.minimum(root, np.where(alike, new2, np.iinfo(np.int64).max).min(axis=1))
                    if (new == root).all() and (new2 == root2).all():
                        break
                    root, root2 = new, new2
                found.append(np.stack([ids[some], alike @ copies2[some2], root], axis=1))
                if r.a != r.b:
                    found.append(np.stack([ids2[some2], copies[some] @ alike, root2], axis=1))
            rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
            yield pd.DataFrame(rows, columns=["a", "links", "b"])

    return links


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, axes: int = AXES) -> DataFrame:
    """Link the vectors ``vec_id, embedding, label`` of one label whose cosine is at least ``cosine``.

    Returns one row per input row: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id that links reach) and kept (vec_id = component_id). Vectors without a label, and
    those that are null, empty, zero or hold null or non-finite parts, link with nothing, as do
    vectors of different lengths. Repeated rows are vectors of their own. Other columns are ignored.
    """
    rows = written(
        vectors.select("vec_id", "label", F.when(F.col("label").isNotNull(), unit_vector(F.col("embedding").cast("array<double>"))).alias("unit")), "units"
    )
    distinct = written(
        rows.where("unit is not null").groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    eps = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    matrix = _axes(distinct, axes)
    axes = matrix.shape[1]

    @arrow_udf(returnType=ArrayType(DoubleType()))
    def project(units: pa.Array) -> pa.Array:
        parts = units.flatten().to_numpy()
        ends = np.append(0, np.cumsum(units.value_lengths().to_numpy()))
        if len(set(np.diff(ends))) == 1:
            found = parts.reshape(len(units), -1)
            found = found @ matrix[:found.shape[1]]
        else:
            found = np.array([parts[a:b] @ matrix[:b - a] for a, b in zip(ends[:-1], ends[1:])]).reshape(-1, axes)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * axes, pa.int32()), pa.array(found.ravel()))

    placed = distinct.select("label", F.size("unit").alias("size"), "id", "copies", "unit", project("unit").alias("at"))
    order = [*_GROUP, *[F.floor(F.col("at")[k] / eps) for k in range(axes)], "id"]
    ordered = written(
        placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id()),
        "grid-order",
    )
    bounds = [F.array(*[of(F.col("at")[k]) for k in range(axes)]).alias(n) for of, n in ((F.min, "low"), (F.max, "high"))]
    run = F.shiftright("position", BLOCK_BITS).alias("run")
    numbered = Window.partitionBy(*_GROUP).orderBy("run")
    blocks = written(
        ordered.groupBy(*_GROUP, run)
        .agg(*bounds, F.collect_list("id").alias("ids"), F.collect_list("copies").alias("copies"), F.collect_list("unit").alias("units"))
        .withColumn("node", F.row_number().over(numbered) - 1),
        "blocks",
    )
    pairs = _close_blocks(blocks.select(*_GROUP, "node", "low", "high"), eps, axes)
    for side in "ab":
        held = [F.col(c).alias(f"{side}_{c}") for c in ("ids", "copies", "units")]
        pairs = pairs.join(blocks.select(*_GROUP, F.col("node").alias(side), *held), [*_GROUP, side])
    links = written(pairs.mapInPandas(_compare(cosine), "a long, links long, b long"), "vector-links")

    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    reached = connected_components(links)
    known = (
        distinct.join(counts, distinct["id"] == counts["a"], "left").join(reached, distinct["id"] == reached["vertex"], "left")
        .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(known, ["label", "unit"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label that point nearly the same way."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
