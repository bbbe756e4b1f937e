"""Connected components of a distributed graph by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """For every vertex of ``links`` (columns a and b, integers) the smallest vertex it reaches.

    Returns vertex, component. Loops and repeated links are fine; an empty table gives an empty one.
    Each step moves links towards the smallest neighbour and is written to the shared folder; the
    number of steps grows with the logarithm of the longest path. No vertex's links are gathered:
    minima are aggregated and joined back.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).where("v <> m").distinct(), "links"
    )
    before = _fingerprint(edges)
    while True:
        edges = written(_small_star(_large_star(edges)), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    # Every edge now leads from a vertex to its component.
    roots = edges.select(F.col("m").alias("vertex")).distinct().withColumn("component", F.col("vertex"))
    return edges.select(F.col("v").alias("vertex"), F.col("m").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(v, m))"), F.sum("m").cast("string")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest neighbour (or the vertex itself)."""
    both = edges.union(edges.select("m", "v")).toDF("u", "n")
    least = both.groupBy("u").agg(F.min("n").alias("least"))
    return both.where("n > u").join(least, "u").select(F.col("n").alias("v"), F.least("u", "least").alias("m"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a vertex, and the vertex, to the smallest neighbour."""
    least = edges.groupBy("v").agg(F.min("m").alias("least"))
    moved = edges.join(least, "v").where("m > least").select(F.col("m").alias("v"), F.col("least").alias("m"))
    return moved.union(least.select("v", F.col("least").alias("m"))).distinct()
