"""Near-duplicate documents by DartMinHash signatures and banded joins.

A text is the weighted set of its word shingles. Darts are thrown at every element's
region: its weight wide, and as high as the text needs to catch a few hundred in all.
They fall as a Poisson process seeded by the element alone, so that equal regions of
two texts catch equal darts. Each dart belongs to one coordinate of the signature,
which keeps its earliest dart; two texts agree in a coordinate with the probability of
their weighted Jaccard similarity. The cost is one look at each element, and a number
of darts that does not grow with the text.

Texts that agree in a band of coordinates share a bucket. Every bucket is compared
with its hub, the member whose buckets are largest; buckets that this does not connect
are compared whole, in blocks inside tasks that return links and never pairs. All
comparisons use the exact similarity of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from transitlens.llm.buffers import mix, ranges, slices
from transitlens.llm.components import connected_components
from transitlens.llm.shingles import shingle_sets
from transitlens.llm.storage import written
from transitlens.tables import read_table

SIMILARITY = 0.8
# A pair at 0.8 misses all bands with a probability of 6 in 100,000.
BANDS, BAND_ROWS = 32, 6
# Documents of a bucket that one task compares with as many others.
BLOCK = 512


def dart_signatures(elements: np.ndarray, ends: np.ndarray, coordinates: int) -> np.ndarray:
    """The earliest dart of every coordinate for each set of distinct 64-bit elements of weight one.

    An element of weight w is given as w elements, one for each unit of its region's width.
    Sets must not be empty.
    """
    sizes = np.diff(ends)
    signatures = np.full(len(sizes) * coordinates, np.iinfo(np.uint64).max, np.uint64)
    todo, darts = np.arange(len(sizes)), coordinates * (np.log(coordinates) + 2)
    while len(todo):
        own = sizes[todo]
        owner = np.repeat(todo, own)
        seeds = elements[ranges(ends[todo], own)]
        height = np.repeat(darts / own, own)
        at = np.zeros(len(seeds))
        while len(seeds):
            seeds = mix(seeds + np.uint64(0xD1B54A32D192ED03))
            at = at - np.log(((seeds >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
            hit = at < height
            seeds, at, owner, height = seeds[hit], at[hit], owner[hit], height[hit]
            dart = mix(seeds ^ np.uint64(0xA0761D6478BD642F))
            # The order of positive floats is that of their bits; the low half tells darts apart.
            value = (at.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
            np.minimum.at(signatures, owner * coordinates + ((dart >> np.uint64(32)) % np.uint64(coordinates)).astype(np.int64), value)
        # A set with an empty coordinate gets a region twice as high.
        missing = (signatures.reshape(-1, coordinates)[todo] == np.iinfo(np.uint64).max).any(axis=1)
        todo, darts = todo[missing], darts * 2
    return signatures.reshape(-1, coordinates)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            elements, ends = shingle_sets(part.column("text"))
            full = np.diff(ends) > 0
            signatures = dart_signatures(elements, np.append(ends[:-1][full], ends[-1]), BANDS * BAND_ROWS)
            bands = np.zeros((len(signatures), BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands + signatures[:, k::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
            contents = np.zeros((len(signatures), 2), np.uint64)
            if len(signatures):
                for k in range(2):
                    contents[:, k] = np.add.reduceat(mix(elements ^ np.uint64(k + 1)), ends[:-1][full])
            offsets = pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").filter(pa.array(full)),
                    pa.array([c.tobytes() for c in contents], pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
                ],
                ["doc_id", "content", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            elements, ends = shingle_sets(part.column("text"))
            short = (elements >> np.uint64(32)).astype(np.uint32)
            packed = [np.sort(short[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "elements"])


@arrow_udf(returnType=DoubleType())
def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard similarity of two packed element sets."""
    out = np.zeros(len(a))
    for i, (x, y) in enumerate(zip(a, b)):
        x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
        both = np.sort(np.concatenate([x, y]))
        common = np.count_nonzero(both[1:] == both[:-1])
        out[i] = common / (len(both) - common)
    return pa.array(out)


def _block_links(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[tuple[int, int]]:
    """Links of similar documents of different components, one for each document and component."""
    sets = [np.frombuffer(e, np.uint32) for e in [*left["elements"], *right["elements"]]]
    sizes = np.array([len(s) for s in sets])
    n = len(left)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((n, len(sets) - n), np.float32)
    for low in range(0, len(values), 4096):  # a bounded part of the vocabulary at a time
        part = (codes >= low) & (codes < low + 4096)
        dense = np.zeros((len(sets), min(4096, len(values) - low)), np.float32)
        dense[rows[part], codes[part] - low] = 1
        common += dense[:n] @ dense[n:].T
    alike = common >= SIMILARITY * (sizes[:n, None] + sizes[None, n:] - common) - 1e-3
    a, b = left["component"].to_numpy(), right["component"].to_numpy()
    for i in range(n):
        yield from ((int(a[i]), int(c)) for c in np.unique(b[alike[i]]) if c != a[i])


def _compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the two sides of every block; blocks come one after another, perhaps across batches."""
    rest: list[pd.DataFrame] = []

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        found = set()
        for _, block in rows.groupby(["band", "i", "j"], sort=False):
            left = block["left"].to_numpy()
            if left.any() and not left.all():
                found.update(_block_links(block[left], block[~left]))
        return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")

    for batch in batches:
        if not len(batch):
            continue
        last = (batch[["band", "i", "j"]] == batch[["band", "i", "j"]].iloc[-1]).all(axis=1).to_numpy()
        if last.all() and rest and (rest[-1][["band", "i", "j"]].iloc[-1] == batch[["band", "i", "j"]].iloc[0]).all():
            rest.append(batch)
            continue
        yield compared(pd.concat([*rest, batch[~last]]))
        rest = [batch[last]]
    if rest:
        yield compared(pd.concat(rest))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents ``doc_id, text`` into classes of near duplicates.

    Two texts are linked when the weighted Jaccard similarity of their five-word shingles is at
    least 0.8; a class is what links connect. Returns one row per document: doc_id, class_id (the
    smallest doc_id of the class), kept (doc_id = class_id). Texts without words are classes of
    their own. Repeated rows of one doc_id share its result; rows without doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = written(docs.mapInArrow(_sign, "doc_id long, content binary, bands array<long>"), "signatures")
    texts = signed.groupBy("content").agg(F.min("doc_id").alias("holder"))
    holders = signed.join(texts, (signed["content"] == texts["content"]) & (signed["doc_id"] == texts["holder"]), "left_semi")
    entries = holders.select("doc_id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("many")).where("many > 1")
    members = written(entries.join(shared, "band"), "bucket-members")

    ids = written(members.groupBy("doc_id").agg(F.sum("many").alias("weight")), "candidates")
    sets = written(docs.join(ids, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, elements binary"), "element-sets")

    # First every bucket's members against its hub.
    weighed = members.join(ids, "doc_id")
    hubs = weighed.groupBy("band").agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("hub"))
    pairs = members.join(hubs, "band").where("doc_id <> hub").select("doc_id", "hub").distinct()
    sides = pairs.join(sets, "doc_id").join(sets.toDF("hub", "hub_elements"), "hub")
    links = sides.where(similarity("elements", "hub_elements") >= SIMILARITY).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    first = written(connected_components(links), "components")

    # Then, in buckets that fall apart, what is outside the largest component against all others.
    placed = members.where("many > 2").join(first, members["doc_id"] == first["vertex"], "left").select(
        "band", "doc_id", "many", F.coalesce("component", "doc_id").alias("component")
    )
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    split = parts.groupBy("band").agg(
        F.max(F.struct("size", "component"))["component"].alias("main"), F.sum("size").alias("all"), F.max("size").alias("largest")
    ).where("all > largest")
    open_members = written(placed.join(split, "band"), "open-buckets")
    rows_i = F.ceil((F.col("all") - F.col("largest")) / BLOCK).cast("int")
    rows_j = F.ceil(F.col("all") / BLOCK).cast("int")
    at = F.xxhash64("doc_id")
    left = open_members.where("component <> main").select(
        "band", "doc_id", "component", F.lit(True).alias("left"), F.pmod(at, rows_i).cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), rows_j - 1)).alias("j"),
    )
    right = open_members.select(
        "band", "doc_id", "component", F.lit(False).alias("left"), F.explode(F.sequence(F.lit(0), rows_i - 1)).alias("i"),
        F.pmod(at, rows_j).cast("int").alias("j"),
    ).select(left.columns)
    blocks = left.union(right).join(sets, "doc_id").repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    more = written(blocks.mapInPandas(_compare_blocks, "a long, b long"), "more-links")
    second = connected_components(more)

    classes = (
        first.join(second.toDF("component", "joined"), "component", "left")
        .select("vertex", F.coalesce("joined", "component").alias("class_id"))
        .union(second.join(first, second["vertex"] == first["vertex"], "left_anti").select("vertex", "component"))
    )
    held = texts.join(classes, texts["holder"] == classes["vertex"], "left").select(
        "content", F.coalesce("class_id", "holder").alias("class_id")
    )
    grouped = signed.select("doc_id", "content").join(held, "content").select("doc_id", "class_id")
    wordless = docs.join(signed, "doc_id", "left_anti").select("doc_id", F.col("doc_id").alias("class_id"))
    return grouped.union(wordless).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without the near duplicates of a smaller doc_id. Rows without doc_id stay."""
    gone = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose texts are nearly the same."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
