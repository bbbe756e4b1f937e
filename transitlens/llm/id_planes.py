"""Token ids in compact binary tables: planes of bytes or bits, each compressed on its own.

Neighbouring ids have little in common as whole numbers, but much in their high bytes.
Ids are therefore cut into blocks of fixed size, a block is transposed so that its first
bytes (or bits) lie together, then the second ones and so on, and each such plane is
compressed with zstandard.

A folder holds two Parquet tables:

``chunks``
    One row for a run of whole documents: their ids and lengths, and the planes of each block.
``index``
    One small row for each chunk: which documents and how many ids it has, how many ids come
    before it in the whole corpus, and its compressed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.buffers import slices
from transitlens.llm.encoding import WordEncoder
from transitlens.llm.packing import default_tokenizer
from transitlens.llm.storage import shared_path
from transitlens.tables import read_table

BLOCK_IDS = 1 << 16
CHUNK_BYTES = 1 << 20  # text of a chunk; a longer document has one of its own
END_TOKEN = 2
BYTE_PLANES, BIT_PLANES = 8, 1
_LEVEL = 1  # of compression

_CHUNK = (
    "part int, nth int, before long, n_ids long, first_doc long, last_doc long, plane_bits int, "
    "doc_ids array<long>, lengths array<long>, blocks array<struct<n_ids: int, planes: array<binary>>>"
)
_encoders: dict[str, WordEncoder] = {}


def planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """The planes of 32-bit ids, a row each; bits fill whole bytes."""
    found = ids.astype("<u4", copy=False).view(np.uint8).reshape(len(ids), 4)
    if plane_bits == BIT_PLANES:
        found = np.packbits(np.unpackbits(found, axis=1, bitorder="little"), axis=0)
    return np.ascontiguousarray(found.T)


def ids_of(found: list[bytes], count: int, plane_bits: int) -> np.ndarray:
    """The ids that ``planes`` was given."""
    rows = np.frombuffer(b"".join(found), np.uint8).reshape(len(found), -1)
    if plane_bits == BIT_PLANES:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def write_ids(
    docs: DataFrame, path: str, tokenizer: str | None = None, end_token: int = END_TOKEN,
    block_ids: int = BLOCK_IDS, plane_bits: int = BYTE_PLANES,
) -> None:
    """Tokenize ``doc_id, text`` and write all ids to a new folder, in the order of doc_id.

    Each document ends with ``end_token``; a null or empty text is that token alone. Repeated rows are
    documents of their own, rows without doc_id come first, and other columns are ignored. The tokenizer
    file must be readable by every executor.
    """
    spark, tokenizer = docs.sparkSession, tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        compressor, part, nth, before = zstandard.ZstdCompressor(_LEVEL), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for rows in slices(batch, "text", CHUNK_BYTES):
                found, ends = _encoders[tokenizer].encode(rows.column("text"))
                ids = np.insert(found, ends[1:], end_token)
                doc_ids = rows.column("doc_id").to_pylist()
                known = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
                blocks = [
                    {"n_ids": len(block), "planes": [compressor.compress(plane) for plane in planes(block, plane_bits)]}
                    for block in (ids[a:a + block_ids] for a in range(0, len(ids), block_ids))
                ]
                row = {
                    "part": part, "nth": nth, "before": before, "n_ids": len(ids), "first_doc": known[0], "last_doc": known[-1],
                    "plane_bits": plane_bits, "doc_ids": doc_ids, "lengths": np.diff(ends) + 1, "blocks": blocks,
                }
                yield pa.RecordBatch.from_pylist([row], schema=_ARROW_CHUNK)
                nth, before = nth + 1, before + len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The planes are compressed already.
    ordered.mapInArrow(pack, _CHUNK).write.option("compression", "uncompressed").parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    # One row for each task that wrote, in the order of the documents.
    sizes = sorted(chunks.groupBy("part").agg(F.sum("n_ids")).collect())
    starts = np.cumsum([0] + [size for _, size in sizes]).tolist()
    parts = spark.createDataFrame([(part, start) for (part, _), start in zip(sizes, starts)], "part int, part_start long")
    compressed = F.aggregate("blocks", F.lit(0).cast("long"), lambda total, block: total + F.aggregate(
        block["planes"], F.lit(0).cast("long"), lambda size, plane: size + F.length(plane)))
    chunks.join(parts, "part").select(
        "part", "nth", (F.col("part_start") + F.col("before")).alias("start"), "n_ids",
        F.size("doc_ids").alias("n_docs"), "first_doc", "last_doc", compressed.alias("compressed_bytes"),
    ).write.parquet(f"{path}/index")


_ARROW_CHUNK = pa.schema([
    ("part", pa.int32()), ("nth", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
    ("plane_bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))]))),
])


def read_ids(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """The documents of a folder, all or those of a range of ids; only chunks that meet the range are read.

    One row per document: doc_id, start (ids of all documents before it), n_tokens and ids, packed as
    little-endian 32-bit integers.
    """
    chunks = spark.read.parquet(f"{path}/chunks")
    wanted = F.lit(True)
    if first_doc is not None:
        chunks, wanted = chunks.where(F.col("last_doc") >= first_doc), wanted & (F.col("doc_id") >= first_doc)
    if last_doc is not None:
        chunks, wanted = chunks.where(F.col("first_doc") <= last_doc), wanted & (F.col("doc_id") <= last_doc)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = np.concatenate([
                    ids_of([decompressor.decompress(plane) for plane in block["planes"]], block["n_ids"], row["plane_bits"])
                    for block in row["blocks"]
                ])
                ends = np.append(0, np.cumsum(row["lengths"]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["part_start"] + row["before"] + ends[:-1]),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                })

    # The first chunk of each part says where the part begins.
    parts = spark.read.parquet(f"{path}/index").where("nth = 0").select("part", F.col("start").alias("part_start"))
    found = chunks.join(parts, "part").select("part_start", "before", "plane_bits", "doc_ids", "lengths", "blocks")
    return found.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary").where(wanted)


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in the token file of the corpus, read back from it."""
    path = shared_path(spark, "token-planes")
    write_ids(read_table(spark, data_dir, "documents"), path)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
