"""Best-fit packing of tokenized documents into training sequences of fixed size.

Documents are tokenized, closed with an end token and, only when longer than a
sequence, cut into pieces. The pieces are range-sorted by length and packed in
bulk-synchronous supersteps, one for each length, longest first. In a superstep
every piece of the length looks for its successor among the open gaps, the smallest
gap that holds it. Pieces that want the same gap are told apart by rank: the first
piece in sort order takes the first sequence with that gap, and so on; what is left
over takes the next larger gap, and then opens new sequences. The gaps are updated
and the next superstep begins.

Pieces of one length are interchangeable, and so are sequences with one gap. The
state between supersteps is therefore one count for each length and runs of
sequences with equal gaps. Its size depends on the sequence length and never on the
number of documents. The pieces themselves stay in their sorted partitions; each
task then sweeps over its own and finds their places.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.buffers import slices
from transitlens.llm.encoding import WordEncoder
from transitlens.llm.storage import written
from transitlens.tables import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_encoders: dict[str, WordEncoder] = {}


class Run(NamedTuple):
    """Pieces ``rank`` to ``rank + count - 1`` of a length: ``each`` of them fill one sequence after another."""

    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, with_ids: bool = True
) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut what is longer than a sequence.

    One row per piece: doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32 and, if asked for, ids (packed little-endian 32-bit integers). A null or empty text
    is the end token alone. Repeated rows are documents of their own; other columns are ignored.
    ``tokenizer`` is a file that every executor can read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(tokenizer, None) or WordEncoder(tokenizer)
        _encoders[tokenizer] = encoder
        end = np.array([end_token], "<u4")
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = encoder.encode(part.column("text"))
                rows = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), ends[:-1], ends[1:]):
                    own = np.concatenate([ids[a:b].astype("<u4", copy=False), end])
                    for k, start in enumerate(range(0, len(own), capacity)):
                        packed = own[start:start + capacity].tobytes()
                        rows.append((doc_id, k, start, len(packed) // 4, zlib.crc32(packed), packed))
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                made = {n: pa.array(c, t) for n, c, t in zip(names, columns, types)}
                if not with_ids:
                    del made["ids"]
                yield pa.RecordBatch.from_pydict(made)

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES + ", ids binary" * with_ids)


def best_fit(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length, longest first, each in the smallest gap that holds it."""
    gaps: list[int] = []  # sizes of open gaps in order
    open_runs: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, how many)
    places: list[Run] = []
    sequences = 0

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in open_runs:
                open_runs[gap] = []
                insort(gaps, gap)
            open_runs[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, many = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap], gaps[at]
            else:
                gap, first, many = capacity, sequences, -(-left // (capacity // length))
                sequences += many
            each = gap // length
            used = min(many, -(-left // each))
            placed = min(left, used * each)
            places.append(Run(length, rank, placed, first, each, capacity - gap))
            full, rest = divmod(placed, each)
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, 1 if rest else 0)
            leave(gap, first + used, many - used)
            rank, left = rank + placed, left - placed
    return places


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a sequence_id and its offset there.

    Sequences are gapless from 0 and hold at most ``capacity`` tokens. ``pieces`` needs the columns
    doc_id, piece and length (1 to ``capacity``); the others stay. An empty table gives an empty one.
    """
    # The running number holds the partition and the place in it, in the order of the sort.
    table = written(
        pieces.repartitionByRange("length", "doc_id", "piece")
        .sortWithinPartitions("length", "doc_id", "piece")
        .withColumn("position", F.monotonically_increasing_id()),
        "sorted-pieces",
    )
    # At most one row for each length and one more for each partition.
    stretches = (
        table.groupBy("length", F.shiftright("position", 33).alias("part"))
        .agg(F.min("position").alias("first"), F.count("*").alias("many")).collect()
    )
    stretches.sort(key=lambda r: r["first"])
    if not stretches:
        return table.select(*pieces.columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    counts: dict[int, int] = {}
    by_length: dict[int, list[tuple[int, int, int]]] = {}
    for r in stretches:
        by_length.setdefault(r["length"], []).append((counts.get(r["length"], 0), r["first"], r["many"]))
        counts[r["length"]] = counts.get(r["length"], 0) + r["many"]
    sweep = []  # position, rank within its run, length, first sequence, pieces in each, offset
    for run in best_fit(counts, capacity):
        for rank, first, many in by_length[run.length]:
            low, high = max(rank, run.rank), min(rank + many, run.rank + run.count)
            if low < high:
                sweep.append((first + low - rank, low - run.rank, run.length, run.sequence, run.each, run.offset))
    places = table.sparkSession.sparkContext.broadcast(np.array(sorted(sweep), np.int64))
    names = table.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, rank, length, sequence, each, offset = places.value.T
        for batch in batches:
            position = batch.column(names.index("position")).to_numpy()
            i = np.searchsorted(start, position, "right") - 1
            nth = rank[i] + position - start[i]
            columns = [c for c, n in zip(batch.columns, names) if n != "position"]
            found = [pa.array(sequence[i] + nth // each[i]), pa.array(offset[i] + nth % each[i] * length[i])]
            yield pa.RecordBatch.from_arrays(columns + found, [n for n in names if n != "position"] + ["sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return table.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, length and ids (packed 32-bit integers), from placed pieces with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"),
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack a table of documents; one row per piece."""
    return pack(written(token_pieces(docs, tokenizer or default_tokenizer(), with_ids=False), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document goes in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
