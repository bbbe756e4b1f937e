"""Fill-in-the-middle training texts by rotating blocks within a buffer.

A text is cut at two places between its lines, into prefix, middle and suffix. A model
that learns to write the middle last can later fill gaps. The three parts get a sentinel
each, and are put in their new order by rotations: a block and its neighbour change places
by reversing each of them and then both together. Undoing the rotation restores the text.

    psm: <P>prefix<S>suffix<M>middle
    spm: <S>suffix<P>prefix<M>middle

Where a text is cut, and into which form it is put, follows from its id and a seed alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlens.llm.buffers import slices
from transitlens.tables import read_table

PLAIN, PSM, SPM = "plain", "psm", "spm"
_LINE = re.compile(rb"[^\n]*\n|[^\n]+")


class Sentinels(NamedTuple):
    """Strings that stand before each part. None may begin inside another, or they could not be told apart."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def encoded(self) -> tuple[bytes, bytes, bytes]:
        marks = tuple(m.encode() for m in self)
        for a in marks:
            for b in marks:
                if not a or (a is not b and a in b) or any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)))):
                    raise ValueError(f"sentinels overlap: {self}")
        return marks


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the blocks before and after ``cut`` in place."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str, marks: tuple[bytes, bytes, bytes]) -> bytearray:
    """The text cut at two places (in bytes), with sentinels, in the order of the form."""
    prefix, suffix, middle = marks
    buffer = bytearray(text)
    buffer[second:second] = suffix
    buffer[first:first] = middle
    buffer[0:0] = prefix
    at_middle = len(prefix) + first
    at_suffix = at_middle + len(middle) + second - first
    rotate(buffer, at_middle if form == PSM else 0, at_suffix, len(buffer))
    return buffer


def restore(made: bytes, form: str, marks: tuple[bytes, bytes, bytes]) -> bytes:
    """The text that ``rearrange`` was given; a plain one is itself."""
    if form == PLAIN:
        return made
    prefix, suffix, middle = marks
    buffer, at_middle = bytearray(made), made.index(middle)
    if form == PSM:
        start = made.index(suffix)
        rotate(buffer, start, at_middle, len(buffer))
        at_suffix, at_middle = start + len(made) - at_middle, start
    else:
        start = made.index(prefix)
        rotate(buffer, 0, start, len(buffer))
        at_suffix, at_middle = len(made) - start, at_middle - start
    for at, mark in ((at_suffix, suffix), (at_middle, middle), (0, prefix)):
        del buffer[at:at + len(mark)]
    return bytes(buffer)


def infill_documents(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, sentinels: Sentinels = Sentinels()
) -> DataFrame:
    """Rearrange ``percent`` of the texts of ``doc_id, text``, ``spm_percent`` of these with the suffix first.

    Returns doc_id, text, form (plain, psm or spm), lines, prefix_chars and middle_chars (code points,
    null for plain texts). Empty texts and those that hold a sentinel stay plain; a null text becomes
    an empty one. Repeated rows have the same result, rows without doc_id are cut as if they shared
    one, and other columns are ignored.
    """
    marks = sentinels.encoded()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.large_binary()).to_pylist()):
                    text = text or b""
                    ends = [0, *(m.end() for m in _LINE.finditer(text))]
                    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                    one, two, chosen, order = (int.from_bytes(key[k:k + 4]) for k in (0, 4, 8, 12))
                    if not text or chosen % 100 >= percent or any(m in text for m in marks):
                        rows.append((text, PLAIN, len(ends) - 1, None, None))
                        continue
                    first, second = sorted((ends[one % len(ends)], ends[two % len(ends)]))
                    form = SPM if order % 100 < spm_percent else PSM
                    made = rearrange(text, first, second, form, marks)
                    rows.append((bytes(made), form, len(ends) - 1, len(text[:first].decode()), len(text[first:second].decode())))
                texts, forms, lines, before, middle = zip(*rows)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "text": pa.array(texts, pa.binary()).cast(pa.string()), "form": pa.array(forms),
                    "lines": pa.array(lines, pa.int64()), "prefix_chars": pa.array(before, pa.int64()), "middle_chars": pa.array(middle, pa.int64()),
                })

    kind = "text string, form string, lines long, prefix_chars long, middle_chars long"
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {kind}")


def restored_text(text: Column | str, form: Column | str, sentinels: Sentinels = Sentinels()) -> Column:
    """The original text of a rearranged one; null where the text is null."""
    marks = sentinels.encoded()

    @arrow_udf("string")
    def restored(texts: pa.Array, forms: pa.Array) -> pa.Array:
        whole = [None if t is None else restore(t, f, marks) for t, f in zip(texts.cast(pa.large_binary()).to_pylist(), forms.to_pylist())]
        return pa.array(whole, pa.binary()).cast(pa.string())

    return restored(text, form)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in fill-in-the-middle form, with digests that show that it can be restored."""
    made = infill_documents(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored_text("text", "form"), 256).alias("restored_sha256"),
    )
