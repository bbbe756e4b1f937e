"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protocol buffer. From it come the pieces with their scores, the
normaliser, the marker that stands for a space, and the bytes that spell characters
without a piece. BPE models get their merges back from the scores. Encoding is checked
against the SentencePiece library itself.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from transitlens.llm.buffers import ranges, slices, text_bytes
from transitlens.llm.encoding import PLAIN, ChunkEncoder
from transitlens.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Kinds of pieces and models as the file format numbers them.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, kind
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    single_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at:at + size]
        at += size


def read_model(data: bytes) -> PieceModel:
    """Parse a SentencePiece model file."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            spec = dict(_fields(value))
            model.charsmap = spec.get(2, b"")
            model.dummy_prefix, model.single_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
    return model


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """The pairs that make a piece, best score first."""
    place = {text: i for i, (text, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
    found = []
    for text, i in place.items():
        for cut in range(1, len(text)):
            if text[:cut] in place and text[cut:] in place:
                found.append((-pieces[i][1], place[text[:cut]], place[text[cut:]], text[:cut], text[cut:]))
    return [f[3:] for f in sorted(found)]


def build_tokenizer(model: PieceModel, normalize: bool = True) -> Tokenizer:
    """A tokenizer of the tokenizers library that encodes and decodes as the model does.

    Without ``normalize`` it only puts the marker for each space.
    """
    vocabulary = {text: i for i, (text, _, _) in enumerate(model.pieces)}
    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), 0)
    if model.kind == BPE:
        core = models.BPE(
            vocabulary, _merges(model.pieces), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback
        )
    elif model.kind == UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, model.byte_fallback)
    else:
        raise ValueError("word and character models are not supported")
    steps = []
    if normalize:
        if model.charsmap:
            steps.append(normalizers.Precompiled(model.charsmap))
        if model.single_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if model.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARK))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARK)])
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE_MARK, " "), decoders.ByteFallback(), decoders.Fuse()] + [decoders.Strip(" ", 1, 0)] * model.dummy_prefix
    )
    return tokenizer


class PieceEncoder(ChunkEncoder):
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, data: bytes):
        self.model = read_model(data)
        # Chunks are possible if normalising changes nothing but spaces and bytes spell every character.
        self.chunked = self.model.byte_fallback and not self.model.charsmap and not self.model.single_spaces
        super().__init__(build_tokenizer(self.model, normalize=not self.chunked), PLAIN)
        spelled = [
            bytes([int(text[3:5], 16)]) if kind == BYTE else b"" if kind in (CONTROL, UNKNOWN) else text.replace(SPACE_MARK, " ").encode()
            for text, _, kind in self.model.pieces
        ]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_lengths = np.array([len(p) for p in spelled])
        self.spelled_starts = np.cumsum(self.spelled_lengths) - self.spelled_lengths
        # Two bytes that no piece has side by side never end up in one token.
        self.together = np.zeros((256, 256), bool)
        self.together[:, 128:192] = True  # inside a character
        for piece in spelled:
            self.together[list(piece[:-1]), list(piece[1:])] = True

    def _chunk_starts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts = np.append(True, ~self.together[data[:-1], data[1:]])
        starts[ends[:-1][ends[:-1] < len(data)]] = True
        return np.flatnonzero(starts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's offsets. Null is empty."""
        if not self.chunked:
            found = [e.ids for e in self.tokenizer.encode_batch(texts.fill_null("").to_pylist(), add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.append(0, np.cumsum([len(i) for i in found])).astype(np.int64)
        data, ends = text_bytes(pc.replace_substring(texts, SPACE_MARK, " "))  # the model can't tell them apart
        if self.model.dummy_prefix:
            full = np.diff(ends) > 0
            data = np.insert(data, ends[:-1][full], 32)
            ends = ends + np.append(0, np.cumsum(full))
        return self.encode_bytes(data, ends)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes that the ids spell, and each text's offsets."""
        lengths = self.spelled_lengths[ids]
        data = self.spelled[ranges(self.spelled_starts[ids], lengths)]
        ends = np.append(0, np.cumsum(lengths))[ends]
        if self.model.dummy_prefix:
            full = np.diff(ends) > 0
            data, ends = np.delete(data, ends[:-1][full]), ends - np.append(0, np.cumsum(full))
        return data, ends


_encoders: dict[int, tuple[PieceEncoder, sentencepiece.SentencePieceProcessor]] = {}


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode ``doc_id, text`` with a SentencePiece model file, which the driver reads.

    Returns doc_id, n_tokens, ids, parity (the SentencePiece library gives the same ids) and
    round_trip (decoding gives the text back; not so for a text that holds the space marker itself). A null text is empty and has no tokens. Other columns
    are ignored, and each repeated row is encoded.
    """
    with open(model_file, "rb") as f:
        data = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(data)
        if key not in _encoders:
            _encoders[key] = PieceEncoder(data), sentencepiece.SentencePieceProcessor(model_proto=data)
        encoder, library = _encoders[key]
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").fill_null("")
                ids, ends = encoder.encode(texts)
                spelled, spelled_ends = encoder.decode(ids, ends)
                given, given_ends = text_bytes(texts)
                expected = library.encode(texts.to_pylist(), num_threads=len(os.sched_getaffinity(0)))
                spans = list(zip(ends[:-1], ends[1:], spelled_ends[:-1], spelled_ends[1:], given_ends[:-1], given_ends[1:]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))),
                    "parity": pa.array([np.array_equal(ids[s[0]:s[1]], np.array(e, np.uint32)) for s, e in zip(spans, expected)], pa.bool_()),
                    "round_trip": pa.array([np.array_equal(spelled[s[2]:s[3]], given[s[4]:s[5]]) for s in spans], pa.bool_()),
                })

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>, parity boolean, round_trip boolean")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, checked against the SentencePiece library."""
    return encode_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
