"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like (its length and its shares of
letters, digits, symbols, capitals and repeated words), what its neighbours look like,
and the labels of its neighbours decide. Forward and backward sums give each line's
probability to be good; a document's quality is their mean, weighted by line length.

Labels exist for documents only. For training, every line takes its document's label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from transitlens.llm.buffers import slices, text_bytes
from transitlens.tables import read_table

# Labelled documents that a model is fitted on at most, taken in the order of a hash of their ids.
TRAINING_DOCUMENTS = 4000
KEEP_SCORE = 0.7

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER = _UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_PROSE = np.isin(_BYTE, [ord(c) for c in ".,;:?'\"()-"])
_SYMBOL = (_BYTE < 128) & ~(_LETTER | _DIGIT | _SPACE | _PROSE)
_SHARES = [_UPPER, _DIGIT, _SPACE, _PROSE, _SYMBOL]
# Any fixed values that tell words apart by their bytes.
_VALUE = np.random.default_rng(7).integers(1, 1 << 62, 256, np.uint64)
FEATURES = len(_SHARES) + 3


@dataclass(frozen=True)
class LineModel:
    """Weights of a line's own and neighbouring features towards good, and of label pairs (bad, good)."""

    weights: np.ndarray
    pairs: np.ndarray


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines, and the offsets of each text's lines. An empty text is one empty line."""
    # A newline after each text makes every line end with one.
    data, ends = text_bytes(texts)
    data = np.insert(data, ends[1:], 10)
    ends = ends + np.arange(len(ends))
    stops = np.flatnonzero(data == 10)
    starts = np.append(0, stops[:-1] + 1)
    lengths = stops - starts + 1
    found = np.zeros((len(starts), FEATURES), np.float32)
    for k, kind in enumerate(_SHARES):
        found[:, k] = np.add.reduceat(kind[data], starts, dtype=np.int64) / lengths * (4 if k else 2)
    blank = _SPACE[data]
    words = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    if len(words):
        sums = np.add.reduceat(np.where(blank, np.uint64(0), _VALUE[data]), words)
        again = np.append(False, sums[1:] == sums[:-1])
        line = np.searchsorted(starts, words, "right") - 1
        count = np.bincount(line, minlength=len(starts))
        found[:, -3] = np.bincount(line, again, len(starts)) / np.maximum(count, 1) * 3
    found[:, -2] = np.log1p(lengths) / 5
    found[:, -1] = 1
    return found, lengths, np.searchsorted(starts, ends)


def with_neighbours(features: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after it in its text (zeros at the ends)."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[ends[:-1]] = 0
    after[ends[1:] - 1] = 0
    return np.hstack([features, before, after])


def marginals(model: LineModel, inputs: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every line's probability to be good, and the expected number of each label pair.

    All texts take their steps together, the longest staying to the last.
    """
    good = inputs @ model.weights
    own = np.exp(np.stack([-np.logaddexp(0, good), -np.logaddexp(0, -good)], axis=1))
    step = np.exp(model.pairs - model.pairs.max())
    counts = np.diff(ends)
    order = np.argsort(-counts, kind="stable")
    starts, counts = ends[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    going = np.searchsorted(-counts, -np.arange(longest), "left")  # texts with a line at each step
    forward, backward, expected = own.copy(), np.ones_like(own), np.zeros((2, 2))
    for t in range(longest):
        at = starts[:going[t]] + t
        if t:
            forward[at] *= forward[at - 1] @ step
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = starts[:going[t]] + t
        ahead = own[at] * backward[at]
        both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = ahead @ step.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    joint = forward * backward
    return joint[:, 1] / joint.sum(axis=1), expected


def fit_lines(features: list[np.ndarray], labels: np.ndarray, steps: int = 200, shrink: float = 1e-3) -> LineModel:
    """Maximise the regularised likelihood of the labels by adaptive gradient steps."""
    ends = np.append(0, np.cumsum([len(f) for f in features]))
    inputs = with_neighbours(np.concatenate(features), ends).astype(np.float64)
    truth = np.repeat(labels, np.diff(ends)).astype(float)
    inner = np.diff(ends) - 1
    seen = np.diag([inner[labels == 0].sum(), inner[labels == 1].sum()]).astype(float)
    # Each document counts once, however many lines it has.
    share = np.repeat(1 / np.diff(ends), np.diff(ends))
    weights, pairs = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    mean, square = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for k in range(1, steps + 1):
        chance, expected = marginals(LineModel(weights, pairs), inputs, ends)
        up = np.append(
            inputs.T @ ((truth - chance) * share) / len(labels) - shrink * weights,
            ((seen - expected) / max(1, inner.sum()) - 10 * shrink * pairs).ravel(),
        )
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up**2
        move = 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        weights, pairs = weights + move[:-4], pairs + move[-4:].reshape(2, 2)
    return LineModel(weights, pairs)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit a model on ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) marks.

    Only the features of at most ``most`` documents reach the driver. Without labels of both kinds
    every line is equally likely good or bad.
    """

    @arrow_udf(returnType=ArrayType(FloatType()))
    def features(texts: pa.Array) -> pa.Array:
        found, _, ends = line_features(texts)
        return pa.ListArray.from_arrays(pa.array(ends * FEATURES, pa.int32()), pa.array(found.ravel()))

    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = marked.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("quality", features("text").alias("features")).collect()
    truth = np.array([r["quality"] for r in rows])
    if len(set(truth.tolist())) < 2:
        return LineModel(np.zeros(3 * FEATURES), np.zeros((2, 2)))
    return fit_lines([np.array(r["features"], np.float32).reshape(-1, FEATURES) for r in rows], truth)


def quality_score(text: Column | str, model: LineModel) -> Column:
    """Quality of a text from 0 to 1. A null or empty text counts as one empty line."""

    @arrow_udf(returnType=DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            found, lengths, ends = line_features(part.column(0))
            good, _ = marginals(model, with_neighbours(found, ends), ends)
            out.append(np.add.reduceat(good * lengths, ends[:-1]) / np.add.reduceat(lengths, ends[:-1]))
        return pa.array(np.clip(np.concatenate(out), 0, 1))

    return score(text)


def is_held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of all ids, whose labels are kept for testing."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(4)) == 2


def fit_on_labelled(spark: SparkSession, docs: DataFrame, data_dir: str) -> LineModel:
    """The model of the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out("doc_id"))
    return fit_quality(docs, labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted (1 from a score of 0.7)."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_labelled(spark, docs, data_dir)
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
