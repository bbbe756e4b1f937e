"""Masked pseudo-likelihood of documents under a bidirectional window network.

The network sees the three tokens on either side of a masked one and predicts it. A
document's score is the sum of the log-probabilities of all its tokens, each masked in
turn. So that not every token must be weighed at each place, the prediction has two steps,
both from the hidden layer: the token's class, and the token among those of its class.

Training covers every token of every document. In each round all tasks start from the same
weights, take gradient steps on their own part of the corpus, and their weights are
averaged. The corpus is cut into short runs, and each round takes the runs that the others
leave.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.buffers import slices
from transitlens.llm.encoding import WordEncoder
from transitlens.llm.packing import default_tokenizer
from transitlens.llm.storage import written
from transitlens.tables import read_table

CLASSES = 128
HIDDEN = 32
SIDE = 3  # tokens seen on each side
ROUNDS = 2
RATE = 0.1
_RUN = 64  # neighbouring places that are learnt together
_STEP = 128  # runs in a gradient step
_BLOCK = 1024  # places whose classes are scored at once: the scores fit a core's cache
_SPAN = 1 << 16  # places whose tokens are scored at once, class by class
_SLICE = 1 << 16  # weights averaged at once
_ONES = np.ones(CLASSES, np.float32)  # a product with it sums over classes
_encoders: dict[str, WordEncoder] = {}


@dataclass
class Vocabulary:
    """The tokens of a corpus by falling frequency, in classes of neighbours.

    The last class stands for all tokens that the corpus lacks.
    """

    rank: np.ndarray  # of each token id
    first: np.ndarray  # the rank at which each class begins, and where the last one ends
    of: np.ndarray  # the class of each rank
    log_mass: np.ndarray  # the logarithm of each class's share of the corpus
    log_share: np.ndarray  # and of each rank's share of its class

    @staticmethod
    def of_counts(counts: np.ndarray) -> Vocabulary:
        """Every token counts once more than it was seen."""
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(counts))
        mass = counts[order][:np.count_nonzero(counts)] + 1.0
        # With the square root, a place meets the fewest tokens of its class on average.
        before = np.cumsum(np.sqrt(mass)) - np.sqrt(mass)
        of = np.minimum(before / max(1.0, np.sqrt(mass).sum()) * (CLASSES - 1), CLASSES - 2).astype(np.int64)
        total = np.bincount(of, mass, CLASSES)
        total[-1] = len(counts) - len(mass)
        return Vocabulary(
            rank, np.searchsorted(of, np.arange(CLASSES)), of, np.log(np.maximum(total, 1e-3) / max(1.0, total.sum())), np.log(mass / total[of])
        )

    def groups(self, ranks: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """For sorted ranks, the run of each class that has several tokens, and the ranks of the class."""
        cuts = np.searchsorted(ranks, self.first)
        for c in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.first) > 1)):
            yield slice(cuts[c], cuts[c + 1]), slice(self.first[c], self.first[c + 1])


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Of each column, in place; returns the logarithms of the columns' sums of exponentials."""
    top = scores.max(axis=0)
    scores -= top
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    scores /= total
    return top + np.log(total)


class Network:
    """Weights in one array, and their parts as views of it."""

    def __init__(self, vocabulary: Vocabulary, flat: np.ndarray | None = None):
        self.vocabulary, seen = vocabulary, len(vocabulary.of)
        # A vector for each token and for what lies beyond a document's ends; what the vector at each place around
        # adds to the hidden layer; the scores of classes, and of tokens in their class, each with a bias.
        shapes = [(seen + 1, HIDDEN), (2 * SIDE * HIDDEN, HIDDEN), (CLASSES, HIDDEN + 1), (seen, HIDDEN + 1)]
        ends = np.cumsum([a * b for a, b in shapes])
        self.flat = np.zeros(ends[-1], np.float32) if flat is None else flat.copy()
        self.vectors, self.inputs, self.classes, self.tokens = (p.reshape(s) for p, s in zip(np.split(self.flat, ends[:-1]), shapes))
        if flat is None:
            random = np.random.default_rng(11)
            self.vectors[:] = random.normal(0, 0.5, self.vectors.shape)
            self.inputs[:] = random.normal(0, 0.15, self.inputs.shape)
            self.classes[:, -1], self.tokens[:, -1] = vocabulary.log_mass, vocabulary.log_share
        self.squares = [np.full((len(p), 1), 1e-8, np.float32) for p in (self.vectors, self.inputs, self.classes, self.tokens)]

    def _step(self, part: int, rows: np.ndarray | slice, gradient: np.ndarray, rate: float) -> None:
        """Move rows of a part along the gradient, by less the more they have moved."""
        self.squares[part][rows] += np.square(gradient).mean(axis=1, keepdims=True)
        (self.vectors, self.inputs, self.classes, self.tokens)[part][rows] += rate * gradient / np.sqrt(self.squares[part][rows])

    def _towards(self, part: int, rows: slice, hidden: np.ndarray, truth: np.ndarray, rate: float) -> np.ndarray:
        """A step of the rows' weights towards the true row of each place; returns the gradient of the hidden layer."""
        weights = (self.classes if part == 2 else self.tokens)[rows]
        error = weights @ hidden.T
        _softmax(error)
        np.negative(error, out=error)
        error[truth - rows.start, np.arange(len(truth))] += 1
        back = error.T @ weights[:, :-1]
        self._step(part, rows, error @ hidden, rate)
        return back

    def learn(self, runs: np.ndarray, rate: float) -> None:
        """One gradient step towards all tokens of runs of ranks, a row each; the outer ones are only seen."""
        truth = runs[:, SIDE:-SIDE].ravel()
        order = np.argsort(truth.astype(np.uint16), kind="stable")[:np.count_nonzero(truth < len(self.tokens))]
        vectors = np.take(self.vectors, runs, axis=0)
        seen = np.concatenate([vectors[:, SIDE + k:SIDE + k + _RUN] for k in _AROUND], axis=2).reshape(len(truth), -1)
        hidden = np.ones((len(order), HIDDEN + 1), np.float32)
        hidden[:, :-1] = np.take(np.tanh(seen @ self.inputs), order, axis=0)
        truth = truth[order]
        error = self._towards(2, slice(0, CLASSES), hidden, self.vocabulary.of[truth], rate)
        for places, ranks in self.vocabulary.groups(truth):
            error[places] += self._towards(3, ranks, hidden[places], truth[places], rate)
        back = np.zeros((len(seen), HIDDEN), np.float32)
        back[order] = error * (1 - hidden[:, :-1] ** 2)
        each = (back @ self.inputs.T).reshape(len(runs), _RUN, -1)
        self._step(1, slice(None), seen.T @ back, rate)
        moved = np.zeros_like(vectors)
        for nth, k in enumerate(_AROUND):
            moved[:, SIDE + k:SIDE + k + _RUN] += each[:, :, nth * HIDDEN:(nth + 1) * HIDDEN]
        ranks = runs.ravel()
        order = np.argsort(ranks.astype(np.uint16), kind="stable")
        counts = np.bincount(ranks, minlength=len(self.vectors))
        some = np.flatnonzero(counts)
        self._step(0, some, np.add.reduceat(np.take(moved.reshape(-1, HIDDEN), order, axis=0), (np.cumsum(counts) - counts)[some]), rate)

    def log_probabilities(self, padded: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Of the tokens at the places of padded ranks, each given those around it."""
        added = [self.vectors @ weights for weights in np.split(self.inputs, 2 * SIDE)]
        result, classes = np.empty(len(place)), np.ascontiguousarray(self.classes.T)
        bounded = np.abs(self.classes).sum(axis=1).max() < 80  # then no exponential can overflow
        for start in range(0, len(place), _SPAN):
            at = place[start:start + _SPAN]
            truth, own = padded[at], result[start:start + _SPAN]
            hidden = np.ones((len(at), HIDDEN + 1), np.float32)  # the last column meets the bias
            for a in range(0, len(at), _BLOCK):
                here = at[a:a + _BLOCK]
                total = np.take(added[0], padded[here + _AROUND[0]], axis=0)
                for k, weights in zip(_AROUND[1:], added[1:]):
                    total += np.take(weights, padded[here + k], axis=0)
                np.tanh(total, out=hidden[a:a + _BLOCK, :-1])
                found = hidden[a:a + _BLOCK] @ classes
                if not bounded:
                    found -= found.max(axis=1, keepdims=True)
                true = found[np.arange(len(here)), self.vocabulary.of[truth[a:a + _BLOCK]]]
                own[a:a + _BLOCK] = true - np.log(np.exp(found, out=found) @ _ONES)
            order = np.argsort(truth.astype(np.uint16), kind="stable")
            truth, hidden = truth[order], np.take(hidden, order, axis=0)
            for places, ranks in self.vocabulary.groups(truth):
                found = self.tokens[ranks] @ hidden[places].T
                true = found[truth[places] - ranks.start, np.arange(found.shape[1])]
                own[order[places]] += true - _softmax(found)
        return result


def _tokens(tokenizer: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = _encoders[tokenizer].encode(part.column("text"))
                short = ids.astype("<u2")
                packed = pa.array([short[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], ["doc_id", "tokens"])

    return encode


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of batches with the tokens of their documents end to end and the offsets."""
    for batch in batches:
        lengths = np.array([len(t) // 2 for t in batch.column("tokens").to_pylist()], np.int64)
        before = np.cumsum(lengths)
        start = 0
        while start < len(lengths):
            stop = max(start + 1, int(np.searchsorted(before, before[start] - lengths[start] + (1 << 19), "right")))
            part = batch.slice(start, stop - start)
            tokens = np.frombuffer(b"".join(part.column("tokens").to_pylist()), "<u2")
            yield part, tokens, np.append(0, np.cumsum(lengths[start:stop]))
            start = stop


def _windows(ranks: np.ndarray, ends: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """The ranks with padding between documents, and where each token is in them."""
    place = np.arange(len(ranks)) + SIDE * (1 + np.repeat(np.arange(len(ends) - 1), np.diff(ends)))
    padded = np.full(len(ranks) + SIDE * len(ends), beyond)
    padded[place] = ranks
    return padded, place


_AROUND = np.array([k for k in range(-SIDE, SIDE + 1) if k])


def training_runs(padded: np.ndarray, beyond: int, turn: int, rounds: int) -> np.ndarray:
    """The runs of padded ranks that a round learns, with what is around them; over all rounds each place once."""
    count = -(-(len(padded) - 2 * SIDE) // _RUN)
    longer = np.append(padded, np.full(_RUN, beyond))
    return longer[np.arange(turn, count, rounds)[:, None] * _RUN + np.arange(_RUN + 2 * SIDE)]


def train(tokens: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Network:
    """Train on ``tokens`` (packed 16-bit ids of each document) in rounds of averaged local steps."""
    network = Network(vocabulary)
    groups = int(np.ceil(np.sqrt(max(1, tokens.rdd.getNumPartitions()))))

    for turn in range(rounds):

        def steps(batches: Iterator[pa.RecordBatch], begin: np.ndarray = network.flat, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, seen = Network(vocabulary, begin), 0
            for _, ids, ends in _unpacked(batches):
                padded, _ = _windows(vocabulary.rank[ids], ends, len(vocabulary.of))
                runs = np.random.default_rng(turn).permutation(training_runs(padded, len(vocabulary.of), turn, rounds))
                for a in range(0, len(runs), _STEP):
                    own.learn(runs[a:a + _STEP], RATE / (turn + 1))
                seen += len(runs)
            for nth, start in enumerate(range(0, len(own.flat) if seen else 0, _SLICE)):
                yield pa.RecordBatch.from_pydict({"slice": [nth], "seen": [float(seen)], "weights": [own.flat[start:start + _SLICE].tobytes()]})

        def average(rows: pd.DataFrame) -> pd.DataFrame:
            weights = sum(np.frombuffer(w, np.float32) * np.float64(s) for w, s in zip(rows["weights"], rows["seen"]))
            total = rows["seen"].sum()
            return pd.DataFrame({"slice": rows["slice"][:1], "seen": [total], "weights": [(weights / total).astype(np.float32).tobytes()]})

        # Averaged in groups of tasks first, so that no task gets a slice from all of them.
        kind = "slice long, seen double, weights binary"
        local = tokens.select("tokens").mapInArrow(steps, kind).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(groups)))
        found = local.groupBy("slice", "part").applyInPandas(average, kind).groupBy("slice").applyInPandas(average, kind)
        weights = [r["weights"] for r in sorted(found.collect(), key=lambda r: r["slice"])]
        if weights:
            network = Network(vocabulary, np.frombuffer(b"".join(weights), np.float32))
    return network


def token_counts(tokens: DataFrame, size: int) -> np.ndarray:
    """How often each token id below ``size`` occurs in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(size, np.int64)
        for _, ids, _ in _unpacked(batches):
            own += np.bincount(ids, minlength=size)
        some = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"id": pa.array(some), "n": pa.array(own[some])})

    counts = np.zeros(size, np.int64)
    for r in tokens.select("tokens").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r["id"]] = r["n"]
    return counts


def score_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Train on ``doc_id, text`` and score every document with the result.

    Returns doc_id, n_tokens, log_likelihood (natural logarithm, summed over tokens) and
    mean_log_likelihood, which is null for a text without tokens; its sum is 0. A null text is empty,
    repeated rows are documents of their own, and other columns are ignored. The tokenizer file must be
    readable by every executor and have at most 65,536 ids.
    """
    tokenizer = tokenizer or default_tokenizer()
    tokens = written(docs.select("doc_id", "text").mapInArrow(_tokens(tokenizer), "doc_id long, tokens binary"), "tokens")
    vocabulary = Vocabulary.of_counts(token_counts(tokens, WordEncoder(tokenizer).tokenizer.get_vocab_size()))
    network = train(tokens, vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids, ends in _unpacked(batches):
            padded, place = _windows(vocabulary.rank[ids], ends, len(vocabulary.of))
            each = network.log_probabilities(padded, place)
            sums = np.append(0, np.cumsum(each))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_tokens": pa.array(np.diff(ends)), "log_likelihood": pa.array(sums[ends[1:]] - sums[ends[:-1]]),
            })

    scored = tokens.mapInArrow(score, "doc_id long, n_tokens long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a network trained on all documents finds each of them."""
    return score_documents(read_table(spark, data_dir, "documents"))
