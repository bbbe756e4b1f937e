"""Linear models on many sets of features, all solved from sums of products gathered in one scan."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "_label"


def _values(columns: Sequence[str]) -> Column:
    """The columns as one array, which Spark hands to Python much faster than as many columns."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def _complete(lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Arrays of :func:`_values` as rows of a matrix after a constant 1, and which rows miss no value."""
    x = np.ones((len(lists), width))
    x[:, 1:] = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width - 1)
    return x, ~np.isnan(x).any(axis=1)


def product_sums(rows: DataFrame, columns: Sequence[str], part: Column) -> dict[str, np.ndarray]:
    """For each value of ``part``, the sums over its rows of all products of two columns.

    Row and column 0 of a matrix stand for the constant 1, so they hold the row count and the plain sums.
    Rows with a missing value or without a part are left out. Each task adds up its own rows; what is
    shuffled and returned depends on the number of columns alone.
    """
    width = len(columns) + 1
    upper = np.triu_indices(width)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            x, complete = _complete(batch.column("values"), width)
            parts = batch.column("part").dictionary_encode()
            codes = parts.indices.to_numpy(zero_copy_only=False)
            for code, name in enumerate(parts.dictionary.to_pylist()):
                chosen = x[complete & (codes == code)]
                sums[name] = sums.get(name, 0.0) + chosen.T @ chosen
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"part": [name] * len(upper[0]), "i": pa.array(upper[0], pa.int32()),
                                              "j": pa.array(upper[1], pa.int32()), "total": total[upper]})

    wanted = rows.select(part.cast("string").alias("part"), _values(columns).alias("values"))
    found: dict[str, np.ndarray] = {}
    for r in wanted.mapInArrow(add_up, "part string, i int, j int, total double").groupBy("part", "i", "j").agg(
            F.sum("total").alias("total")).collect():
        matrix = found.setdefault(r["part"], np.zeros((width, width)))
        matrix[r["i"], r["j"]] = matrix[r["j"], r["i"]] = r["total"]
    return found


def solve_ridge(sums: np.ndarray, chosen: Sequence[int], label: int, penalty: float = 0.01) -> np.ndarray:
    """Weights of a linear model on the ``chosen`` columns, one for each row of ``sums`` (0: the intercept).

    Features and label are scaled to unit spread, and ``penalty`` is in units of the label, as MLlib's
    LinearRegression has it. A column without spread gets no weight.
    """
    n = sums[0, 0]
    mean = sums[0] / n
    covariance = sums / n - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(covariance), 0.0))
    weights = np.zeros(len(sums))
    used = [c for c in chosen if spread[c] > 1e-9 * max(1.0, abs(mean[c]))]
    if used and spread[label] > 0:
        scale = spread[used]
        related = covariance[np.ix_(used, used)] / np.outer(scale, scale) + penalty / spread[label] * np.eye(len(used))
        weights[used] = np.linalg.solve(related, covariance[used, label] / scale) / scale
    weights[0] = mean[label] - weights @ mean
    return weights


def compare_subsets(rows: DataFrame, sets: Mapping[str, Sequence[str]], label: str, part: Column,
                    penalty: float = 0.01) -> list[dict]:
    """Fit one linear model on each set of columns where ``part`` is ``train`` and test it where it is ``holdout``.

    One scan gathers what all fits and squared errors need, and a second one, of the holdout rows only, adds
    up the absolute errors of all models. Returns for each set: feature_set, feature_count, rmse, mae, r2.
    Raises ValueError if either part has no complete row.
    """
    columns = list(dict.fromkeys(c for names in sets.values() for c in names))
    place = {c: i for i, c in enumerate(columns, 1)}
    target = len(columns) + 1
    rows = rows.select(part.alias("_split"), *columns, F.col(label).alias(LABEL))
    sums = product_sums(rows.where(F.col("_split").isin("train", "holdout")), [*columns, LABEL], F.col("_split"))
    if any(name not in sums or not sums[name][0, 0] for name in ("train", "holdout")):
        raise ValueError("both parts need complete rows")
    train, holdout = sums["train"], sums["holdout"]
    weights = np.column_stack([solve_ridge(train, [place[c] for c in names], target, penalty) for names in sets.values()])
    weights[target] = -1.0  # a row times these weights is prediction minus label

    def absolute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, complete = _complete(batch.column("values"), len(weights))
            errors = np.abs(x[complete] @ weights)
            yield pa.RecordBatch.from_pydict({"model": pa.array(range(errors.shape[1]), pa.int32()), "total": errors.sum(axis=0)})

    held = rows.where(F.col("_split") == "holdout").select(_values([*columns, LABEL]).alias("values"))
    totals = {r["model"]: r["total"] for r in held.mapInArrow(absolute, "model int, total double").groupBy("model").agg(
        F.sum("total").alias("total")).collect()}
    n = float(holdout[0, 0])
    spread = float(holdout[target, target] / n - (holdout[0, target] / n) ** 2)
    found = []
    for k, (name, names) in enumerate(sets.items()):
        squared = max(float(weights[:, k] @ holdout @ weights[:, k]) / n, 0.0)
        found.append({"feature_set": name, "feature_count": len(names), "rmse": squared ** 0.5, "mae": totals[k] / n,
                      "r2": 1.0 - squared / spread if spread > 0 else None})
    return found
