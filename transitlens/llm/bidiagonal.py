"""Leading right singular pairs of a small dense matrix by way of its bidiagonal form.

The matrix is reduced to a bidiagonal B by reflections. The differential qd algorithm
with shifts finds the squares of B's singular values from the squares of its entries,
without subtractions that would cost small values their digits. Twisted factorisations
then give the vectors: the tridiagonal B'B less an eigenvalue is factored from both ends,
and where the two meet with the smallest remainder, a vector can be read off.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonal_form(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V of a square matrix U B V', by Householder reflections."""
    a, size = matrix.astype(float), len(matrix)
    right = np.eye(size)
    for k in range(size - 1):
        v = _reflector(a[k:, k])
        a[k:, k:] -= np.outer(2 * v, v @ a[k:, k:])
        v = _reflector(a[k, k + 1:])
        a[k:, k + 1:] -= np.outer(a[k:, k + 1:] @ v, 2 * v)
        right[:, k + 1:] -= np.outer(right[:, k + 1:] @ v, 2 * v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection leaves only the first entry of ``x``."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Of a bidiagonal matrix, largest first, each to nearly full relative accuracy."""
    found: list[float] = []
    parts = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while q:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= _EPS ** 2 * (shifted + q[i + 1])), None)
            if cut is not None:  # nothing joins the two parts any more
                parts.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
            if len(q) == 1:
                found.append(shifted + q[0])
                break
            q, e, inner = _qd_step(q, e, 0.0)
            # The smallest value is no less than the inverse of the inverse matrix's trace.
            shift = 1 / sum(1 / d for d in inner) if min(inner) > 0 else 0.0
            while shift:
                moved = _qd_step(q, e, shift)
                if min(moved[2]) >= 0:
                    q, e, shifted = moved[0], moved[1], shifted + shift
                    break
                shift = shift * 0.5 if shift > _EPS * q[-1] else 0.0
    return np.sort(found)[::-1]


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential step; values fall by the shift, which was too large if an inner number is negative."""
    d = q[0] - shift
    new_q, new_e, inner = [], [], [d]
    for old_e, next_q in zip(e, q[1:]):
        total = d + old_e
        ratio = next_q / total if total else 0.0
        new_q.append(total)
        new_e.append(old_e * ratio)
        d = d * ratio - shift
        inner.append(d)
    return [*new_q, d], new_e, inner


def _twisted_vectors(main: np.ndarray, beside: np.ndarray, value: float) -> list[tuple[float, int, np.ndarray, np.ndarray]]:
    """Remainder and place of every twist of a tridiagonal matrix less ``value``, least first, with both factors."""
    size, tiny = len(main), _EPS * max(np.abs(main).max(), np.finfo(float).tiny)
    down, up = main - value, main - value
    for i in range(1, size):
        down[i - 1] = down[i - 1] or tiny
        down[i] -= beside[i - 1] ** 2 / down[i - 1]
        j = size - 1 - i
        up[j + 1] = up[j + 1] or tiny
        up[j] -= beside[j] ** 2 / up[j + 1]
    remainders = np.abs(down + up - (main - value))
    return [(remainders[k], k, down, up) for k in np.argsort(remainders, kind="stable")]


def right_singular_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the largest singular values of a square matrix, and their right vectors as columns.

    Values that are zero to working precision are left out.
    """
    diagonal, above, right = bidiagonal_form(matrix)
    squares = squared_singular_values(diagonal, above)
    squares = squares[:count][squares[:count] > (len(matrix) * _EPS) ** 2 * squares[:1].sum()]
    main = diagonal ** 2 + np.append(0, above ** 2)
    beside = diagonal[:-1] * above
    vectors = np.zeros((len(matrix), len(squares)))
    for nth, value in enumerate(squares):
        # Vectors of (nearly) equal values may take any direction at right angles to the earlier ones.
        close = vectors[:, :nth][:, squares[:nth] - value <= 1e-6 * value]
        for _, k, down, up in _twisted_vectors(main, beside, value):
            vector = np.zeros(len(main))
            vector[k] = 1
            for i in range(k, 0, -1):
                vector[i - 1] = -beside[i - 1] / down[i - 1] * vector[i]
            for i in range(k, len(main) - 1):
                vector[i + 1] = -beside[i] / up[i + 1] * vector[i]
            vector /= np.linalg.norm(vector)
            for _ in range(2 if close.shape[1] else 0):
                vector -= close @ (close.T @ vector)
            left = np.linalg.norm(vector)
            if left > 0.1:
                vectors[:, nth] = vector / left
                break
    return squares, right @ vectors
