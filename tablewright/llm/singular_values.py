"""Singular values and directions of a small square matrix through its bidiagonal form."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def _reflector(x: np.ndarray) -> np.ndarray:
    """A unit vector v (or zeros) such that x - 2 v (v.x) has zeros after its first entry."""
    v = x.astype(float)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and W with matrix = U B W^T, by Householder reflections on both sides."""
    a, n = matrix.astype(float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by the differential qd algorithm.

    Each sweep subtracts a shift that stays below the smallest value left: the sweep before
    gives the trace of the inverse, and one over that is such a bound.
    """
    found = []
    blocks = [(np.maximum(diagonal**2, TINY).tolist(), (upper**2).tolist(), 0.0, 0.0)]
    while blocks:
        q, e, total, shift = blocks.pop()
        small = [i for i in range(len(e)) if e[i] <= EPS**2 * (total + q[i])]
        if len(q) == 1:
            found.append(total + q[0])
        elif small:  # a negligible entry cuts the matrix in two
            i = small[-1] + 1
            blocks += [(q[:i], e[: i - 1], total, 0.0), (q[i:], e[i:], total, 0.0)]
        else:
            d, inverse, new_q, new_e = q[0] - shift, 0.0, [], []
            for i in range(len(e)):
                inverse += 1 / max(d, TINY)
                new_q.append(max(d + e[i], TINY))
                ratio = q[i + 1] / new_q[i]
                new_e.append(e[i] * ratio)
                if d < 0:
                    break
                d = d * ratio - shift
            if d < 0:  # only by rounding: sweep again without a shift
                blocks.append((q, e, total, 0.0))
            else:
                new_q.append(max(d, TINY))
                blocks.append((new_q, new_e, total + shift, (1 - 8 * EPS * len(q)) / (inverse + 1 / max(d, TINY))))
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor B^T B - value from the top and from the bottom.

    Returns the multipliers of both and, for each place where they can meet, the pivot there:
    the smaller it is, the better the vector that starts there.
    """
    n = len(diagonal)
    q, e, off = diagonal**2, upper**2, diagonal[:-1] * upper
    s, p, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    s[0], p[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = q[i] + s[i] or EPS * value
        down[i] = off[i] / pivot
        s[i + 1] = s[i] * e[i] / pivot - value
    for i in reversed(range(n - 1)):
        pivot = e[i] + p[i + 1] or EPS * value
        up[i] = off[i] / pivot
        p[i] = (p[i + 1] / pivot if e[i] else 1.0) * q[i] - value
    return down, up, np.abs(s + p + value)


def leading_directions(matrix: np.ndarray, count: int, floor: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values above ``floor`` and their right directions, as columns.

    Directions come from twisted factorisations. Where values are equal, the meeting places
    are tried in turn until a direction is new.
    """
    diagonal, upper, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, upper)[:count]
    values = values[values > floor]
    found = np.zeros((len(diagonal), 0))
    for value in values:
        down, up, pivots = _twisted(diagonal, upper, value)
        best, size = None, 0.0
        for r in np.argsort(pivots, kind="stable"):
            z = np.zeros(len(diagonal))
            z[r] = 1
            for i in range(r, 0, -1):
                z[i - 1] = -down[i - 1] * z[i]
            for i in range(r, len(up)):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= found @ (found.T @ z)
            length = np.linalg.norm(z)
            if length > size:
                best, size = z / length, length
            if size > 0.5:
                break
        found = np.column_stack((found, best))
    return values, right @ found
