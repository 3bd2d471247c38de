"""Leading eigenvalues and eigenvectors of a symmetric matrix."""

from __future__ import annotations

import numpy as np


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and ``q`` such that ``matrix = q @ t @ q.T``.

    One Householder reflection for each column clears what lies below its side
    diagonal.
    """
    a, q = matrix.astype(np.float64), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_above(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each of ``values``.

    As many as the Sturm sequence of leading minors keeps its sign.
    """
    tiny = np.finfo(float).tiny ** 0.5
    found, ratio = np.zeros(len(values), int), np.ones(len(values))
    for d, e in zip(diagonal, np.concatenate([[0.0], side]), strict=True):
        ratio = d - values - e * e / ratio
        ratio = np.where(np.abs(ratio) < tiny, -tiny, ratio)
        found += ratio > 0
    return found


def leading_values(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection to the last bit."""
    reach = np.abs(diagonal) + np.abs(np.append(side, 0)) + np.abs(np.insert(side, 0, 0))
    low, high, rank = np.full(count, -reach.max()), np.full(count, reach.max()), np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle == low) | (middle == high)):
            return middle
        above = count_above(diagonal, side, middle) > rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_eigen(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues, falling, and unit eigenvectors as columns.

    Vectors come from inverse iteration.  Those of close or equal eigenvalues
    would all turn the same way, so each is kept orthogonal to the ones found
    before in its cluster.
    """
    if not len(matrix):
        return np.empty(0), np.empty((0, 0))
    diagonal, side, q = tridiagonalise(matrix)
    values = leading_values(diagonal, side, min(count, len(matrix)))
    t = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    size = np.abs(t).max() or 1.0
    random, vectors, cluster = np.random.default_rng(7), [], 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * size:
            cluster = k
        near = np.array(vectors[cluster:]).reshape(-1, len(t))
        # A little beside the eigenvalue, where the matrix can still be solved.
        shifted = t - (value + size * 4e-16 * (k - cluster + 1)) * np.eye(len(t))
        x = random.normal(size=len(t))
        for _ in range(6):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):
                x -= near.T @ (near @ x)
        vectors.append(x / np.linalg.norm(x))
    found = q @ np.array(vectors).T
    return values, found / np.linalg.norm(found, axis=0)
