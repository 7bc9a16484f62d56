"""Eigendecompositions that grow by one vector at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Differences pole j - root i, where the roots solve 1 + sum(weights / (poles - root)) = 0.

    One root lies beyond each of the ascending poles. It is measured from the nearer pole and bracketed by halving,
    all at once, so that differences keep their precision however close the two are.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    far = middle < 0
    from_next = far.copy()
    from_next[-1] = False  # beyond the last pole there is no other to measure from
    origin = poles[np.arange(len(poles)) + from_next]
    low, high = np.where(far, np.where(from_next, -gaps / 2, gaps / 2), 0), np.where(far, np.where(from_next, 0, gaps), gaps / 2)
    away = poles - origin[:, None]
    for _ in range(52):
        root = (low + high) / 2
        below = 1 + (weights / (away - root[:, None])).sum(axis=1) < 0
        low, high = np.where(below, root, low), np.where(below, high, root)
    return away - ((low + high) / 2)[:, None]


def add_outer_product(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of a symmetric matrix, given by its own, plus the product x x'."""
    z = vectors.T @ x
    scale = max(values[-1], z @ z)
    if not scale > 0:
        return values, vectors
    tolerance = 8 * EPS * scale
    # Deflation: among equal eigenvalues, a reflection turns x's share into a single direction.
    vectors = vectors.copy()
    for same in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > tolerance) + 1):
        length = np.linalg.norm(z[same])
        if len(same) > 1 and length > 0:
            mirror = z[same] / length
            mirror[-1] += 1 if mirror[-1] >= 0 else -1
            mirror /= np.linalg.norm(mirror)
            vectors[:, same] -= 2 * np.outer(vectors[:, same] @ mirror, mirror)
            z[same] = z[same] - 2 * mirror * (mirror @ z[same])
            z[same[:-1]] = 0
    # Directions that x hardly touches stay as they are.
    active = np.flatnonzero(np.abs(z) * np.sqrt(scale) > tolerance)
    if not len(active):
        return values, vectors
    poles = values[active]
    less = _secular_roots(poles, z[active] ** 2)
    # Vectors are taken from the weights for which the roots found are exact, which keeps them orthogonal.
    row, column = np.indices(less.shape)
    spread = np.where(row < column, poles[row] - poles[column], poles[np.minimum(row + 1, len(poles) - 1)] - poles[column])
    spread[-1] = 1
    share = np.sqrt(np.abs(np.prod(-less / spread, axis=0))) * np.sign(z[active])
    turned = (share / less).T
    turned /= np.linalg.norm(turned, axis=0)
    values, vectors[:, active] = values.copy(), vectors[:, active] @ turned
    values[active] = poles - np.diagonal(less)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and mean of some vectors, and the eigendecomposition of their scatter, the sum of centred products."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(dimensions: int) -> Spectrum:
        return Spectrum(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add(self, x: np.ndarray) -> None:
        """Take in one vector."""
        step = x - self.mean
        self.values, self.vectors = add_outer_product(self.values, self.vectors, step * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + step / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum, one eigenvector after the other."""
        n, step = self.n + other.n, other.mean - self.mean
        for x in (step * np.sqrt(self.n * other.n / n), *(other.vectors * np.sqrt(np.maximum(other.values, 0))).T):
            self.values, self.vectors = add_outer_product(self.values, self.vectors, x)
        self.n, self.mean = n, self.mean + step * other.n / n
