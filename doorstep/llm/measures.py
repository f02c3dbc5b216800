"""Vector similarity measures, each with a transform that reduces it to Euclidean distance for hashing."""

from abc import ABC, abstractmethod

import numpy as np

from doorstep.llm.vectors import (
    IS_FINITE_VECTOR,
    IS_NONZERO_VECTOR,
    inner_products,
    normalize_rows,
)

# Clipping bound for queries. Shard points lie in [-1, 1] per dimension, so beyond this all are about equally distant.
_FAR = 1e3


class SimilarityMeasure(ABC):
    """A similarity measure over one shard's `vectors`. More similar rows map to points closer to the query's.

    `points` holds the transformed rows and `heights` an extra coordinate, which is 0 for queries. `usable`
    is the SQL predicate for valid vectors, and `order` is the sort expression that puts the best `score` first.
    """

    usable = f"{IS_FINITE_VECTOR} AND {IS_NONZERO_VECTOR}"
    order = "score DESC"
    vectors: np.ndarray
    points: np.ndarray
    heights: np.ndarray

    @abstractmethod
    def points_of(self, queries: np.ndarray) -> np.ndarray:
        """Transform query vectors into the same space as `points`."""

    @abstractmethod
    def nearness(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Return a ranking score for each of the given rows, where higher means closer to the query."""

    @abstractmethod
    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Return the exact scores, summed left to right so that results are reproducible across machines."""


class InnerProduct(SimilarityMeasure):
    """Maximum inner product search. `heights` lifts all rows onto a sphere, as in Bachrach et al. (2014)."""

    def __init__(self, vectors: np.ndarray):
        scaled = vectors / np.abs(vectors).max()
        norms = np.linalg.norm(scaled, axis=1)
        self.vectors = vectors
        self.points = scaled / norms.max()
        self.heights = np.sqrt(1 - (norms / norms.max()) ** 2)

    def points_of(self, queries: np.ndarray) -> np.ndarray:
        return normalize_rows(queries)

    def nearness(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return _to_sortable_scores(inner_products(self.vectors, rows, query))

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return _to_sortable_scores(np.cumsum(self.vectors[rows] * query, axis=1)[:, -1])


class Cosine(InnerProduct):
    """Cosine similarity, where higher is closer."""

    def __init__(self, vectors: np.ndarray):
        super().__init__(normalize_rows(vectors))

    def nearness(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return super().nearness(rows, normalize_rows(query[None])[0])

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return super().scores(rows, normalize_rows(query[None])[0])


class Euclidean(SimilarityMeasure):
    """Euclidean distance, where lower is closer. Zero vectors are allowed."""

    usable = f"{IS_FINITE_VECTOR} AND size(embedding) > 0"
    order = "score"

    def __init__(self, vectors: np.ndarray):
        self._centre = vectors.min(axis=0) / 2 + vectors.max(axis=0) / 2
        self._reach = np.abs(vectors - self._centre).max() or 1.0
        self.vectors, self.points, self.heights = (
            vectors,
            self.points_of(vectors),
            np.zeros(len(vectors)),
        )

    def points_of(self, queries: np.ndarray) -> np.ndarray:
        return ((queries - self._centre) / self._reach).clip(-_FAR, _FAR)

    def nearness(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        differences = self.vectors.take(rows, axis=0) - query
        return -np.einsum("ij,ij->i", differences, differences)

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(np.cumsum((self.vectors[rows] - query) ** 2, axis=1)[:, -1])


def _to_sortable_scores(scores: np.ndarray) -> np.ndarray:
    """Replace NaN scores, caused by overflow in both directions, with -inf so that they rank last."""
    return np.where(np.isnan(scores), -np.inf, scores)
