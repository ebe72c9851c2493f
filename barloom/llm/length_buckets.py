"""Top-k inner product search within one task, over vectors bucketed by norm.

For a query ``q`` whose current k-th best score is ``t``, a bucket with maximum norm ``l`` can only
improve the result through a cosine of at least ``t / (|q| l)``, the *local threshold*. If this
exceeds 1, the bucket and all buckets with smaller norms are skipped. Otherwise candidates are
pruned with the cheaper of two strategies, and the remaining ones are scored exactly:

- Length pruning: only vectors with a norm of at least ``t / |q|`` can qualify.
- Coordinate pruning: a qualifying vector's angle to any axis differs from the query's by at most
  the local threshold's angle. Only the axes of the query's largest coordinates are checked.
"""

from collections import Counter
from functools import cached_property

import numpy as np

from barloom.llm.arrays import concat_ranges, runs

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1

_BUCKET_ROWS, _STRIP_ROWS = 1_024, 256
_FOCUS_AXES = 3
# Cost of checking one candidate by random access, measured in cells of a matrix product.
_SCATTER_COST = 16
# Relative tolerance on the bounds, so that rounding errors never prune a tie.
_TOLERANCE = 1e-9


class Bucket:
    """A block of vectors and their norms. Candidates must be sorted by descending norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.rows = vectors.astype(np.float64)
        self.lengths = np.linalg.norm(self.rows, axis=1)

    @cached_property
    def axis_index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The angles to each axis, the sorted keys ``4 * axis + angle``, and each key's row."""
        angles = _angles(self.rows)
        order = np.argsort(angles.T, axis=1)
        keys = (
            np.take_along_axis(angles.T, order, 1) + 4 * np.arange(len(order))[:, None]
        )
        return angles, keys.ravel(), order.ravel()


class TopKSearch:
    """Tracks the running top ``k`` candidates and pruning statistics for a batch of queries."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self._queries, self._k = Bucket(ids, vectors), k
        self._floors = np.where(min_scores == LOWEST_SCORE, -np.inf, min_scores)
        self.query = self.candidate = self.score = np.empty(0, np.int64)
        self.choices = Counter()

    def visit(self, bucket: Bucket) -> bool:
        """Search a bucket. Return False if neither it nor a later one can improve any result."""
        max_scores = np.maximum(self._queries.lengths * bucket.lengths[0], 0.5)
        bounds = self._floors - _TOLERANCE * max_scores
        min_cosines = bounds / max_scores
        active = np.flatnonzero(min_cosines <= 1)
        self.choices["skipped"] += len(min_cosines) - len(active)
        min_norms = bounds / np.maximum(self._queries.lengths, 0.5)
        prefix_sizes = np.searchsorted(-bucket.lengths, -min_norms, "right")

        # Below this cosine the feasible range covers half of all angles, so the index cannot help.
        selective = active[min_cosines[active] > 0.5**0.5]
        indexed, *sparse_pairs = self._by_coordinates(
            bucket, selective, min_cosines, prefix_sizes
        )
        remaining = np.setdiff1d(active, indexed)
        self.choices.update(coordinates=len(indexed), length=len(remaining))
        dense_pairs = self._by_length(
            bucket,
            remaining,
            prefix_sizes[remaining].max(initial=0),
            bounds,
            max_scores,
        )
        self._verify(
            bucket, *map(np.concatenate, zip(sparse_pairs, dense_pairs)), max_scores
        )
        return len(active) > 0

    def _by_coordinates(
        self,
        bucket: Bucket,
        queries: np.ndarray,
        min_cosines: np.ndarray,
        prefix_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the queries for which coordinate pruning is cheaper, and their candidate pairs."""
        if not len(queries):
            return queries, queries, queries
        angles, keys, key_rows = bucket.axis_index
        rows = self._queries.rows[queries]
        axes = np.argsort(-np.abs(rows), axis=1)[:, :_FOCUS_AXES]
        query_angles = np.take_along_axis(_angles(rows), axes, 1)
        radius = np.arccos(min_cosines[queries])[:, None] + _TOLERANCE**0.5
        low = np.maximum(query_angles - radius, -0.1)
        high = np.minimum(query_angles + radius, np.pi + 0.1)
        starts, ends = (
            np.searchsorted(keys, 4 * axes[:, 0] + bound[:, 0]) for bound in (low, high)
        )
        selected = np.flatnonzero(
            (ends - starts) * _SCATTER_COST < prefix_sizes[queries]
        )
        counts = (ends - starts)[selected]
        query = np.repeat(selected, counts)
        vector = key_rows[concat_ranges(starts[selected], counts)]
        candidate_angles = angles[vector[:, None], axes[query]]
        feasible = (
            (low[query] <= candidate_angles) & (candidate_angles <= high[query])
        ).all(axis=1)
        return queries[selected], queries[query[feasible]], vector[feasible]

    def _by_length(
        self,
        bucket: Bucket,
        queries: np.ndarray,
        count: int,
        bounds: np.ndarray,
        max_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that may be in a top k, among the ``count`` vectors of largest norm."""
        products = self._queries.rows[queries] @ bucket.rows[:count].T
        bounds = bounds[queries]
        over_limit = np.flatnonzero(
            (products >= bounds[:, None]).sum(axis=1) > 2 * self._k
        )
        if len(over_limit):
            # Take k + 1, since the candidates may include the query itself.
            kth = np.partition(products[over_limit], -self._k - 1, axis=1)[
                :, -self._k - 1
            ]
            kth = np.where(
                kth <= LOWEST_SCORE, -np.inf, np.minimum(kth, float(HIGHEST_SCORE))
            )
            bounds[over_limit] = kth - _TOLERANCE * max_scores[queries[over_limit]]
        query, vector = np.nonzero(products >= bounds[:, None])
        return queries[query], vector

    def _verify(
        self,
        bucket: Bucket,
        query: np.ndarray,
        vector: np.ndarray,
        max_scores: np.ndarray,
    ):
        """Score pairs exactly, keep each query's top k and raise its minimum score."""
        not_self = self._queries.ids[query] != bucket.ids[vector]
        query, vector = query[not_self], vector[not_self]
        scores = [self.score]
        for start in range(0, len(query), _BUCKET_ROWS):
            batch = slice(start, start + _BUCKET_ROWS)
            dtype = np.int64 if max_scores[query[batch]].max() < 2.0**62 else object
            terms = (
                self._queries.vectors[query[batch]].astype(dtype)
                * bucket.vectors[vector[batch]]
            )
            scores.append(
                terms.sum(axis=1).clip(LOWEST_SCORE, HIGHEST_SCORE).astype(np.int64)
            )
        query = np.concatenate([self.query, query])
        score = np.concatenate(scores)
        candidate = np.concatenate([self.candidate, bucket.ids[vector]])
        order = np.lexsort((candidate, ~score, query))
        rank = np.arange(len(order)) - np.repeat(*runs(query[order]))
        kth = order[(rank == self._k - 1) & (score[order] > LOWEST_SCORE)]
        self._floors[query[kth]] = np.maximum(self._floors[query[kth]], score[kth])
        top_k = order[rank < self._k]
        self.query, self.candidate, self.score = (
            query[top_k],
            candidate[top_k],
            score[top_k],
        )


def make_buckets(ids: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Sort integer vectors by descending norm and split them into buckets that fit in CPU cache."""
    order = np.argsort(-np.linalg.norm(vectors.astype(np.float64), axis=1))
    chunks = (
        order[start : start + _BUCKET_ROWS]
        for start in range(0, len(order), _BUCKET_ROWS)
    )
    return [Bucket(ids[chunk], vectors[chunk]) for chunk in chunks]


def search_top_k(
    ids: np.ndarray,
    vectors: np.ndarray,
    min_scores: np.ndarray,
    buckets: list[Bucket],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the top k candidates that meet each query's minimum score.

    Returns query indices, candidate ids and scores, sorted by query and rank. The result may
    include a few candidates below the minimum score.
    """
    results = []
    for start in range(0, len(ids), _STRIP_ROWS):
        batch = slice(start, start + _STRIP_ROWS)
        search = TopKSearch(ids[batch], vectors[batch], min_scores[batch], k)
        for bucket in buckets:
            if not search.visit(bucket):
                break
        results.append((search.query + start, search.candidate, search.score))
    return tuple(map(np.concatenate, zip(*results)))


def _angles(rows: np.ndarray) -> np.ndarray:
    norms = np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 0.5)
    return np.arccos(np.clip(rows / norms, -1, 1))
