"""Top-k inner product search over sparse vectors, based on LEMP (Teflioudi et al., SIGMOD 2015).

Vectors are processed in buckets, by descending norm. By Cauchy-Schwarz, a bucket whose largest norm
is too small for a query's threshold can be skipped, as can all later buckets. Within a bucket, a
few focus coordinates are summed and the rest are bounded. Floating-point bounds are used only for
pruning; the remaining candidates are scored with exact integer arithmetic.

The inner product is ``sum(weight * count * impact)``, and norms are induced by that product.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from casewatch.llm.byte_words import parent_indices

# Relative tolerance, far larger than any rounding error, so that a bound never prunes a tie.
TOLERANCE = 1e-9


class NormBucket:
    """Vectors with similar norms, stored in column-major order (by term)."""

    def __init__(
        self,
        ids: np.ndarray,
        norms: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        offsets: np.ndarray,
        n_terms: int,
    ):
        self.ids, self.norms = ids, norms
        cells = terms.astype(np.int64) * len(ids) + parent_indices(offsets)
        order = np.argsort(cells)
        # Append a sentinel so that a binary search for a missing cell stays in bounds.
        self.cells = np.append(cells[order], n_terms * len(ids))
        self.impacts = np.append(impacts[order], 0).astype(np.int64)
        self.starts = np.searchsorted(self.cells, np.arange(n_terms + 1) * len(ids))
        self.peaks = np.zeros(n_terms, impacts.dtype)
        np.maximum.at(self.peaks, terms, impacts)

    def column(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a term's posting list: the rows that contain it, and their impacts."""
        span = slice(self.starts[term], self.starts[term + 1])
        return self.cells[span] - term * len(self.ids), self.impacts[span]

    def impacts_at(self, terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the impacts as a dense terms-by-rows matrix."""
        cells = terms[:, None] * len(self.ids) + rows
        positions = np.searchsorted(self.cells, cells)
        return np.where(self.cells[positions] == cells, self.impacts[positions], 0)


@dataclass
class TopKRanking:
    """A query and its running top ``k`` vectors. Scores below ``threshold`` are rejected."""

    terms: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    k: int
    threshold: int = 1
    n_scored: int = 0
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def least_norm(self) -> float:
        """The minimum norm that a vector needs to reach the threshold."""
        query_norm = np.sqrt(self.weights @ self.counts.astype(float) ** 2)
        return (
            float(self.threshold * (1 - TOLERANCE) / query_norm)
            if query_norm
            else np.inf
        )

    def visit(self, bucket: NormBucket) -> None:
        rows = self._survivors(bucket)
        self.n_scored += len(rows)
        scores = (self.weights * self.counts) @ bucket.impacts_at(self.terms, rows)
        meets_threshold = scores >= self.threshold
        ids = np.append(self.ids, bucket.ids[rows[meets_threshold]])
        scores = np.append(self.scores, scores[meets_threshold])
        top_indices = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[top_indices], scores[top_indices]
        if len(top_indices) == self.k:
            self.threshold = int(self.scores[-1])

    def _survivors(self, bucket: NormBucket) -> np.ndarray:
        """Return the rows whose score upper bound reaches the threshold.

        The upper bound is the score on the focus coordinates plus a bound on the tail: the weakest
        coordinates, which together can contribute at most half the threshold.
        """
        query_weights = self.weights * self.counts
        max_scores = query_weights * bucket.peaks[self.terms]
        order = np.argsort(max_scores)
        n_tail = np.searchsorted(np.cumsum(max_scores[order]), self.threshold / 2)
        tail, focus = order[:n_tail], order[n_tail:]
        partial_scores = np.zeros(len(bucket.ids))
        residual_sq_norms = bucket.norms**2 * (1 + TOLERANCE)
        for index in focus.tolist():
            rows, impacts = bucket.column(self.terms[index])
            partial_scores[rows] += query_weights[index] * impacts
            residual_sq_norms[rows] -= self.weights[index] * impacts**2
        norm_bound = np.sqrt(
            residual_sq_norms
            * (self.weights[tail] @ self.counts[tail].astype(float) ** 2)
        )
        upper_bound = partial_scores + np.minimum(norm_bound, max_scores[tail].sum())
        return np.flatnonzero(upper_bound >= self.threshold * (1 - TOLERANCE))
