"""A table of distances to pivots that finds exactly the largest integer inner products."""

from __future__ import annotations

import numpy as np

PIVOTS = 16
#: So many queries share one order of candidates, and so many candidates are evaluated first.
GROUP, FIRST = 64, 1024


class PivotTable:
    """Searches ``vectors``, an (n, d) array of whole numbers in double precision.

    One more coordinate gives all vectors the same norm, and queries a zero there. Then the
    nearest vector has the largest inner product, and each pivot bounds how near a vector can be:
    by the difference between its distances to the query and to the vector.
    """

    def __init__(self, vectors: np.ndarray, pivots: int = PIVOTS):
        self.vectors = vectors
        squares = (vectors**2).sum(axis=1)
        self.norm = squares.max(initial=0.0)
        self.lift = np.sqrt(self.norm - squares)
        self.pivots: list[int] = []
        self.table = np.empty((min(pivots, len(vectors)), len(vectors)))
        nearest = np.full(len(vectors), np.inf)
        for row in self.table:  # each pivot is the vector farthest from the earlier ones
            pivot = int(np.argmax(nearest))
            self.pivots.append(pivot)
            product = vectors @ vectors[pivot] + self.lift * self.lift[pivot]
            row[:] = np.sqrt(np.maximum(2 * self.norm - 2 * product, 0))
            nearest = np.minimum(nearest, row)

    def search(self, queries: np.ndarray, is_own, k: int) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """For each query, its ``k`` best rows and their inner products, best first, ties to the lower row.

        ``is_own(queries, rows)`` is a matrix that is true where a row is no candidate for a query.
        Without any vectors, each query has None.
        """
        squares = (queries**2).sum(axis=1)
        away = np.sqrt(np.maximum((squares + self.norm)[:, None] - 2 * (queries @ self.vectors[self.pivots].T), 0))
        found: list = [None] * len(queries)
        order = np.argsort(away.argmin(axis=1), kind="stable") if self.pivots else []
        for start in range(0, len(order), GROUP):  # neighbours of one pivot have similar bounds
            some = order[start : start + GROUP]
            for query, best in zip(some, self._search(queries, some, squares[some], away[some], is_own, k)):
                found[query] = best
        return found

    def _search(self, queries, some, squares, away, is_own, k):
        n = len(self.vectors)
        # Sums below 2**53 are exact in double precision; others are worked out with Python's whole numbers.
        small = np.sqrt(squares.max() * self.norm) * n < 2.0**52
        lowest = np.iinfo(np.int64).min if small else -np.inf
        best = np.full((len(some), k), lowest, np.int64 if small else object)
        least = np.full(n, np.inf)
        for distances in away:
            least = np.minimum(least, np.abs(self.table - distances[:, None]).max(axis=0))
        candidates = np.argsort(least, kind="stable")
        slack = 1e-6 * np.sqrt(squares + self.norm)  # more than distances lose by rounding
        reach = np.full(len(some), np.inf)
        at, step = 0, FIRST
        while at < n:
            open_ = np.flatnonzero(~(least[candidates[at]] - slack > reach))
            if not len(open_):
                break
            rows = candidates[at : at + step]
            asked, held = queries[some[open_]], self.vectors[rows]
            if small:
                score = np.rint(asked @ held.T).astype(np.int64)
            else:
                score = np.vectorize(int, otypes=[object])(asked) @ np.vectorize(int, otypes=[object])(held).T
            # One number holds the score and, for ties, the row.
            ranked = score * n + (n - 1 - rows)
            ranked[is_own(some[open_], rows)] = lowest
            both = np.concatenate([best[open_], ranked], axis=1)
            best[open_] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            worst = best[open_].min(axis=1)
            full = worst > lowest
            kth = np.array([float(x // n) if ok else -np.inf for x, ok in zip(worst, full)])
            reach[open_] = np.sqrt(np.maximum(squares[open_] + self.norm - 2 * kth, 0))
            at, step = at + step, 2 * step
        for row in best:
            top = np.sort(row[row > lowest])[::-1]
            yield (n - 1 - top % n).astype(np.int64), top // n
