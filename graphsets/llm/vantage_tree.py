"""A vantage-point tree that finds, for many queries at once, the largest inner products."""

from __future__ import annotations

import numpy as np

LEAF = 128


class VantageTree:
    """Searches ``vectors``, an (n, d) array of distinct rows in double precision.

    One more coordinate gives all vectors the same norm, and queries a zero there. Then the
    nearest vector by Euclidean distance has the largest inner product, and the triangle
    inequality bounds what a subtree can hold.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squares = (vectors**2).sum(axis=1)
        self.norm = squares.max(initial=0.0)
        self.lift = np.sqrt(np.maximum(self.norm - squares, 0))
        # By node: vantage row (-1 in a leaf), radius, nodes inside and outside, and a leaf's rows.
        self.nodes: list[tuple[int, float, int, int, np.ndarray]] = []
        self._build(np.arange(len(vectors)))
        vantage, radius, inside, outside, self.leaf = zip(*self.nodes)
        self.vantage, self.radius = np.array(vantage), np.array(radius)
        self.inside, self.outside = np.array(inside), np.array(outside)
        self.size = np.array([len(rows) for rows in self.leaf])
        self.held = [vectors[rows].T for rows in self.leaf]

    def _build(self, rows: np.ndarray) -> int:
        """Add the subtree of ``rows`` and return its node."""
        node = len(self.nodes)
        self.nodes.append((-1, 0.0, -1, -1, rows))
        if len(rows) > LEAF:
            vantage, rest = rows[0], rows[1:]
            product = self.vectors[rest] @ self.vectors[vantage] + self.lift[rest] * self.lift[vantage]
            away = np.sqrt(np.maximum(2 * self.norm - 2 * product, 0))
            order = np.argsort(away, kind="stable")
            middle = len(rest) // 2
            inside, outside = self._build(rest[order[:middle]]), self._build(rest[order[middle:]])
            self.nodes[node] = (vantage, away[order[middle]], inside, outside, rows[:0])
        return node

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """For each query, its ``k`` best rows (-1 where there are fewer) and their inner products.

        A subtree is left out if ``factor`` times its least possible distance exceeds that of the
        ``k``-th row found so far: 1 is exact, more is faster and may miss rows.

        Each query walks the tree on its own, the nearer subtree first, but all queries take their
        next step together. So the number of array operations does not grow with the paths taken.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), -np.inf)
        far = (queries**2).sum(axis=1) + self.norm
        # The nodes that each query has yet to visit, the next one last, and how far away they are at
        # least (times factor; -1 for a nearer subtree, which is always visited).
        depth = len(self.vectors).bit_length() + 2
        ahead = np.zeros((len(queries), depth), np.int64)
        least = np.full((len(queries), depth), -1.0)
        left = np.ones(len(queries), np.int64)

        def offer(some: np.ndarray, new: np.ndarray, products: np.ndarray) -> None:
            both = np.concatenate([scores[some], products], axis=1)
            names = np.concatenate([rows[some], new], axis=1)
            top = np.argpartition(-both, k - 1, axis=1)[:, :k]
            scores[some] = np.take_along_axis(both, top, axis=1)
            rows[some] = np.take_along_axis(names, top, axis=1)

        def split(some: np.ndarray, node: np.ndarray) -> None:
            vantage = self.vantage[node]
            product = np.einsum("ij,ij->i", queries[some], self.vectors[vantage])
            offer(some, vantage[:, None], product[:, None])
            gap = np.sqrt(np.maximum(far[some] - 2 * product, 0)) - self.radius[node]
            inside, outside, last = self.inside[node], self.outside[node], left[some]
            ahead[some, last], least[some, last] = np.where(gap < 0, outside, inside), factor * np.abs(gap)
            ahead[some, last + 1], least[some, last + 1] = np.where(gap < 0, inside, outside), -1
            left[some] += 2

        def scan(some: np.ndarray, node: np.ndarray) -> None:
            """``node`` ascends and holds leaves of one size."""
            leaves, starts = np.unique(node, return_index=True)
            asked, ends = queries[some], [*starts[1:], len(node)]
            products = np.concatenate([asked[a:b] @ self.held[leaf] for leaf, a, b in zip(leaves, starts, ends)])
            offer(some, np.repeat([self.leaf[leaf] for leaf in leaves], np.subtract(ends, starts), axis=0), products)

        while len(some := np.flatnonzero(left)):
            left[some] -= 1
            node, bound = ahead[some, left[some]], least[some, left[some]]
            reach = np.sqrt(np.maximum(far[some] - 2 * scores[some].min(axis=1), 0))
            open_ = (bound < 0) | (bound <= reach)
            some, node = some[open_], node[open_]
            inner = self.vantage[node] >= 0
            if inner.any():
                split(some[inner], node[inner])
            some, node = some[~inner], node[~inner]
            by_leaf = np.argsort(node, kind="stable")
            some, node = some[by_leaf], node[by_leaf]
            for size in np.unique(self.size[node]):
                same = self.size[node] == size
                scan(some[same], node[same])
        return rows, scores
