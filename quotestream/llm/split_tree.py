"""A tree that splits vectors by their nearest of several points, with distance ranges between siblings.

Each inner node holds split points, and a vector goes down to the child of the
nearest one, so hyperplanes between the points part the children.  For every
split point and every child the node knows the range of distances from the one
to the vectors of the other.  A search for vectors between two distances from a
query skips a child if, by the triangle inequality, one of its ranges allows none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Children of a node.
WAYS = 16


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose id and vector are known and whose numbers are all finite."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull()).where(~bad)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width).astype(np.float64)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` from every row of ``b``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """Split points fitted to a sample; ``ranges`` are learned from all vectors."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 0):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.low: dict[int, np.ndarray] = {}
        self.high: dict[int, np.ndarray] = {}
        self._rng = np.random.default_rng(seed)
        self.root = self._grow(np.unique(sample, axis=0), leaves)

    def _grow(self, sample: np.ndarray, leaves: int) -> int:
        """Number of the new node; leaves count down from -1."""
        ways = min(WAYS, leaves, len(sample))
        if ways < 2:
            self.leaves += 1
            return -self.leaves
        few = sample[self._rng.permutation(len(sample))[:3 * ways]]
        chosen, near = [0], distances(few, few[:1])[:, 0]
        while len(chosen) < ways:
            chosen.append(int(near.argmax()))
            near = np.minimum(near, distances(few, few[chosen[-1:]])[:, 0])
        node = len(self.points)
        self.points.append(few[chosen])
        self.children.append([])
        own = distances(sample, few[chosen]).argmin(1)
        share = -(-leaves * np.bincount(own, minlength=ways) // len(sample))
        self.children[node] = [self._grow(sample[own == j], int(share[j]) if leaves > WAYS else 1) for j in range(ways)]
        return node

    def _walk(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Every node reached, with the rows that reach it, their distances from its points and their nearest one."""
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            away = distances(vectors[rows], self.points[node]) if node >= 0 else np.zeros((len(rows), 1))
            own = away.argmin(1)
            yield node, rows, away, own
            if node >= 0:
                todo += [(child, rows[own == j]) for j, child in enumerate(self.children[node]) if (own == j).any()]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of every row, from 0."""
        leaf = np.zeros(len(vectors), np.int64)
        for node, rows, _, _ in self._walk(vectors):
            if node < 0:
                leaf[rows] = -node - 1
        return leaf

    def spans(self, vectors: np.ndarray) -> np.ndarray:
        """Rows of node, split point, child, lowest and highest distance."""
        out = [np.zeros((0, 5))]
        for node, _, away, own in self._walk(vectors):
            for j in np.unique(own) if node >= 0 else ():
                part = away[own == j]
                i = np.arange(part.shape[1])
                out.append(np.stack([np.full(len(i), node), i, np.full(len(i), j), part.min(0), part.max(0)], 1))
        return np.concatenate(out)

    def learn(self, spans: np.ndarray) -> None:
        """Take the distance ranges over all vectors; a child without a row holds none."""
        for node, points in enumerate(self.points):
            shape = len(points), len(points)
            self.low[node], self.high[node] = np.full(shape, np.inf), np.full(shape, -np.inf)
        for node, i, j, low, high in spans:
            self.low[int(node)][int(i), int(j)], self.high[int(node)][int(i), int(j)] = low, high

    def between(self, queries: np.ndarray, near: np.ndarray, far: np.ndarray, slack: float
                ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query row and leaf that may hold a vector within one of the query's windows.

        ``near`` and ``far`` hold a column for each window of distances.
        """
        rows_out, leaves_out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        todo = [(self.root, np.flatnonzero((near <= far).any(1)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                rows_out.append(rows)
                leaves_out.append(np.full(len(rows), -node - 1))
                continue
            away = distances(queries[rows], self.points[node])[:, :, None]
            alive = np.zeros((len(rows), len(self.points[node])), dtype=bool)
            for w in range(near.shape[1]):
                a, b = near[rows, w][:, None, None], far[rows, w][:, None, None]
                least, most = np.maximum(away - b, a - away) - slack, away + b + slack
                alive |= ((self.high[node] >= least) & (self.low[node] <= most)).all(1) & (a <= b)[:, :, 0]
            todo += [(child, rows[alive[:, j]]) for j, child in enumerate(self.children[node]) if alive[:, j].any()]
        return np.concatenate(rows_out), np.concatenate(leaves_out)
