"""The neighbour graph of a table of vectors: links from rows to their nearest other rows.

Comparing every row with every other one is not needed.  Vectors are grouped in
cells around centres, and a row looks for its neighbours in the cells whose
centres are nearest to it.  How many cells that takes depends on the vectors:
few where they form clusters, many where they are spread evenly.  So the index
measures it: for some trial rows the true neighbours are found among all rows,
and the search looks into as many cells as hold nearly all of these.

Centres and trial rows are bounded in number, whatever the size of the table;
everything else stays in Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.llm.components import keep
from quotestream.llm.split_tree import distances, matrix, usable

#: Vectors that the centres are fitted to, about.
SAMPLE = 4000
#: Rows of a cell, as long as there are no more than ``CELLS`` cells; cells of larger tables are larger.
GROUP, CELLS = 2000, 128
#: Most rows of a cell that one task compares at once.
LARGEST = 200_000
#: Rows whose true neighbours are looked up, about, and the share of these that the searched cells must hold.
TRIALS, RECALL = 200, 0.97
#: Distances a task holds at a time.
BLOCK = 2_000_000


def _sample(rows: DataFrame, of: int, size: int, salt: int, width: int) -> np.ndarray:
    """About ``size`` different vectors of ``of`` rows, the same ones in every run."""
    drawn = rows.where(F.pmod(F.xxhash64("vector", F.lit(salt)), F.lit(max(of, 1))) < size).select("vector").distinct()
    found = matrix(drawn.toArrow()["vector"], width)
    return found[np.lexsort(found.T)]


def _centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Centres of the sample's clusters."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:cells]]
    for _ in range(8):
        own = distances(sample, centres).argmin(1)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, sample)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def _nearest_of(targets: np.ndarray, own: np.ndarray, ids: np.ndarray, points: np.ndarray, count: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Target row, point row and distance of the ``count`` nearest points of each target, those with its own id left out."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    # The quick distances only choose; twice as many as needed leave room for equal vectors at the end.
    some, step = min(2 * count + 2, len(ids)), max(BLOCK // max(len(ids), 1), 1)
    for at in range(0, len(targets) if some else 0, step):
        part = targets[at:at + step]
        near = np.argpartition(distances(part, points), some - 1, axis=1)[:, :some]
        apart = points[near] - part[:, None]
        exact = np.where(own[at:at + step, None] == ids[near], np.inf, np.sqrt((apart * apart).sum(2)))
        order = np.lexsort((ids[near], exact))[:, :count]
        near, exact = np.take_along_axis(near, order, 1), np.take_along_axis(exact, order, 1)
        row, column = np.nonzero(exact < np.inf)
        found.append((row + at, near[row, column], exact[row, column]))
    return tuple(map(np.concatenate, zip(*found)))


def _true_cells(placed: DataFrame, trials: np.ndarray, count: int, width: int) -> DataFrame:
    """``query`` (a row of ``trials``) and ``cell`` of the true neighbours of the trial vectors."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, 3))
        for batch in batches:
            points, cell = matrix(batch.column("vector"), width), batch.column("cell").to_numpy()
            row, near, d = _nearest_of(trials, np.full(len(trials), -1), np.arange(len(cell)), points, 2 * count + 2)
            # Copies of a trial vector share its cell and would be no test.
            best = np.concatenate([best, np.column_stack([row, cell[near], d])[d > 0]])
            best = best[np.lexsort((best[:, 2], best[:, 0]))]
            best = best[np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0]) < count]
        yield pa.RecordBatch.from_arrays(
            [pa.array(best[:, 0].astype(np.int64)), pa.array(best[:, 1].astype(np.int64)), pa.array(best[:, 2])],
            names=["query", "cell", "d"])

    place = F.row_number().over(Window.partitionBy("query").orderBy("d"))
    return placed.mapInArrow(compare, "query long, cell long, d double").withColumn("place", place).where(F.col("place") <= count)


class CellIndex:
    """Rows of ``vec_id`` and ``vector`` in cells; ``reach`` is the number of cells a search looks into."""

    def __init__(self, rows: DataFrame, count: int):
        width, self.size = rows.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
        self.width, self.count = max(width or 1, 1), count
        sample = _sample(rows, self.size, SAMPLE, 0, self.width)
        cells = min(-(-self.size // GROUP), CELLS, len(sample))
        self.centres = _centres(sample, cells) if cells else np.zeros((1, self.width))
        self.kind = rows.schema["vector"].dataType.simpleString()
        self.placed = keep(rows.mapInArrow(self._place(), f"vec_id long, vector {self.kind}, cell int"))
        self.pieces = np.ones(len(self.centres), np.int64)
        for cell, n in self.placed.groupBy("cell").count().collect():
            self.pieces[cell] = -(-n // min(max(GROUP, 2 * self.size // CELLS), LARGEST))
        self.reach = self._measured_reach()

    def _place(self):
        centres, width = self.centres, self.width

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell = distances(matrix(batch.column("vector"), width), centres).argmin(1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(cell.astype(np.int32))],
                                                 names=["vec_id", "vector", "cell"])
        return place

    def _measured_reach(self) -> int:
        """The fewest nearest cells that hold ``RECALL`` of the true neighbours of the trial rows."""
        if len(self.centres) == 1:
            return 1
        trials = _sample(self.placed, self.size, TRIALS, 1, self.width)
        true = _true_cells(self.placed, trials, self.count, self.width).groupBy("query", "cell").count().toArrow()
        if not true.num_rows:
            return len(self.centres)
        order = distances(trials, self.centres).argsort(1).argsort(1)
        depth = order[true["query"].to_numpy(), true["cell"].to_numpy()]
        held = np.bincount(depth, true["count"].to_numpy()).cumsum()
        return int(np.searchsorted(held, RECALL * held[-1])) + 1

    def search(self, queries: DataFrame) -> DataFrame:
        """``query``, ``vec_id`` and ``d`` of the nearest rows in each cell searched, for ``query`` and ``vector``."""
        centres, pieces, reach, width, count = self.centres, self.pieces, self.reach, self.width, self.count

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 500):
                    batch = whole.slice(at, 500)
                    cell = distances(matrix(batch.column("vector"), width), centres).argsort(1)[:, :reach]
                    row, cell = np.repeat(np.arange(len(cell)), cell.shape[1]), cell.ravel()
                    row, cell, times = np.repeat(row, pieces[cell]), np.repeat(cell, pieces[cell]), pieces[cell]
                    piece = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell.astype(np.int32)), pa.array(piece), *(batch.column(c).take(pa.array(row)) for c in ("query", "vector"))],
                        names=["cell", "piece", "query", "vector"])

        def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
            query, ids = asked["query"].to_numpy(), rows["vec_id"].to_numpy()
            row, near, d = _nearest_of(matrix(asked["vector"], width), query, ids, matrix(rows["vector"], width), count)
            return pa.table([pa.array(query[row], pa.int64()), pa.array(ids[near], pa.int64()), pa.array(d)],
                            names=["query", "vec_id", "d"])

        asked = queries.select("query", "vector").mapInArrow(route, f"cell int, piece long, query long, vector {self.kind}")
        size = F.element_at(F.lit(pieces.tolist()), F.col("cell") + 1)
        rows = self.placed.withColumn("piece", F.pmod(F.xxhash64("vec_id"), size))
        return asked.groupBy("cell", "piece").cogroup(rows.groupBy("cell", "piece")).applyInArrow(
            compare, "query long, vec_id long, d double")


def nearest(vectors: DataFrame, every: int = 100, count: int = 10) -> DataFrame:
    """The ``count`` nearest other rows found for every row whose ``vec_id`` is divisible by ``every``.

    Nearness is the Euclidean distance, ties go by the smaller ``vec_id``.  Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score`` (the distance).  Vectors that are null, zero or hold null or
    non-finite numbers take no part, nor do rows without an id; a repeated row counts once, and a
    vector shorter than others is one that ends in zeros.
    """
    rows = keep(usable(vectors).where(F.exists("embedding", lambda x: x != 0))
                .select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).distinct())
    # Of equal vectors only the first few can be among the nearest; one more makes up for the query itself.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    index = CellIndex(rows.withColumn("place", place).where(F.col("place") <= count + 1).drop("place"), count)
    found = index.search(rows.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("d", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select(
        F.col("query").alias("query_id"), "rank", "vec_id", F.col("d").alias("score"))
