"""Hard negatives: rows of another label that look much like an anchor, but less than its positives.

Similarity is the inner product of vectors scaled to whole numbers, so it is
exact.  With one more coordinate that gives all vectors the same length, a
higher product means a smaller distance, and a range of products is a ring of
distances around the anchor.  A tree of split points (``split_tree``) rules out
the parts of the table that no ring meets; what is left is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.llm.components import keep
from quotestream.llm.split_tree import SplitTree, matrix, usable

#: Vectors that the split points are taken from.
SAMPLE = 4000
#: Rows of a leaf, and of the pieces that a longer leaf is compared in.
LEAF = 4000
#: Anchors compared with a piece of a leaf by one task.
ANCHORS = 20000
_ANY = 1 << 62


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    most = max(np.abs(a).max(initial=0), 1.0) * max(np.abs(b).max(initial=0), 1.0) * a.shape[1]
    if most < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    wide = a.astype(np.int64).astype(object) @ b.astype(np.int64).astype(object).T
    return np.clip(wide, -_ANY, _ANY).astype(np.int64)


class _Index:
    """The table's vectors by leaf, and searches among them."""

    def __init__(self, points: DataFrame):
        self.width, longest, rows = points.agg(F.max(F.size("point")), F.max("square"), F.count(F.lit(1))).first()
        self.width, self.longest = max(self.width or 1, 1), longest or 0.0
        drawn = points.orderBy(F.xxhash64("vec_id", "point")).limit(SAMPLE).select("point", "square").toArrow()
        self.tree = tree = SplitTree(self._level(drawn), -(-rows // LEAF))
        spans = points.mapInArrow(self._spans(), "node int, i int, j int, low double, high double")
        tree.learn(np.array([tuple(r) for r in spans.groupBy("node", "i", "j").agg(F.min("low"), F.max("high")).collect()]
                            ).reshape(-1, 5))
        self.placed = keep(points.mapInArrow(self._place(), "vec_id long, label int, point array<long>, leaf long"))
        sizes = self.placed.groupBy("leaf").count().collect()
        self.pieces = np.ones(tree.leaves, np.int64)
        for leaf, count in sizes:
            self.pieces[leaf] = -(-count // LEAF)

    def _level(self, rows) -> np.ndarray:
        """Vectors with the coordinate that makes them equally long."""
        square = rows.column("square").to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows["square"].to_numpy()
        more = np.sqrt(np.maximum(self.longest - square, 0))
        return np.column_stack([matrix(rows.column("point"), self.width), more])

    def _spans(self):
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = self.tree.spans(self._level(batch))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[:, c].astype(np.int32)) for c in range(3)] + [pa.array(found[:, c]) for c in (3, 4)],
                    names=["node", "i", "j", "low", "high"])
        return measure

    def _place(self):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = pa.array(self.tree.leaf_of(self._level(batch)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "label", "point")), leaf],
                                                 names=["vec_id", "label", "point", "leaf"])
        return place

    def _scan(self, anchors: DataFrame, blocks: int, top: int, same: bool, home: bool) -> DataFrame:
        """``anchor_id``, ``w``, ``vec_id`` and ``score`` of the best rows for each window in each piece of a leaf.

        Only the anchor's own leaf is searched, or (``home`` false) all others that its windows meet.
        """
        tree, width, pieces, longest = self.tree, self.width, self.pieces, self.longest

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column("leaf").to_numpy()
                row, leaf = np.arange(len(own)), own
                if not home and len(own):
                    point = matrix(batch.column("point"), width)
                    square = (point * point).sum(1)[:, None] + longest
                    low, high = (np.array(batch.column(c).to_pylist(), float).reshape(len(own), -1) for c in ("low", "high"))
                    near, far = (np.sqrt(np.maximum(square - 2 * x, 0)) for x in (high, low))
                    near[high < low] = np.inf
                    row, leaf = tree.between(np.column_stack([point, np.zeros(len(own))]), near, far,
                                             1e-6 * (1 + np.sqrt(longest)))
                    row, leaf = row[leaf != own[row]], leaf[leaf != own[row]]
                times = pieces[leaf]
                row, leaf = np.repeat(row, times), np.repeat(leaf, times)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf), pa.array(piece)] + [batch.column(c).take(pa.array(row)) for c in
                                                         ("block", "anchor_id", "label", "point", "low", "high")],
                    names=["leaf", "piece", "block", "anchor_id", "label", "point", "low", "high"])

        def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
            found = [[], [], [], []]
            if asked.num_rows and rows.num_rows:
                rows = rows.sort_by("vec_id")
                ids, labels, points = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["point"], width)
                for batch in asked.to_batches(max_chunksize=256):
                    scores = _products(matrix(batch.column("point"), width), points)
                    for score, anchor, label, low, high in zip(
                            scores, *(batch.column(c).to_pylist() for c in ("anchor_id", "label", "low", "high"))):
                        fit = ((labels == label) == same) & (ids != anchor)
                        for w, (least, most) in enumerate(zip(low, high)):
                            at = np.flatnonzero(fit & (score >= least) & (score <= most))
                            if len(at) > top:
                                at = at[score[at] >= np.partition(score[at], len(at) - top)[len(at) - top]]
                            at = at[np.argsort(-score[at], kind="stable")][:top]
                            for out, values in zip(found, ([anchor] * len(at), [w] * len(at), ids[at], score[at])):
                                out.extend(values)
            return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                            names=["anchor_id", "w", "vec_id", "score"])

        asked = anchors.mapInArrow(route, "leaf long, piece long, block int, anchor_id long, label int, point array<long>, "
                                          "low array<long>, high array<long>")
        size = F.element_at(F.lit(pieces.tolist()), (F.col("leaf") + 1).cast("int"))
        rows = (self.placed.withColumn("piece", F.pmod(F.xxhash64("vec_id"), size))
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        key = ["leaf", "piece", "block"]
        return asked.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(
            compare, "anchor_id long, w int, vec_id long, score long")

    def search(self, anchors: DataFrame, blocks: int, top: int, same: bool) -> DataFrame:
        """The ``top`` rows of the same (or another) label by score in each of an anchor's windows, with their ``rank``.

        The best of the anchor's own leaf come first; they narrow the windows for the other leaves.
        """
        first = keep(self._scan(anchors, blocks, top, same, home=True))
        full = (first.groupBy("anchor_id", "w").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
                .where(F.col("n") == top).groupBy("anchor_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("w", "least"))).alias("least")))
        narrow = anchors.join(full, "anchor_id", "left").withColumn("low", F.transform(
            "low", lambda x, w: F.greatest(x, F.coalesce(F.try_element_at("least", w), x)))).drop("least")
        every = first.union(self._scan(narrow, blocks, top, same, home=False))
        order = Window.partitionBy("anchor_id", "w").orderBy(F.desc("score"), "vec_id")
        return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def mine(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10,
         least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """The best negatives of every anchor and positive.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``.  An anchor's positives are
    the ``positives`` other rows of its label with the highest scores; its negatives for one of them
    are the ``negatives`` best rows of other labels that score ``least_percent`` to ``most_percent`` of it.
    A score is the inner product of the vectors, each number times ``scale`` and rounded down;
    equal scores go by the smaller ``vec_id``.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector or a number that is null or not finite take no part;
    an exact repeated row counts once, and a vector shorter than others is one that ends in zeros.
    """
    number = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(2.0 ** 53)),
                                                                   F.lit(-2.0 ** 53))))
    square = F.aggregate("point", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    points = keep(usable(vectors).where("label is not null")
                  .select(F.col("vec_id").cast("long"), F.col("label").cast("int"), number.alias("point")).distinct()
                  .withColumn("square", square))
    index = _Index(points)
    anchors = index.placed.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "anchor_id")
    blocks = max(-(-anchors.count() // ANCHORS), 1)
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int"))
    whole = anchors.withColumns({"low": F.array(F.lit(-_ANY)), "high": F.array(F.lit(_ANY))})
    positive = keep(index.search(whole, blocks, positives, same=True)
                    .select("anchor_id", F.col("rank").alias("w"), F.col("vec_id").alias("positive_id"),
                            F.col("score").alias("positive_score")))
    ranges = positive.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("w", "positive_score"))).alias("found"))
    ringed = anchors.join(ranges, "anchor_id").withColumns({
        "low": F.transform("found", lambda p: F.ceil(p["positive_score"] * F.lit(least_percent).cast("decimal(9,0)") / 100)),
        "high": F.transform("found", lambda p: F.floor(p["positive_score"] * F.lit(most_percent).cast("decimal(9,0)") / 100)),
    }).withColumns({c: F.col(c).cast("array<long>") for c in ("low", "high")}).drop("found")
    negative = index.search(ringed, blocks, negatives, same=False).withColumn("w", F.col("w") + 1)
    return negative.join(positive, ["anchor_id", "w"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
