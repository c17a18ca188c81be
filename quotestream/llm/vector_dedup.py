"""Link near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order.
Near-duplicates see the pivots in nearly the same order, so a vector is filed
under pairs of its nearest pivots, and only vectors that meet in such a list
and share enough pivots are compared, by their exact cosine.

Equal vectors are one entry with a count.  A list too long for one task is cut
into chunks, and each pair of chunks is compared in its own task.  Tasks return
one row per vector, with counts, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.components import components, keep

#: Vectors from which pivots are taken.
SAMPLE = 2000
CHUNK = 2000


def fit_pivots(vectors: DataFrame, pivots: int) -> np.ndarray:
    """Unit vectors spread over the data: each is the sample's vector farthest from those before it.

    The sample has up to ``SAMPLE`` vectors, those with the lowest hashes.
    """
    rows = vectors.select("unit").orderBy(F.xxhash64("unit")).limit(SAMPLE).collect()
    if not rows:
        return np.zeros((0, 0))
    sample = np.array([r.unit for r in rows])
    chosen, near = [0], sample @ sample[0]
    while len(chosen) < min(pivots, len(sample)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, sample @ sample[chosen[-1]])
    return sample[chosen]


def _unit(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``unit`` (length one) of the usable vectors."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    top = F.array_max(F.transform("value", lambda x: F.abs(x)))
    norm = F.sqrt(F.aggregate("value", F.lit(0.0), lambda s, x: s + x * x))
    return (vectors.where("vec_id is not null and embedding is not null").where(~bad)
            .select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("value"))
            .withColumn("top", top).where("top > 0")
            .withColumn("value", F.transform("value", lambda x: x / F.col("top")))
            .select("vec_id", F.transform("value", lambda x: x / norm).alias("unit")))


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, pivots: int = 64, nearest: int = 8,
                    listed: int = 5, shared: int = 4) -> DataFrame:
    """Links between vectors with a cosine of at least ``cosine``, per vector.

    A vector is filed under every pair of its ``listed`` nearest pivots;
    two vectors of a list are compared if they share ``shared`` of their
    ``nearest`` ones.  Returns ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable by links) and ``kept``
    (the vector is its component's smallest).  Vectors that are null, zero or
    hold null or non-finite numbers link with nothing; those of another length
    than the rest are compared among themselves.  Rows with a null ``vec_id`` are left out.
    """
    unit = keep(_unit(vectors).distinct())
    classes = keep(unit.groupBy("unit").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    by_length = [r[0] for r in classes.select(F.size("unit")).distinct().collect()]
    points = {size: fit_pivots(classes.where(F.size("unit") == size), pivots) for size in by_length}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, orders = [], [], []
            sizes = batch.column("unit").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                unit = batch.column("unit").take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1)
                seen = np.argsort(-(unit @ points[size].T), axis=1, kind="stable")[:, :nearest]
                pairs = list(combinations(range(min(listed, seen.shape[1])), 2)) or [(0, 0)]
                for i, j in pairs:
                    low, high = np.minimum(seen[:, i], seen[:, j]), np.maximum(seen[:, i], seen[:, j])
                    rows.append(own)
                    keys.append((size.astype(np.int64) << 32) + (low << 16) + high)
                    orders.append(seen)
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), batch.column("rep").take(at), batch.column("copies").take(at),
                     batch.column("unit").take(at), pa.array([o.tobytes() for part in orders for o in part], pa.binary())],
                    names=["list", "rep", "copies", "unit", "seen"])

    filed = classes.mapInArrow(describe, "list long, rep long, copies long, unit array<double>, seen binary")
    chunks = filed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("rep"), F.col("chunks")).cast("int")
    dealt = (filed.join(chunks, "list").withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
             .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")}))

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table["rep"].to_numpy(), kind="stable")))
        rep, copies, part = (table[c].to_numpy() for c in ("rep", "copies", "own"))
        size, crossed = len(rep), table["x"][0].as_py() != table["y"][0].as_py()
        unit = np.concatenate([c.flatten().to_numpy() for c in table["unit"].chunks]).reshape(size, -1)
        seen = np.frombuffer(b"".join(table["seen"].to_pylist()), np.int64).reshape(size, -1)
        low, high = table["list"][0].as_py() >> 16 & 0xFFFF, table["list"][0].as_py() & 0xFFFF
        held, top = np.zeros((2, size, int(seen.max()) + 1), np.float32)
        held[np.arange(size)[:, None], seen] = 1
        top[np.arange(size)[:, None], seen[:, :listed]] = 1
        # Two vectors meet in several lists; the one of their two lowest shared pivots counts the link.
        lower = np.delete(top[:, :high], low, axis=1) if high > low else top[:, :0]
        near = np.zeros((size, size), dtype=bool)
        links = np.zeros(size, np.int64)
        for a in range(0, size, 512):
            own = slice(a, a + 512)
            near[own] = ((unit[own] @ unit.T >= cosine) & (lower[own] @ lower.T == 0)
                         & (held[own] @ held.T >= min(shared, seen.shape[1])))
            near[own] &= rep[own, None] != rep
            if crossed:
                near[own] &= part[own, None] != part
            links[own] = near[own] @ copies
        group = np.arange(size)
        while True:
            new = np.array([min(group[i], group[row].min(initial=size)) for i, row in enumerate(near)])
            new = np.minimum(new, new[new])
            if (new == group).all():
                break
            group = new
        some = links > 0
        return pa.table({"rep": rep[some], "links": links[some], "low": rep[group[some]]})

    found = keep(dealt.groupBy("list", "x", "y").applyInArrow(compare, "rep long, links long, low long"))
    joined = components(found.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    others = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = (unit.join(classes, "unit").join(others, "rep", "left")
             .join(joined.withColumnRenamed("node", "rep"), "rep", "left")
             .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    out = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"))
    component = F.coalesce("component_id", "vec_id")
    return out.join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
