"""Interleave sources so that every stretch of the output has the target mix.

Documents of a source form blocks.  With target share w, block k of a source
(from 1) may come no earlier than slot floor((k-1)/w) and must come before slot
ceil(k/w).  Taking the ready block with the earliest deadline for each slot
meets all deadlines, so at any point each source is less than one block away
from its share.  When a source runs out, a new phase begins: the others are
scheduled afresh with their shares of what it leaves, up to the last document.

Slots are worked out period by period, each one on its own where it is needed.
A period has a whole number of slots for each source; what rounding leaves over
is carried into the next period, by the same rule.  Both roundings together stay
below two slots at any length, so a slot holds half a block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _turns(shares: dict[str, int]) -> Iterator[str]:
    """The source of every slot, without end."""
    total = sum(shares.values())
    waiting = [(0, name, 0) for name in sorted(shares)]
    ready: list[tuple[int, str, int]] = []
    for slot in count():
        while waiting and waiting[0][0] <= slot:
            _, name, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * total // shares[name]), name, k))
        _, name, k = heapq.heappop(ready)
        yield name
        heapq.heappush(waiting, ((k + 1) * total // shares[name], name, k + 1))


def schedule(shares: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks in one period, whose length is the sum of the shares."""
    slots: dict[str, list[int]] = {name: [] for name in shares}
    for slot, name in enumerate(islice(_turns({k: n for k, n in shares.items() if n}), sum(shares.values()))):
        slots[name].append(slot)
    return slots


@lru_cache(maxsize=64)
def _places(shares: tuple[int, ...]) -> list[np.ndarray]:
    """The schedule of one period by the number of the source."""
    slots = schedule({f"{i:09}": n for i, n in enumerate(shares)})
    return [np.array(own, np.int64) for own in slots.values()]


def slots_before(shares: list[int], period: int, periods: int) -> np.ndarray:
    """Slots of each source (column) before each period (row), always less than one away from its share."""
    total = sum(shares)
    whole, rest = zip(*(divmod(share * period, total) for share in shares))
    spare = sum(rest) // total
    turns = _turns({f"{i:09}": n for i, n in enumerate(rest) if n}) if spare else iter(())
    out = np.zeros((periods + 1, len(shares)), np.int64)
    out[1:] = whole
    for row in out[1:]:
        for name in islice(turns, spare):
            row[int(name)] += 1
    return out.cumsum(axis=0)


class Phase(NamedTuple):
    """Slots in which the same sources have blocks left."""

    start: int
    #: Slots of a period.
    length: int
    #: Blocks of each source placed before the phase.
    used: np.ndarray
    #: Blocks of each source (column) that the phase places before each of its periods (row).
    before: np.ndarray

    def places(self, period: int) -> list[np.ndarray]:
        """Slots of each source within a period."""
        return _places(tuple((self.before[period + 1] - self.before[period]).tolist()))


def phases(blocks: list[int], shares: list[int], period: int) -> list[Phase]:
    """The schedule of all blocks of each source; every phase but the last ends when a source runs out."""
    left, out = list(blocks), []
    start, used = 0, np.zeros(len(blocks), np.int64)
    while any(left):
        active = [i for i, n in enumerate(left) if n]
        total = sum(shares[i] for i in active)
        # A block comes at most two slots' worth of its share late, so by then one source has run out.
        until = min(-(-(left[i] + 2) * total // shares[i]) for i in active) + 1
        length = max(period, 16 * len(active), isqrt(until))
        before = np.zeros((-(-until // length) + 1, len(blocks)), np.int64)
        before[:, active] = slots_before([shares[i] for i in active], length, len(before) - 1)
        phase = Phase(start, length, used, before)
        out.append(phase)
        last = min(int(np.searchsorted(before[:, i], left[i])) for i in active) - 1
        places = phase.places(last)
        end = min(int(places[i][left[i] - 1 - before[last, i]]) for i in active if before[last + 1, i] >= left[i]) + 1
        taken = before[last] + np.array([np.searchsorted(own, end) for own in places])
        left = [n - int(k) for n, k in zip(left, taken)]
        start, used = start + last * length + end, used + taken
    return out


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 16,
                period: int = 1000) -> DataFrame:
    """Every document with its place in the mix: all input columns and ``mix_slot``, ``mix_row``.

    Sorting by both gives the mixed order; documents of a source come in a
    fixed pseudo-random order.  ``weights`` are target shares by source, by
    default the square root of each source's number of documents; a source
    without a weight gets the smallest one.  Counted from the last point at which
    a source ran out, each remaining one is less than ``block_rows`` documents
    (two, if that is 1) away from its share among them.  ``period`` is the least
    number of slots planned at once; it grows with the root of the corpus.  A null
    source counts as the source ''.  Every row comes back once, with a place of its
    own.  The list of sources with their counts passes through the driver, which
    plans a phase for each, so group very many sources (such as web hosts) first.
    """
    spark = documents.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = F.coalesce(F.col("source"), F.lit(""))
    hashed = F.xxhash64("doc_id")
    counts = (documents.groupBy(own.alias("mix_source"), F.pmod(hashed, F.lit(parts)).alias("mix_part"))
              .agg(F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy("mix_source").orderBy("mix_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("mix_source", "mix_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("mix_from"))
    sizes = {r.mix_source: r.n for r in counts.groupBy("mix_source").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return documents.withColumns({"mix_slot": F.lit(0).cast("long"), "mix_row": F.lit(0).cast("long")})
    if weights is None:
        weights = {name: n ** 0.5 for name, n in sizes.items()}
    least = min(weights.values())
    names, half = sorted(sizes), max(1, block_rows // 2)
    given = [weights.get(name, least) for name in names]
    # Whole numbers, so that no rounding adds up.
    shares = [max(1, round(weight / sum(given) * 2 ** 53)) for weight in given]
    planned = phases([-(-sizes[name] // half) for name in names], shares, period)
    used = np.array([phase.used for phase in planned])

    def place(source: pd.Series, turn: pd.Series) -> pd.Series:
        out = np.empty(len(turn), np.int64)
        turns = turn.to_numpy()
        for name, at in source.groupby(source).indices.items():
            i = names.index(name)
            stage = np.searchsorted(used[:, i], turns[at], side="right") - 1
            for j in np.unique(stage).tolist():
                phase, here = planned[j], at[stage == j]
                k = turns[here] - phase.used[i]
                which = np.searchsorted(phase.before[:, i], k, side="right") - 1
                for p in np.unique(which).tolist():
                    inside = which == p
                    out[here[inside]] = (phase.start + p * phase.length
                                         + phase.places(p)[i][k[inside] - phase.before[p, i]])
        return pd.Series(out)

    within = Window.partitionBy("mix_source", "mix_part").orderBy("mix_hash", "doc_id")
    ranked = (documents.withColumns({"mix_source": own, "mix_hash": hashed,
                                     "mix_part": F.pmod(hashed, F.lit(parts))})
              .withColumn("mix_row", F.row_number().over(within) - 1)
              .join(offsets, ["mix_source", "mix_part"]))
    row = F.col("mix_from") + F.col("mix_row")
    slot = F.pandas_udf(place, "long")("mix_source", F.floor(row / half).cast("long"))
    return ranked.select(*(F.col(f"`{c}`") for c in documents.columns), slot.alias("mix_slot"),
                         (row % half).cast("long").alias("mix_row"))
