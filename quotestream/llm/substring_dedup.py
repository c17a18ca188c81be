"""Remove word passages that repeat an earlier passage, exactly, in a whole corpus.

A passage repeats when a window of ``window`` consecutive words also starts
earlier: in a document with a smaller id, or earlier in the same one.

1. Every window stands for itself by its run of half its length with the
   lowest hash.  Neighbouring windows mostly share it, so few runs are left.
2. Equal windows have the same lowest run at the same place.  A run left twice
   is a hit: a repeated window may lie around it.
3. Around the hits, texts are extended to all windows that contain one, and
   these windows are compared exactly; all but the first occurrence go.

Common passages stay cheap: a task that meets a run or window several times
settles the repeats itself and sends one record on for the rest of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm import exchange, words
from quotestream.llm.components import keep

#: Size of the filter that spares untouched texts a shuffle; 4 MB, whatever the corpus holds.
FILTER_BITS = 1 << 25
_SETTLED = -1


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by the keys (last one first), and the group of each sorted row by the last key."""
    order = np.lexsort(keys)
    last = keys[-1][order]
    return order, np.cumsum(np.r_[True, last[1:] != last[:-1]][:len(order)]) - 1


def _position(found: words.Words, rows: int) -> np.ndarray:
    """Index of each word within its row."""
    count = np.bincount(found.row, minlength=rows)
    return np.arange(len(found.row)) - (np.cumsum(count) - count)[found.row]


def _sliding(function: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """The minimum or maximum of every ``length`` values in a row."""
    size = 1
    while 2 * size <= length:
        values = function(values[:-size], values[size:])
        size *= 2
    return function(values[:len(values) - length + size], values[length - size:])


def lowest_runs(run: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Whether each run has the lowest hash of any ``count`` runs in succession, within its row, that it is one of."""
    if len(run) < count:
        return np.zeros(len(run), dtype=bool)
    low = _sliding(np.minimum, run, count)
    low[row[:len(low)] != row[count - 1:]] = 0
    return run == _sliding(np.maximum, np.pad(low, count - 1), count)


def _hits(documents: DataFrame, window: int, parts: int) -> DataFrame:
    """Packed ``doc`` and ``at`` of runs of half a window, at least one for every window that may be a repeat."""
    block = window // 2

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            found = words.find_words(batch.column("text"))
            run, first = words.runs(found, block)
            lowest = lowest_runs(run, found.row[first], window - block + 1)
            run, first = run[lowest], first[lowest]
            if not len(run):
                continue
            doc = batch.column("doc_id").to_numpy(zero_copy_only=False)[found.row[first]]
            at = _position(found, batch.num_rows)[first]
            order = np.argsort(run)
            run, doc, at = run[order], doc[order], at[order]
            new = np.r_[True, run[1:] != run[:-1]]
            several = ~new | ~np.r_[new[1:], True]
            # Repeats within this slice are hits already; one record tells the others of them.
            yield exchange.pack(exchange.part_of_id(doc[several], parts), doc=doc[several],
                                at=at[several], run=np.zeros(several.sum(), np.int64))
            at[several] = _SETTLED
            yield exchange.pack(exchange.part_of(run[new], parts), doc=doc[new], at=at[new],
                                run=(run[new] & np.uint64((1 << 48) - 1)) | np.uint64(1))

    def match(table: pa.Table) -> pa.Table:
        doc, at = exchange.unpack(table["doc"]), exchange.unpack(table["at"])
        run = exchange.unpack(table["run"])
        known = run == 0
        hit = known.copy()
        order, group = _groups(run[~known])
        if len(order):
            own = at[~known][order]
            hit[np.flatnonzero(~known)[order]] = (np.bincount(group) > 1)[group] & (own != _SETTLED)
        return pa.Table.from_batches([exchange.pack(
            exchange.part_of_id(doc[hit], parts), doc=doc[hit], at=at[hit])])

    return exchange.regroup(
        documents.mapInArrow(probe, exchange.spark_schema("doc", "at", "run")),
        match, exchange.spark_schema("doc", "at"))


def _filter_of(marks: DataFrame) -> np.ndarray:
    """Bit array with the bits of all ids in ``marks`` set; other ids are rarely in it."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            at = _bit(np.unique(exchange.unpack(batch.column("doc"))))
            np.bitwise_or.at(own, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
        blocks = own.reshape(-1, 4096)
        some = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array([blocks[k].tobytes() for k in some], pa.binary())], names=["block", "bits"])

    found = marks.select("doc").mapInArrow(bits, "block long, bits binary").groupBy("block").agg(
        F.bitmap_or_agg("bits").alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in found.collect():
        out[row.block * 4096:][:4096] = np.frombuffer(bytes(row.bits), np.uint8)
    return out


def _bit(ids: np.ndarray) -> np.ndarray:
    return (words.mix(ids.astype(np.int64).view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _inside(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = _bit(ids)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _texts(documents: DataFrame, bits: np.ndarray, parts: int) -> DataFrame:
    """Documents whose id is in the filter, with the part of their marks."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(_inside(ids, bits)))

    return documents.mapInArrow(choose, "doc_id long, text string").select(
        exchange.id_part("doc_id", parts), "doc_id", "text")


def _marked_words(found: words.Words, ids: np.ndarray, doc: np.ndarray, at: np.ndarray,
                  before: int, after: int) -> np.ndarray:
    """Words of a batch within ``before`` words before to ``after`` after a mark of their document."""
    count = np.bincount(found.row, minlength=len(ids))
    first = np.cumsum(count) - count
    order = np.argsort(ids, kind="stable")
    step = np.zeros(len(found.row) + 1, np.int64)
    left = np.searchsorted(doc, ids[order])
    right = np.searchsorted(doc, ids[order], side="right")
    for i, a, b in zip(order.tolist(), left.tolist(), right.tolist()):
        if b > a:
            np.add.at(step, first[i] + np.clip(at[a:b] - before, 0, count[i]), 1)
            np.add.at(step, first[i] + np.minimum(at[a:b] + after + 1, count[i]), -1)
    return np.cumsum(step[:-1]) > 0


def _repeats(documents: DataFrame, hits: DataFrame, window: int, parts: int) -> DataFrame:
    """Packed ``doc`` and ``at`` of every window around a hit that also starts earlier."""
    block = window // 2

    def extend(texts: pa.Table, marks: pa.Table) -> pa.Table:
        doc, at = exchange.unpack(marks["doc"]), exchange.unpack(marks["at"])
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        found_key, found_doc, found_at = [np.empty(0, np.uint64)], [doc[:0]], [at[:0]]
        for batch in words.slices(texts.to_batches()):
            ids = batch.column("doc_id").to_numpy()
            found = words.find_words(batch.column("text"))
            key, first = words.runs(found, window)
            near = _marked_words(found, ids, doc, at, window - block, 0)[first]
            found_key.append(key[near])
            found_doc.append(ids[found.row[first[near]]])
            found_at.append(_position(found, batch.num_rows)[first[near]])
        key, doc, at = map(np.concatenate, (found_key, found_doc, found_at))
        order, group = _groups(at, doc, key)
        key, doc, at = key[order], doc[order], at[order]
        new = np.r_[True, group[1:] != group[:-1]][:len(order)]
        first = np.flatnonzero(new)[group]
        later = (doc != doc[first]) | (at != at[first])
        return pa.Table.from_batches([
            exchange.pack(exchange.part_of(key[new], parts), key=key[new], doc=doc[new], at=at[new]),
            exchange.pack(exchange.part_of_id(doc[later], parts), key=np.zeros(later.sum(), np.int64),
                          doc=doc[later], at=at[later])])

    def compare(table: pa.Table) -> pa.Table:
        key = exchange.unpack(table["key"], np.uint64)
        doc, at = exchange.unpack(table["doc"]), exchange.unpack(table["at"])
        order, group = _groups(at, doc, key)
        key, doc, at = key[order], doc[order], at[order]
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(order)])[group]
        later = (key == 0) | (doc != doc[first]) | (at != at[first])
        return pa.Table.from_batches([exchange.pack(
            exchange.part_of_id(doc[later], parts), doc=doc[later], at=at[later])])

    texts = _texts(documents, _filter_of(hits), parts)
    windows = texts.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(
        extend, exchange.spark_schema("key", "doc", "at"))
    return exchange.regroup(windows, compare, exchange.spark_schema("doc", "at"))


def _without(batch: pa.RecordBatch, doc: np.ndarray, at: np.ndarray, window: int) -> pa.RecordBatch:
    """Word counts and the text of each row without the words of its marked windows."""
    rows = batch.num_rows
    found = words.find_words(batch.column("text"))
    gone = _marked_words(found, batch.column("doc_id").to_numpy(zero_copy_only=False), doc, at,
                         0, window - 1)
    start, end, row = found.start[~gone], found.end[~gone], found.row[~gone]
    step = np.zeros(len(found.data) + 1, np.int8)
    step[start] += 1
    more = np.r_[row[1:] == row[:-1], False][:len(row)]
    step[end + more] -= 1
    data = found.data.copy()
    data[end[more]] = 32
    taken = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    bounds = np.concatenate([[0], np.cumsum(taken)])[found.bounds].astype(np.int64)
    text = pa.Array.from_buffers(pa.large_string(), rows,
                                 [None, pa.py_buffer(bounds), pa.py_buffer(data[taken])])
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(np.bincount(found.row, minlength=rows)),
         pa.array(np.bincount(found.row[gone], minlength=rows)), text.cast(pa.string())],
        names=["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by spaces.

    A word goes if any window over it repeats an earlier one; windows are
    judged on the texts as given.  A null text has no words.  ``documents``
    needs a unique ``doc_id`` and ``text``; other columns are ignored.  Of a
    repeated row, copies are not earlier than each other.  Rows with a null
    ``doc_id`` have no place in the order and are left out.
    """
    parts = exchange.part_count(documents.sparkSession)
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    hits = keep(_hits(documents, window, parts))
    repeats = keep(_repeats(documents, hits, window, parts))
    bits = _filter_of(repeats)
    nothing = np.empty(0, np.int64)

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield _without(batch.filter(pa.array(~_inside(ids, bits))), nothing, nothing, window)

    def remove(texts: pa.Table, marks: pa.Table) -> pa.Table:
        doc, at = exchange.unpack(marks["doc"]), exchange.unpack(marks["at"])
        order = np.lexsort((at, doc))
        made = [_without(batch, doc[order], at[order], window)
                for batch in words.slices(texts.to_batches())]
        return pa.Table.from_batches(made, schema=result)

    result = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("kept_text", pa.string())])
    columns = "doc_id long, n_words long, n_removed long, kept_text string"
    touched = _texts(documents, bits, parts).groupBy("part").cogroup(
        repeats.groupBy("part")).applyInArrow(remove, columns)
    return documents.mapInArrow(untouched, columns).union(touched)
