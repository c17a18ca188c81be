"""Collocations: word runs that occur far more often together than apart.

Phrase counts come from suffix trees cut off at a few words' depth, built
apart from each other (vertical partitioning).  Every word starts a suffix.  A
suffix ends at the first rare pair of words, since no frequent phrase holds one,
and goes to the subtree of its first word; prefixes too common for one subtree
are extended by a word, as often as needed.  Each subtree is a sorted run of
suffixes, so a phrase is a stretch of it and its count the total of that stretch.

Nearly every word of a large corpus starts a suffix, so suffixes are sent to
their subtrees in sorted, compressed blocks; as single rows they would take
several times the room of the texts.  A task sorts and counts the blocks of one
part of the subtrees before it takes the next part.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestream.llm import words
from quotestream.llm.components import keep

#: Text bytes worked on at a time; equal suffixes among them are counted before they are sent.
SLICE_BYTES = 1 << 20
#: A prefix with more than this share of a slice's words is extended by a word.
WIDE_SHARE = 1 / 16384
#: Bits of the filters that know the frequent words and pairs; one wrongly let through costs time only.
FILTER_BITS = 1 << 27
#: Bits of a pair's hash that are not sent when pairs are counted; two pairs counted as one cost time only.
PAIR_SHIFT = np.uint64(24)
#: Bytes of suffixes that a task gathers before it sends them.
HELD_BYTES = 1 << 23
#: Words of the corpus to each part of the suffixes; a task holds the suffixes of one part at a time.
PART_WORDS = 1 << 22
#: Bytes of rows that a task hands to Python at a time; Spark's own limit of 10,000 rows can be any size of texts.
BATCH_BYTES = 1 << 22
_BITMAP_BITS = 8 * 4096
_ORDER = [("subtree", "ascending"), ("lang", "ascending"), ("suffix", "ascending")]

_END_PIECE = np.zeros(256, dtype=bool)
_END_PIECE[[*b".,;:!?", 10, 11, 12, 13]] = True
_BETWEEN = _END_PIECE.copy()
_BETWEEN[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _bytes_of(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all spans, one after the other, and the offset of each."""
    offset = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offset[-1]) + np.repeat(start - offset[:-1], size)
    return data[np.minimum(at, max(len(data) - 1, 0))], offset


def _strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    values, offset = _bytes_of(data, start, size)
    return pa.Array.from_buffers(pa.large_string(), len(start),
                                 [None, pa.py_buffer(offset.astype(np.int64)), pa.py_buffer(values)]).cast(pa.string())


def _names(values: pa.Array) -> np.ndarray:
    """Hash of each string."""
    data, bounds = words.text_bytes(values)
    return words.hash_spans(data, bounds[:-1], bounds[1:])


class _Slice:
    """The words of some rows, lower-cased, each followed by one space, and hashes of the runs they start."""

    def __init__(self, batch: pa.RecordBatch):
        data, bounds = words.text_bytes(batch.column("text"))
        start, end = words.stretches(~_BETWEEN[data], bounds)
        row = np.searchsorted(bounds, start, side="right") - 1
        piece = np.concatenate([[0], np.cumsum(_END_PIECE[data])])[start]
        text, at = _bytes_of(_LOWER[data], start, end - start + 1)
        text[at[1:] - 1] = 32
        self.text, self.at = text, at
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary
        self.lang = np.asarray(langs.indices)[row]
        names = _names(self.langs)
        self.word = words.mix(words.hash_spans(text, at[:-1], at[1:]) ^ names[self.lang]) if len(row) else row.view(np.uint64)
        self.more = np.r_[(row[1:] == row[:-1]) & (piece[1:] == piece[:-1]), False][:len(row)]

    def runs(self, depth: int, joined: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Hash of the run of 1 to ``depth`` words from each word on, and how many of them are ``joined`` to the one before."""
        n = len(self.word)
        value, size, going = [self.word], np.ones(n, np.int64), np.ones(n, dtype=bool)
        for k in range(1, depth):
            left = max(n - k, 0)
            going[left:] = False
            going[:left] &= joined[k - 1:k - 1 + left]
            longer = np.zeros(n, np.uint64)
            longer[:left] = words.mix(value[-1][:left] * _STEP + self.word[k:])
            value.append(longer)
            size += going
        return value, size

    def joined(self, words_known: np.ndarray) -> np.ndarray:
        """Whether each word and the next are frequent and of one piece."""
        known = _inside(self.word, words_known)
        return self.more & known & np.r_[known[1:], False][:len(known)]

    def rows(self, first: np.ndarray, size: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Language and text of the runs of ``size`` words from the words ``first`` on."""
        return (self.langs.take(pa.array(self.lang[first])),
                _strings(self.text, self.at[first], self.at[first + size] - self.at[first]))


def _prefixes(texts: DataFrame, depth: int) -> DataFrame:
    """Count of every word, and of the longer prefixes that hold much of a slice."""
    slice_bytes, share = SLICE_BYTES, WIDE_SHARE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in map(_Slice, words.slices(batches, size=slice_bytes)):
            value, size = part.runs(depth - 1, part.more)
            at = np.arange(len(part.word))
            for k, hashes in enumerate(value, 1):
                at = at[size[at] >= k]
                key, first, place, n = np.unique(hashes[at], return_index=True, return_inverse=True, return_counts=True)
                many = n >= max(8, len(part.word) * share)
                first, at = at[first], at[many[place]]
                if k > 1:
                    key, first, n = key[many], first[many], n[many]
                lang, text = part.rows(first, np.full(len(key), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), k, np.int32)), lang, text, pa.array(n)],
                    names=["words", "lang", "phrase", "n"])

    found = texts.mapInArrow(count, "words int, lang string, phrase string, n long")
    return found.groupBy("words", "lang", "phrase").agg(F.sum("n").alias("n"))


def _hashed(phrases: DataFrame, depth: int) -> DataFrame:
    """``hash`` of every phrase, as ``_Slice.runs`` has it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = _Slice(pa.RecordBatch.from_arrays([batch.column("phrase"), batch.column("lang")], names=["text", "lang"]))
            value, _ = part.runs(depth, part.more)
            size = batch.column("words").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.stack(value)[size - 1, np.cumsum(size) - size].view(np.int64))], names=["hash"])

    return phrases.select("words", "lang", "phrase").mapInArrow(read, "hash long")


def _filter_of(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bit of every hash set."""
    bit = F.pmod("hash", F.lit(FILTER_BITS))
    found = (hashes.groupBy(F.floor(bit / _BITMAP_BITS).alias("block"))
             .agg(F.bitmap_construct_agg(bit % _BITMAP_BITS).alias("bits")))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in found.collect():
        out[row.block * 4096:][:4096] = np.frombuffer(bytes(row.bits), np.uint8)
    return out


def _inside(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bit = np.mod(hashes.view(np.int64), FILTER_BITS)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _pairs(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Shortened ``hash`` and count of every pair of frequent words."""
    slice_bytes = SLICE_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in map(_Slice, words.slices(batches, size=slice_bytes)):
            value, size = part.runs(2, part.joined(frequent))
            key, n = np.unique(value[1][size > 1] >> PAIR_SHIFT, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _pack(suffixes: list[pa.RecordBatch], parts: int) -> pa.RecordBatch:
    """One compressed ``block`` for each part that has suffixes; equal ones are summed up."""
    columns = suffixes[0].schema.names
    rows = (pa.Table.from_batches(suffixes).group_by([c for c in columns if c != "n"], use_threads=False).aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"}).select(columns)
            .sort_by(_ORDER).combine_chunks())
    # Parts are stretches of subtrees, so they are in order too.
    part = (rows["subtree"].to_numpy().astype(np.int64) + (1 << 31)) * parts >> 32
    found, first = np.unique(part, return_index=True)
    blocks = []
    for a, b in zip(first, [*first[1:], len(part)]):
        block = pa.BufferOutputStream()
        with pa.ipc.new_stream(block, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(rows.slice(a, b - a))
        blocks.append(block.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(blocks, pa.binary())], names=["part", "block"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes of all blocks."""
    for batch in batches:
        for block in batch.column("block"):
            yield from pa.ipc.open_stream(block.as_buffer())


def _suffixes(texts: DataFrame, frequent: np.ndarray, pairs: np.ndarray, wide: np.ndarray, depth: int, parts: int) -> DataFrame:
    """Blocks of ``subtree``, ``lang``, ``suffix`` (each word followed by a space), its count ``n`` in some of the texts.

    ``dealt_by`` is the number of words that chose the subtree; shorter phrases may lie in several subtrees.
    All suffixes of a subtree are in blocks of the same one of ``parts`` parts.
    """
    slice_bytes, held_bytes = SLICE_BYTES, HELD_BYTES

    def suffixes_of(batch: pa.RecordBatch) -> pa.RecordBatch:
        part = _Slice(batch)
        joined = part.joined(frequent)
        joined &= _inside(part.runs(2, joined)[0][1] >> PAIR_SHIFT, pairs)
        value, size = part.runs(depth, joined)
        at = np.flatnonzero(size > 1)
        whole = value[1][at]
        for k in range(2, depth):
            whole = np.where(size[at] > k, value[k][at], whole)
        _, first, n = np.unique(whole, return_index=True, return_counts=True)
        at = at[first]
        subtree, dealt_by = value[0][at], np.ones(len(at), np.int32)
        for k in range(1, depth):
            place = np.minimum(np.searchsorted(wide, subtree), len(wide) - 1)
            longer = (dealt_by == k) & (wide[place] == subtree if len(wide) else False)
            subtree = np.where(longer & (size[at] > k), value[k][at], subtree)
            dealt_by[longer] += 1
        lang, text = part.rows(at, size[at])
        return pa.RecordBatch.from_arrays(
            [pa.array((subtree >> np.uint64(32)).astype(np.uint32).view(np.int32)), lang, text, pa.array(n), pa.array(dealt_by)],
            names=["subtree", "lang", "suffix", "n", "dealt_by"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in words.slices(batches, size=slice_bytes):
            held.append(suffixes_of(batch))
            if sum(rows.nbytes for rows in held) >= held_bytes:
                yield _pack(held, parts)
                held = []
        if held:
            yield _pack(held, parts)

    return texts.mapInArrow(cut, "part int, block binary")


def _totals(suffixes: DataFrame, least: int, depth: int) -> DataFrame:
    """Counts of the phrases of two words and more in blocks of suffixes.

    A stretch that may go on in the next slice or in another subtree is given
    as a partial count, whatever its size.
    """
    slice_bytes = SLICE_BYTES

    def stretches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, bounds = words.text_bytes(batch.column("suffix"))
        space = np.flatnonzero(data == 32)
        first = np.searchsorted(space, bounds[:-1])
        size = np.searchsorted(space, bounds[1:]) - first
        langs = batch.column("lang").dictionary_encode()
        name = _names(langs.dictionary)[np.asarray(langs.indices)]
        n, dealt_by = batch.column("n").to_numpy(), batch.column("dealt_by").to_numpy()
        for k in range(2, depth + 1):
            end = space[np.minimum(first + k - 1, len(space) - 1)]
            deep = size >= k
            node = np.where(deep, words.hash_spans(data, bounds[:-1], np.maximum(end, bounds[:-1])) ^ name, 0)
            new = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (deep[1:] != deep[:-1])])
            total = np.add.reduceat(n, new)
            partial = np.maximum.reduceat(dealt_by, new) > k
            partial[[0, -1]] = True
            new, total = (x[deep[new] & (partial | (total >= least))] for x in (new, total))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(new)), _strings(data, bounds[new], end[new] - bounds[new]),
                 pa.array(np.full(len(new), k, np.int32)), pa.array(total)], names=["lang", "phrase", "words", "n"])

    def count(blocks: pa.Table) -> pa.Table:
        rows = pa.Table.from_batches(_unpack(blocks.to_batches())).sort_by(_ORDER)
        return pa.Table.from_batches(found for batch in words.slices(rows.to_batches(), "suffix", slice_bytes)
                                     for found in stretches(batch))

    return suffixes.groupBy("part").applyInArrow(count, "lang string, phrase string, words int, n long")


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the bytes of Arrow batches for the queries that run meanwhile, unless the session has a limit."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(name)


def phrase_counts(documents: DataFrame, least: int = 100, depth: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``depth`` words that occur ``least`` times in a language, and each language's word count.

    The first frame has ``lang``, ``phrase``, ``words`` and ``n``, the second ``lang`` and ``total``.
    """
    texts = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    prefixes = keep(_prefixes(texts, depth))
    single = prefixes.where("words = 1")
    frequent = single.where(F.col("n") >= least)
    totals = single.groupBy("lang").agg(F.sum("n").alias("total"))
    everything = totals.agg(F.sum("total")).first()[0] or 0
    # At most 1 / WIDE_SHARE prefixes of each length can hold more than that share of all words.
    wide = _hashed(prefixes.where(F.col("n") > everything * WIDE_SHARE), depth).collect()
    wide = np.sort(np.array([r.hash for r in wide], np.int64).view(np.uint64))
    common = _filter_of(_hashed(frequent, 1))
    pairs = _filter_of(_pairs(texts, common).where(F.col("n") >= least))
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), everything // PART_WORDS)
    suffixes = _suffixes(texts, common, pairs, wide, depth, parts)
    longer = (_totals(suffixes, least, depth).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= least))
    one = frequent.select("lang", F.rtrim("phrase").alias("phrase"), "words", "n")
    return keep(one.union(longer)), totals


def collocations(documents: DataFrame, least: int = 100, depth: int = 5, top: int = 2000,
                 absorbed_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than chance has it.

    Words are runs of characters other than spaces, tabs, line ends and
    ``.,;:!?``, with A-Z lower-cased; no phrase goes across a line end or one of
    those marks.  A phrase of 2 to ``depth`` words that occurs ``a >= least``
    times is scored by its weakest cut into two parts, with counts ``l`` and
    ``r``, as ``floor(1000 * a * n / (l * r))``, where ``n`` counts the language's
    words.  A phrase inside a longer one that has ``absorbed_percent`` of its count
    goes.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``documents`` needs ``text`` and ``lang``; a null text is empty, a null
    language ``und``, and repeated rows count each time.  Texts without a
    phrase frequent enough give no rows.
    """
    with _small_batches(documents.sparkSession):
        counted, totals = phrase_counts(documents, least, depth)
    known = counted.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    item = F.split("phrase", " ")
    cuts = (counted.where("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .select("lang", "phrase", "words", F.col("n").alias("a"), "k",
                    F.array_join(F.slice(item, F.lit(1), F.col("k")), " ").alias("left"),
                    F.array_join(F.slice(item, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right")))
    both = (cuts.join(known.select("lang", F.col("part").alias("left"), F.col("part_n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("part").alias("right"), F.col("part_n").alias("r")), ["lang", "right"])
            .join(totals.withColumnRenamed("total", "n"), "lang"))
    score = F.expr("1000 * (cast(a as decimal(19,0)) * cast(n as decimal(19,0)))"
                   " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = (both.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = (counted.where("words > 2").withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
              .withColumn("from", F.explode(F.expr("sequence(1, words - size + 1)")))
              .select("lang", F.array_join(F.slice(item, F.col("from"), F.col("size")), " ").alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    left = (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return left.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", order).where(
        F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

