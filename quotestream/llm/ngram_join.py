"""Link texts whose word n-gram sets are similar, with a prefix-tree join.

Every text becomes its set of distinct word n-grams, ordered the same way in
all texts: by how many texts hold the n-gram.  Two texts are linked when the
Jaccard similarity of their sets reaches a threshold.  The join is exact:

1. Equal sets are one class and take part once.
2. Only n-grams that occur in another text can be shared, so a text with too
   few of those links with nothing and leaves the join.
3. A pair above the threshold shares one of the rarest n-grams of both sets
   (their prefixes).  Texts connected through prefix n-grams form a block.
4. In each block the sets are stored in a trie, most frequent n-gram first.  A
   set is compared with all others by walking the trie: sets that begin alike
   share the overlap counted so far, and a subtree is left as soon as the
   n-grams remaining in it cannot lift the overlap to the threshold.
5. Links become connected components.

A block too large for one task is cut into chunks and every pair of chunks is
compared in a task of its own, so no pair is lost.  Pairs are never written:
each task returns at most one link per text, enough to connect what it found.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm import exchange, words
from quotestream.llm.components import components, keep

CHUNK_TOKENS = 2_000_000


def _sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each row, sorted within the row, and the row of each.

    A row with fewer words than ``size`` has its whole word sequence as one n-gram.
    """
    found = words.find_words(batch.column("text"), lower=True)
    hashes, first = words.runs(found, size)
    row = found.row[first]
    count = np.bincount(found.row, minlength=batch.num_rows)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        first = np.cumsum(count)[short] - count[short]
        value = count[short].astype(np.uint64)
        for k in range(size - 1):
            more = count[short] > k
            value[more] = words.mix(value[more] * np.uint64(size) + found.hash[first[more] + k])
        row = np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        hashes, row = np.concatenate([hashes, value])[order], row[order]
    bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate(sets), np.repeat(np.arange(batch.num_rows), sizes)


def _signatures(hashes: np.ndarray, row: np.ndarray, rows: int) -> list[np.ndarray]:
    """Two 64-bit sums over the n-grams of each row; equal sets have equal sums."""
    out = []
    for salt in (1, 2):
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(words.mix(hashes + np.uint64(salt)), out=total[1:])
        bounds = np.searchsorted(row, np.arange(rows + 1))
        out.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
    return out


def shingle_sets(documents: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``copy_of``: the smallest doc_id with the same non-empty set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            hashes, row = _sets(batch, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(row, minlength=batch.num_rows)),
                 *map(pa.array, _signatures(hashes, row, batch.num_rows))],
                names=["doc_id", "n_shingles", "sig1", "sig2"])

    sets = keep(documents.select("doc_id", "text").mapInArrow(
        measure, "doc_id long, n_shingles long, sig1 long, sig2 long"))
    same = ["n_shingles", "sig1", "sig2"]
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("copy_of"))
    return keep(sets.join(classes, same, "left")
                .select("doc_id", "n_shingles", F.coalesce("copy_of", "doc_id").alias("copy_of")))


def _shared_sets(documents: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per class that may link: its n-grams found in other texts too.

    ``tokens`` holds their hashes, rarest first; classes with too few shared n-grams are gone.
    """
    parts = exchange.part_count(documents.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            hashes, row = _sets(batch, size)
            if not len(hashes):
                continue
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            # Of equal sets in this slice only the one with the smallest id is sent.
            sig = np.stack(_signatures(hashes, row, batch.num_rows))
            order = np.lexsort((ids, *sig))
            sig = sig[:, order]
            copies = order[1:][(sig[:, 1:] == sig[:, :-1]).all(axis=0)]
            sent = ~np.isin(row, copies)
            hashes, row = hashes[sent], row[sent]
            yield exchange.pack(exchange.part_of(hashes, parts), token=hashes, doc=ids[row])

    def count(table: pa.Table) -> pa.Table:
        token = exchange.unpack(table["token"], np.uint64)
        doc = exchange.unpack(table["doc"])
        order = np.argsort(token)
        token, doc = token[order], doc[order]
        first = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        found = np.repeat(np.diff(np.r_[first, len(token)]), np.diff(np.r_[first, len(token)]))
        shared = found > 1
        if not shared.any():
            return pa.Table.from_batches([], counted)
        doc = doc[shared]
        return pa.Table.from_batches([exchange.pack(
            exchange.part_of_id(doc, parts), token=token[shared], doc=doc, found=found[shared])])

    def collect(blocks: pa.Table, known: pa.Table) -> pa.Table:
        token = exchange.unpack(blocks["token"], np.uint64)
        doc, found = exchange.unpack(blocks["doc"]), exchange.unpack(blocks["found"])
        order = np.lexsort((token, doc))
        order = order[np.r_[True, (token[order[1:]] != token[order[:-1]])
                            | (doc[order[1:]] != doc[order[:-1]])][:len(order)]]
        token, doc, found = token[order], doc[order], found[order]
        ids = known["doc_id"].to_numpy()
        total = known["n_shingles"].to_numpy()
        a, b = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
        rows = np.flatnonzero(100 * (b - a) >= percent * total)
        out = {name: [] for name in ("doc_id", "n", "tokens")}
        for i in rows[b[rows] > a[rows]]:
            t, c = token[a[i]:b[i]], found[a[i]:b[i]]
            rarest = np.argsort(c, kind="stable")
            out["doc_id"].append(int(ids[i]))
            out["n"].append(int(total[i]))
            out["tokens"].append(t[rarest].tobytes())
        return pa.table(out, schema=whole)

    counted = pa.schema([("part", pa.int32()), ("token", pa.binary()), ("doc", pa.binary()),
                         ("found", pa.binary())])
    whole = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("tokens", pa.binary())])
    sent = documents.select("doc_id", "text").mapInArrow(
        send, exchange.spark_schema("token", "doc"))
    shared = exchange.regroup(sent, count, exchange.spark_schema("token", "doc", "found"))
    known = sets.where("doc_id = copy_of and n_shingles > 0").select(
        exchange.id_part("doc_id", parts), "doc_id", "n_shingles")
    return keep(shared.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(
        collect, "doc_id long, n long, tokens binary"))


def _blocks(shared: DataFrame, percent: int) -> DataFrame:
    """Component of the graph in which texts meet on a prefix n-gram: ``doc_id``, ``block``."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tokens = [], []
            for doc, n, packed in zip(*(batch.column(k).to_pylist() for k in range(3))):
                own = np.frombuffer(packed, np.int64)
                # The n-grams of this text alone come first in the order and match nothing.
                length = n - (percent * n + 99) // 100 + 1 - (n - len(own))
                tokens.append(own[:length])
                ids.append(np.full(length, doc, np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), pa.array(np.concatenate(tokens))],
                    names=["doc_id", "token"])

    postings = shared.select("doc_id", "n", "tokens").mapInArrow(
        prefixes, "doc_id long, token long")
    first = postings.groupBy("token").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top"))
    meet = postings.join(first.where("b < top"), "token").select(F.col("doc_id").alias("a"), "b")
    return components(meet).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))


class _Trie:
    """Sets of n-grams as a trie, kept as the stretches of nodes that each set adds.

    Sets are sorted, so a set hangs its own stretch on a node of the set before
    it.  ``level`` is the number of stretches above one; all stretches of a
    level are counted together.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int):
        every, at = np.unique(np.concatenate(sets), return_inverse=True)
        rank = np.empty(len(every), np.int64)
        rank[np.argsort(-np.bincount(at), kind="stable")] = np.arange(len(every))
        bounds = np.cumsum([0, *map(len, sets)])
        self.sets = [np.sort(rank[at[a:b]]) for a, b in zip(bounds, bounds[1:])]
        self.tokens, self.sizes, self.share = len(every), sizes, percent / (100 + percent)
        keys = [s.astype(">u4").tobytes() for s in self.sets]
        self.order = sorted(range(len(sets)), key=keys.__getitem__)
        path, owner, nodes, count = np.empty(0, np.int64), [], [], 0
        self.hook, self.depth, level, parent = [], [], [], []
        before = np.empty(0, np.int64)
        for k, i in enumerate(self.order):
            own = self.sets[i]
            m = min(len(own), len(before))
            differ = np.flatnonzero(own[:m] != before[:m])
            same = int(differ[0]) if len(differ) else m
            hook = int(path[same - 1]) if same else -1
            above = bisect_right(owner, hook) - 1 if same else -1
            owner.append(count)
            parent.append(above)
            level.append(level[above] + 1 if same else 0)
            self.hook.append(hook)
            self.depth.append(same)
            nodes.append(own[same:])
            path = np.concatenate([path[:same], np.arange(count, count + len(own) - same)])
            count += len(own) - same
            before = own
        self.start = np.array([*owner, count], np.int64)
        self.node = np.concatenate(nodes)
        self.hook, self.depth = np.array(self.hook), np.array(self.depth)
        self.parent, level = np.array(parent), np.array(level)
        self.levels = [np.flatnonzero(level == d) for d in range(level.max() + 1)]
        size = sizes[self.order]
        length = np.array([len(self.sets[i]) for i in self.order])
        self.need = self.share * size
        self.reach = length - self.need
        for stretches in reversed(self.levels[1:]):
            np.maximum.at(self.reach, self.parent[stretches], self.reach[stretches])
        self.length = length

    def linked(self, i: int) -> np.ndarray:
        """The sets similar enough to set i, itself included."""
        mark = np.zeros(self.tokens + 1, np.int64)
        mark[self.sets[i]] = 1
        need = self.share * self.sizes[i] - 1e-6
        overlap = np.zeros(len(self.node) + 1, np.int64)  # the last one stands for the root
        alive = np.zeros(len(self.order), dtype=bool)
        total = np.full(len(self.order), -1, np.int64)
        for stretches in self.levels:
            above = self.parent[stretches]
            base = overlap[self.hook[stretches]]
            go = ((above < 0) | alive[above]) & (
                base - self.depth[stretches] + self.reach[stretches] >= need)
            stretches, base = stretches[go], base[go]
            if not len(stretches):
                continue
            alive[stretches] = True
            a, n = self.start[stretches], self.start[stretches + 1] - self.start[stretches]
            first = np.cumsum(n) - n
            at = np.arange(n.sum()) + np.repeat(a - first, n)
            sums = np.concatenate([[0], np.cumsum(mark[self.node[at]])])
            overlap[at] = sums[1:] + np.repeat(base - sums[first], n)
            total[stretches] = base + sums[first + n] - sums[first]
        return np.array(self.order)[(total >= 0) & (total - self.need >= need)]


def link_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the lowest index connected to it by links of this list.

    ``sizes`` are the full set sizes; ``sets`` may lack n-grams that no other set has.
    """
    trie = _Trie(sets, sizes, percent)
    group = np.arange(len(sets))

    def join(i: int) -> None:
        near = np.unique(group[trie.linked(i)])
        if len(near) > 1:
            group[np.isin(group, near)] = near[0]

    # Central sets first: each may connect many, and sets of the largest group
    # then need no walk of their own, as every other set looks at them.
    frequency = np.bincount(np.concatenate(trie.sets), minlength=trie.tokens)
    central = np.argsort([-frequency[s].mean() for s in trie.sets], kind="stable")
    walked = np.zeros(len(sets), dtype=bool)
    for i in central:
        size = np.bincount(group)
        if size[group[i]] == size.max() and size.max() > 1 and np.argmax(size) == group[i]:
            continue
        join(i)
        walked[i] = True
    largest = np.argmax(np.bincount(group))
    for i in np.flatnonzero(~walked & (group != largest)):
        join(i)
    return group


def similar_texts(documents: DataFrame, size: int = 5, percent: int = 80,
                  chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Two texts link when the Jaccard similarity of their sets of ``size``-word
    runs is at least ``percent`` / 100; A-Z count as a-z.  A text with fewer
    words is one run; a null text or one without words has an empty set and
    links with nothing.  ``documents`` needs a unique ``doc_id`` and ``text``;
    other columns are ignored.  Repeated rows come back repeated; rows with a
    null ``doc_id`` cannot be named in a link and are left out.
    """
    documents = documents.where("doc_id is not null")
    sets = shingle_sets(documents, size)
    shared = _shared_sets(documents, sets, size, percent)
    blocks = _blocks(shared, percent)
    members = keep(shared.select("doc_id", F.length("tokens").alias("size")).join(blocks, "doc_id"))
    heavy = members.groupBy("block").agg(
        F.ceil(F.sum("size") / (8 * chunk_tokens)).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    dealt = (members.join(heavy, "block").withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
             .select("block", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                     "doc_id").join(shared.select("doc_id", "n", "tokens"), "doc_id"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids)
        tokens = table["tokens"]
        group = link_sets([np.frombuffer(tokens[int(i)].as_py(), np.uint64) for i in order],
                          table["n"].to_numpy()[order], percent)
        ids = ids[order]
        linked = group != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    links = dealt.groupBy("block", "x", "y").applyInArrow(compare, "a long, b long")
    joined = components(links).select(F.col("node").alias("copy_of"), "component")
    return sets.join(joined, "copy_of", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "copy_of").alias("component_id"))
