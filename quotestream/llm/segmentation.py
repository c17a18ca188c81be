"""Sample different segmentations of texts into the pieces of a SentencePiece vocabulary.

A text's possible segmentations form a lattice: every piece that matches at a
byte is an edge.  Edges get probabilities from the pieces' ranks, normalised
backwards over the lattice, so that a walk from the start draws a segmentation
by its probability.  To draw several different ones, whole segmentations are
ranked by log-probability plus Gumbel noise and the best k are taken.  They are
found by a best-first search: a partial segmentation carries the highest
perturbed score below it, which its best continuation keeps and all others get
by a truncated draw.  Noise comes from the row's key alone.

Words are separate stretches of the lattice, so each different word is worked
out once for a batch of texts.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotestream.llm import words

#: Text worked on at once; its lattice takes some hundred times as many bytes.
SLICE_BYTES = 1 << 20
#: Piece ids decoded at once.
DECODED_IDS = 1 << 17
_STEP = 0x9E3779B97F4A7C15
#: Bytes of a character by its first one.
_WIDTH = np.repeat(np.array([1, 2, 3, 4], np.uint8), [0x80, 0x60, 0x10, 0x10])


class Vocabulary(NamedTuple):
    """Pieces as bytes with log-probabilities, and their byte trie as a transition table."""

    pieces: list[bytes]
    logp: np.ndarray
    byte_id: np.ndarray
    move: np.ndarray
    piece_at: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    Merge vocabularies store ranks, not probabilities; a piece of rank r gets a
    probability in proportion to 1 / (r + 3), as word frequencies fall.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
              else bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    byte_id = np.zeros(256, np.int32)
    for i in ids:
        if model.is_byte(i):
            byte_id[pieces[i][0]] = i
    whole = [i for i in ids if pieces[i] and not model.is_byte(i)]
    ranked = sorted(whole, key=lambda i: -model.get_score(i))
    logp = np.full(len(pieces), -np.log(len(pieces)) - 6.0)
    logp[ranked] = -np.log(np.arange(len(ranked)) + 3.0)
    logp -= np.log(np.exp(logp).sum())
    children: list[dict[int, int]] = [{}]
    piece_at = [-1]
    for i in whole:
        node = 0
        for byte in pieces[i]:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                piece_at.append(-1)
            node = children[node][byte]
        piece_at[node] = i
    # Nodes with children come first: only they need a row in the table.
    order = sorted(range(len(children)), key=lambda n: (not children[n], n))
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order))
    move = np.full((sum(map(bool, children)), 256), -1, np.int32)
    for node, own in enumerate(children):
        for byte, child in own.items():
            move[number[node], byte] = number[child]
    return Vocabulary(pieces, logp, byte_id, move, np.array(piece_at, np.int32)[order])


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a task, from the file that Spark sent to its machine."""
    from pyspark import SparkFiles

    return load_vocabulary(SparkFiles.get(os.path.basename(path)))


def decode(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text that a list of piece ids stands for."""
    return b"".join(vocabulary.pieces[i] for i in ids).decode("utf-8", "replace")


def _spell(vocabulary: Vocabulary, pieces: pa.ListArray) -> pa.Array:
    """The texts of many lists of piece ids, null for null."""
    ids = pieces.flatten().to_numpy(zero_copy_only=False)
    size = np.fromiter(map(len, vocabulary.pieces), np.int64, len(vocabulary.pieces))
    begin = np.cumsum(size) - size
    length = size[ids]
    end = np.cumsum(length)
    data = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)[
        np.repeat(begin[ids] - end + length, length) + np.arange(end[-1] if len(end) else 0)]
    counts = pieces.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    bounds = np.r_[0, end][np.r_[0, np.cumsum(counts)]]
    texts = pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    try:
        texts = texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        # Ids that no text has may end within a character.
        texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())
    return pc.if_else(pieces.is_valid(), texts, None).cast(pa.string())


class _Lattice:
    """Edges of all given byte strings with chances to be drawn.

    Edges that start at one byte stand together, longest first: that is the
    likeliest, so draws seldom look at a second one.  Bytes come in the order of
    their distance to the end of their string, in which chances are worked out.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray):
        size = len(data)
        end = np.repeat(bounds[1:], np.diff(bounds))
        move = vocabulary.move.reshape(-1)
        at, node, step = np.arange(size), np.zeros(size, np.int64), 0
        # Starts and pieces of the edges of each length.
        froms, ids = [], []
        while len(at):
            node = move.take(node * 256 + data.take(at + step))
            step += 1
            good = np.flatnonzero(node >= 0)
            at, node = at.take(good), node.take(good)
            piece = vocabulary.piece_at.take(node)
            found = np.flatnonzero(piece >= 0)
            froms.append(at.take(found))
            ids.append(piece.take(found))
            more = np.flatnonzero((node < len(vocabulary.move)) & (at + step < end.take(at)))
            at, node = at.take(more), node.take(more)
        # A character that is no piece itself is spelt in bytes.
        width = _WIDTH.take(data)
        spelt = np.ones(size, dtype=bool)
        for n, a in enumerate(froms[:4], 1):
            spelt[a[width.take(a) == n]] = False
        spelt = np.flatnonzero(spelt)
        froms[0] = np.concatenate([froms[0], spelt])
        ids[0] = np.concatenate([ids[0], vocabulary.byte_id[data[spelt]]])
        count = np.zeros(size, np.int64)
        for a in froms:
            count[a] += 1
        left = end - np.arange(size)
        order = np.argsort(left.astype(np.min_scalar_type(left.max())), kind="stable")
        count = count.take(order)
        upto = np.cumsum(count)
        begin = upto - count
        #: The first edge at each byte, and the one after its last.
        self.first, self.after = np.empty(size, np.int64), np.empty(size, np.int64)
        self.first[order], self.after[order] = begin, upto
        self.start = np.repeat(order, count)
        self.piece, self.to = np.empty(upto[-1], np.int32), np.empty(upto[-1], np.int64)
        free = self.first.copy()
        for n in range(len(froms), 0, -1):
            place = free.take(froms[n - 1])
            self.piece[place], self.to[place] = ids[n - 1], froms[n - 1] + n
            free[froms[n - 1]] = place + 1
        self.end = end
        self.last = self.to == end.take(self.start)
        #: Whether other edges start at the same byte.
        self.several = np.repeat(count > 1, count)
        self.chance = vocabulary.logp.take(self.piece)
        rest, goal, share = np.zeros(size + 1), np.where(self.last, size, self.to), np.empty(upto[-1])
        changes = np.flatnonzero(np.diff(left.take(order))) + 1
        for a, b in zip([0, *changes.tolist()], [*changes.tolist(), size]):
            own, spread = slice(begin[a], upto[b - 1]), count[a:b]
            first = begin[a:b] - begin[a]
            value = self.chance[own] + rest.take(goal[own])
            top = np.maximum.reduceat(value, first)
            weight = np.exp(value - np.repeat(top, spread))
            sums = np.add.reduceat(weight, first)
            total = top + np.log(sums)
            rest[order[a:b]] = total
            self.chance[own] = value - np.repeat(total, spread)
            share[own] = weight / np.repeat(sums, spread)
        below = np.cumsum(share)
        #: Chance of an edge and of those before it at the same byte.
        self.upto = below - np.repeat(np.r_[0, below].take(begin), count)
        self.upto[upto - 1] = 2.0


def _noise(keys: np.ndarray, step: int) -> np.ndarray:
    """Numbers strictly between 0 and 1 that depend on the keys and the step only."""
    return _between(words.mix(keys + np.uint64(_STEP * (step + 1) % (1 << 64))))


def _between(value: np.ndarray) -> np.ndarray:
    """64-bit values as numbers strictly between 0 and 1."""
    return ((value >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _draw(lattice: _Lattice, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment words by chance from their bytes ``at`` on: all edges in order, and where each word's begin."""
    at, count, steps, active = at.copy(), np.zeros(len(at) + 1, np.int64), [], np.arange(len(at))
    while len(active):
        here = at[active]
        goal = _noise(keys[active], len(steps))
        edge = lattice.first[here]
        short = np.flatnonzero(lattice.upto[edge] < goal)
        while len(short):
            edge[short] += 1
            short = short[lattice.upto[edge[short]] < goal[short]]
        steps.append((active, edge))
        count[active + 1] += 1
        at[active] = lattice.to[edge]
        active = active[~lattice.last[edge]]
    first = np.cumsum(count)
    out = np.empty(first[-1], np.int64)
    for k, (active, edge) in enumerate(steps):
        out[first[active] + k] = edge
    return out, first


def _draw_rest(lattice: _Lattice, at: int, key: np.ndarray) -> list[int]:
    """The edges that ``_draw`` gives for one word."""
    steps = np.arange(1, lattice.end[at] - at + 1, dtype=np.uint64)
    out = []
    for goal in _between(words.mix(key + steps * np.uint64(_STEP))).tolist():
        edge = int(lattice.first[at])
        while lattice.upto[edge] < goal:
            edge += 1
        out.append(edge)
        if lattice.last[edge]:
            break
        at = int(lattice.to[edge])
    return out


def _search(lattice: _Lattice, fresh: list[tuple[np.ndarray, np.ndarray]], keys: np.ndarray, score: float
            ) -> tuple[list[tuple[np.ndarray, float, float]], float]:
    """The best segmentations of one text, one for each of the ``fresh`` draws of all its words.

    ``score`` is that of the first one; the three ``keys`` are the text's own.
    Each comes with its log-probability and perturbed score; the highest score
    of the segmentations not taken is returned last.

    An open branch stands for all ways to leave a path at one byte by an edge
    not tried there yet.  It has one score, the highest below any of them; once
    it is taken, an edge is drawn by chance and the others stay open together.
    """
    out: list[tuple[np.ndarray, float, float]] = []
    # Score, number, edges before the branch, edges tried, log-probability before it.
    heap: list[tuple] = []
    pushed, path, logp, word = 0, fresh[0][0][:0], 0.0, 0
    while True:
        edges, first = fresh[len(out)]
        tail = edges[first[word]:]
        if len(path) and not lattice.last[path[-1]]:
            # The branch left its word half-way; the rest of the word is drawn first.
            rest = _draw_rest(lattice, int(lattice.to[path[-1]]), keys[1:2] + np.uint64(len(out)))
            tail = np.concatenate([rest, edges[first[word + 1]:]])
        chance = lattice.chance[tail]
        whole = np.concatenate([path, tail])
        out.append((whole, logp + float(chance.sum()), score))
        before = logp + np.cumsum(chance) - chance
        several = np.flatnonzero(lattice.several[tail])
        others = np.maximum(-np.expm1(chance[several]), 1e-300)
        luck = -np.log(_noise(keys[:1] + several.astype(np.uint64) * np.uint64(64), len(out)))
        # A branch's score, cut off at that of its path, rises with its score as if there were no path.
        free = before[several] + np.log(others) - np.log(luck)
        wanted = len(fresh) - len(out) + 1
        best = np.argpartition(-free, wanted)[:wanted] if len(free) > wanted else np.arange(len(free))
        own = before[several[best]] + np.log(others[best])
        value = own - np.log(np.exp(np.minimum(own - score, 700.0)) + luck[best])
        for at, high in zip(several[best].tolist(), value.tolist()):
            pushed += 1
            heapq.heappush(heap, (-high, pushed, whole[:len(path) + at], (int(tail[at]),), float(before[at])))
        if not heap or len(out) == len(fresh):
            return out, -heap[0][0] if heap else -np.inf
        score, _, path, tried, logp = heapq.heappop(heap)
        score, byte = -score, lattice.start[tried[0]]
        left = np.array([e for e in range(lattice.first[byte], lattice.after[byte]) if e not in tried])
        upto = np.cumsum(np.exp(lattice.chance[left]))
        luck = _noise(keys[2:] + np.uint64(pushed), len(out))[0]
        edge = int(left[min(np.searchsorted(upto, luck * upto[-1]), len(left) - 1)])
        if len(left) > 1:
            own = logp + float(np.log(max(upto[-1] - np.exp(lattice.chance[edge]), 1e-300)))
            noise = _noise(keys[2:] + np.uint64(pushed), len(out) + 64)[0]
            pushed += 1
            heapq.heappush(heap, (float(np.log(np.exp(min(own - score, 700.0)) - np.log(noise)) - own), pushed,
                                  path, (*tried, edge), logp))
        path, logp = np.append(path, edge), logp + float(lattice.chance[edge])
        word = int(np.count_nonzero(lattice.last[path]))


def segment(vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, samples: int) -> list[tuple[int, list, float]]:
    """For each text its segmentations, as for ``_search`` with piece ids, and the next score."""
    data, bounds = words.text_bytes(texts)
    if not len(data):
        return [([(np.empty(0, np.int32), 0.0, 0.0)], -np.inf)] * len(texts)
    begin = data == 32
    begin[1:] &= data[:-1] != 32
    begin[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    start = np.flatnonzero(begin)
    end = np.r_[start[1:], len(data)]
    _, chosen, word = np.unique(words.hash_spans(data, start, end), return_index=True, return_inverse=True)
    size = (end - start)[chosen]
    edges = np.concatenate([[0], np.cumsum(size)])
    lattice = _Lattice(vocabulary, data[np.arange(edges[-1]) + np.repeat(start[chosen] - edges[:-1], size)], edges)
    row = np.searchsorted(bounds, start, side="right") - 1
    own = words.mix(keys.astype(np.int64).view(np.uint64) + np.uint64(0x632BE59BD9B4E019))
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    place = words.mix(own[row] + (np.arange(len(row)) - first[row]).astype(np.uint64))
    draws = [_draw(lattice, edges[word], place + np.uint64(k)) for k in range(samples)]
    search_keys = words.mix(own[:, None] + np.arange(1, 4, dtype=np.uint64))
    scores = -np.log(-np.log(_noise(search_keys[:, 0], 0)))
    out = []
    for i, (a, b) in enumerate(zip(first, first[1:])):
        if a == b:
            out.append(([(np.empty(0, np.int32), 0.0, 0.0)], -np.inf))
            continue
        found, after = _search(lattice, [(e[f[a]:f[b]], f[a:b + 1] - f[a]) for e, f in draws],
                               search_keys[i], float(scores[i]))
        out.append(([(lattice.piece[e], logp, score) for e, logp, score in found], after))
    return out


def sample_segmentations(documents: DataFrame, model_path: str, samples: int = 2,
                         key: str = "doc_id", columns: tuple[str, ...] = ()) -> DataFrame:
    """Up to ``samples`` different segmentations of every text, drawn without replacement.

    Returns the key column, the other ``columns`` named, ``sample`` (from 0, in the order drawn), ``pieces``
    (ids), ``log_prob`` and ``log_inclusion``, the logarithm of the probability
    that the segmentation scores above all that were not drawn, which weights
    estimates from the samples.  A text with fewer segmentations gives them all,
    with inclusion 1.  A null or empty text has one, without pieces.  Results
    depend on the text and its key only; a null key counts as 0.
    """
    documents.sparkSession.sparkContext.addFile(model_path)
    kinds = dict(documents.dtypes)
    own_columns = (key, *columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_path)
        for batch in words.slices(batches, size=SLICE_BYTES):
            ids = batch.column(key)
            keys = ids.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            rows, number, pieces, logs, inclusion = [], [], [], [], []
            for i, (found, after) in enumerate(segment(vocabulary, batch.column("text"), keys, samples)):
                for k, (own, logp, _) in enumerate(found):
                    rows.append(i)
                    number.append(k)
                    pieces.append(own)
                    logs.append(logp)
                    inclusion.append(_log_inclusion(logp - after))
            sizes = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows)) for c in own_columns), pa.array(number, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(pieces).astype(np.int32))),
                 pa.array(logs, pa.float64()), pa.array(inclusion, pa.float64())],
                names=[*own_columns, "sample", "pieces", "log_prob", "log_inclusion"])

    return documents.select(*own_columns, "text").mapInArrow(
        run, ", ".join(f"`{c}` {kinds[c]}" for c in own_columns)
        + ", sample int, pieces array<int>, log_prob double, log_inclusion double")


def decode_pieces(segmented: DataFrame, model_path: str) -> DataFrame:
    """All columns and ``decoded``, the text that the ids in ``pieces`` stand for (null for null)."""
    segmented.sparkSession.sparkContext.addFile(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_path)
        for batch in batches:
            # Parts hold about as many ids each, so a few long texts don't meet in one.
            upto = np.cumsum(batch.column("pieces").value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(upto // DECODED_IDS)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, _spell(vocabulary, part.column("pieces"))],
                                                 names=[*part.schema.names, "decoded"])

    return segmented.mapInArrow(run, ", ".join(f"`{c}` {kind}" for c, kind in segmented.dtypes) + ", decoded string")


def _log_inclusion(margin: float) -> float:
    """log(1 - exp(-exp(margin))), exact for very low and high margins."""
    if margin < -30:
        return margin
    return float(np.log(-np.expm1(-np.exp(min(margin, 700.0)))))
