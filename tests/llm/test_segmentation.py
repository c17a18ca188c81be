"""Segmentation samples: exact round trips and the right distribution."""

import os
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from quotestream.llm import segmentation


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def all_ways(vocabulary, text):
    """Every segmentation of a short ASCII text with its probability, by recursion."""
    known = {p: i for i, p in enumerate(vocabulary.pieces) if p and i not in set(vocabulary.byte_id.tolist())}

    def ways(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in known:
                i = known[rest[:n]]
                for more, p in ways(rest[n:]):
                    yield (i, *more), np.exp(vocabulary.logp[i]) * p

    found = dict(ways(text))
    total = sum(found.values())
    return {k: p / total for k, p in found.items()}


def test_samples_follow_the_lattice(model_path):
    vocabulary = segmentation.load_vocabulary(model_path)
    chance = all_ways(vocabulary, b"the an")
    runs = 4000
    got = segmentation.segment(vocabulary, pa.array(["the an"] * runs), np.arange(runs), 2)
    pairs = Counter(tuple(tuple(own.tolist()) for own, _, _ in found) for found, _ in got)
    assert all(len(set(pair)) == 2 for pair in pairs)
    for first, second in permutations(sorted(chance, key=chance.get)[-4:], 2):
        expected = chance[first] * chance[second] / (1 - chance[first])
        assert abs(pairs[first, second] / runs - expected) < 4 * (expected / runs) ** 0.5 + 0.001
    for (own, logp, _), *_ in (found for found, _ in got[:20]):
        assert abs(np.exp(logp) - chance[tuple(own.tolist())]) < 1e-9


def test_rest_of_a_word_is_drawn_as_all_words_are(model_path):
    vocabulary = segmentation.load_vocabulary(model_path)
    words = [" international", "é中🙂", " the", "x" * 90]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    bounds = np.cumsum([0, *(len(w.encode()) for w in words)])
    lattice = segmentation._Lattice(vocabulary, data, bounds)
    for byte in range(len(data)):
        shares = np.exp(lattice.chance[lattice.first[byte]:lattice.after[byte]])
        assert abs(shares.sum() - 1) < 1e-9
    for k in range(50):
        keys = np.arange(k, k + 4, dtype=np.uint64) * np.uint64(977)
        edges, first = segmentation._draw(lattice, bounds[:-1], keys)
        for i, (a, b) in enumerate(zip(first, first[1:])):
            assert segmentation._draw_rest(lattice, int(bounds[i]), keys[i:i + 1]) == edges[a:b].tolist()


def test_round_trip_and_same_draws_in_any_order(spark, model_path):
    texts = ["Hello world, it is a test.", None, "", " ", "   é ▁ 🙂\n\tx", "a", "x" * 500, "中文字符 " * 40, "the " * 3000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, sample string")
    out = segmentation.sample_segmentations(docs, model_path, samples=3).collect()
    vocabulary = segmentation.load_vocabulary(model_path)
    by_doc = {}
    for r in out:
        assert segmentation.decode(vocabulary, r.pieces) == (texts[r.doc_id] or "")
        assert r.log_inclusion <= 0 and r.log_prob <= 1e-9
        by_doc.setdefault(r.doc_id, set()).add(tuple(r.pieces))
    assert {i: len(v) for i, v in by_doc.items()} == {0: 3, 1: 1, 2: 1, 3: 1, 4: 3, 5: 1, 6: 3, 7: 1, 8: 3} | {
        4: len(by_doc[4])}
    again = segmentation.sample_segmentations(docs.repartition(5), model_path, samples=3).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))


def test_decodes_in_the_tasks(spark, model_path):
    texts = ["Hello world", None, "é ▁ 🙂\n\tx"] + [f"text {i}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = segmentation.decode_pieces(segmentation.sample_segmentations(docs, model_path, samples=1), model_path)
    assert {r.doc_id: r.decoded for r in out.collect()} == {i: t or "" for i, t in enumerate(texts)}
