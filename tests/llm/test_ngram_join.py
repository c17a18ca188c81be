"""The prefix-tree join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from quotestream.llm import ngram_join


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    """Component by brute force: smallest id reachable over links of at least 0.8."""
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {(i, len(sets[i]), low[i]) for i in sets}


def made_texts():
    """Made-up texts: copies with a few words changed, chains of them, odd and empty rows."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [None, "", "  \n ", "one", "One", "one two three", "a b c d e", "A b c d e", "é É"]
    for n in (8, 30, 60, 200):
        base = rng.choices(vocabulary, k=n)
        texts += [" ".join(base)] * 2
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(1, max(1, n // 40))):
                copy[rng.randrange(n)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.3 else base
    texts += [" ".join(rng.choices(vocabulary, k=40)) for _ in range(20)]
    rng.shuffle(texts)
    return [(7 * i - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("chunk_tokens", [2_000_000, 500])
def test_same_components_as_all_pairs(spark, chunk_tokens):
    rows = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, copy_of string")
    out = ngram_join.similar_texts(docs, chunk_tokens=chunk_tokens)
    got = {tuple(r) for r in out.collect()}
    assert got == all_pairs(rows)


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "x")], schema)
    assert [tuple(r) for r in ngram_join.similar_texts(docs).collect()] == [(1, 2, 1), (1, 2, 1)]
    assert ngram_join.similar_texts(docs.limit(0)).collect() == []


def test_trie_counts_every_overlap():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 40, 30)).astype(np.uint64) for _ in range(80)]
    sizes = np.array([len(s) + k % 3 for k, s in enumerate(sets)])
    trie = ngram_join._Trie(sets, sizes, 60)
    for i, own in enumerate(sets):
        expected = {j for j, other in enumerate(sets)
                    if 160 * len(np.intersect1d(own, other)) >= 60 * (sizes[i] + sizes[j])}
        assert set(trie.linked(i)) == expected
