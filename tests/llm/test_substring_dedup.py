"""Removal of repeated passages against a plain scan over all windows."""

import random

import numpy as np

from quotestream.llm import substring_dedup


def plain(rows, window=20):
    """Scan windows in document order and mark all but the first of each."""
    seen, out = set(), set()
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = [w for w in (text or "").replace("\v", " ").replace("\f", " ").replace("\t", " ")
                 .replace("\r", " ").replace("\n", " ").split(" ") if w]
        gone = set()
        for k in range(len(words) - window + 1):
            own = tuple(words[k:k + window])
            if own in seen:
                gone.update(range(k, k + window))
            seen.add(own)
        out.add((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def test_same_words_left_as_by_plain_scan(spark):
    rng = random.Random(8)
    vocabulary = [f"é{k}" for k in range(200)] + ["x y", "A", "a"]
    passages = [rng.choices(vocabulary, k=k) for k in (19, 20, 21, 29, 45, 150)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "same " * 70)]
    for i in range(5, 60):
        text = rng.choices(vocabulary, k=rng.randrange(30))
        for _ in range(rng.randrange(4)):
            text += rng.choice(passages) + rng.choices(vocabulary, k=rng.randrange(15))
        rows.append((i * 3 - 400, rng.choice([" ", "  ", "\n", "\r\f "]).join(text)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, at int")
    got = {tuple(r) for r in substring_dedup.without_repeats(docs).collect()}
    assert got == plain(rows)


def test_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [tuple(r) for r in substring_dedup.without_repeats(docs).collect()] == [(1, 25, 0, text)] * 2
    assert substring_dedup.without_repeats(docs.limit(0)).collect() == []


def test_few_runs_stand_for_all_windows():
    rng = np.random.default_rng(5)
    run, row = rng.integers(1, 1 << 63, 20000).astype(np.uint64), np.repeat(np.arange(40), 500)
    run[7003:7103] = run[203:303]
    lowest = substring_dedup.lowest_runs(run, row, 11)
    assert lowest.mean() < 0.2
    for k in range(len(run) - 10):
        if row[k] == row[k + 10]:
            assert lowest[k + np.argmin(run[k:k + 11])]
    assert np.array_equal(lowest[213:293], lowest[7013:7093])
    assert not substring_dedup.lowest_runs(run[495:505], row[495:505], 6).any()
    assert not substring_dedup.lowest_runs(run[:10], row[:10], 11).any()
