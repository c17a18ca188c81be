"""Collocations against counts and scores taken one by one in plain Python."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa

from quotestream.llm import phrases


def plain(rows, least, top, depth=5):
    count, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            found = re.findall("[^ \t]+", piece)
            total[lang] += len(found)
            for i in range(len(found)):
                for k in range(1, min(depth, len(found) - i) + 1):
                    count[lang, tuple(found[i:i + k])] += 1
    frequent = {p: n for p, n in count.items() if n >= least and len(p[1]) > 1}
    absorbed = {(lang, p[i:j]) for (lang, p), n in frequent.items() for i in range(len(p))
                for j in range(i + 2, len(p) + 1) if j - i < len(p) and n >= count[lang, p[i:j]]}
    scored = []
    for (lang, p), a in frequent.items():
        if (lang, p) not in absorbed:
            cuts = [(1000 * a * total[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((lang, -score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]], total[lang]))
    out = []
    for lang, group in groupby(sorted(scored), key=lambda r: r[0]):
        out += [(lang, i, r[3].decode(), -r[2], r[4], r[5], r[6], -r[1]) for i, r in enumerate(list(group)[:top], 1)]
    return out


def made_up_rows(seed, rows):
    rng = random.Random(seed)
    stock = ["the", "The", "of", "a", "New", "york", "times", "é", "b\x01", "b", "\x01", "日本", "x" * 50, "a-b", "a\x00"]
    texts = []
    for _ in range(rows):
        out = []
        for _ in range(rng.randrange(60)):
            out += ["in New york times"] if rng.random() < 0.1 else [rng.choice(stock)]
            out.append(rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", "   ", "\r\n"]))
        texts.append(("".join(out), rng.choice(["en", "en", "en", "de", None])))
    return texts


def test_counts_scores_and_order(spark, monkeypatch):
    rows = made_up_rows(1, 400) + [(None, "en"), ("", None), (" .,", "en"), ("the of " * 3000, "fr"), ("a", "xx")] * 2
    docs = spark.createDataFrame([(*r, i, 1) for i, r in enumerate(rows)], "text string, lang string, phrase long, n int")
    for slice_bytes, share, held in ((4 << 20, 1 / 16384, 1 << 24), (3000, 1 / 50, 1 << 24), (3000, 1 / 50, 2000)):
        monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
        monkeypatch.setattr(phrases, "WIDE_SHARE", share)
        monkeypatch.setattr(phrases, "HELD_BYTES", held)
        got = phrases.collocations(docs.repartition(3), least=8, top=60)
        expected = plain(rows, 8, 60)
        assert len(expected) > 100
        assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(None, None), ("one two", "en")], "text string, lang string")
    assert phrases.collocations(docs).collect() == []
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_suffixes_are_sent_once_in_small_blocks():
    rng = random.Random(2)
    stock = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    found = Counter((rng.randrange(-2 ** 31, 2 ** 31) >> 24 << 24, "en", "".join(f"{w} " for w in rng.choices(stock, k=2)))
                    for _ in range(20000))
    rows = [pa.RecordBatch.from_pylist([dict(subtree=t, lang=lang, suffix=s, n=n, dealt_by=1) for (t, lang, s), n in found.items()])] * 3
    packed = phrases._pack(rows, 7)
    assert packed["part"].to_pylist() == list(range(7))
    assert packed.nbytes < sum(b.nbytes for b in rows) / 10
    got = [(r["subtree"], r["lang"], r["suffix"], r["n"]) for b in phrases._unpack([packed]) for r in b.to_pylist()]
    assert got == [(*k, 3 * n) for k, n in sorted(found.items())]


def test_suffixes_are_counted_in_one_python_step(spark, monkeypatch):
    """Each further step would keep another Python process with its own memory for every running task."""
    texts, none = spark.createDataFrame([], "text string, lang string"), np.zeros(0, np.uint64)
    plan = phrases._totals(phrases._suffixes(texts, none, none, none, 5, 4), 8, 5)._jdf.queryExecution().analyzed().toString()
    assert plan.count("InArrow") == 2, "one that cuts the texts, one that counts"

    # Parts far smaller than usual give the same phrases.
    monkeypatch.setattr(phrases, "PART_WORDS", 100)
    rows = made_up_rows(3, 300)
    got = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), least=8, top=60)
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, 8, 60))


def test_long_texts_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('word ', 1000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    with phrases._small_batches(spark):
        found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 4000 * 5000 and max(found) < 1.1 * phrases.BATCH_BYTES
    assert spark.conf.get(name, None) is None
    spark.conf.set(name, 1000)
    try:
        with phrases._small_batches(spark):
            assert spark.conf.get(name) == "1000"
    finally:
        spark.conf.unset(name)
